"""What reads over JDBC do before and after the database, which the tests don't have."""

from sitelake.schemas import SCHEMAS
from sitelake.sources.jdbc import SiteDatabase, as_declared


def test_table_names_have_the_prefix_and_quotes():
    assert SiteDatabase("jdbc:x", "blog_", '"').table("postmeta") == '"blog_postmeta"'
    assert SiteDatabase("jdbc:x").table("options") == "`wp_options`"


def test_columns_get_declared_names_and_types(spark):
    stored = spark.createDataFrame([("alpha", "2", 11, "k", 0)], "site string, META_ID string, post_id int, meta_key string, extra int")
    df = as_declared(stored, SCHEMAS["site_postmeta"])
    assert df.dtypes == [(f.name, f.dataType.simpleString()) for f in SCHEMAS["site_postmeta"].fields]
    assert [tuple(r) for r in df.collect()] == [("alpha", 2, 11, "k", None)]
