"""Generated inputs: Spark expressions against plain-Python statements of the same rules."""

import fnmatch
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitelake.functions.exprs import loose_number, matches_any_glob

LEADING = re.compile(r"^[ \t\n\r\f\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)")


def python_loose_number(v):
    if v is None:
        return None
    m = LEADING.match(v)
    return float(m.group(1)) if m else 0.0


texts = st.text(alphabet=st.sampled_from(list("0123456789.eE+- :abx\t")), max_size=12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=40))
def test_loose_number_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(loose_number("v")).collect()]
    want = [python_loose_number(v) for v in values]
    assert got == want


names = st.text(alphabet=st.sampled_from(list("ab-1.")), max_size=8)
globs = st.text(alphabet=st.sampled_from(list("ab-1.*?")), min_size=1, max_size=5)


@settings(max_examples=15, deadline=None)
@given(st.lists(names, min_size=1, max_size=30), st.lists(globs, min_size=1, max_size=3))
def test_globs_match_fnmatch(spark, values, patterns):
    df = spark.createDataFrame([(v,) for v in values], "n string")
    got = [r[0] for r in df.select(matches_any_glob("n", patterns)).collect()]
    assert got == [any(fnmatch.fnmatchcase(v, p) for p in patterns) for v in values]


def php_serialize(value) -> str:
    """A reference serializer for made-up nested values (strings, ints, lists)."""
    if isinstance(value, str):
        return f's:{len(value.encode("utf-8"))}:"{value}";'
    if isinstance(value, int):
        return f"i:{value};"
    items = "".join(f"i:{i};{php_serialize(v)}" for i, v in enumerate(value))
    return f"a:{len(value)}:{{{items}}}"


leaf = st.one_of(st.integers(-5, 5), st.text(alphabet=st.sampled_from(list('ab/é:.x"')), max_size=6),
                 st.just("https://old.example/p"))
nested = st.recursive(leaf, lambda children: st.lists(children, max_size=3), max_leaves=6)


def python_rewrite(value, old, new):
    if isinstance(value, str):
        return value.replace(old, new)
    if isinstance(value, int):
        return value
    return [python_rewrite(v, old, new) for v in value]
