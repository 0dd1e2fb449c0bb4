"""Post content and meta key analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Embedded video player path and the watch page base of the video host.
VIDEO_PLAYER_PREFIX = "player.vimeo.com/video/"
VIDEO_WATCH_BASE = "https://vimeo.com/"


def extract_video_ids(posts: DataFrame, player_prefix: str = VIDEO_PLAYER_PREFIX,
                      watch_base: str = VIDEO_WATCH_BASE) -> DataFrame:
    """Distinct embedded video ids of each post, ranked as text, with a watch URL.

    Ids are the digit runs right after the player prefix; the whole post
    content is searched.
    """
    pattern = r"\Q" + player_prefix + r"\E([0-9]+)"
    ids = F.array_sort(F.array_distinct(F.regexp_extract_all("post_content", F.lit(pattern), 1)))
    return (posts.select("site", "ID", F.posexplode(ids).alias("pos", "video_id"))
            .select("site", "ID", "video_id", (F.col("pos") + 1).cast("int").alias("position"),
                    F.concat(F.lit(watch_base), F.col("video_id")).alias("watch_url")))


def frequent_meta_keys(postmeta: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Meta keys holding at least ``min_share`` of all postmeta rows (NULL is a key of its own).

    Counts are exact: a grouped count is combined map-side, so even a key
    holding most rows costs one partial count per task. The total is one
    scalar count.
    """
    total = postmeta.count()
    if total == 0:
        return postmeta.sparkSession.createDataFrame([], "meta_key string, rows bigint, share double")
    counts = postmeta.groupBy("meta_key").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return (counts.filter(F.col("rows") >= F.lit(min_share * total))
            .withColumn("share", F.col("rows").cast("double") / F.lit(float(total))))
