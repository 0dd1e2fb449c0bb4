"""URL filters: host and path rules, and character language models where no rule fits.

Two Markov models of variable order say how likely a URL is among accepted
and among rejected ones. The mean log-ratio per character decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelake.session import ensure_checkpoint_dir

#: Characters of context that the models use at most, and the marks before and after a URL.
ORDER, BEGIN, END = 4, "\x02", "\x03"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL and for text without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, else NULL.

    A rule is a host, a slash and the start of a path. It fits the host and
    all its subdomains.
    """
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)), F.lit(None).cast("string"))


def _windows(text: Column, order: int) -> Column:
    """Each character of a text, and its end, with the ``order`` characters before it."""
    marked = F.concat(F.lit(BEGIN * order), text, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda at: F.substr(marked, at, F.lit(order + 1)))


def log_ratios(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``window`` and ``ratio``: log of its last character's chance after accepted over that after rejected contexts.

    ``texts`` has ``text`` and ``accepted`` (NULL: not for training). The
    models learn from the labelled rows; windows of all rows get a ratio. A
    context's chances are smoothed by those of the next shorter one, with the
    weight of the number of characters seen after it (Witten-Bell).
    """
    ensure_checkpoint_dir(texts.sparkSession)
    counted = (texts.select("accepted", F.explode(_windows(F.col("text"), order)).alias("window"))
               .groupBy("window").agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
               .checkpoint())
    model = None
    for size in range(order + 1):
        grams = counted.groupBy(F.right("window", F.lit(size + 1)).alias("gram")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        grams = grams.withColumns({"context": F.left("gram", F.lit(size)), "shorter": F.right("gram", F.lit(size))})
        contexts = grams.groupBy("context").agg(F.sum("a").alias("na"), F.sum("r").alias("nr"), F.count_if(F.col("a") > 0).alias("ta"),
                                                F.count_if(F.col("r") > 0).alias("tr"))
        grams = grams.join(contexts, "context")
        grams = (grams.withColumns({"qa": F.lit(1 / 256), "qr": F.lit(1 / 256)}) if model is None else
                 grams.join(model.select(F.col("gram").alias("shorter"), F.col("pa").alias("qa"), F.col("pr").alias("qr")), "shorter"))
        chance = lambda n, total, types, lower: F.when(F.col(total) > 0, (F.col(n) + F.col(types) * F.col(lower)) / (
            F.col(total) + F.col(types))).otherwise(F.col(lower))
        model = grams.select("gram", chance("a", "na", "ta", "qa").alias("pa"), chance("r", "nr", "tr", "qr").alias("pr"))
    return model.select(F.col("gram").alias("window"), F.log(F.col("pa") / F.col("pr")).alias("ratio"))


def model_verdicts(urls: DataFrame, order: int = ORDER) -> DataFrame:
    """``text``, ``score`` and ``allowed`` of each distinct ``text`` of ``urls``, which has ``accepted`` (NULL: unknown).

    Of the labelled texts, those with a hash divisible by five stay out of the
    models. They set the limit, where as many standard deviations separate it
    from the mean of either label. Without such texts of both labels the
    limit is 0.
    """
    texts = urls.groupBy("text").agg(F.bool_or("accepted").alias("accepted"))
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    ratios = log_ratios(texts.select("text", F.when(~held_out, F.col("accepted")).alias("accepted")), order)
    scores = (texts.select("text", "accepted", F.explode(_windows(F.col("text"), order)).alias("window"))
              .join(ratios, "window").groupBy("text").agg(F.first("accepted").alias("accepted"), F.avg("ratio").alias("score"))
              .checkpoint())
    a, r = (scores.where(held_out & (F.col("accepted") == label)).agg(F.avg("score"), F.stddev_pop("score")).first()
            for label in (True, False))
    known = a[0] is not None and r[0] is not None
    limit = (a[0] * r[1] + r[0] * a[1]) / (a[1] + r[1]) if known and a[1] + r[1] else (a[0] + r[0]) / 2 if known else 0.0
    return scores.select("text", "score", (F.col("score") >= limit).alias("allowed"))


def judge_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the models' ``score``.

    The rule that fits decides, and the models where none does. They learn
    from the URLs that rules decide, and see whole URLs with query and
    fragment. NULL and malformed URLs have an empty host and path for the
    rules; to the models, NULL is an empty URL. Repeated rows stay; columns of the
    names above are replaced.
    """
    host, path = split_url(F.col("url"))
    own = pages.drop("host", "path", "rule", "verdict", "score")
    parts = own.select(F.struct("*").alias("page"), "url").withColumns({"host": host, "path": path})
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
    text = F.coalesce("url", F.lit(""))
    verdicts = (model_verdicts(parts.select(text.alias("text"), F.col("rule").isin([*allow]).alias("accepted")))
                .select(F.col("text").alias("_text"), "score", "allowed"))
    allowed = F.coalesce(F.col("rule").isin([*allow]), F.col("allowed"))
    return (parts.join(verdicts, text == F.col("_text"), "left")
            .select("page.*", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict"), "score"))
