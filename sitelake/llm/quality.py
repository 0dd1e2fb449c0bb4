"""Quality rules that clean a text line by line before they judge it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Words of one repeated window, and the limits for whole texts: least words, and percent of words in repeated windows.
WINDOW, MIN_WORDS, MAX_REPEATED = 8, 20, 30
#: The share of its words that a text may lose with the lines removed.
MAX_LOSS = 0.5
#: Lines that sites put around texts, in lower case.
BOILERPLATE = (r"\b(cookies?|javascript|lorem ipsum|terms (of|and) (use|service|conditions)|privacy policy|"
               r"all rights reserved|licensed under|subscribe|newsletter|log ?in|sign (up|in)|read more|"
               r"share (this|on)|follow us|click here|skip to)\b")


def _count(text: Column, characters: str) -> Column:
    """How many of the characters of a regular expression's class a text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with its words' and lines' counts, from whole texts.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words inside windows of eight words that the text has
    more than once). All are 0 for NULL and blank texts. Columns of these
    names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = docs.withColumns({"_words": _words(text), "_lines": lines})
    # Each step refers to the one before more than once, which keeps Spark from computing it again for every element.
    windows = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))),
                          lambda _, at: F.xxhash64(F.slice("_words", at + 1, WINDOW)))
    parts = parts.withColumn("_windows", windows)
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    parts = parts.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))))
    same = lambda window, at: F.get("_sorted", at)["window"].eqNullSafe(window)
    parts = parts.withColumn("_repeats", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, at: same(x["window"], at - 1) | same(x["window"], at + 1)), lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("_repeats", lambda x, at: F.least(F.lit(WINDOW), F.coalesce(F.get("_repeats", at + 1) - x, F.lit(WINDOW)))),
        F.lit(0), lambda total, x: total + x)
    return parts.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_windows", "_sorted", "_repeats")


def keeps_line(line: Column) -> Column:
    """Whether a line reads like part of a text.

    A line fails by punctuation if it has a symbol on every third word or
    more, or a run of exclamation marks on every third; as navigation if
    separators stand between every few words; and as boilerplate if it is
    short and has a phrase from :data:`BOILERPLATE`. A line without words
    passes.
    """
    words = F.size(F.split(F.btrim(line), SPACE + "+"))
    marks = _count(line, SYMBOLS + r"{}\[\]=_~^\\")
    shouts = (F.length(line) - F.length(F.regexp_replace(line, "!!+", ""))) / 2
    separators = F.size(F.split(line, r" [|/>»›•·-]+ ")) - 1
    return ~((3 * marks >= words) & (marks > 0) | (3 * shouts >= words) & (shouts > 0)
             | (separators > 2) & (5 * separators >= words)
             | (words < 30) & F.lower(line).rlike(BOILERPLATE))


def clean_lines(text: Column) -> Column:
    """``text`` without the lines that fail :func:`keeps_line`; NULL stays NULL."""
    return F.array_join(F.filter(F.split(text, "\n"), keeps_line), "\n")


def judge(docs: DataFrame, max_loss: float = MAX_LOSS) -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``clean_text`` and ``kept``.

    The lines are cleaned first. A document is kept if the whole text has
    enough words and few repeated ones, and if the cleaned text holds at least
    ``1 - max_loss`` of its words. NULL and blank texts fail.
    """
    counted = text_counts(docs).withColumn("clean_text", clean_lines(F.col("text")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    left = F.size(_words(F.coalesce("clean_text", F.lit(""))))
    judged = counted.withColumns({"base_failed": failed, "kept": ~failed & (left >= (1 - max_loss) * F.col("n_words"))})
    # Filters stop here. Below the steps that count, Spark would copy these into the filter for each reference.
    return judged.select(F.inline(F.array(F.struct("*"))))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` whose texts :func:`judge` keeps, texts unchanged."""
    return judge(docs.select(F.struct("*").alias("row"), "text")).where("kept").select("row.*")
