"""Statistics of whole texts as Spark column expressions.

A word is a run of characters other than the space and the ASCII controls tab to
carriage return. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
REPEAT_WORDS = 5


def _covered(windows: Column) -> Column:
    """Words in windows that occur twice or more, from windows sorted as (hash, place)."""
    same = lambda w, i: F.coalesce(F.get(windows, i)["hash"] == w["hash"], F.lit(False))
    return F.sort_array(F.filter(
        F.transform(windows, lambda w, i: F.when(
            same(w, i + 1) | ((i > 0) & same(w, F.greatest(i - 1, F.lit(0)))), w["place"])),
        lambda place: place.isNotNull()))


def with_text_statistics(documents: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` columns and counts over each text, one row per input row:

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier line), ``n_repeat_words`` (words in 5-word windows that occur twice or
    more), ``n_distinct_words``, ``n_shouts`` (double exclamation marks) and
    ``n_capital_runs`` (runs of four or more capitals).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\f\r")) != "")
    counted = documents.select(
        *keys, F.array_remove(F.split(text, SEPARATORS), "").alias("words"), lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!!")).cast("long").alias("n_shouts"),
        F.regexp_count(text, F.lit(r"\p{Lu}{4,}+")).cast("long").alias("n_capital_runs"))
    count = F.size("words")
    hashes = F.when(count >= REPEAT_WORDS, F.transform(
        F.sequence(F.lit(0), F.greatest(count - REPEAT_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(REPEAT_WORDS)])))
    # Few texts repeat a window; only theirs are sorted to find which words they cover.
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    windows = F.when(repeats, F.sort_array(F.transform(
        "hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))))
    gaps = F.transform("places", lambda place, i: F.least(
        F.lit(REPEAT_WORDS), F.coalesce(F.get("places", i + 1) - place, F.lit(REPEAT_WORDS))))
    return (counted
            .select(*keys, "n_symbols", "n_shouts", "n_capital_runs",
                    count.cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                    hashes.alias("hashes"))
            .withColumn("windows", windows)
            .withColumn("places", F.when(F.col("windows").isNotNull(), _covered(F.col("windows"))))
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap), F.lit(0)).cast("long"))
            .drop("hashes", "windows", "places"))
