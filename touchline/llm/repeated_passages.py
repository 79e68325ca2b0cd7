"""Passages that repeat across documents, by windows of doubling length.

Windows that repeat at one length alone are extended to twice that length, so
each level looks only where the one before found something:

* The first level has half the wanted length. It needs no window at every
  word: in each passage of the wanted length, the half-length window with the
  smallest hash is posted, and equal passages post equal windows.
* Each later level posts every window inside the spans that the level before
  has left, and keeps those that stand in two documents or more.
* A longer repeat is a chain of repeats of the wanted length. Words to remove
  are therefore known at that length; ``longest_repeats`` goes on doubling
  until no candidates survive.

A level hands the next one a small table of spans, in words, for each text. Equal
texts are searched once, as the text of the smallest doc_id. Windows meet by 64-bit
hashes of their words; how often one occurs does not matter, as only the smallest and
the largest owner of a hash are kept, and joins on hashes can be split where many
documents share a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import WordBatch, blocks, hash_words, windows
from touchline.session import stored

POSTS = "key long, doc_id long, text_hash long, place int"


def _sliding(pick: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each value and the ``span - 1`` after it."""
    out, reach = values.copy(), 1
    while reach < span:
        step = min(reach, span - reach)
        out[:-step] = pick(out[:-step], out[step:])
        reach += step
    return out


def _posted(hashes: np.ndarray, whole: np.ndarray, passage: np.ndarray, span: int) -> np.ndarray:
    """Places whose window has the smallest hash in some passage. ``whole`` marks
    windows and ``passage`` marks passages that end within their text."""
    lowest = _sliding(np.minimum, hashes, span)
    lowest[~passage] = 0
    around = _sliding(np.maximum, lowest[::-1], span)[::-1]
    return np.flatnonzero(whole & (around == hashes))


def _identified(documents: DataFrame) -> DataFrame:
    """Documents with an id. Both joins with texts start from this, so that Spark
    shuffles the texts once and uses the shuffled ones again."""
    return documents.where("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))


def _posts(frame: pd.DataFrame, words: WordBatch, hashes: np.ndarray, places: np.ndarray) -> pd.DataFrame:
    owner = np.searchsorted(words.bounds, places, side="right") - 1
    return pd.DataFrame({"key": hashes[places].view(np.int64), "doc_id": frame["doc_id"].to_numpy()[owner],
                         "text_hash": frame["text_hash"].to_numpy()[owner], "place": places - words.bounds[owner]})


def _first_posts(documents: DataFrame, length: int, least: int) -> DataFrame:
    """One window of ``length`` words for each passage of ``least`` words."""

    def post(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for part in blocks(texts):
                words = hash_words(texts[part], lower=False)
                hashes, whole = windows(words, length)
                passage = windows(words, least)[1]
                yield _posts(frame.iloc[part], words, hashes, _posted(hashes, whole, passage, least - length + 1))

    return _identified(documents).mapInPandas(post, POSTS)


def _posts_within(documents: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """Every window of ``length`` words that lies inside a span."""

    def post(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for part in blocks(texts):
                words = hash_words(texts[part], lower=False)
                hashes, whole = windows(words, length)
                rows = frame.iloc[part]
                inside = np.zeros(len(hashes) + 1, dtype=np.int32)
                for first, end, starts, ends in zip(words.bounds[:-1], words.bounds[1:], rows["starts"], rows["ends"]):
                    ends = np.minimum(ends, end - first)
                    held = ends - starts >= length
                    np.add.at(inside, first + starts[held], 1)
                    np.add.at(inside, first + ends[held] - length + 1, -1)
                yield _posts(rows, words, hashes, np.flatnonzero(whole & (np.cumsum(inside[:-1]) > 0)))

    return _identified(documents).join(spans.hint("merge"), ["doc_id", "text_hash"]).mapInPandas(post, POSTS)


def _matched(posts: DataFrame, owners: DataFrame) -> DataFrame:
    """Posts whose key is among the ``owners``. Joining on a changed key deals both
    sides out anew, and adaptive execution can then split a key with many posts."""
    spread = F.col("key") + 1
    return (posts.withColumn("spread", spread)
            .join(owners.withColumn("spread", spread).drop("key").hint("merge"), "spread").drop("spread"))


def _spans(places: DataFrame, before: int, after: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``starts`` and ``ends``: the words from ``before`` each
    place to ``after`` it, joined where they touch."""

    def join_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            starts, ends = [], []
            for found in frame["places"]:
                found = np.sort(found)
                gap = np.flatnonzero(np.diff(found) > before + after)
                starts.append(np.maximum(found[np.append(0, gap + 1)] - before, 0))
                ends.append(found[np.append(gap, len(found) - 1)] + after)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text_hash": frame["text_hash"],
                                "starts": starts, "ends": ends})

    return places.mapInPandas(join_up, "doc_id long, text_hash long, starts array<int>, ends array<int>")


def _shared_by_texts(posts: DataFrame) -> DataFrame:
    """``doc_id`` (smallest of the text), ``text_hash`` and ``places`` of windows that
    stand in two different texts or more."""
    owners = (posts.groupBy("key").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
              .where("low < high").select("key"))
    return (_matched(posts, owners).groupBy("text_hash")
            .agg(F.min("doc_id").alias("doc_id"), F.collect_set("place").alias("places")))


def _candidate_spans(documents: DataFrame, least: int) -> DataFrame:
    half = (least + 1) // 2
    return _spans(_shared_by_texts(_first_posts(documents, half, least)), least - half, least)


def repeated_spans(documents: DataFrame, least: int = 50) -> DataFrame:
    """Words covered by a window of ``least`` words that also starts in a document with a
    smaller ``doc_id`` and another text.

    Returns ``doc_id``, ``text_hash`` (Spark's ``xxhash64`` of the text), ``starts`` and
    ``ends`` (places of words, end exclusive) for each text with such words, under the
    smallest doc_id of the text. Words are runs of characters other than the space and
    tab to carriage return, compared as they are. Rows without doc_id are left out.
    """
    posts = _posts_within(documents, _candidate_spans(documents, least), least)
    later = (_matched(posts, posts.groupBy("key").agg(F.min("doc_id").alias("first_id"))).where("doc_id > first_id")
             .groupBy("doc_id", "text_hash").agg(F.collect_list("place").alias("places")))
    return _spans(later, 0, least)


def longest_repeats(documents: DataFrame, least: int = 50) -> DataFrame:
    """``doc_id`` (smallest of the text), ``text_hash`` and ``length``: the longest of
    ``least``, twice that, four times that and so on at which a window of the text stands
    in another text. Texts without such a window are left out."""
    spans, length = _candidate_spans(documents, least), least
    found = spans.select("doc_id", "text_hash", F.lit(least).alias("length")).limit(0)
    while True:
        spans = stored(_spans(_shared_by_texts(_posts_within(documents, spans, length)), 0, length), "spans")
        if spans.isEmpty():
            return found.groupBy("doc_id", "text_hash").agg(F.max("length").alias("length"))
        found = found.union(spans.select("doc_id", "text_hash", F.lit(length)))
        length *= 2


def without_repeats(documents: DataFrame, least: int = 50) -> DataFrame:
    """Cut passages of ``least`` words or more that a document with a smaller doc_id holds.

    Returns per input row ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words
    that stay, joined by one space). What repeats is judged on the texts as given. Null
    and empty texts have no words. Rows without doc_id stay whole. Repeated rows share a
    doc_id, so neither loses words to the other. An empty table gives an empty result.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts, ends in zip(batch["text"], batch["starts"], batch["ends"]):
                words = text.as_py().encode().split() if text.is_valid else []
                counts.append(len(words))
                if starts.is_valid and len(words) >= least:
                    for start, end in zip(reversed(starts.as_py()), reversed(ends.as_py())):
                        del words[start:end]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    identified = _identified(documents)
    ids = identified.select("doc_id", "text_hash").distinct()
    firsts = ids.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"))
    whole = [F.array(F.lit(0)).alias("starts"), F.array(F.lit(2 ** 31 - 1)).alias("ends")]
    copies = ids.join(firsts, "text_hash").where("doc_id > first_id").select("doc_id", "text_hash", *whole)
    repeated = repeated_spans(documents, least).union(copies)
    nameless = documents.where("doc_id is null").select(
        F.lit(None).cast("long").alias("doc_id"), "text", *[F.lit(None).cast("array<int>").alias(c) for c in ("starts", "ends")])
    return (identified.join(repeated.hint("merge"), ["doc_id", "text_hash"], "left")
            .select("doc_id", "text", "starts", "ends").union(nameless)
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Cut passages of 50 words that repeat across a corpus; the kept text as a digest."""
    return (without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
