"""Near-duplicate documents by an inverted join on signature coordinates.

Every document is reduced to the set of its word shingles and a signature of
32 coordinates: hash space is cut into 32 ranges, and a coordinate holds the
smallest shingle hash of its range. Similar sets agree in most coordinates.

* Documents with equal sets form one class; only classes are compared.
* A class is posted under its (coordinate, value) pairs. If two classes agree
  in at least t coordinates, then they also meet under the coordinates left
  when each drops its t - 1 most frequent ones. So only that prefix is
  posted, and values that many documents share are skipped.
* Classes that meet and agree often enough are confirmed on their full sets.
* A posting list of more than ``LONG_LIST`` classes is not expanded into
  pairs. Classes joined by such lists form a cluster that is dealt into
  blocks; each pair of blocks meets in one task, which holds both blocks'
  full sets and returns only as many confirmed links as connect them.

With a similarity of 0.8, a link is missed only where fewer than 15 of 32
coordinates agree, which happens about 7 times in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import blocks, hash_words, mix, shingles
from touchline.operators.components import connected_components
from touchline.session import stored

COORDINATES = 32
LEAST_AGREEMENT = 15 / 32
LONG_LIST = 128
BLOCK = 1000

_RANGE_STARTS = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(59)


def _signature(ordered: np.ndarray) -> np.ndarray:
    """Coordinates of a sorted array of hashes; 0 where a range holds none."""
    first = np.searchsorted(ordered, _RANGE_STARTS)
    after = np.append(first[1:], len(ordered))
    out = np.zeros(COORDINATES, dtype=np.uint32)
    held = after > first
    out[held] = ordered[first[held]].astype(np.uint32) | np.uint32(1)
    return out


def _sets(texts: list, width: int) -> Iterator[np.ndarray]:
    for part in blocks(texts, 300_000):
        made = shingles(hash_words(texts[part]), width)
        for start, end in zip(made.bounds[:-1], made.bounds[1:]):
            yield np.unique(made.hashes[start:end])


def _class_key(ordered: np.ndarray) -> int:
    return int(mix(ordered + np.uint64(0x51)).sum(dtype=np.uint64).astype(np.int64))


def sketch_documents(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``text_hash``, set size ``n_shingles``, ``class`` (equal for equal
    sets) and ``signature`` (32 integers; null for a document without words)."""

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(len(s), _class_key(s), _signature(s).view(np.int32) if len(s) else None)
                    for s in _sets(frame["text"].tolist(), width)]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text_hash": frame["text_hash"],
                                "n_shingles": [r[0] for r in rows],
                                "class": [r[1] for r in rows],
                                "signature": [r[2] for r in rows]})

    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        sketch, "doc_id long, text_hash long, n_shingles long, class long, signature array<int>")


def _full_sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``class`` and ``shingles`` (sorted 64-bit hashes) of the wanted classes,
    each read from the one document that stands for it."""

    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = list(_sets(frame["text"].tolist(), width))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "class": [_class_key(s) for s in sets],
                                "shingles": [s.tobytes() for s in sets]})

    sets = documents.select("doc_id", "text").mapInPandas(
        collect, "doc_id long, class long, shingles binary")
    chosen = wanted.select(F.col("class").alias("__class"), F.col("doc_id").alias("__id"))
    return (sets.join(chosen, (F.col("class") == F.col("__class")) & F.col("doc_id").eqNullSafe(F.col("__id")))
            .select("class", "shingles"))


def _postings(classes: DataFrame) -> DataFrame:
    """``coordinate``, ``value``, ``class``, ``listed`` (length of the list): the
    prefix of each class that can meet another class."""
    held = F.size(F.filter("signature", lambda v: v != 0))
    posts = (classes.select("class", held.alias("held"), F.posexplode("signature").alias("coordinate", "value"))
             .where("value <> 0"))
    shared = (posts.groupBy("coordinate", "value").agg(F.count(F.lit(1)).alias("listed"))
              .where("listed > 1"))
    # Coordinates that no other class shares are the rarest and come first in the prefix.
    room = (F.col("held") - F.ceil(F.col("held") * F.lit(LEAST_AGREEMENT)) + 1
            - (F.col("held") - F.size("meets"))).cast("int")
    return (posts.join(shared, ["coordinate", "value"])
            .groupBy("class", "held")
            .agg(F.sort_array(F.collect_list(F.struct("listed", "coordinate", "value"))).alias("meets"))
            .select("class", F.col("meets"), room.alias("room")).where("room > 0")
            .select("class", F.inline(F.slice("meets", F.lit(1), F.col("room")))))


def _agreeing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Matrix that is true where two signatures agree in enough coordinates."""
    same = np.zeros((len(left), len(right)), dtype=np.int16)
    for k in range(COORDINATES):
        same += (left[:, k, None] == right[None, :, k]) & (left[:, k, None] != 0)
    held = np.maximum((left != 0).sum(1)[:, None], (right != 0).sum(1)[None, :])
    return same >= held * LEAST_AGREEMENT


def _candidates(postings: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of classes that meet in a short list and agree."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = set()
            for members in frame["members"]:
                members = sorted(members, key=lambda m: m["class"])
                keys = [m["class"] for m in members]
                table = np.array([m["signature"] for m in members])
                for i, j in zip(*np.nonzero(np.triu(_agreeing(table, table), 1))):
                    found.add((keys[i], keys[j]))
            yield pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")

    return (postings.where(F.col("listed") <= LONG_LIST).join(classes.select("class", "signature"), "class")
            .groupBy("coordinate", "value").agg(F.collect_list(F.struct("class", "signature")).alias("members"))
            .where(F.size("members") > 1).select("members")
            .mapInPandas(compare, "a long, b long").distinct())


def _is_link(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (len(left) + len(right) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough. A class's set is sent once,
    ahead of the sets of all its partners, and partners stream past it."""

    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, own = None, None
        for frame in frames:
            found = []
            for a, b, data in zip(frame["a"], frame["b"], frame["shingles"]):
                values = np.frombuffer(data, dtype=np.uint64)
                if pd.isna(b):
                    key, own = a, values
                elif key == a and _is_link(own, values, percent):
                    found.append((a, int(b)))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    heads = (pairs.select("a").distinct().join(sets, F.col("a") == F.col("class"))
             .select("a", F.lit(None).cast("string").alias("b"), "shingles"))
    partners = (pairs.join(sets, F.col("b") == F.col("class"))
                .select("a", F.col("b").cast("string").alias("b"), "shingles"))
    return (heads.union(partners).repartition("a").sortWithinPartitions("a", F.asc_nulls_first("b"))
            .mapInPandas(confirm, "a long, b long"))


def _cluster_links(postings: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the classes of long posting lists, block against block."""

    def connect(frame: pd.DataFrame) -> pd.DataFrame:
        keys = frame["class"].tolist()
        table = np.array(frame["signature"].tolist())
        full = [np.frombuffer(data, dtype=np.uint64) for data in frame["shingles"]]
        block = frame["block"].to_numpy()
        crossing = block.min() != block.max()
        root = list(range(len(keys)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        links = []
        for i in range(len(keys)):
            for j in np.flatnonzero(_agreeing(table[i:i + 1], table[i + 1:])[0]) + i + 1:
                if crossing and block[i] == block[j]:
                    continue
                x, y = find(i), find(int(j))
                if x != y and _is_link(full[i], full[j], percent):
                    root[y] = x
                    links.append((keys[i], keys[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    long_lists = postings.where(F.col("listed") > LONG_LIST)
    firsts = long_lists.groupBy("coordinate", "value").agg(F.min("class").alias("b"))
    clusters = stored(connected_components(
        long_lists.join(firsts, ["coordinate", "value"]).select(F.col("class").alias("a"), "b")), "clusters")
    sizes = clusters.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    cells = (clusters.join(sizes, "root")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", F.col("node").alias("class")))
    return (cells.join(classes.select("class", "signature"), "class").join(sets, "class")
            .groupBy("root", "low", "high").applyInPandas(connect, "a long, b long"))


def _grouped(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` per input row."""
    sketches = stored(sketch_documents(documents, width), "sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("class")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "classes")
    postings = stored(_postings(classes), "postings")
    pairs = stored(_candidates(postings, classes), "pairs")
    wanted = (pairs.select(F.col("a").alias("class")).union(pairs.select("b"))
              .union(postings.where(F.col("listed") > LONG_LIST).select("class")).distinct()
              .join(classes.select("class", "doc_id"), "class"))
    sets = stored(_full_sets(documents, wanted, width).dropDuplicates(["class"]), "sets")
    links = _confirmed(pairs, sets, percent).union(_cluster_links(postings, classes, sets, percent))
    roots = stored(connected_components(links), "roots")
    grouped = (classes.select("class", "doc_id").join(roots, F.col("class") == F.col("node"))
               .select("class", "doc_id", "root"))
    linked = (grouped.join(grouped.groupBy("root").agg(F.min("doc_id").alias("first_id")), "root")
              .select("class", "first_id"))
    firsts = (classes.select("class", "doc_id").join(linked, "class", "left")
              .select("class", F.coalesce("first_id", "doc_id").alias("first_id")))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("first_id", "doc_id")).otherwise(F.col("doc_id"))
    return (sketches.join(firsts, "class", "left")
            .select("doc_id", "text_hash", "n_shingles", component.alias("component_id")))


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Two documents are linked if 100 * common shingles >= ``percent`` * all
    shingles of both, with shingles of ``width`` lower-cased words. Returns per
    input row ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id of
    the group) and ``kept`` (doc_id = component_id). A text with fewer words
    than ``width`` counts as one shingle. Null, empty and blank texts have no
    shingles and stay alone. Repeated rows fall into one group; other columns
    are ignored; an empty table gives an empty result. A row without doc_id
    joins its group but never names it, and is not kept.
    """
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return (_grouped(documents, width, percent)
            .select("doc_id", "n_shingles", "component_id", kept.alias("kept")))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the one document of each group that has the smallest ``doc_id``, with
    all columns. Of rows with equal doc_id and text one stays. Rows without doc_id
    name no group; they only go as exact repeats of each other."""
    gone = (_grouped(documents, width, percent).where("doc_id <> component_id")
            .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct())
    hashed = documents.withColumn("__text_hash", F.xxhash64("text"))
    return (hashed.join(gone, (F.col("doc_id") == F.col("__id")) & (F.col("__text_hash") == F.col("__hash")), "left_anti")
            .dropDuplicates(["doc_id", "__text_hash"]).select(*documents.columns))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Group the documents of a corpus by shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=4)
