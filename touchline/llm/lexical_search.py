"""Ranked search for terms, with bit-sliced Bloom signatures.

Documents are indexed in blocks. A block is a bitmap with a row for each bit of a
Bloom filter and a column for each document. A term sets its bits in a document's
column, and again under another name at every power of two that its number of
occurrences reaches. For a query term, the rows of its bits are combined by AND: the
result overestimates in which documents of the block the term stands that often.

Sums of these rows, weighted by what each term can add to a score, bound the scores of
all documents of a block from above. Those with the highest bounds are scored exactly
first. The lowest of these scores is what any other document has to reach, so all
documents with a bound below it are provably excluded and all others are scored exactly.

Queries are taken in blocks of a bounded size, each against the whole index.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.words import NOT_IN_TERMS, blocks, hash_words, mix
from touchline.session import stored

BITS_PER_TERM = 16
PROBES = 5
BLOCK_DOCUMENTS = 2048
BLOCK_BITS = 64_000_000
PART_CHARACTERS = 8_000_000
QUERY_BLOCK = 1000
QUERY_CHARACTERS = 2_000_000

INDEX = ("doc_ids array<long>, lengths array<int>, levels int, slices binary, "
         "terms array<long>, holders array<int>")


def _rows(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bitmap rows of each term at a level, one column for each probe."""
    named = mix(terms.view(np.uint64) + np.uint64(level))
    step = (named >> np.uint64(32)) | np.uint64(1)
    return (((named & np.uint64(0xFFFFFFFF))[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64))
            % np.uint64(width)).astype(np.int64)


def _counted(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document places, terms and occurrences of all texts, and the terms per text."""
    owners, terms, counts, lengths, first = [], [], [], [], 0
    for part in blocks(texts):
        words = hash_words(texts[part], separator=NOT_IN_TERMS)
        sizes = np.diff(words.bounds)
        distinct, code = np.unique(words.hashes, return_inverse=True)
        pairs, count = np.unique(np.repeat(np.arange(len(sizes)), sizes) * max(len(distinct), 1) + code,
                                 return_counts=True)
        owners.append(pairs // max(len(distinct), 1) + first)
        terms.append(distinct[pairs % max(len(distinct), 1)])
        counts.append(count)
        lengths.append(sizes)
        first += len(sizes)
    return tuple(np.concatenate(a) for a in (owners, terms, counts, lengths))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each batch in parts of a bounded length, with what ``_counted`` says of its texts."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        for part in blocks(texts, PART_CHARACTERS):
            yield batch.slice(part.start, part.stop - part.start), *_counted(texts[part])


def _alike(entries: np.ndarray) -> Iterator[np.ndarray]:
    """Places of documents that have about as many terms, so that one width suits all."""
    order = np.argsort(entries, kind="stable")
    start = 0
    while start < len(order):
        most = max(int(entries[order[start]] * 1.5), 16)
        room = max(min(BLOCK_DOCUMENTS, BLOCK_BITS // (BITS_PER_TERM * most)), 1)
        stop = min(int(np.searchsorted(entries[order], most, side="right")), start + room)
        yield order[start:stop]
        start = stop


def index_documents(documents: DataFrame) -> DataFrame:
    """Signatures of all documents, one row for each block.

    ``doc_ids`` and ``lengths`` (in terms) tell the documents, ``slices`` holds their
    bitmap with ``levels`` powers of two, and ``terms`` and ``holders`` say how many of
    them hold each term. Documents without terms are left out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, owners, terms, counts, lengths in _parts(batches):
            levels = np.frexp(counts)[1]
            entries = np.bincount(owners, levels, minlength=len(lengths)).astype(np.int64)
            entries[lengths == 0] = 0
            column = np.full(len(lengths), -1)
            bounds = np.searchsorted(owners, np.arange(len(lengths) + 1))
            out = []
            for places in _alike(entries):
                places = np.sort(places[entries[places] > 0])
                if not len(places):
                    continue
                column[:] = -1
                column[places] = np.arange(len(places))
                mine = np.concatenate([np.arange(bounds[p], bounds[p + 1]) for p in places])
                width = BITS_PER_TERM * int(entries[places].max())
                bits = np.zeros((width, len(places)), dtype=bool)
                for level in range(int(levels[mine].max())):
                    held = mine[levels[mine] > level]
                    bits[_rows(terms[held], level, width), column[owners[held]][:, None]] = True
                lexicon, holders = np.unique(terms[mine], return_counts=True)
                out.append((batch["doc_id"].take(pa.array(places)).to_pylist(), lengths[places],
                            int(levels[mine].max()), np.packbits(bits, axis=1).tobytes(),
                            lexicon.view(np.int64), holders))
            if out:
                types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.binary(),
                         pa.list_(pa.int64()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(values), kind) for values, kind in zip(zip(*out), types)],
                    ["doc_ids", "lengths", "levels", "slices", "terms", "holders"])

    return stored(documents.select("doc_id", "text").mapInArrow(build, INDEX), "lexical_index")


class Queries:
    """A block of queries: their terms with repeats, and the weights of these terms."""

    def __init__(self, items: list[tuple]):
        self.ids = [item_id for item_id, _ in items]
        words = hash_words([text for _, text in items], separator=NOT_IN_TERMS)
        self.terms = np.unique(words.hashes).view(np.int64)
        self.parts = [np.unique(np.searchsorted(self.terms.view(np.uint64), words.hashes[a:b]), return_counts=True)
                      for a, b in zip(words.bounds[:-1], words.bounds[1:])] if len(items) else []

    def weigh(self, index: DataFrame) -> None:
        """Take counts over all documents from the index; only those of query terms."""
        spark = index.sparkSession
        # The block of queries has a bounded size, and so have its terms.
        wanted = F.broadcast(spark.createDataFrame([(int(t),) for t in self.terms], "term long"))
        pairs = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("p"))
        found = dict(pairs.select(F.col("p.terms").alias("term"), F.col("p.holders").alias("holders"))
                     .join(wanted, "term").groupBy("term").agg(F.sum("holders")).collect())
        size = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate(
            "lengths", F.lit(0).cast("long"), lambda total, n: total + n))).first()
        self.documents, self.all_terms = int(size[0] or 0), int(size[1] or 0)
        holders = np.array([found.get(int(t), 0) for t in self.terms], dtype=float)
        self.weights = np.floor(1000 * np.log((2 * self.documents + 2) / (2 * holders + 1))).astype(np.int64)

    def evened(self, lengths: np.ndarray) -> np.ndarray:
        """Document lengths against the average, 100 being average."""
        return 75 + 25 * lengths.astype(np.int64) * self.documents // max(self.all_terms, 1)


def _saturated(count, evened: np.ndarray) -> np.ndarray:
    """What so many occurrences add to a score, for each unit of a term's weight."""
    return (1_000_000_000 * count) // (1000 * count + 12 * evened)


def _bounds(queries: Queries, lengths: np.ndarray, levels: int, slices: bytes) -> np.ndarray:
    """For each query and document of a block, a score it can't exceed."""
    bitmap = np.frombuffer(slices, dtype=np.uint8).reshape(-1, (len(lengths) + 7) // 8)
    evened = queries.evened(lengths)
    bounds = np.zeros((len(queries.parts), len(lengths)))
    held = np.full((len(queries.terms), bitmap.shape[1]), 255, dtype=np.uint8)
    before = np.zeros(len(lengths))
    for level in range(levels):
        some = np.flatnonzero(held.any(axis=1))
        rows = _rows(queries.terms[some], level, len(bitmap))
        for probe in range(PROBES):
            held[some] &= bitmap[rows[:, probe]]
        bits = np.unpackbits(held, axis=1, count=len(lengths)).astype(np.float32)
        most = _saturated(2 ** (level + 1) - 1, evened) + 1.0
        live = held.any(axis=1)
        for query, (terms, repeats) in enumerate(queries.parts):
            use = live[terms]
            if use.any():
                terms = terms[use]
                bounds[query] += (most - before) * ((queries.weights[terms] * repeats[use]).astype(np.float32) @ bits[terms])
        before = most
    # Room for the rounding of single-precision sums.
    return bounds * (1 + 1e-4)


def _unexcluded(index: DataFrame, queries: Queries, floors: np.ndarray, best: int | None = None) -> DataFrame:
    """``query`` and ``doc_id`` of documents whose bound reaches the query's floor; with
    ``best`` only that many of the highest bounds."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = batch["lengths"][row].values.to_numpy()
                bounds = _bounds(queries, lengths, batch["levels"][row].as_py(), batch["slices"][row].as_py())
                if best is not None and best < len(lengths):
                    least = np.partition(bounds, len(lengths) - best, axis=1)[:, len(lengths) - best]
                    query, place = np.nonzero((bounds > 0) & (bounds >= least[:, None]))
                else:
                    query, place = np.nonzero((bounds > 0) & (bounds >= floors[:, None]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query, pa.int32()), batch["doc_ids"][row].values.take(pa.array(place)),
                     pa.array(bounds[query, place])], ["query", "doc_id", "bound"])

    found = index.select("doc_ids", "lengths", "levels", "slices").mapInArrow(
        search, "query int, doc_id long, bound double")
    if best is not None:
        order = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
        found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best)
    return found.select("query", "doc_id")


def _scored(documents: DataFrame, candidates: DataFrame, queries: Queries) -> DataFrame:
    """``query``, ``doc_id`` and exact ``score`` of the candidates, from their whole texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, owners, terms, counts, lengths in _parts(batches):
            evened = queries.evened(lengths)
            place = np.minimum(np.searchsorted(queries.terms.view(np.uint64), terms), len(queries.terms) - 1)
            mine = queries.terms.view(np.uint64)[place] == terms
            owners, place, counts = owners[mine], place[mine], counts[mine]
            bounds = np.searchsorted(owners, np.arange(len(lengths) + 1))
            added = np.zeros(len(queries.terms), dtype=np.int64)
            rows, found, scores = [], [], []
            for row, wanted in enumerate(batch["queries"]):
                part = slice(bounds[row], bounds[row + 1])
                added[place[part]] = queries.weights[place[part]] * _saturated(counts[part], evened[row])
                for query in wanted.as_py():
                    own, repeats = queries.parts[query]
                    rows.append(row)
                    found.append(query)
                    scores.append(int((added[own] * repeats).sum()))
                added[place[part]] = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(scores, pa.int64())],
                ["query", "doc_id", "score"])

    listed = stored(candidates.groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
                    .withColumnRenamed("doc_id", "wanted_id"), "candidates")
    return (documents.select("doc_id", "text").join(listed, F.col("doc_id").eqNullSafe(F.col("wanted_id")))
            .select("doc_id", "text", "queries").mapInArrow(score, "query int, doc_id long, score long")
            .where("score > 0"))


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    held, characters = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        held.append((row["item_id"], row["text"]))
        characters += len(row["text"] or "")
        if len(held) >= QUERY_BLOCK or characters >= QUERY_CHARACTERS:
            yield Queries(held)
            held, characters = [], 0
    if held:
        yield Queries(held)


def search_documents(documents: DataFrame, items: DataFrame, top: int = 20, index: DataFrame | None = None) -> DataFrame:
    """The ``top`` best documents for each item by the terms that both share.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with A to Z
    lower-cased. Rare terms weigh more, repeats in a document add less and less, and
    long documents need more of them. Returns ``item_id``, ``rank`` (from 1; equal scores
    by ``doc_id``), ``doc_id`` and ``score``; fewer rows if fewer documents share a term.
    Null and empty texts share none. Repeated items count once; rows of documents are
    ranked each by itself. Empty tables give an empty result. ``index`` is what
    ``index_documents`` made of the same documents, to search them again.
    """
    index = index_documents(documents) if index is None else index
    results = []
    for queries in _query_blocks(items):
        if not len(queries.terms):
            continue
        queries.weigh(index)
        floors = np.ones(len(queries.parts))
        first = _ranked(_scored(documents, _unexcluded(index, queries, floors, top), queries), top)
        for row in first.where(F.col("rank") == top).collect():
            floors[row["query"]] = row["score"]
        best = _ranked(_scored(documents, _unexcluded(index, queries, floors), queries), top)
        ids = documents.sparkSession.createDataFrame(
            list(enumerate(queries.ids)), "query int, item_id long")
        results.append(best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results)


def benchmark_search(spark, folder: str) -> DataFrame:
    """The 20 documents of a corpus that share most with each benchmark item."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/benchmark.parquet"))
