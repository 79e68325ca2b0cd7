"""Benchmark decontamination by latent semantic retrieval.

Benchmark items are cut into passages and weighted by TF-IDF, with document
frequencies counted over the whole corpus. A randomised SVD, whose products with
the passage matrix run as Spark jobs, gives a latent space. Every window of every
document is compared with all passages in that space; near ones are confirmed by
their longest common subsequence of words and, for paraphrases, by the answer or,
where an item has none, by its rare words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import WordBatch, blocks, hash_words

PASSAGE_WORDS = 48
WINDOW_WORDS = 24
WINDOW_STEP = 8
LEAST_WORDS = 8
# Of a window with its unknown words, which no passage has.
LEAST_COSINE = 0.4
# Share of a window's squared weight that benchmark words must hold.
LEAST_KNOWN = 0.25
COPY_SHARE = 0.8
PARAPHRASE_SHARE = 0.55
RANK = 64
# Shorter answers occur anywhere by chance and must follow the question.
ANSWER_WORDS = 3
_SENTENCE_END = re.compile(r"""[.!?]+["')\]]*\s+|\n+""")


@dataclass
class Vocabulary:
    """Sorted word hashes of the benchmark with a quick test for membership."""

    words: np.ndarray

    def __post_init__(self) -> None:
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[self.words & np.uint64((1 << 20) - 1)] = True

    def features(self, hashes: np.ndarray) -> np.ndarray:
        """Feature number of each word, -1 for words outside the benchmark."""
        out = np.full(len(hashes), -1, dtype=np.int32)
        likely = np.flatnonzero(self._maybe[hashes & np.uint64((1 << 20) - 1)])
        place = np.minimum(np.searchsorted(self.words, hashes[likely]), len(self.words) - 1)
        right = self.words[place] == hashes[likely]
        out[likely[right]] = place[right]
        return out


def common_subsequence(left: list[int], right: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``left``."""
    places: dict[int, int] = {}
    for i, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(left)) - 1
    for word in right:
        met = row & places.get(word, 0)
        row = ((row + met) | (row - met)) & full
    return len(left) - row.bit_count()


def _contains(words: list[int], part: list[int]) -> bool:
    return any(words[i:i + len(part)] == part for i in range(len(words) - len(part) + 1))


def _passages(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``words`` (hashes) and ``answer`` (hashes of the last sentence, none
    if it is the only one) of each passage; a long item gives overlapping ones."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [text or "" for text in frame["text"]]
            items = hash_words(texts, bare=True)
            sentences = [[part for part in _SENTENCE_END.split(text) if re.search(r"\w", part)] for text in texts]
            ends = hash_words([parts[-1] if len(parts) > 1 else "" for parts in sentences], bare=True)
            rows = []
            for i, item in enumerate(frame["item_id"]):
                words = items.hashes[items.bounds[i]:items.bounds[i + 1]].view(np.int64)
                answer = ends.hashes[ends.bounds[i]:ends.bounds[i + 1]].view(np.int64)
                last = max(len(words) - PASSAGE_WORDS, 0)
                starts = sorted({*range(0, last, PASSAGE_WORDS // 2), last})
                rows += [(item, words[s:s + PASSAGE_WORDS], answer) for s in starts if len(words) >= LEAST_WORDS]
            yield pd.DataFrame(rows, columns=["item_id", "words", "answer"])

    return (benchmark.where("item_id is not null").select("item_id", "text")
            .mapInPandas(cut, "item_id long, words array<long>, answer array<long>"))


def _document_frequencies(documents: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many documents each benchmark word occurs, and the number of documents."""
    size = len(vocabulary.words)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(size + 1, dtype=np.int64)
        for frame in frames:
            texts = frame["text"].tolist()
            for part in blocks(texts, 300_000):
                batch = hash_words(texts[part], bare=True)
                found = vocabulary.features(batch.hashes)
                owner = np.repeat(np.arange(len(batch.bounds) - 1), np.diff(batch.bounds))
                known = found >= 0
                once = np.unique(owner[known] * np.int64(size) + found[known]) % size
                held[:size] += np.bincount(once, minlength=size)
            held[size] += len(texts)
        some = np.flatnonzero(held)
        yield pd.DataFrame({"feature": some, "n": held[some]})

    counts = np.zeros(size + 1, dtype=np.int64)
    for row in (documents.select("text").mapInPandas(count, "feature long, n long")
                .groupBy("feature").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[row["feature"]] = row["n"]
    return counts[:size], int(counts[size])


def latent_space(passages: DataFrame, vocabulary: Vocabulary, weights: np.ndarray,
                 rank: int = RANK, rounds: int = 3) -> np.ndarray:
    """Leading right singular vectors of the passages' TF-IDF matrix.

    Each round multiplies a random basis by the matrix and its transpose: the
    passages stay where they are, and a task returns one vector per feature it saw.
    """
    size = len(vocabulary.words)
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((size, min(rank, size))))[0]

    def multiply_by(current: np.ndarray) -> np.ndarray:
        def multiply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                out = np.zeros_like(current)
                for words in frame["words"]:
                    found = vocabulary.features(np.asarray(words).view(np.uint64))
                    row = weights[found] / np.linalg.norm(weights[found])
                    np.add.at(out, found, row[:, None] * (row @ current[found]))
                seen = np.flatnonzero(out.any(axis=1))
                yield pd.DataFrame({"feature": seen, "vector": list(out[seen])})

        sums = [F.sum(F.get("vector", F.lit(k))) for k in range(current.shape[1])]
        product = np.zeros_like(current)
        for row in (passages.mapInPandas(multiply, "feature long, vector array<double>")
                    .groupBy("feature").agg(F.array(*sums).alias("vector")).toLocalIterator()):
            product[row["feature"]] = row["vector"]
        return product

    for _ in range(rounds):
        basis = np.linalg.qr(multiply_by(basis))[0]
    return basis


@dataclass
class _Index:
    vocabulary: Vocabulary
    weights: np.ndarray
    rare: float
    basis: np.ndarray
    latent: np.ndarray
    items: list[int]
    words: list[list[int]]
    answers: list[list[int]]

    def __post_init__(self) -> None:
        self.different = [set(passage) for passage in self.words]
        self.weight_of = dict(zip(self.vocabulary.words.view(np.int64).tolist(), self.weights.tolist()))

    def search(self, batch: WordBatch) -> Iterator[tuple[int, int, float]]:
        """(text number, item, share of the passage found) of confirmed passages."""
        found = self.vocabulary.features(batch.hashes)
        weight = np.where(found >= 0, self.weights[found], 0.0)
        known = np.concatenate([[0.0], np.cumsum(weight ** 2)])
        unknown = np.concatenate([[0], np.cumsum(found < 0)]) * self.rare ** 2
        texts = np.flatnonzero(np.diff(batch.bounds))
        lengths = np.diff(batch.bounds)[texts]
        # The last window of a text may be shorter than the others.
        counts = np.maximum(-(-(lengths - WINDOW_WORDS) // WINDOW_STEP), 0) + 1
        text = np.repeat(texts, counts)
        step = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = batch.bounds[text] + step * WINDOW_STEP
        ends = np.minimum(starts + WINDOW_WORDS, batch.bounds[text + 1])
        inside = known[ends] - known[starts]
        share = inside / np.maximum(inside + unknown[ends] - unknown[starts], 1e-12)
        near = np.flatnonzero(share > LEAST_KNOWN)
        for some in np.array_split(near, len(near) // 2000 + 1):
            if len(some) == 0:
                continue
            lengths = ends[some] - starts[some]
            firsts = np.cumsum(lengths) - lengths
            places = np.repeat(starts[some] - firsts, lengths) + np.arange(lengths.sum())
            vectors = np.add.reduceat(self.basis[found[places]] * weight[places, None].astype(np.float32), firsts)
            vectors *= (np.sqrt(share[some]) / np.maximum(np.linalg.norm(vectors, axis=1), 1e-12))[:, None]
            for i, p in zip(*np.nonzero(vectors @ self.latent.T >= LEAST_COSINE)):
                window = some[i]
                part = self._confirm(batch, int(text[window]), int(starts[window]), int(ends[window]), int(p))
                if part:
                    yield int(text[window]), self.items[p], part

    def _confirm(self, batch: WordBatch, text: int, start: int, end: int, p: int) -> float:
        passage = self.words[p]
        low = max(batch.bounds[text], start - len(passage))
        high = min(batch.bounds[text + 1], end + len(passage))
        around = batch.hashes[low:high].view(np.int64).tolist()
        different = self.different[p]
        if len(different.intersection(around)) < PARAPHRASE_SHARE * len(different) - 1:
            return 0.0
        # Words of the passage that lie far apart are no copy: look at spans of its own length.
        span = len(passage) + len(passage) // 4
        share, at = max((common_subsequence(passage, around[s:s + span]) / len(passage), -s)
                        for s in range(0, max(len(around) - span, 0) + 4, 4))
        if share >= COPY_SHARE or (share >= PARAPHRASE_SHARE and self._paraphrased(p, around, around[-at:span - at])):
            return share
        return 0.0

    def _paraphrased(self, p: int, around: list[int], found: list[int]) -> bool:
        """Whether more than common words speak for a passage found in part."""
        passage, answer = self.words[p], self.answers[p]
        if len(answer) >= ANSWER_WORDS:
            return _contains(around, answer)
        if answer:
            question = passage[:-len(answer)]
            span = len(question) + len(question) // 4
            return passage[-len(answer):] == answer and any(
                around[i:i + len(answer)] == answer
                and common_subsequence(question, around[max(i - span, 0):i]) >= PARAPHRASE_SHARE * len(question)
                for i in range(1, len(around) - len(answer) + 1))
        weight = lambda words: sum(self.weight_of[word] for word in words)
        return weight(self.different[p].intersection(found)) >= PARAPHRASE_SHARE * weight(self.different[p])


def _leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_leaks`` per text: ``text_hash`` tells apart texts with equal doc_id or none."""
    spark = documents.sparkSession
    passages = _passages(benchmark)
    rows = passages.toPandas()
    schema = "doc_id long, text_hash long, item_id long, share double"
    if rows.empty:
        return spark.createDataFrame([], schema)
    words = [np.asarray(w, dtype=np.int64) for w in rows["words"]]
    vocabulary = Vocabulary(np.unique(np.concatenate(words).view(np.uint64)))
    frequencies, total = _document_frequencies(documents, vocabulary)
    weights = np.log((total + 1) / (frequencies + 1)) + 0.1
    basis = latent_space(passages, vocabulary, weights)
    latent = np.array([weights[f] @ basis[f] for f in (vocabulary.features(w.view(np.uint64)) for w in words)])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)
    index = spark.sparkContext.broadcast(_Index(
        vocabulary, weights, float(weights.mean()), basis.astype(np.float32), latent.astype(np.float32), rows["item_id"].tolist(),
        [w.tolist() for w in words], [np.asarray(a).tolist() for a in rows["answer"]]))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, ids = frame["text"].tolist(), frame["doc_id"]
            best: dict[tuple[int, int], float] = {}
            for part in blocks(texts, 300_000):
                for text, item, share in index.value.search(hash_words(texts[part], bare=True)):
                    key = part.start + text, item
                    best[key] = max(best.get(key, 0.0), share)
            rows = [text for text, _ in best]
            yield pd.DataFrame({"doc_id": ids.iloc[rows].to_numpy(), "text_hash": frame["text_hash"].iloc[rows].to_numpy(),
                                "item_id": [item for _, item in best], "share": list(best.values())})

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(search, schema)

def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold passages of a benchmark.

    Returns ``doc_id``, ``item_id`` and ``share``, the largest share of a passage's
    words found in order, once per pair. Case and ASCII punctuation around words do not
    matter. A passage counts from 80 % on, or from 55 % if the item's answer (its last
    sentence) stands nearby too; an answer of one or two words must follow 55 % of the
    words before it. An item of one sentence has no answer: it counts from 55 % if the
    words found hold 55 % of its weight, in which rare words count more. Items of fewer
    than 8 words are too common to tell and are skipped. Null texts hold nothing,
    repeated rows give one result, rows without doc_id are reported under null,
    other columns are ignored, and empty tables give an empty result. Models and
    passages are broadcast; their size follows the benchmark, not the corpus.
    """
    return _leaks(documents, benchmark).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without benchmark passages, all columns kept. Each text is judged by
    itself: others with the same doc_id, or without one too, stay."""
    leaks = _leaks(documents, benchmark).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    hashed = documents.withColumn("__text_hash", F.xxhash64("text"))
    return (hashed.join(leaks, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")), "left_anti")
            .select(*documents.columns))


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Search all documents of a corpus for passages of its benchmark."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
