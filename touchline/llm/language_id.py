"""Language identification from averaged subword embeddings.

A text's subwords are all runs of two to four UTF-8 bytes of its lower-cased words,
word ends included, hashed into buckets. Their embeddings are averaged and a linear
softmax picks the language. The model is trained by stochastic gradient descent in
numpy; its probabilities are calibrated on texts kept apart from training, which
also set the score below which an answer should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS, DIMENSIONS = 1 << 14, 16
_SUBWORD_BYTES = (2, 3, 4)
_CHUNK = 1_000_000
_LETTER = regex.compile(r"\p{L}")

# ASCII signs, digits and white space end words; capitals count as small letters.
_BYTE = np.arange(256, dtype=np.uint32)
_BYTE[:128] = [ord(c.lower()) if (c := chr(b)).isalpha() else 32 for b in range(128)]


def subword_counts(text: str) -> np.ndarray:
    """Share of each bucket among the subwords of a whole text."""
    data = f" {text} ".encode("utf-8", "surrogatepass")
    counts = np.zeros(BUCKETS)
    overlap = max(_SUBWORD_BYTES) - 1
    for start in range(0, len(data), _CHUNK):
        codes = _BYTE[np.frombuffer(data[start:start + _CHUNK + overlap], dtype=np.uint8)]
        joined = codes
        for width in range(2, max(_SUBWORD_BYTES) + 1):
            joined = (joined[:-1] << np.uint32(8)) | codes[width - 1:]
            # Runs that begin in the next chunk are counted there.
            own = joined[:_CHUNK]
            counts += np.bincount((own * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)
    return (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass
class LanguageModel:
    """Languages, one weight row per bucket (embedding times softmax layer), and the
    score from which an answer can be trusted."""

    languages: list[str]
    weights: np.ndarray
    accept_from: float = 0.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        margins = shares @ self.weights
        grown = np.exp(margins - margins.max(axis=-1, keepdims=True))
        return grown / grown.sum(axis=-1, keepdims=True)


def train(texts: list[str], languages: list[str], rounds: int = 12, precision: float = 0.99) -> LanguageModel:
    """Fit embeddings and softmax layer; every fifth text only calibrates."""
    names = sorted(set(languages))
    shares = np.array([subword_counts(text) for text in texts], dtype=np.float32)
    truth = np.array([names.index(language) for language in languages])
    random = np.random.default_rng(11)
    apart = np.arange(len(texts)) % 5 == 4
    rows = np.flatnonzero(~apart)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = random.normal(0, 0.3, (DIMENSIONS, len(names))).astype(np.float32)
    target = np.eye(len(names), dtype=np.float32)[truth]
    for epoch in range(rounds):
        rate = 30.0 * (1 - epoch / rounds)
        for batch in np.array_split(random.permutation(rows), len(rows) // 32 + 1):
            if len(batch) == 0:
                continue
            means = shares[batch] @ embedding
            margins = means @ layer
            chance = np.exp(margins - margins.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - target[batch]) / len(batch)
            down = error @ layer.T
            layer -= 0.02 * rate * (means.T @ error)
            embedding -= rate * 10 * (shares[batch].T @ down)
    model = LanguageModel(names, embedding @ layer)
    if apart.any():
        held = shares[apart] @ model.weights
        scales = np.geomspace(0.1, 10, 41)

        def loss(scale: float) -> float:
            margins = held * scale
            margins = margins - margins.max(axis=1, keepdims=True)
            return float((np.log(np.exp(margins).sum(axis=1)) - margins[np.arange(len(held)), truth[apart]]).mean())

        model.weights = model.weights * np.float32(min(scales, key=loss))
        chance = model.probabilities(shares[apart])
        order = np.argsort(-chance.max(axis=1))
        right = (chance.argmax(axis=1) == truth[apart])[order]
        enough = np.flatnonzero(np.cumsum(right) / np.arange(1, len(right) + 1) >= precision)
        model.accept_from = float(chance.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0
    return model


def identify_languages(documents: DataFrame, training_rows: int = 4_000) -> DataFrame:
    """Predict the language of every whole text.

    Learns from ``text`` and ``lang`` of documents whose crc32 of the doc_id is not
    divisible by 5 and whose lang is known; at most about ``training_rows`` of them,
    picked by a hash of their id and shared evenly among all languages, with one for
    each at least. Returns per input row ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (calibrated probability) and
    ``accepted`` (false where the score is too low to trust). Texts that are null or
    have no letter get "und" with score 0, as do all texts if no language is known.
    Repeated rows get equal results, other columns are ignored and an empty table
    gives an empty result.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    table = documents.select("doc_id", held_out.alias("held_out"), "text", "lang")
    known = table.where("not held_out and doc_id is not null and lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    quota = max(training_rows // max(sizes.count(), 1), 1)
    # The lowest hashes of each language, so that a rare one is not drowned by the others.
    # A limit on the hash leaves few more than the quota to put in order.
    order = F.xxhash64("doc_id")
    ranks = Window.partitionBy("lang").orderBy(order, "doc_id")
    picked = (known.select("doc_id", "lang").join(sizes, "lang")
              .where((order / 2.0 ** 64 + 0.5) * F.col("size") < 2 * quota + 20)
              .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= quota).select("doc_id"))
    rows = (known.join(F.broadcast(picked.distinct()), "doc_id").select("doc_id", "text", "lang").toPandas()
            .sort_values(["doc_id", "text", "lang"]))
    model = documents.sparkSession.sparkContext.broadcast(
        train(rows["text"].tolist(), rows["lang"].tolist()) if len(rows) else None)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text in frame["text"]:
                if model.value is None or text is None or not _LETTER.search(text):
                    found.append((UNKNOWN, 0.0, False))
                    continue
                chance = model.value.probabilities(subword_counts(text))
                best = int(chance.argmax())
                found.append((model.value.languages[best], float(chance[best]),
                              bool(chance[best] >= model.value.accept_from)))
            yield pd.concat([frame[["doc_id", "held_out"]].reset_index(drop=True),
                             pd.DataFrame(found, columns=["lang_pred", "score", "accepted"])], axis=1)

    return table.select("doc_id", "held_out", "text").mapInPandas(
        predict, "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean")


def identified_documents(spark, folder: str) -> DataFrame:
    """Identify the language of all documents of a corpus."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
