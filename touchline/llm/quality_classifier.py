"""A quality classifier made of rules: a sparse ensemble of tree paths.

Small boosted trees over text statistics are fitted to labelled documents. Each
path from a root is a rule, a conjunction of thresholds; a logistic model with a
lasso penalty keeps the rules that matter. The model is compiled into one Spark
column expression, so scoring a corpus runs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text_statistics import with_text_statistics
from touchline.session import stored

TREES, DEPTH, LEAF_ROWS = 24, 3, 5
# One threshold of a rule: feature, limit, and whether values above it are meant.
Condition = tuple[str, float, bool]


def features() -> dict[str, Column]:
    """Statistics that rules may use; counts are taken per word, line or character."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "f_words": F.col("n_words").cast("double"),
        "f_word_length": share("word_chars", "n_words"),
        "f_symbols": share("n_symbols", "word_chars"),
        "f_shouts": share("n_shouts", "n_words"),
        "f_capitals": share("n_capital_runs", "n_words"),
        "f_repeats": share("n_repeat_words", "n_words"),
        "f_dup_lines": share("n_dup_lines", "n_lines"),
        # Long texts repeat words anyway: distinct words are held against the root of the length.
        "f_variety": F.col("n_distinct_words") / F.sqrt(F.greatest(F.col("n_words"), F.lit(1))),
    }


@dataclass
class RuleModel:
    """Weighted rules and an intercept."""

    rules: list[tuple[Condition, ...]]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1 as an expression over the feature columns."""
        def holds(rule: tuple[Condition, ...]) -> Column:
            return reduce(lambda a, b: a & b, [
                F.col(name) > limit if above else F.col(name) <= limit for name, limit, above in rule])

        total = reduce(lambda a, b: a + b, [
            F.when(holds(rule), F.lit(weight)).otherwise(0.0) for rule, weight in zip(self.rules, self.weights)],
            F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _best_split(values: np.ndarray, target: np.ndarray) -> tuple[float, int, float] | None:
    """(gain, feature, limit) of the split that lowers the squared error most."""
    best = None
    for k in range(values.shape[1]):
        order = np.argsort(values[:, k], kind="stable")
        column, sums = values[order, k], np.cumsum(target[order])
        left = np.arange(1, len(column))
        gain = sums[:-1] ** 2 / left + (sums[-1] - sums[:-1]) ** 2 / (len(column) - left) - sums[-1] ** 2 / len(column)
        usable = (column[1:] > column[:-1]) & (left >= LEAF_ROWS) & (len(column) - left >= LEAF_ROWS)
        if usable.any():
            i = int(np.argmax(np.where(usable, gain, -1)))
            if gain[i] > 1e-9 and (best is None or gain[i] > best[0]):
                best = float(gain[i]), k, float((column[i] + column[i + 1]) / 2)
    return best


def _grow(values, target, names, rows, path, depth, rules, fitted) -> None:
    fitted[rows] = target[rows].mean()
    if path:
        rules.setdefault(tuple(sorted(path)), None)
    split = _best_split(values[rows], target[rows]) if depth and len(rows) >= 2 * LEAF_ROWS else None
    if split:
        _, k, limit = split
        above = values[rows, k] > limit
        _grow(values, target, names, rows[above], [*path, (names[k], limit, True)], depth - 1, rules, fitted)
        _grow(values, target, names, rows[~above], [*path, (names[k], limit, False)], depth - 1, rules, fitted)


def fit_rules(values: np.ndarray, labels: np.ndarray, names: list[str], penalty: float = 1e-3) -> RuleModel:
    """Fit the ensemble; rows of one label only give a model without rules."""
    prior = (labels.sum() + 1) / (len(labels) + 2)
    intercept = float(np.log(prior / (1 - prior)))
    if len(set(labels.tolist())) < 2:
        return RuleModel([], [], intercept)
    random = np.random.default_rng(3)
    margin, rules = np.full(len(labels), intercept), {}
    for _ in range(TREES):
        fitted = np.zeros(len(labels))
        rows = np.sort(random.choice(len(labels), max(len(labels) // 2, min(len(labels), 50)), replace=False))
        _grow(values, labels - 1 / (1 + np.exp(-margin)), names, rows, [], DEPTH, rules, fitted)
        margin += 2 * fitted
    rules = list(rules)
    column = {name: k for k, name in enumerate(names)}
    hits = np.array([np.logical_and.reduce([
        (values[:, column[n]] > limit) == above for n, limit, above in rule]) for rule in rules], dtype=float).T
    weights, previous, step = np.zeros(len(rules)), np.zeros(len(rules)), 4.0 / max(len(rules), 1)
    for i in range(1500):
        ahead = weights + (i / (i + 3)) * (weights - previous)
        error = 1 / (1 + np.exp(-(hits @ ahead + intercept))) - labels
        moved = ahead - step * (hits.T @ error) / len(labels)
        previous, weights = weights, np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        intercept -= float(error.mean())
    used = np.flatnonzero(weights)
    return RuleModel([rules[i] for i in used], [float(weights[i]) for i in used], intercept)


def _scores(documents: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """``score_quality`` with ``text_hash``, which tells apart texts with equal doc_id."""
    names = list(features())
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    table = stored(with_text_statistics(hashed, ("doc_id", "text_hash")).withColumns(features())
                   .select("doc_id", "text_hash", held_out.alias("held_out"), *names), "statistics")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    labelled = table.where("not held_out").join(known, "doc_id")
    # A limit on the hash leaves few more rows than are wanted to put in order, however many tasks there are.
    order = F.xxhash64("doc_id")
    near = (order / 2.0 ** 64 + 0.5) * labelled.count() < 1.1 * training_rows + 100
    sample = (labelled.where(near).orderBy(order, "label", *names).limit(training_rows)
              .select(*names, "label").toPandas())
    model = fit_rules(sample[names].to_numpy(dtype=float), sample["label"].to_numpy(dtype=float), names)
    return (table.withColumn("score", model.score())
            .select("doc_id", "text_hash", "held_out", "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")))


def score_quality(documents: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """Score every document with a model learned from labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Documents whose crc32 of the
    doc_id is divisible by 5 are held out from learning. Of the others, at most
    ``training_rows`` are used, picked by a hash of their id. Returns per input row
    ``doc_id``, ``held_out``, ``score`` (probability of quality 1) and ``predicted``
    (1 from a score of 0.3 on). Null and empty texts are scored by their zero
    counts; rows without doc_id are scored but never learned from; repeated rows
    get equal scores; without labels every score is one half. Other columns are
    ignored and an empty table gives an empty result.
    """
    return _scores(documents, labels, training_rows).drop("text_hash")


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents predicted to be of quality 1, all columns kept; rows without doc_id
    stay. Each text is judged by itself: others with the same doc_id stay."""
    rejected = (_scores(documents, labels).where("predicted = 0")
                .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct())
    hashed = documents.withColumn("__text_hash", F.xxhash64("text"))
    return (hashed.join(rejected, (F.col("doc_id") == F.col("__id")) & (F.col("__text_hash") == F.col("__hash")), "left_anti")
            .select(*documents.columns))


def scored_documents(spark, folder: str) -> DataFrame:
    """Score all documents of a corpus with a model learned from its labels."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
