"""Boosted trees and hinge regression on small made-up numbers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import modeling
from touchline.plans.cleaning import MATCH_KEY


def numbers(seed: int, rows: int, columns: int = 4):
    draw = np.random.default_rng(seed)
    return np.round(draw.normal(size=(rows, columns)), 1), draw


def made_up_matches(spark, rows: int):
    """Predictors and folds of invented matches; the over comes with high odds here."""
    draw = np.random.default_rng(8)
    frame = spark.createDataFrame([(i, *draw.normal(size=len(modeling.CLASSIFIER_FEATURES)).tolist()) for i in range(rows)],
                                  ", ".join(["i int", *[f"{c} double" for c in modeling.CLASSIFIER_FEATURES]]))
    keys = [F.concat(F.lit(c), "i").alias(c) if c != "match_date" else F.lit("2015-01-01").cast("date").alias(c) for c in MATCH_KEY]
    folds = [(F.pmod(F.hash("i", F.lit(r)), F.lit(10)) + 1).alias(c) for r, c in enumerate(modeling.FOLD_COLS)]
    return frame.select(*keys, *modeling.CLASSIFIER_FEATURES, *folds, (F.col("avg_over_odds") > 0.3).cast("double").alias("label"))


def test_classifier_search_scores_every_candidate(spark):
    grid = [(0.3, 1, 1), (0.0001, 1, 1)]
    scores, model = modeling.tune_classifier(made_up_matches(spark, 400), grid, rounds=5)
    assert [row[:3] for row in scores] == grid and [row[-1] for row in scores] == [True, False]
    assert scores[0][3] > 0.8 and model.params["rate"] == 0.3


def test_goal_models_beat_the_mean_on_held_out_matches(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    metrics = {r["model"]: r for r in jobs.regression_holdout_metrics(spark, folder).collect()}
    assert len({r["rows"] for r in metrics.values()}) == 1 and metrics["mean"]["rsq"] is None
    assert all(metrics[m]["rmse"] < metrics["mean"]["rmse"] for m in ("elastic_net", "spline", "boosted"))
