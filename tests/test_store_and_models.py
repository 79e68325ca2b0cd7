"""Results store merges and goal models on the smallest feed tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import modeling


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def leave_unfinished(folder: str) -> None:
    """What a write that was stopped leaves: a folder without a success marker."""
    os.makedirs(f"{folder}/_temporary/0")


def test_elastic_net_beats_the_training_mean_on_held_out_rows(spark, small_dir):
    data = modeling.regression_data(jobs._regression_frame(spark, small_dir))
    _, model = modeling.tune_elastic_net(data)
    mean = float(data.total[0, -1] / data.total[0, 0])
    fitted = modeling.regression_metrics(model.score(data.test)).first()
    base = modeling.regression_metrics(
        data.test.withColumn("prediction", F.lit(mean))).first()
    assert fitted["rows"] == base["rows"] > 0
    assert fitted["rmse"] < base["rmse"]
