"""Laws of the value-bet back-test, the match features and the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import features
from touchline.plans.cleaning import MATCH_KEY
from touchline.plans.modeling import value_bet_summary
from touchline.sources import files


def test_value_bets_settle_at_the_average_odds(spark):
    """Made-up scores: three bets, of which two win and one of these has no odds."""
    rows = [(0.7, 0.5, 1.0, 2.0), (0.6, 0.5, 0.0, 1.9), (0.9, 0.8, 1.0, None), (0.4, 0.5, 1.0, 3.0), (0.1, 0.2, 0.0, 3.0)]
    scored = spark.createDataFrame(rows, "pred_prob double, implied_prob double, actual double, avg_over_odds double")
    got = value_bet_summary(scored).first().asDict()
    assert got == {"bets": 3, "overs": 2, "unders": 1, "win_rate": 0.67, "returns": 2.0, "profit": -1.0, "roi": -0.333,
                   "auc": pytest.approx(5 / 6)}


def test_features_cover_each_match_after_the_first_season_once(spark, small_dir):
    table, clean = jobs.match_features(spark, small_dir), jobs.clean_matches(spark, small_dir)
    seasons = clean.agg(F.min("season")).first()[0]
    keys = [tuple(r) for r in table.select(*MATCH_KEY).collect()]
    known = {tuple(r) for r in clean.where(F.col("season") > seasons).select(*MATCH_KEY).collect()}
    assert keys and len(set(keys)) == len(keys) and set(keys) <= known


def test_snapshots_hold_whole_tables(spark, small_dir):
    saved = {r["table_name"]: (r["rows"], r["columns"]) for r in jobs.snapshot_tables(spark, small_dir).collect()}
    for name in ("clean_matches", "league_table"):
        source = getattr(jobs, name)(spark, small_dir)
        assert saved[name][0] == source.count()
    assert len(saved) == 3


def test_matches_are_dealt_out_three_times_for_all_features(spark, small_dir):
    clean = jobs.clean_matches(spark, small_dir)
    table = features.match_features(clean, jobs.league_table(spark, small_dir))
    plan = table._jdf.queryExecution().executedPlan().toString().splitlines()
    moves = [line for line in plan if "Exchange hashpartitioning(" in line and "_team#" in line]
    assert len(moves) == 3


def test_a_snapshot_computes_its_table_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    table = spark.range(7).mapInPandas(count, "id long")
    assert files.snapshot_tables(spark, {"t": table}, str(tmp_path)).first()["rows"] == 7
    assert seen.value == 7
