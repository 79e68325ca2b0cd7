"""Correlation screening on a built matrix, and the approximate reports
checked against exact answers computed in Python."""

from __future__ import annotations

import math
from touchline import jobs
from touchline.plans import reports, screening


def _matrix(spark, corr: dict):
    cols = sorted({c for pair in corr for c in pair} | {"total_goals"})
    rows = []
    for a in cols:
        for b in cols:
            v = 1.0 if a == b else corr.get((a, b), corr.get((b, a), 0.0))
            rows.append((a, b, v))
    return spark.createDataFrame(rows, "col_a string, col_b string, corr double")


def test_correlated_features_flags_the_column_with_more_overall_correlation(spark):
    # x_b correlates strongly with x_a and x_c; x_a and x_c only with x_b.
    # x_d and x_e form a pair with equal mean correlation: the later name is flagged.
    # total_goals correlates with everything but is never screened.
    corr = {("x_a", "x_b"): 0.9, ("x_b", "x_c"): -0.8, ("x_a", "x_c"): 0.1,
            ("x_d", "x_e"): 0.75, ("x_a", "total_goals"): 0.99, ("x_d", "total_goals"): 0.95}
    got = {r["column_name"]: (round(r["mean_abs"], 6), r["pairs"])
           for r in screening.correlated_features(_matrix(spark, corr)).collect()}
    assert got == {"x_b": (round(1.7 / 4, 6), 2), "x_e": (round(0.75 / 4, 6), 1)}
    nothing = screening.correlated_features(_matrix(spark, {("x_a", "x_b"): 0.7}))
    assert nothing.count() == 0          # the cutoff is strict


def test_distinct_teams_estimate_is_within_five_percent(spark, small_dir):
    clean = jobs._clean(spark, small_dir)
    got = {(r["season"], r["division"]): (r["matches"], r["teams"])
           for r in reports.distinct_teams_approx(clean).collect()}
    rows = clean.select("season", "division", "home_team", "away_team").collect()
    exact = {}
    for r in rows:
        for key in ((r["season"], r["division"]), ("ALL", r["division"])):
            m, teams = exact.setdefault(key, [0, set()])
            exact[key][0] += 1
            teams.update([r["home_team"], r["away_team"]])
    assert set(got) == set(exact)
    for key, (m, teams) in exact.items():
        assert got[key][0] == m
        assert abs(got[key][1] - len(teams)) <= 0.05 * len(teams)
