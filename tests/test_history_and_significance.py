"""States of a match over time, chances by reshuffling, and counts of dropped lines."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import numpy as np
import pytest

from touchline.plans import cleaning, history, prices, significance

from .test_small_rows import FILE_SCHEMA, LINE_SCHEMA, _line

MATCH = {"div": "E0", "date_text": "01/09/18", "home_team": "Ayr", "away_team": "Bury"}


def _feed(spark, scores, versions=None):
    """One file a day, each with one match and the given home goals; None for a file without it."""
    files = [(i, "main", "1819", "E0", (versions or range(len(scores) + 1))[i], dt.datetime(2019, 1, 1 + i), f"f{i}", ["Div"])
             for i in range(len(scores))]
    lines = [_line(i, 1, **MATCH, fthg=score, ftag=0) for i, score in enumerate(scores) if score != "absent"]
    return spark.createDataFrame(lines, LINE_SCHEMA), spark.createDataFrame(files, FILE_SCHEMA)


def _spans(spark, scores, versions=None):
    rows = history.results_history(*_feed(spark, scores, versions)).orderBy("valid_from").collect()
    return [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["home_goals"]) for r in rows]


def test_a_state_lasts_until_its_values_change(spark):
    assert _spans(spark, [1, 1, "absent", 2, None, None, 1]) == [(1, 4, 1), (4, 5, 2), (5, 7, None), (7, None, 1)]


def test_a_late_file_of_an_older_version_changes_nothing(spark):
    assert _spans(spark, [1, 2, 3], versions=[2, 1, 2]) == [(1, 3, 1), (3, None, 3)]


def test_chances_equal_those_of_all_orders(spark):
    key = lambda i: ("1819", "E0", dt.date(2018, 8, 1 + i), "AYR", "BURY")
    schema = "season string, division string, match_date date, home_team string, away_team string"
    known, rules = [0.9, -1.0, -1.0, 1.25, -1.0], [[0, 3], [1, 2], [4]]
    profits = spark.createDataFrame([(*key(i), p) for i, p in enumerate([*known, None])], f"{schema}, profit double")
    bets = spark.createDataFrame([(r, *key(i)) for r, own in enumerate(rules) for i in own], f"rule int, {schema}")
    totals = [sum(known[i] for i in own) for own in rules]
    rows = {r["rule"]: r for r in significance.chances_by_reshuffling(bets, profits, [*totals, None]).collect()}
    dealt = [[round(sum(order[i] for i in own), 2) for own in rules] for order in itertools.permutations(known)]
    assert rows.keys() == {0, 1, 2}
    for rule, total in enumerate(totals):
        alone = sum(d[rule] >= round(total, 2) for d in dealt) / len(dealt)
        best = sum(max(d) >= round(total, 2) for d in dealt) / len(dealt)
        assert rows[rule]["p_alone"] == pytest.approx(alone, abs=0.03)
        assert rows[rule]["p_any"] == pytest.approx(best, abs=0.03)


def test_a_league_is_as_large_as_its_prices_and_rules(spark):
    matches = spark.range(3000).selectExpr(
        "'1819' season", "'E0' division", "date_add(date'2018-08-01', int(id)) match_date", "'AYR' home_team",
        "'BURY' away_team", "if(id % 3 = 0, 0.5D, -1D) profit", "int(id % 2) rule")
    row = significance.league_bets(matches.where("match_date < '2019-01-01'"), matches).first()
    assert (row["units"], row["counts"]) == ([-10000, 5000], [2000, 1000])
    assert (row["places"], sorted(row["rules"])) == ([77, 76], [[0], [1]])


def test_dealing_in_pieces_is_as_random_as_at_once():
    units, counts, places = np.array([-3, 1, 8]), np.array([30, 20, 10]), np.array([20, 9, 6, 5])
    whole, pieces = (significance.dealt_sums(np.random.default_rng(1), units, counts, places, 20_000, most)
                     for most in (60, 16))
    assert pieces.mean(axis=0) == pytest.approx(whole.mean(axis=0), abs=0.5)
    assert np.cov(pieces.T) == pytest.approx(np.cov(whole.T), rel=0.06, abs=3)


def test_dropped_lines_are_counted_while_the_table_is_written(spark):
    lines, files = _feed(spark, [1])
    more = [_line(0, 1, **MATCH, fthg=1, ftag=0), _line(0, 2, **MATCH, fthg=1, ftag=0), _line(0, 3),
            _line(0, 4, **{**MATCH, "date_text": "soon"}), _line(0, 5, **{**MATCH, "away_team": " "})]
    out = f"{tempfile.mkdtemp(prefix='touchline-test-')}/matches"
    dropped = cleaning.write_clean_matches(lines.union(spark.createDataFrame(more, LINE_SCHEMA)), files, out)
    assert {tuple(r) for r in dropped.collect()} == {
        ("copy", 1), ("repeat", 1), ("blank", 1), ("bad_date", 1), ("no_team", 1)}
    assert spark.read.parquet(out).count() == 1
    assert cleaning.write_clean_matches(lines.limit(0), files, f"{out}-none").count() == 0


def test_balance_falls_below_its_highest_value(spark):
    day = lambda n: dt.date(2018, 8, n)
    ledger = spark.createDataFrame([(day(1), 3.0, True), (day(1), 2.0, False), (day(2), 4.0, False), (day(3), 5.0, False)],
                                   "match_date date, odds double, won boolean")
    rows = [tuple(r)[1:] for r in prices.daily_balance(ledger).orderBy("match_date").collect()]
    assert rows == [(2, 1, 3.0, 1.0, 1.0, 0.0), (1, 0, 0.0, -1.0, 0.0, 1.0), (1, 0, 0.0, -1.0, -1.0, 2.0)]
