"""Small tables built in the test, with odd rows, checked against plain
Python versions of each rule, exact counts or round trips."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import tempfile

import pytest

from touchline import session
from touchline.plans import cleaning, features, history
from touchline.sources import files

MATCH_SCHEMA = ("season string, division string, match_date date, home_team string, "
                "away_team string, home_goals int, away_goals int, home_shots int, away_shots int, "
                "max_over_odds double, max_under_odds double, avg_over_odds double")

LINE_SCHEMA = ("file_id bigint, line_no int, div string, date_text string, time_text string, "
               "home_team string, away_team string, fthg int, ftag int, ftr string, hthg int, "
               "htag int, htr string, home_shots int, away_shots int, home_target int, "
               "away_target int, referee string, attendance int, odds_home double, "
               "odds_draw double, odds_away double, bb_books int, bbmx_over double, "
               "bbav_over double, bbmx_under double, bbav_under double, max_over double, "
               "avg_over double, max_under double, avg_under double")
FILE_SCHEMA = ("file_id bigint, feed string, season string, div string, version int, "
               "landed_at timestamp, source_path string, header array<string>")


def _line(file_id, line_no, **kw):
    names = [f.split()[0] for f in LINE_SCHEMA.split(", ")]
    row = dict.fromkeys(names)
    row.update(file_id=file_id, line_no=line_no, **kw)
    return tuple(row[n] for n in names)


# ---- head-to-head walk --------------------------------------------------

def _loop_signals(meetings, thresh, window, goals):
    """The rule as a plain loop: walk all meetings but the last, count seen
    and hits, signal when hits equal thresh within window, then reset."""
    if thresh < 1:
        return []
    out, seen, hits = [], 0, 0
    for i, m in enumerate(meetings[:-1]):
        seen += 1
        if m["tg"] is not None and m["tg"] >= goals:
            hits += 1
        if hits == thresh and seen <= window:
            out.append((m, meetings[i + 1]))
            seen, hits = 0, 0
    return out


def _random_matches(seed: int, pairs: int = 12):
    rng = random.Random(seed)
    rows = [("1011", "E0", dt.date(2010, 8, 1), "FIRST SEASON", "ONLY", 9, 9, None, None, 2.0,
             2.0, 2.0)]
    for p in range(pairs):
        home, away = f"HOME {p}", f"AWAY {p}"
        day = dt.date(2011, 8, 1)
        for k in range(rng.randint(1, 12)):
            day += dt.timedelta(days=rng.randint(1, 60))
            season = "1112" if day.year < 2013 else "1314"
            g = None if rng.random() < 0.1 else (rng.randint(0, 4), rng.randint(0, 3))
            odds = None if rng.random() < 0.1 else round(rng.uniform(1.3, 3.0), 2)
            rows.append((season, "E1", day, home, away, g and g[0], g and g[1], None, None,
                         odds, 2.0, 1.9))
    return rows


def _meetings_by_pair(rows):
    base = [r for r in rows if r[0] != min(x[0] for x in rows)]
    pairs = {}
    for r in sorted(base, key=lambda r: (r[2], r[0], r[1])):
        tg = None if r[5] is None or r[6] is None else r[5] + r[6]
        pairs.setdefault((r[3], r[4]), []).append(
            {"season": r[0], "division": r[1], "date": r[2], "tg": tg, "odds": r[9]})
    return pairs


# ---- form windows -------------------------------------------------------

def test_prior_form_uses_only_earlier_matches(spark):
    rng = random.Random(5)
    rows, day = [], dt.date(2011, 8, 1)
    for i in range(15):
        day += dt.timedelta(days=7)
        hg = None if i in (3, 9) else rng.randint(0, 5)
        rows.append(("1112", "E1", day, "CLUB", f"OPP {i}", hg, rng.randint(0, 3),
                     rng.randint(5, 20), rng.randint(5, 20), 2.0, 2.0, 1.9))
    got = features.prior_form(spark.createDataFrame(rows, MATCH_SCHEMA)).orderBy("match_date")
    got = [r["hg_ravg_l1"] for r in got.collect()]
    for i, value in enumerate(got):
        earlier = [r[5] for r in rows[max(0, i - 6):i] if r[5] is not None]
        if not earlier:
            assert value is None
        else:
            assert value == pytest.approx(sum(earlier) / len(earlier))


# ---- cleaning -----------------------------------------------------------

def test_cleaning_keeps_one_typed_row_per_match_from_the_current_file(spark):
    t0 = dt.datetime(2016, 6, 1)
    header = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"]
    file_rows = [(1, "feed-a", "1516", "E0", 1, t0, "a/1516/E0.csv", header),
                 (2, "feed-a", "1516", "E0", 2, t0 + dt.timedelta(days=90), "a/1516/E0.csv", header),
                 (3, "feed-a", "1920", "E0", 1, t0, "a/1920/E0.csv", header)]
    lines = [
        # the superseded first version: none of its lines may appear
        _line(1, 2, div="E0", date_text="08/08/15", home_team="Old", away_team="Version",
              fthg=0, ftag=0),
        _line(2, 2, div="E0", date_text="08/08/15", home_team="Arsenal ", away_team="Chelsea",
              fthg=2, ftag=1),
        _line(2, 2, div="E0", date_text="08/08/15", home_team="Arsenal ", away_team="Chelsea",
              fthg=2, ftag=1),                          # exact copy of the line above
        _line(2, 3, div="e0", date_text="15/08/2015", home_team="ARSENAL",
              away_team="Man  United", fthg=None, ftag=None),   # unplayed: goals stay null
        _line(2, 4, div="E0", date_text="08/08/15", home_team="ARSENAL", away_team="chelsea",
              fthg=3, ftag=3),                          # same match again, later line
        _line(2, 5, div=None, date_text="09/08/15", home_team="A", away_team="B", fthg=1, ftag=0),
        _line(2, 6, div="E0", date_text="31/02/16", home_team="A", away_team="B", fthg=1, ftag=0),
        _line(2, 7, div="E0", date_text="TBC", home_team="A", away_team="B", fthg=1, ftag=0),
        _line(2, 8, div="E0", date_text="1/9/1995", home_team="Tromsø", away_team="B",
              fthg=1, ftag=0),
        _line(2, 9),                                    # blank line at the end of the file
        _line(3, 2, div="E0", date_text="10/08/19", home_team="A", away_team="B", fthg=1, ftag=0),
    ]
    lf = spark.createDataFrame(lines, LINE_SCHEMA)
    ff = spark.createDataFrame(file_rows, FILE_SCHEMA)
    got = sorted(tuple(r) for r in cleaning.clean_matches(lf, ff).select(
        "season", "division", "match_date", "home_team", "away_team", "home_goals",
        "away_goals", "matchup").collect())
    assert got == [
        ("1516", "E0", dt.date(1995, 9, 1), "TROMSØ", "B", 1, 0, "TROMSØvB"),
        ("1516", "E0", dt.date(2015, 8, 8), "ARSENAL", "CHELSEA", 2, 1, "ARSENALvCHELSEA"),
        ("1516", "E0", dt.date(2015, 8, 15), "ARSENAL", "MAN UNITED", None, None,
         "ARSENALvMAN_UNITED"),
    ]
    reasons = {(r["line_no"], r["reason"])
               for r in cleaning.quarantine_bad_lines(lf, ff).where("file_id = 2").collect()}
    assert reasons == {(4, "repeat"), (5, "no_division"), (6, "bad_date"), (7, "bad_date"),
                       (9, "blank")}


# ---- splits and folds ---------------------------------------------------


# ---- file round trips ---------------------------------------------------


def test_csv_and_json_round_trips_keep_nulls_and_non_ascii_text(spark):
    rows = [("1516", "E0", dt.date(2015, 8, 8), "TROMSØ", "ÅLESUND", 2, None, 1.85),
            ("1516", "E0", dt.date(2015, 8, 9), "X" * 60, "B", None, 0, None),
            ("1617", "E1", dt.date(2016, 8, 9), "A, B", 'C "D"', 1, 1, 2.5)]
    schema = ("season string, division string, match_date date, home_team string, "
              "away_team string, home_goals int, away_goals int, max_over_odds double")
    df = spark.createDataFrame(rows, schema)
    root = tempfile.mkdtemp(prefix="touchline-roundtrip-")
    files.write_json_lines(df, f"{root}/json")
    assert sorted(files.read_json_lines(spark, f"{root}/json", df.schema).collect()) == \
        sorted(df.collect())
    files.write_csv(df, f"{root}/csv", ["season", "division"])
    csv_schema = ("match_date date, home_team string, away_team string, home_goals int, "
                  "away_goals int, max_over_odds double, season string, division string")
    back = files.read_csv(spark, f"{root}/csv", spark.createDataFrame([], csv_schema).schema)
    assert sorted(back.select(*df.columns).collect()) == sorted(df.collect())


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\(.*", plan)


def test_tasks_of_the_history_stay_small_as_tables_grow(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1)
    lines = spark.createDataFrame([_line(1, n) for n in range(20)], LINE_SCHEMA)
    dealt = _exchanges(history.results_history(lines, spark.createDataFrame([], FILE_SCHEMA)))
    assert any(", 20)" in exchange for exchange in dealt)
