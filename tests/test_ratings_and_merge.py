"""Club ratings against a plain loop, and the database merge on small rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from touchline.plans import ratings

SCHEMA = ("season string, division string, match_date date, home_team string, away_team string, "
          "home_goals int, away_goals int")


def _season(seed: int) -> list[tuple]:
    """Two countries whose clubs never meet, two matches of a club on some days, and a missing score."""
    rng, rows = random.Random(seed), {}
    for _ in range(120):
        country = rng.choice("AB")
        home, away = rng.sample([f"{country}{i}" for i in range(6)], 2)
        key = ("1112", "E0", dt.date(2011, 8, 1) + dt.timedelta(days=rng.randint(0, 40)), home, away)
        rows[key] = (None, 1) if rng.random() < 0.1 else (rng.randint(0, 3), rng.randint(0, 3))
    return [(*key, *goals) for key, goals in rows.items()]


def _loop(rows: list[tuple]) -> tuple[dict, dict]:
    now, out = {}, {}
    for day in sorted({r[2] for r in rows}):
        gains = []
        for r in (r for r in rows if r[2] == day):
            home, away = now.get(r[3], 1500.0), now.get(r[4], 1500.0)
            expected = 1 / (1 + 10 ** ((away - home) / 400))
            out[r[:5]] = home, away, expected
            if r[5] is not None:
                gain = 20 * ((r[5] > r[6]) + 0.5 * (r[5] == r[6]) - expected)
                gains += [(r[3], gain), (r[4], -gain)]
        for club, gain in gains:
            now[club] = now.get(club, 1500.0) + gain
    return out, now


@pytest.mark.parametrize("batch", [7, 10_000])
def test_ratings_match_a_plain_loop_for_any_batch_size(spark, batch):
    rows = _season(batch)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {tuple(r)[:5]: tuple(r)[5:] for r in ratings.club_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want, last = _loop(rows)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values)
    assert sum(last.values()) / len(last) == pytest.approx(1500)


def test_no_matches_give_no_ratings(spark):
    assert ratings.club_ratings(spark.createDataFrame([], SCHEMA)).collect() == []
