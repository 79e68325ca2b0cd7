"""Every state a match has had in the feed, and when it held.

With these spans a table or a back-test of any past day can be rebuilt from what was
known then: keep the rows whose span holds that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.cleaning import MATCH_KEY, file_matches

STATE_COLUMNS = ["home_goals", "away_goals", "ht_home_goals", "ht_away_goals", "result", "home_shots",
                 "away_shots", "max_over_odds", "max_under_odds", "avg_over_odds"]


def results_history(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per match and longest span in which none of its values changed.

    At any moment a match has the values of the highest version landed by then, of
    equal versions the latest. ``valid_to`` is null for the state that still holds.
    Files that repeat the values, or lack the match, start no new span. Windows hold
    one match's lines, at most one from each file.
    """
    moments = Window.partitionBy(*MATCH_KEY).orderBy("landed_at")
    landed_by_then = moments.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rank = F.struct("version", "landed_at", "file_id")
    states = (file_matches(lines, files)
              .withColumn("state", F.max_by(F.struct(*STATE_COLUMNS), rank).over(landed_by_then))
              .select(*MATCH_KEY, "landed_at", "state"))
    in_order = Window.partitionBy(*MATCH_KEY).orderBy("landed_at")
    changed = F.lag("state").over(in_order).isNull() | ~F.lag("state").over(in_order).eqNullSafe(F.col("state"))
    return (states.withColumn("changed", changed).where("changed")
            .select(*MATCH_KEY, F.col("landed_at").alias("valid_from"),
                    F.lead("landed_at").over(in_order).alias("valid_to"), "state.*"))


_KEY = ", ".join(MATCH_KEY)
_STATE = ", ".join(STATE_COLUMNS)

# Reads ``fm``, the valid lines of every file. Each moment looks at all lines landed by then.
RESULTS_HISTORY_SQL = f""",
cand AS (SELECT season, division, match_date, home_n AS home_team, away_n AS away_team, version, landed_at, file_id,
                fthg AS home_goals, ftag AS away_goals, hthg AS ht_home_goals, htag AS ht_away_goals, ftr AS result,
                home_shots, away_shots, coalesce(bbmx_over, max_over) AS max_over_odds,
                coalesce(bbmx_under, max_under) AS max_under_odds, coalesce(bbav_over, avg_over) AS avg_over_odds
         FROM fm),
moments AS (SELECT DISTINCT {_KEY}, landed_at AS valid_from FROM cand),
known AS (SELECT *, row_number() OVER (PARTITION BY {_KEY}, valid_from
                                       ORDER BY version DESC, landed_at DESC, file_id DESC) AS place
          FROM moments JOIN cand USING ({_KEY}) WHERE landed_at <= valid_from),
texts AS (SELECT *, concat_ws('|', {", ".join(f"coalesce(CAST({c} AS VARCHAR), '-')" for c in STATE_COLUMNS)}) AS held
          FROM known WHERE place = 1),
spans AS (SELECT *, lag(held) OVER (PARTITION BY {_KEY} ORDER BY valid_from) AS before FROM texts)
SELECT {_KEY}, valid_from, lead(valid_from) OVER (PARTITION BY {_KEY} ORDER BY valid_from) AS valid_to, {_STATE}
FROM spans WHERE before IS DISTINCT FROM held
"""
