"""Strength ratings of clubs from all earlier results (Elo)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.plans.cleaning import MATCH_KEY

START_RATING = 1500.0
DAY_GAIN = 20.0
SCALE = 400.0


def _rate_in_order(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk matches sorted by club group and day; only the ratings of the current
    group are held, and a day's gains count from the next day on."""
    group, day, ratings, gains = None, None, {}, {}
    for frame in frames:
        homes, aways = [], []
        for match in zip(*(frame[c] for c in ("club_group", "match_date", "home_team", "away_team", "score"))):
            own_group, own_day, home, away, score = match
            if own_group != group:
                group, day, ratings, gains = own_group, own_day, {}, {}
            elif own_day != day:
                for club, gain in gains.items():
                    ratings[club] = ratings.get(club, START_RATING) + gain
                day, gains = own_day, {}
            strong, other = ratings.get(home, START_RATING), ratings.get(away, START_RATING)
            homes.append(strong)
            aways.append(other)
            if not pd.isna(score):
                gain = DAY_GAIN * (score - 1 / (1 + 10 ** ((other - strong) / SCALE)))
                gains[home] = gains.get(home, 0.0) + gain
                gains[away] = gains.get(away, 0.0) - gain
        yield frame[MATCH_KEY].assign(home_rating=homes, away_rating=aways)


def club_ratings(matches: DataFrame) -> DataFrame:
    """Both clubs' ratings before each match, and the home side's expected score.

    Every club starts at 1500 and keeps its rating across seasons and divisions.
    All matches of a day use the ratings of the evening before. A match without a
    score has a row but moves no rating. Ratings depend on each other only among
    clubs that meet, directly or through others, so each such group of clubs is
    rated by itself, in date order, with its matches streamed past.
    """
    groups = connected_components(matches.select(F.col("home_team").alias("a"), F.col("away_team").alias("b")))
    home_score = (F.when(F.col("home_goals") > F.col("away_goals"), 1.0)
                  .when(F.col("home_goals") == F.col("away_goals"), 0.5)
                  .when(F.col("home_goals") < F.col("away_goals"), 0.0))
    ordered = (matches.join(groups, F.col("home_team") == F.col("node"), "left")
               .select(*MATCH_KEY, home_score.alias("score"), F.coalesce("root", "home_team").alias("club_group"))
               .repartition("club_group")
               .sortWithinPartitions("club_group", "match_date", *MATCH_KEY))
    rated = ordered.mapInPandas(
        _rate_in_order, "season string, division string, match_date date, home_team string, away_team string, "
                        "home_rating double, away_rating double")
    edge = (F.col("away_rating") - F.col("home_rating")) / SCALE
    return rated.withColumn("home_expected", 1 / (1 + F.pow(F.lit(10.0), edge)))
