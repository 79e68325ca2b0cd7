"""Readers for the landed feed tables.

All tables are Parquet; Catalyst prunes columns and pushes filters into the
scans, so readers return whole tables and callers select what they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Source column names of a landed file header, and the match_lines column
# that holds each one.
HEADER_COLUMNS = {
    "Div": "div",
    "Date": "date_text",
    "Time": "time_text",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "FTHG": "fthg",
    "FTAG": "ftag",
    "FTR": "ftr",
    "HTHG": "hthg",
    "HTAG": "htag",
    "HTR": "htr",
    "HS": "home_shots",
    "AS": "away_shots",
    "HST": "home_target",
    "AST": "away_target",
    "Referee": "referee",
    "Attendance": "attendance",
    "B365H": "odds_home",
    "B365D": "odds_draw",
    "B365A": "odds_away",
    "Bb1X2": "bb_books",
    "BbMx>2.5": "bbmx_over",
    "BbAv>2.5": "bbav_over",
    "BbMx<2.5": "bbmx_under",
    "BbAv<2.5": "bbav_under",
    "Max>2.5": "max_over",
    "Avg>2.5": "avg_over",
    "Max<2.5": "max_under",
    "Avg<2.5": "avg_under",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass
class FeedTables:
    """The tables of a results feed under one folder."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    @property
    def lines(self) -> DataFrame:
        """One row per landed line (``match_lines``)."""
        return self.read("match_lines")

    @property
    def files(self) -> DataFrame:
        """One row per landed file (``feed_files``)."""
        return self.read("feed_files")

    @property
    def store(self) -> DataFrame:
        """The results database as earlier loads left it (``football``)."""
        return self.read("football")

    @property
    def divisions(self) -> DataFrame:
        """Division codes with country and tier (``divisions``)."""
        return self.read("divisions")

    @property
    def market_odds(self) -> DataFrame:
        """Market-average result odds, one row per pricing of a match (``market_odds``)."""
        return self.read("market_odds")
