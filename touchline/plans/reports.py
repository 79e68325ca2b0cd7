"""Reports over clean matches: counts, profiles and market accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import implied_probability, total_goals
from touchline.operators.profiling import binary_auc, null_profile

ALL = "ALL"

APPROX_SUMMARY_COLUMNS = ["home_goals", "away_goals", "home_shots", "away_shots",
                          "max_over_odds", "max_under_odds", "avg_over_odds"]


def count_rows_and_pairs(matches: DataFrame) -> DataFrame:
    """Matches, distinct ordered pairings and distinct clubs per season and
    division, plus one overall row labelled ``ALL``.

    Each match is expanded to its two sides once; one aggregation with
    grouping sets gives both levels.
    """
    sides = matches.select(
        "season", "division", "home_team", "away_team",
        F.posexplode(F.array("home_team", "away_team")).alias("side", "team"))
    is_home = F.col("side") == 0
    g = sides.groupingSets([["season", "division"], []], "season", "division").agg(
        F.count_if(is_home).alias("matches"),
        F.count_distinct(F.when(is_home, F.struct("home_team", "away_team"))).alias("pairs"),
        F.count_distinct("team").alias("teams"),
        F.grouping("season").alias("__g"))
    lab = F.col("__g") == 1
    return g.select(F.when(lab, F.lit(ALL)).otherwise(F.col("season")).alias("season"),
                    F.when(lab, F.lit(ALL)).otherwise(F.col("division")).alias("division"),
                    "matches", "pairs", "teams")


def distinct_teams_approx(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct clubs per (season, division) and per division
    over all seasons; match counts are exact.

    HyperLogLog++ sketches merge across partitions, so memory per group is
    fixed whatever the number of clubs.
    """
    sides = matches.select(
        "season", "division",
        F.posexplode(F.array("home_team", "away_team")).alias("side", "team"))
    g = sides.groupingSets([["season", "division"], ["division"]], "season", "division").agg(
        F.count_if(F.col("side") == 0).alias("matches"),
        F.approx_count_distinct("team", rsd).alias("teams"),
        F.grouping("season").alias("__g"))
    return g.select(F.when(F.col("__g") == 1, F.lit(ALL)).otherwise(F.col("season")).alias("season"),
                    "division", "matches", F.col("teams").cast("bigint").alias("teams"))


def latest_matches(matches: DataFrame, n: int = 6) -> DataFrame:
    """The n latest matches of each division (date, then season descending,
    then home and away team ascending).

    The filter on ``row_number`` lets Spark keep only the top n per division
    in each partition before the shuffle, so a large division never moves
    whole to one task.
    """
    w = Window.partitionBy("division").orderBy(
        F.desc("match_date"), F.desc("season"), F.asc("home_team"), F.asc("away_team"))
    return (matches.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("division", F.col("rank").cast("int").alias("rank"), "season", "match_date",
                    "home_team", "away_team", "home_goals", "away_goals"))


def clean_null_profile(matches: DataFrame) -> DataFrame:
    """Nulls per column of the clean match table, per season and overall."""
    return null_profile(matches, "season", ALL)


def class_balance(frame: DataFrame, label: str = "ga_2_5") -> DataFrame:
    """Rows and share of each label value."""
    w = Window.partitionBy()
    counts = frame.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the per-class counts, a handful of rows.
    return counts.select(label, "rows",
                         (F.col("rows") / F.sum("rows").over(w)).alias("share"))


def market_classification_metrics(matches: DataFrame) -> DataFrame:
    """How well the market's implied probability separates over and under
    2.5-goal matches, per season and overall: AUC, sensitivity, specificity."""
    p = implied_probability("avg_over_odds")
    scored = (matches.select("season", p.alias("implied_prob"),
                             (total_goals() > 2.5).alias("positive"))
              .where(F.col("implied_prob").isNotNull() & F.col("positive").isNotNull()))
    pick = F.col("implied_prob") > 0.5
    rates = scored.groupingSets([["season"], []], "season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("positive")).alias("__pos"),
        F.count_if(F.col("positive") & pick).alias("__tp"),
        F.count_if(~F.col("positive")).alias("__neg"),
        F.count_if(~F.col("positive") & ~pick).alias("__tn"),
        F.grouping("season").alias("__g"))
    rates = rates.select(
        F.when(F.col("__g") == 1, F.lit(ALL)).otherwise(F.col("season")).alias("season"),
        "rows",
        F.try_divide(F.col("__tp").cast("double"), F.col("__pos").cast("double")).alias("sensitivity"),
        F.try_divide(F.col("__tn").cast("double"), F.col("__neg").cast("double")).alias("specificity"))
    auc_season = binary_auc(scored, "implied_prob", "positive", ["season"])
    auc_all = binary_auc(scored.withColumn("season", F.lit(ALL)), "implied_prob", "positive",
                         ["season"])
    aucs = auc_season.unionByName(auc_all)
    return (rates.join(aucs, "season", "left")
            .select("season", "rows", "auc", "sensitivity", "specificity"))

