"""League standings: home and away tables, final tables and division moves.

Totals are aggregated with map-side partial sums keyed by (season, division,
team). Ranks go through value histograms (``rank_by_value``), so a division
with very many clubs never lands in one task. A club's previous season comes
from a window over that club's own rows, which stay few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import division_move, match_points, season_start_year
from touchline.operators.ranking import rank_by_value, rank_by_values

GROUP = ["season", "division"]

LEAGUE_COLUMNS = ["season", "division", "team", "played", "goals_for", "goals_against",
                  "goal_diff", "points", "final_position", "prev_division", "prev_position",
                  "div_change"]


def _side_totals(matches: DataFrame, side: str, loss_points: int = 0) -> DataFrame:
    """Per (season, division, team) totals of one side's matches.

    Sums are null when any counted match lacks a score, as a total over an
    unknown result is unknown.
    """
    if side == "home":
        team, gf, ga = "home_team", "home_goals", "away_goals"
    else:
        team, gf, ga = "away_team", "away_goals", "home_goals"
    pts = match_points(gf, ga, loss=loss_points)
    unknown = F.col(gf).isNull() | F.col(ga).isNull()
    return (matches.groupBy(*GROUP, F.col(team).alias("team"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(unknown).alias("unknown"),
                 F.sum(pts).alias("points"),
                 F.sum(gf).alias("goals_for"),
                 F.sum(ga).alias("goals_against")))


def _venue_table(matches: DataFrame, side: str, loss_points: int) -> DataFrame:
    t = _side_totals(matches, side, loss_points)
    known = F.col("unknown") == 0
    t = t.select(*GROUP, "team", "matches",
                 *[F.when(known, F.col(c)).cast("bigint").alias(c)
                   for c in ("points", "goals_for", "goals_against")])
    t = rank_by_values(t, GROUP, [("points", "points_rank"), ("goals_for", "goals_rank"),
                                  ("goals_against", "goals_against_rank")])
    return t.select(*GROUP, "team", "matches", "points", "goals_for", "goals_against",
                    "points_rank", "goals_rank", "goals_against_rank")


def home_table(matches: DataFrame) -> DataFrame:
    """Per season, division and home team: home matches, points (3/1/0),
    goals for and against, and their descending ranks within the division."""
    return _venue_table(matches, "home", 0)


def away_table(matches: DataFrame, away_loss_points: int = 0) -> DataFrame:
    """The same for away matches and the away team."""
    return _venue_table(matches, "away", away_loss_points)


def league_table_with_history(matches: DataFrame, divisions: DataFrame,
                              away_loss_points: int = 0) -> DataFrame:
    """League table plus each club's previous observed season and tiers.

    A club enters the table through its home matches; one without away
    matches has null totals. A null score anywhere nulls that club's goal
    and point totals. Final position ranks points only, ties sharing the
    lowest rank.
    """
    home = _side_totals(matches, "home")
    away = _side_totals(matches, "away", away_loss_points)
    h = home.select(*GROUP, "team", *[F.col(c).alias("h_" + c) for c in
                                      ("matches", "unknown", "points", "goals_for", "goals_against")])
    a = away.select(*GROUP, "team", *[F.col(c).alias("a_" + c) for c in
                                      ("matches", "unknown", "points", "goals_for", "goals_against")])
    t = h.join(a, [*GROUP, "team"], "left")
    known = (F.col("h_unknown") + F.col("a_unknown")) == 0

    def total(c: str) -> F.Column:
        return F.when(known, F.col("h_" + c) + F.col("a_" + c)).cast("bigint")

    t = t.select(*GROUP, "team",
                 (F.col("h_matches") + F.col("a_matches")).cast("bigint").alias("played"),
                 total("goals_for").alias("goals_for"),
                 total("goals_against").alias("goals_against"),
                 total("points").alias("points"))
    t = t.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    t = rank_by_value(t, GROUP, "points", "final_position")

    tiers = divisions.select(F.col("div").alias("division"), "tier")
    t = t.join(tiers, "division", "left")
    t = t.withColumn("season_year", season_start_year("season"))
    earlier = (Window.partitionBy("team").orderBy("season_year")
               .rangeBetween(Window.unboundedPreceding, -1))
    prev = F.max(F.struct("season_year", "season", "division", "final_position", "tier")).over(earlier)
    t = t.withColumn("prev", prev)
    earliest = matches.select(F.min("season")).scalar()
    div_change = (F.when(F.col("season") == earliest, F.lit(None).cast("string"))
                  .when(F.col("prev").isNull(), F.lit("Up"))
                  .otherwise(division_move("prev.tier", "tier")))
    return t.select(*GROUP, "team", "played", "goals_for", "goals_against", "goal_diff",
                    "points", "final_position",
                    F.col("prev.division").alias("prev_division"),
                    F.col("prev.final_position").alias("prev_position"),
                    div_change.alias("div_change"),
                    F.col("prev.season").alias("prev_season"),
                    F.col("prev.tier").alias("prev_tier"), "tier")


def league_table(matches: DataFrame, divisions: DataFrame, away_loss_points: int = 0) -> DataFrame:
    """Final league table per season and division with promotion history.

    ``away_loss_points=1`` scores an away loss as one point.
    """
    return league_table_with_history(matches, divisions, away_loss_points).select(*LEAGUE_COLUMNS)


def division_moves(table_with_history: DataFrame) -> DataFrame:
    """Each club's move between divisions from one observed season to its next."""
    gap = season_start_year("season") - season_start_year("prev_season") - 1
    return (table_with_history.where(F.col("prev_season").isNotNull())
            .select("team", "season", "division", "prev_season", "prev_division",
                    "prev_position", gap.cast("int").alias("gap"),
                    division_move("prev_tier", "tier").alias("move")))


def season_form(matches: DataFrame, form_matches: int = 6) -> DataFrame:
    """Each club's season, round by round: form over its last matches, points so
    far and table position.

    A club's rounds are its own matches in date order. A match with a missing
    score counts as a round but makes every total that covers it null. Position
    compares clubs after the same number of rounds; clubs level on points share it.
    """
    def side(team: str, scored: str, conceded: str) -> F.Column:
        return F.struct(F.col(team).alias("team"), F.col(scored).alias("scored"),
                        F.col(conceded).alias("conceded"))

    played = matches.select(
        *GROUP, "match_date", "home_team", "away_team",
        F.inline(F.array(side("home_team", "home_goals", "away_goals"),
                         side("away_team", "away_goals", "home_goals"))))
    by_date = Window.partitionBy(*GROUP, "team").orderBy("match_date", "home_team", "away_team")
    form = by_date.rowsBetween(1 - form_matches, Window.currentRow)
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = match_points("scored", "conceded")

    def total(value: F.Column, frame) -> F.Column:
        return F.when(F.count_if(points.isNull()).over(frame) == 0, F.sum(value).over(frame)).cast("bigint")

    rounds = played.select(
        *GROUP, "team", F.row_number().over(by_date).alias("round"), "match_date",
        F.count(F.lit(1)).over(form).cast("int").alias("form_matches"),
        total(points, form).alias("form_points"),
        total(F.col("scored"), form).alias("form_goals_for"),
        total(F.col("conceded"), form).alias("form_goals_against"),
        total(points, so_far).alias("points"))
    return rank_by_value(rounds, [*GROUP, "round"], "points", "position").select(
        *rounds.columns, "position")


def standings_sorted(table: DataFrame, divisions: DataFrame) -> DataFrame:
    """League tables in display order with a unique 1-based ``display_rank``.

    Order: season, lowest division first (tier descending), division, points
    and goal difference descending, team; nulls last. The clubs of a season and
    division that are level on points form a block. Each block gets its offset
    from a table of block sizes, so no task sorts more than one block.
    """
    tiers = divisions.select(F.col("div").alias("division"), "tier")
    # Points are never negative, so missing ones come last as -1.
    t = table.join(tiers, "division", "left").withColumn("__level", F.coalesce("points", F.lit(-1)))
    sizes = t.groupBy("season", "tier", "division", "__level").agg(F.count(F.lit(1)).alias("__n"))
    w_blocks = (Window.orderBy(F.asc_nulls_last("season"), F.desc_nulls_last("tier"),
                               F.asc_nulls_last("division"), F.desc("__level"))
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("season", "division", "__level",
                           F.coalesce(F.sum("__n").over(w_blocks), F.lit(0)).alias("__offset"))
    w_in = Window.partitionBy("season", "division", "__level").orderBy(
        F.desc_nulls_last("goal_diff"), F.asc_nulls_last("team"))
    t = t.withColumn("__pos", F.row_number().over(w_in))
    return (t.join(offsets, ["season", "division", "__level"], "left")
            .select("season", "division", "team", "points", "goal_diff", "final_position",
                    (F.col("__offset") + F.col("__pos")).cast("bigint").alias("display_rank")))


def games_played_crosstab(table: DataFrame) -> DataFrame:
    """Teams counted by games played and season, zeros included.

    A pivot on season (few values) gives the full grid without pairing rows;
    it is unpivoted back to one row per (played, season).
    """
    seasons = sorted(r[0] for r in table.select("season").distinct().collect())
    wide = table.groupBy("played").pivot("season", seasons).count().fillna(0, subset=seasons)
    stack = ", ".join(f"'{s}', `{s}`" for s in seasons)
    return wide.selectExpr("played", f"stack({len(seasons)}, {stack}) as (season, teams)") \
        .select("played", "season", F.col("teams").cast("bigint").alias("teams"))
