"""Per-match features: outcomes, bet settlement, prior-season standing and form.

Everything is columnar: outcomes are column expressions, form comes from two
window specifications (home side, away side) and the prior-season standing
from two left joins to the clubs' seasons, which are small next to the matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import (
    goal_band, goal_line_flag, implied_probability, matchup_key, settle_bet, total_goals, yes_no)
from touchline.operators.history import (
    meeting_index, rolling_form_columns, rolling_form_names, shot_lag_columns, shot_lag_names)
from touchline.plans.cleaning import MATCH_KEY

GOAL_LINES = range(0, 9)

# What ``pre_match_features`` and the league tables need to know of a match.
PRE_MATCH_INPUT = [*MATCH_KEY, "home_goals", "away_goals", "home_shots", "away_shots", "avg_over_odds"]

REGRESSION_PREDICTORS = [
    "home_div_change", "away_div_change", "home_prev_position", "away_prev_position",
    "hs_l1", "hsa_l1", "as_l1", "asa_l1",
    "hg_ravg_l1", "hga_ravg_l1", "hs_ravg_l1", "hsa_ravg_l1",
    "ag_ravg_l1", "aga_ravg_l1", "as_ravg_l1", "asa_ravg_l1",
    "avg_over_odds"]
# The classifier leaves out the home side's prior-season columns.
CLASSIFICATION_PREDICTORS = [c for c in REGRESSION_PREDICTORS
                             if c not in ("home_div_change", "home_prev_position")]


def earliest_season(matches: DataFrame) -> F.Column:
    """The smallest season label present, as a scalar subquery: one small
    aggregate whose value the main plan filters on, without pairing rows."""
    return matches.select(F.min("season")).scalar()


def drop_first_season(matches: DataFrame, earliest: F.Column | None = None) -> DataFrame:
    """Remove the earliest season label present (labels compare as text).

    ``earliest`` may be given when it is already known from an upstream
    table with the same seasons, which saves a pass over ``matches``.
    """
    if earliest is None:
        earliest = earliest_season(matches)
    return matches.where(F.col("season") != earliest)


def goal_outcome_columns() -> list:
    tg = total_goals()
    cols = [tg.cast("int").alias("total_goals"),
            (F.col("home_goals") - F.col("away_goals")).cast("int").alias("home_margin")]
    cols += [goal_line_flag(tg, k).alias(f"ga_{k}") for k in GOAL_LINES]
    cols += [goal_band(tg).alias("goal_band"), F.month("match_date").alias("month")]
    return cols


def goal_outcomes(matches: DataFrame) -> DataFrame:
    """Total goals, home margin, nine goal-line flags, goal band and month."""
    return matches.select(*MATCH_KEY, *goal_outcome_columns())


def over_under_columns(stake: float = 1.0) -> list:
    tg = total_goals()
    over_ret = settle_bet(tg > 2.5, "max_over_odds", stake)
    under_ret = settle_bet(tg < 2.5, "max_under_odds", stake)
    return [F.lit(stake).alias("stake"),
            over_ret.alias("over_return"), (over_ret - F.lit(stake)).alias("over_profit"),
            under_ret.alias("under_return"), (under_ret - F.lit(stake)).alias("under_profit")]


def over_under_returns(matches: DataFrame, stake: float = 1.0) -> DataFrame:
    """Settle a one-unit bet on over and on under 2.5 goals at the best odds."""
    return matches.select(*MATCH_KEY, *over_under_columns(stake))


def implied_probabilities(matches: DataFrame) -> DataFrame:
    """Market probability of over 2.5 goals from the average odds, and its pick."""
    p = implied_probability("avg_over_odds")
    return matches.select(*MATCH_KEY, p.alias("implied_prob"),
                          yes_no(p > 0.5).alias("market_pick"))


def first_of_day(matches: DataFrame, team: str, opponent: str) -> DataFrame:
    """The first match of each club in column ``team`` on each day."""
    w = Window.partitionBy("match_date", team).orderBy("season", "division", opponent)
    return matches.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")


def first_per_team_day(matches: DataFrame) -> DataFrame:
    """One match per team and day: first per (date, home team), then per
    (date, away team). Groups are a club's matches on one day."""
    return first_of_day(first_of_day(matches, "home_team", "away_team"), "away_team", "home_team")


PRIOR_FIELDS = ["prev_division", "div_change", "prev_position"]


def seasons_by_club(table: DataFrame, fields: Sequence[str] = PRIOR_FIELDS) -> DataFrame:
    """One row per club with the prior-season standing of each of its seasons. A club
    has few seasons, and matches can meet them by the club alone."""
    return (table.groupBy("team")
            .agg(F.collect_list(F.struct("season", "division", *PRIOR_FIELDS)).alias("__seasons")))


def _with_prior_season(matches: DataFrame, clubs: DataFrame, side: str,
                       fields: Sequence[str] = PRIOR_FIELDS) -> DataFrame:
    """Add one side's prior-season standing. Matches that are dealt out by that side's
    club stay where they are."""
    own = F.filter("__seasons", lambda s: (s["season"] == F.col("season")) & (s["division"] == F.col("division")))
    found = F.transform(own, lambda s: F.struct(*[s[c].alias(f"{side}_{c}") for c in fields]))
    return (matches.join(clubs.withColumnRenamed("team", f"{side}_team"), f"{side}_team", "left")
            .select(*matches.columns, F.inline_outer(found)))


def prior_season_enrichment(matches: DataFrame, table: DataFrame) -> DataFrame:
    """Attach each side's previous-season division, division change and final
    position. Only prior-season facts are joined, never same-season totals."""
    clubs = seasons_by_club(table)
    return _with_prior_season(_with_prior_season(matches, clubs, "home"), clubs, "away")


def shot_lags(matches: DataFrame, n: int = 6) -> DataFrame:
    """Shots for and against in each side's previous n home (or away) matches."""
    return matches.select(*MATCH_KEY, *shot_lag_columns(n))


def rolling_form(matches: DataFrame, n: int = 6) -> DataFrame:
    """Trailing n-match means of goals and shots, current match included."""
    return matches.select(*MATCH_KEY, *rolling_form_columns(n, include_current=True))


def prior_form(matches: DataFrame, n: int = 6) -> DataFrame:
    """Means over the n matches before the current one: known before kick-off."""
    return matches.select(*MATCH_KEY, *rolling_form_columns(n, include_current=False))


def pre_match_features(matches: DataFrame, table: DataFrame) -> DataFrame:
    """Matches without the earliest season, with prior-season standing, shot
    lags, prior form and total goals: the input of both model frames.

    Matches are dealt out by home club, unless they are stored by it, and by away club;
    each time the club's form and its prior season are added in place.
    """
    fields = ["div_change", "prev_position"]
    clubs = seasons_by_club(table, fields)
    m = drop_first_season(matches).select(*PRE_MATCH_INPUT)
    for side in ("home", "away"):
        m = m.select("*", *shot_lag_columns(1, [side]), *rolling_form_columns(6, False, [side]))
        m = _with_prior_season(m, clubs, side, fields)
    return m.select(*MATCH_KEY, *REGRESSION_PREDICTORS, total_goals().cast("int").alias("total_goals"))


def regression_rows(pre_match: DataFrame) -> DataFrame:
    """Complete rows of the 17 pre-match predictors with total goals as label."""
    cols = REGRESSION_PREDICTORS + ["total_goals"]
    return pre_match.select(*MATCH_KEY, *cols).dropna(subset=cols)


def classification_rows(pre_match: DataFrame) -> DataFrame:
    """Complete rows of the 15 classifier predictors with a Y/N over-2.5 label."""
    cols = CLASSIFICATION_PREDICTORS + ["total_goals"]
    return pre_match.dropna(subset=cols).select(
        *MATCH_KEY, *CLASSIFICATION_PREDICTORS, yes_no(F.col("total_goals") > 2.5).alias("ga_2_5"))


def regression_frame(matches: DataFrame, table: DataFrame) -> DataFrame:
    """``regression_rows`` of the matches."""
    return regression_rows(pre_match_features(matches, table))


def classification_frame(matches: DataFrame, table: DataFrame) -> DataFrame:
    """``classification_rows`` of the matches."""
    return classification_rows(pre_match_features(matches, table))


def match_features(matches: DataFrame, table: DataFrame) -> DataFrame:
    """The wide modelling table, one row per match after the first season.

    Meetings are numbered over all seasons, prior-season standing is joined,
    one match per club and day is kept, the first season is dropped before
    the form windows so that it lends them no history, and then outcomes,
    bet returns, market probability and 40 form columns are added.
    """
    clubs = seasons_by_club(table)
    # Matches are dealt out by home club, away club and home club again. Every window and
    # join in between needs no more than that. The pair's name is long and made anew.
    m = meeting_index(matches.drop("matchup").repartition("home_team"))
    m = first_of_day(_with_prior_season(m, clubs, "home"), "home_team", "away_team").repartition("away_team")
    m = first_of_day(m, "away_team", "home_team")
    # Keeping one match per club and day never empties a season, so the
    # earliest season is read from the input rather than the windowed rows.
    m = _with_prior_season(drop_first_season(m, earliest_season(matches)), clubs, "away")

    def form(side: str) -> list:
        return [*shot_lag_columns(6, [side]), *rolling_form_columns(6, True, [side]),
                *rolling_form_columns(6, False, [side])]

    m = m.select("*", *form("away")).repartition("home_team").select("*", *form("home"))
    implied = implied_probability("avg_over_odds")
    return m.select(
        *[c for c in matches.columns if c != "matchup"], matchup_key("home_team", "away_team").alias("matchup"),
        "meetings", "idx", *[f"{side}_{c}" for side in ("home", "away") for c in PRIOR_FIELDS],
        *goal_outcome_columns(), *over_under_columns(),
        implied.alias("implied_prob"), yes_no(implied > 0.5).alias("market_pick"), *FORM_COLUMNS)


FORM_COLUMNS = shot_lag_names(6) + rolling_form_names(True) + rolling_form_names(False)
