"""Per-team match histories: lags and trailing means over a side's matches.

A home side's history is its home matches ordered by date (then opponent,
season and division, which makes the order total); an away side's history
is its away matches. All columns for one side share one window
specification, so Spark plans one shuffle and one sort per side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def home_history() -> WindowSpec:
    return Window.partitionBy("home_team").orderBy("match_date", "away_team", "season", "division")


def away_history() -> WindowSpec:
    return Window.partitionBy("away_team").orderBy("match_date", "home_team", "season", "division")


# (output prefix, column) pairs: values "for" and "against" each side.
HOME_SHOTS = [("hs", "home_shots"), ("hsa", "away_shots")]
AWAY_SHOTS = [("as", "away_shots"), ("asa", "home_shots")]
HOME_FORM = [("hg", "home_goals"), ("hga", "away_goals"), ("hs", "home_shots"), ("hsa", "away_shots")]
AWAY_FORM = [("ag", "away_goals"), ("aga", "home_goals"), ("as", "away_shots"), ("asa", "home_shots")]


SIDES = ("home", "away")


def shot_lag_columns(n: int = 6, sides: Sequence[str] = SIDES) -> list:
    """hs_lk, hsa_lk, as_lk, asa_lk for k = 1..n: the k-th earlier match's shots."""
    wh, wa = home_history(), away_history()
    cols = []
    for k in range(1, n + 1):
        for name, src in HOME_SHOTS if "home" in sides else []:
            cols.append(F.lag(src, k).over(wh).alias(f"{name}_l{k}"))
        for name, src in AWAY_SHOTS if "away" in sides else []:
            cols.append(F.lag(src, k).over(wa).alias(f"{name}_l{k}"))
    return cols


def shot_lag_names(n: int = 6) -> list[str]:
    names = []
    for k in range(1, n + 1):
        names += [f"{p}_l{k}" for p, _ in HOME_SHOTS] + [f"{p}_l{k}" for p, _ in AWAY_SHOTS]
    return names


def rolling_form_columns(n: int = 6, include_current: bool = True, sides: Sequence[str] = SIDES) -> list:
    """Trailing means over the side's last ``n`` matches.

    With ``include_current`` the window is the current match and the n-1
    before it (``*_ravg``); otherwise it is the n matches before it
    (``*_ravg_l1``), known before kick-off. Nulls are skipped.
    """
    if include_current:
        lo, hi, suffix = -(n - 1), 0, "_ravg"
    else:
        lo, hi, suffix = -n, -1, "_ravg_l1"
    wh = home_history().rowsBetween(lo, hi)
    wa = away_history().rowsBetween(lo, hi)
    own = [(wh, HOME_FORM)] * ("home" in sides) + [(wa, AWAY_FORM)] * ("away" in sides)
    return [F.avg(F.col(src).cast("double")).over(w).alias(name + suffix) for w, form in own for name, src in form]


def rolling_form_names(include_current: bool = True) -> list[str]:
    suffix = "_ravg" if include_current else "_ravg_l1"
    return [p + suffix for p, _ in HOME_FORM] + [p + suffix for p, _ in AWAY_FORM]


def pair_history() -> WindowSpec:
    """Meetings of one ordered (home, away) pair in date order."""
    return Window.partitionBy("home_team", "away_team").orderBy("match_date", "season", "division")


def meeting_index(matches: DataFrame) -> DataFrame:
    """Add ``meetings`` (matches of the same ordered pair) and ``idx`` (1-based
    position among them by date, then season, then division)."""
    w = pair_history()
    return matches.select(
        "*",
        F.count(F.lit(1)).over(Window.partitionBy("home_team", "away_team")).alias("meetings"),
        F.row_number().over(w).alias("idx"))
