"""Column builders: each returns a Spark ``Column`` made of built-in functions.

They stay inside whole-stage code generation; none calls Python per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years from this value up to 99 belong to the 1900s, lower ones
# to the 2000s (the usual century pivot for day-first match dates).
CENTURY_PIVOT = 69

# Goal bands on total goals: upper bound of each band and its label.
GOAL_BANDS = [(2, "lt2.5"), (5, "gt2.5 to lt5.5"), (50, "gt5.5")]

# Division-change levels in their natural order, and the orthogonal
# polynomial contrasts of a three-level ordered factor (linear, quadratic).
DIV_CHANGE_LEVELS = ["Up", "None", "Down"]
LINEAR_CONTRAST = [-1 / math.sqrt(2), 0.0, 1 / math.sqrt(2)]
QUADRATIC_CONTRAST = [1 / math.sqrt(6), -2 / math.sqrt(6), 1 / math.sqrt(6)]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters trimmed from text and collapsed inside names.
WHITESPACE = " \t\n\r\f\u000b"


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space (not only blanks)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    """Null for null, empty or all-white-space text; otherwise the trimmed text."""
    return F.nullif(trim_ws(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True when the text is null, empty or only white space."""
    return blank_to_null(c).isNull()


def _collapse_spaces(t: Column) -> Column:
    """Turn inner white-space runs into one space; the regular expression
    runs only on the few values that need it."""
    needs = t.contains("  ")
    for ch in WHITESPACE[1:]:
        needs = needs | t.contains(ch)
    return F.when(needs, F.regexp_replace(t, r"\s+", " ")).otherwise(t)


def normalize_name(c: str | Column) -> Column:
    """Canonical club name: trimmed, inner white-space runs made one space,
    upper-cased with Unicode rules. Blank names become null."""
    return F.upper(_collapse_spaces(blank_to_null(c)))


def normalize_division(c: str | Column) -> Column:
    """Division code upper-cased; blank codes become null."""
    return F.upper(blank_to_null(c))


def matchup_key(home: str | Column, away: str | Column) -> Column:
    """Directional pairing label ``HOMEvAWAY`` with spaces turned into ``_``."""
    return F.translate(F.concat(col_(home), F.lit("v"), col_(away)), " ", "_")


def _all_digits(t: Column, lengths: Sequence[int]) -> Column:
    return (F.length(t).isin(*lengths) & (F.translate(t, "0123456789", "") == F.lit("")))


def parse_day_first_date(text: str | Column) -> Column:
    """Parse ``d/m/yy`` or ``d/m/yyyy`` text into a date; null when unreadable.

    White space around the text is ignored. Two-digit years at or above the
    century pivot mean 19yy, lower ones 20yy. Impossible calendar dates
    (31/02) give null rather than an error. Splitting and digit checks avoid
    regular expressions, which dominate the cost of cleaning.
    """
    parts = F.split(trim_ws(text), "/")
    day, month, year_txt = (F.get(parts, F.lit(i)) for i in range(3))
    ok = ((F.size(parts) == 3) & _all_digits(day, (1, 2)) & _all_digits(month, (1, 2))
          & _all_digits(year_txt, (2, 4)))
    yy = year_txt.cast("int")
    year = (F.when(F.length(year_txt) == 4, yy)
            .when(yy >= CENTURY_PIVOT, yy + 1900)
            .otherwise(yy + 2000))
    stamp = F.try_make_timestamp_ntz(year, month.cast("int"), day.cast("int"),
                                     F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, F.to_date(stamp))


_TIME_RE = r"^(\d{1,2}):(\d{2})$"


def kickoff_timestamp(match_date: str | Column, time_text: str | Column,
                      has_time_column: Column, default_hour: int = 15) -> Column:
    """Match date at its kick-off time, without time zone.

    Files whose header has no time column kick off at ``default_hour``:00.
    Otherwise the ``HH:MM`` text is used; a null or unreadable time gives null.
    """
    d = col_(match_date)
    t = trim_ws(time_text)
    hour = F.regexp_extract(t, _TIME_RE, 1).cast("int")
    minute = F.regexp_extract(t, _TIME_RE, 2).cast("int")
    at_time = F.when(
        t.rlike(_TIME_RE),
        F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hour, minute, F.lit(0)))
    at_default = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                      F.lit(default_hour), F.lit(0), F.lit(0))
    return F.when(d.isNotNull(), F.when(has_time_column, at_time).otherwise(at_default))


def match_points(scored: str | Column, conceded: str | Column,
                 win: int = 3, draw: int = 1, loss: int = 0) -> Column:
    """Points for one side of a match; null when either score is null."""
    s, c = col_(scored), col_(conceded)
    return (F.when(s > c, F.lit(win)).when(s == c, F.lit(draw)).when(s < c, F.lit(loss)))


def total_goals(home: str | Column = "home_goals", away: str | Column = "away_goals") -> Column:
    return col_(home) + col_(away)


def goal_line_flag(total: str | Column, k: int) -> Column:
    """1 when total goals exceed k + 0.5, else 0; null for a null total."""
    return (col_(total) > F.lit(k + 0.5)).cast("int")


def goal_band(total: str | Column) -> Column:
    """Band label of a total; null above the last band or for null totals."""
    t = col_(total)
    expr = None
    lower = -1
    for upper, label in GOAL_BANDS:
        cond = (t > lower) & (t <= upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = upper
    return expr


def settle_bet(won: Column, odds: str | Column, stake: float = 1.0) -> Column:
    """Return of a bet: odds times stake if won, 0 if lost.

    A winning bet with null odds, or an unknown outcome, returns null.
    """
    return F.when(won, col_(odds) * F.lit(stake)).when(~won, F.lit(0.0))


def round_half_even(c: str | Column, places: int) -> Column:
    """Round exact decimal halves to even and return a double."""
    return F.bround(col_(c), places).cast("double")


def money(c: str | Column) -> Column:
    """Cast a decimal-odds or money value to an exact decimal for summing."""
    return col_(c).cast("decimal(20,4)")


def exact_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half-to-even with decimal arithmetic; null on /0."""
    n = col_(num).cast("decimal(24,6)")
    d = col_(den).cast("decimal(24,6)")
    return F.bround(F.try_divide(n, d), places).cast("double")


def implied_probability(odds: str | Column, places: int = 2) -> Column:
    """Market probability ``1 / odds`` rounded half-to-even; null for null or 0 odds.

    The odds are treated as the decimals they are written as, so 1/1.6 is
    exactly 0.625 and rounds to 0.62.
    """
    o = col_(odds).cast("decimal(20,6)")
    return F.bround(F.try_divide(F.lit(1).cast("decimal(20,6)"), F.nullif(o, F.lit(0))),
                    places).cast("double")


def yes_no(flag: Column) -> Column:
    """'Y' for true, 'N' for false, null for null."""
    return F.when(flag, F.lit("Y")).when(~flag, F.lit("N"))


def ordinal(c: str | Column, levels: Sequence[str]) -> Column:
    """1-based position of a label among ordered levels; null when unknown."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), col_(c)),
                    F.lit(0)).cast("int")


def contrast(c: str | Column, levels: Sequence[str], weights: Sequence[float]) -> Column:
    """Map each level of an ordered factor to its contrast weight."""
    expr = None
    for level, w in zip(levels, weights):
        cond = col_(c) == F.lit(level)
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    return expr


def season_start_year(season: str | Column) -> Column:
    """First calendar year of a season label such as ``1011`` (2010-11)."""
    return F.substring(col_(season), 1, 2).cast("int") + 2000


def season_label(start_year: str | Column) -> Column:
    """Season label from its first year: 2010 gives ``1011``."""
    y = col_(start_year)
    return F.concat(F.lpad((y % 100).cast("string"), 2, "0"),
                    F.lpad(((y + 1) % 100).cast("string"), 2, "0"))


def division_move(prev_tier: str | Column, tier: str | Column) -> Column:
    """'Up' to a smaller tier number, 'Down' to a larger one, else 'None'."""
    p, t = col_(prev_tier), col_(tier)
    return F.when(p > t, F.lit("Up")).when(p < t, F.lit("Down")).otherwise(F.lit("None"))
