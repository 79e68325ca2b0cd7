"""Prices on matches: outliers against the market, and how well odds foretell results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import money, normalize_division, normalize_name, total_goals
from touchline.plans.cleaning import MATCH_KEY


def _finite_above(price: str, bound: float) -> Column:
    """The price if it is a finite number above ``bound``, else null."""
    p = F.col(price)
    return F.when((p > bound) & (p < math.inf), p)


def latest_market_odds(market_odds: DataFrame) -> DataFrame:
    """One row per priced match: the averages of its latest pricing, nulls included."""
    return (market_odds
            .select("season", normalize_division("div").alias("division"), "match_date",
                    normalize_name("home_team").alias("home_team"),
                    normalize_name("away_team").alias("away_team"),
                    "odds_id", "avg_home", "avg_draw", "avg_away")
            .groupBy(*MATCH_KEY)
            .agg(F.max_by(F.struct("avg_home", "avg_draw", "avg_away"), "odds_id").alias("market"))
            .select(*MATCH_KEY, "market.*"))


def odds_drift(priced: DataFrame, market_odds: DataFrame) -> DataFrame:
    """How far one bookmaker's result odds sit from the market average, per match.

    A drift of 0.1 is a price 10% above the market. It is null without a market
    row or where either price is not a finite number above 0. ``max_drift`` is the
    largest distance in either direction.
    """
    m = priced.join(latest_market_odds(market_odds), MATCH_KEY, "left")
    drifts = {f"{bet}_drift": _finite_above(f"odds_{bet}", 0) / _finite_above(f"avg_{bet}", 0) - 1
              for bet in ("home", "draw", "away")}
    return (m.select(*MATCH_KEY, *[d.alias(name) for name, d in drifts.items()])
            .withColumn("max_drift", F.greatest(*[F.abs(name) for name in drifts])))


def market_calibration(priced: DataFrame) -> DataFrame:
    """Wins and returns of one-unit bets per bet type and implied percentage.

    Each match with a known score gives up to five bets; a price that is not a
    finite number above 1 gives none. The implied percentage is 100 / price,
    rounded half to even. Returns are summed as exact decimals.
    """
    home, away, total = F.col("home_goals"), F.col("away_goals"), total_goals()
    outcomes = [("home", "odds_home", home > away), ("draw", "odds_draw", home == away),
                ("away", "odds_away", home < away), ("over", "bbav_over", total > 2.5),
                ("under", "bbav_under", total < 2.5)]
    bets = F.array(*[F.struct(F.lit(bet).alias("bet"), _finite_above(price, 1).alias("price"),
                              won.alias("won")) for bet, price, won in outcomes])
    placed = (priced.where(home.isNotNull() & away.isNotNull())
              .select(F.inline(bets)).where(F.col("price").isNotNull()))
    return (placed.groupBy("bet", F.rint(100 / F.col("price")).cast("int").alias("implied_pct"))
            .agg(F.count(F.lit(1)).alias("bets"), F.count_if("won").alias("wins"),
                 F.sum(F.when(F.col("won"), money("price")).otherwise(0)).cast("double").alias("returned"))
            .select("bet", "implied_pct", "bets", "wins",
                    (F.col("wins") / F.col("bets")).alias("win_share"), "returned",
                    (F.col("returned") / F.col("bets")).alias("return_per_unit")))


def outlier_odds_ledger(priced: DataFrame, market_odds: DataFrame) -> DataFrame:
    """One-unit bets on every result that the bookmaker prices above the market's fair odds.

    The fair chance of a result is its share of the market's implied chances. ``edge``
    is what a bet gains on average if that chance is right, and bets have one above 0.
    Matches with an unknown score or without all three market averages give no bets.
    """
    m = (priced.where("home_goals is not null and away_goals is not null")
         .join(latest_market_odds(market_odds), MATCH_KEY))
    chance = {bet: 1 / _finite_above(f"avg_{bet}", 0) for bet in ("home", "draw", "away")}
    whole = chance["home"] + chance["draw"] + chance["away"]
    home, away = F.col("home_goals"), F.col("away_goals")
    won = {"home": home > away, "draw": home == away, "away": home < away}
    bets = F.array(*[F.struct(
        F.lit(bet).alias("bet"), _finite_above(f"odds_{bet}", 0).alias("odds"),
        F.round(chance[bet] / whole * _finite_above(f"odds_{bet}", 0) - 1, 6).alias("edge"),
        won[bet].alias("won")) for bet in won])
    return m.select(*MATCH_KEY, F.inline(bets)).where("edge > 0")


def daily_balance(ledger: DataFrame) -> DataFrame:
    """Bets, returns and the running balance for each day with a bet.

    ``drawdown`` is how far the balance stands below its highest value so far, the
    start at 0 included. Money is summed as exact decimals.
    """
    days = ledger.groupBy("match_date").agg(
        F.count(F.lit(1)).alias("bets"), F.count_if("won").alias("won"),
        F.sum(F.when(F.col("won"), money("odds")).otherwise(0)).alias("returned"))
    # One row a day by now, so a single ordered window holds no more than the calendar.
    so_far = Window.orderBy("match_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (days.withColumn("profit", F.col("returned") - F.col("bets"))
            .withColumn("balance", F.sum("profit").over(so_far))
            .withColumn("drawdown", F.greatest(F.max("balance").over(so_far), F.lit(0)) - F.col("balance")))
    return days.select("match_date", "bets", "won", *[
        F.bround(c, 2).cast("double").alias(c) for c in ("returned", "profit", "balance", "drawdown")])


_MARKET_BETS = [("home", "odds_home", "fthg > ftag"), ("draw", "odds_draw", "fthg = ftag"),
                ("away", "odds_away", "fthg < ftag"), ("over", "bbav_over", "fthg + ftag >= 3"),
                ("under", "bbav_under", "fthg + ftag <= 2")]

# The statements read ``ranked``, the typed lines numbered within their match.
_WITH_MARKET = """
  FROM ranked r LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY season, upper(trim(div)), match_date,
        upper(regexp_replace(trim(home_team), '\\s+', ' ', 'g')),
        upper(regexp_replace(trim(away_team), '\\s+', ' ', 'g')) ORDER BY odds_id DESC) AS pricing
    FROM market_odds) o
  ON o.pricing = 1 AND o.season = r.season AND upper(trim(o.div)) = r.division
     AND o.match_date = r.match_date
     AND upper(regexp_replace(trim(o.home_team), '\\s+', ' ', 'g')) = r.home_n
     AND upper(regexp_replace(trim(o.away_team), '\\s+', ' ', 'g')) = r.away_n
"""

ODDS_DRIFT_SQL = """
SELECT season, division, match_date, home_team, away_team, home_drift, draw_drift, away_drift,
       greatest(abs(home_drift), abs(draw_drift), abs(away_drift)) AS max_drift
FROM (
  SELECT r.season, r.division, r.match_date, r.home_n AS home_team, r.away_n AS away_team,
""" + ",\n".join(
    f"         CASE WHEN odds_{b} > 0 AND isfinite(odds_{b}) AND avg_{b} > 0 AND isfinite(avg_{b})"
    f" THEN odds_{b} / avg_{b} - 1 END AS {b}_drift" for b in ("home", "draw", "away")) + _WITH_MARKET + "  WHERE r.rn = 1)"

MARKET_CALIBRATION_SQL = """
SELECT bet, CAST(round_even(100 / price, 0) AS INT) AS implied_pct, count(*) AS bets,
       count(*) FILTER (WHERE won) AS wins, count(*) FILTER (WHERE won) / count(*) AS win_share,
       CAST(coalesce(sum(CAST(price AS DECIMAL(20, 4))) FILTER (WHERE won), 0) AS DOUBLE) AS returned,
       CAST(coalesce(sum(CAST(price AS DECIMAL(20, 4))) FILTER (WHERE won), 0) AS DOUBLE) / count(*) AS return_per_unit
FROM (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{bet}' AS bet, {price} AS price, {won} AS won FROM ranked"
    f" WHERE rn = 1 AND fthg IS NOT NULL AND ftag IS NOT NULL" for bet, price, won in _MARKET_BETS) + """
) WHERE price > 1 AND isfinite(price) GROUP BY bet, implied_pct
"""

_OUTLIER_BETS = "\n  UNION ALL\n".join(f"""  SELECT match_date, odds_{bet} AS price, {won} AS won, round(
    odds_{bet} / avg_{bet} / (1 / avg_home + 1 / avg_draw + 1 / avg_away) - 1, 6) AS edge FROM open_prices
  WHERE isfinite(odds_{bet})""" for bet, _, won in _MARKET_BETS[:3])

OUTLIER_ODDS_BACKTEST_SQL = """,
open_prices AS (SELECT r.*, o.avg_home, o.avg_draw, o.avg_away""" + _WITH_MARKET + """
  WHERE r.rn = 1 AND fthg IS NOT NULL AND ftag IS NOT NULL AND avg_home > 0 AND isfinite(avg_home)
    AND avg_draw > 0 AND isfinite(avg_draw) AND avg_away > 0 AND isfinite(avg_away)),
days AS (SELECT match_date, count(*) AS bets, count(*) FILTER (WHERE won) AS won,
                coalesce(sum(CAST(price AS DECIMAL(20, 4))) FILTER (WHERE won), 0) AS returned
         FROM (""" + _OUTLIER_BETS + """) WHERE edge > 0 GROUP BY match_date),
run AS (SELECT *, (SELECT sum(d.returned - d.bets) FROM days d WHERE d.match_date <= days.match_date) AS balance FROM days)
SELECT match_date, bets, won, CAST(round_even(returned, 2) AS DOUBLE) AS returned,
       CAST(round_even(returned - bets, 2) AS DOUBLE) AS profit, CAST(round_even(balance, 2) AS DOUBLE) AS balance,
       CAST(round_even(greatest(0, max(balance) OVER (ORDER BY match_date)) - balance, 2) AS DOUBLE) AS drawdown
FROM run
"""
