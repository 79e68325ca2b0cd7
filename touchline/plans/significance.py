"""Whether betting rules beat chance, allowing for how many rules were tried."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import money
from touchline.plans.cleaning import MATCH_KEY

# A chance estimated from 5,000 reshuffles is off by 0.03 less than once in 10,000 times.
SHUFFLES, BLOCK = 5_000, 250
# Profits that are put in order at once; few enough for a processor's cache.
PIECE = 1 << 16


def league_bets(bets: DataFrame, profits: DataFrame) -> DataFrame:
    """One row per season and division with bets: its profits in 1/10,000 and how often
    each occurs, and the sets of rules that share matches, with the number of matches.
    Its size depends on the number of prices and rules, not of matches."""
    league = ["season", "division"]
    sets = (bets.groupBy(*MATCH_KEY).agg(F.sort_array(F.collect_set("rule")).alias("rules"))
            .groupBy(*league, "rules").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*league).agg(F.sort_array(F.collect_list(F.struct("n", "rules")), asc=False).alias("sets")))
    values = (profits.where("profit is not null")
              .groupBy(*league, (money("profit") * 10_000).cast("long").alias("units")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*league).agg(F.sort_array(F.collect_list(F.struct("units", "n"))).alias("values")))
    return sets.join(values, league).select(
        *league, F.col("values.units").alias("units"), F.col("values.n").alias("counts"),
        F.col("sets.n").alias("places"), F.col("sets.rules").alias("rules"))


def dealt_sums(random: np.random.Generator, units: np.ndarray, counts: np.ndarray, places: np.ndarray,
               shuffles: int, piece: int = PIECE) -> np.ndarray:
    """Deal profits out at random and add up what each group of places gets, one row a shuffle.

    ``units`` occur ``counts`` times. A league of more than ``piece`` matches is dealt out
    in pieces: first how many of each profit a piece gets, then their order within it.
    """
    total, sums = int(counts.sum()), np.zeros((shuffles, len(places)))
    starts = np.cumsum(places) - places
    if total <= piece:
        step = max(1, piece // total)
        for at in range(0, shuffles, step):
            dealt = random.permuted(np.tile(np.repeat(units, counts), (min(step, shuffles - at), 1)), axis=1)
            sums[at:at + step] = np.add.reduceat(dealt[:, :int(places.sum())], starts, axis=1)
        return sums
    cuts = [0]
    for group in range(1, len(places)):
        if starts[group] + places[group] - starts[cuts[-1]] > piece:
            cuts.append(group)
    for row in sums:
        left = counts.copy()
        for first, last in zip(cuts, [*cuts[1:], len(places)]):
            drawn = random.multivariate_hypergeometric(left, int(places[first:last].sum()), method="marginals")
            left -= drawn
            if last - first == 1:
                row[first] = drawn @ units
            else:
                dealt = np.repeat(units, drawn)
                random.shuffle(dealt)
                row[first:last] = np.add.reduceat(dealt, starts[first:last] - starts[first])
    return sums


def chances_by_reshuffling(bets: DataFrame, profits: DataFrame, totals: Sequence[float | None],
                           shuffles: int = SHUFFLES) -> DataFrame:
    """How often chance does as well as each rule: ``rule``, ``p_alone`` and ``p_any``.

    ``bets`` has the match keys each ``rule`` (0, 1, ...) bets on, all of known profit,
    ``profits`` the ``profit`` of that bet for every match, and ``totals`` each rule's real
    profit, null for a rule without bets, which gets no row. A reshuffle deals the known
    profits of a season and division out anew among its matches, for all rules at once.
    ``p_alone`` is the share of reshuffles that give the rule at least its real profit,
    ``p_any`` the share that give it to any rule.

    Tasks share out the leagues and blocks of reshuffles. Each task adds up what it
    deals, so what is shuffled depends on the number of tasks, not of matches.
    """
    size, blocks = len(totals), -(-shuffles // BLOCK)
    used = np.array([total is not None for total in totals])
    real = np.rint([100 * (total or 0) for total in totals])

    def reshuffle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for season, division, units, counts, places, rules, block in frame.itertuples(index=False):
                taken = np.zeros((len(rules), size))
                for row, own in enumerate(rules):
                    taken[row, own] = 1
                random = np.random.default_rng([zlib.crc32(f"{season}|{division}".encode()), block])
                dealt = dealt_sums(random, np.array(units), np.array(counts), np.array(places), BLOCK) @ taken
                sums[block] = sums.get(block, 0) + dealt
        yield pd.DataFrame({"block": list(sums), "sums": [block.ravel() for block in sums.values()]})

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        # Profits are compared in hundredths, exact halves rounded to even.
        profit = np.rint(frame["sums"].sum().reshape(BLOCK, size) / 100)
        best = profit[:, used].max(axis=1, keepdims=True)
        return pd.DataFrame({"rule": np.flatnonzero(used), "alone": (profit >= real).sum(axis=0)[used],
                             "any": (best >= real).sum(axis=0)[used]})

    share = lambda count: F.sum(count) / F.lit(float(blocks * BLOCK))
    # The rows are few and small but take long, so their number of tasks is fixed.
    tasks = int(bets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (league_bets(bets, profits)
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .repartition(tasks, "season", "division", "block")
            .mapInPandas(reshuffle, "block int, sums array<double>")
            .groupBy("block").applyInPandas(compare, "rule int, alone long, any long")
            .groupBy("rule").agg(share("alone").alias("p_alone"), share("any").alias("p_any")))
