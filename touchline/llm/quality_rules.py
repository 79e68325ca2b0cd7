"""Quality rules by weak supervision.

Rules over text statistics vote for or against a text, or abstain. Expectation-
maximisation estimates from all documents how often each rule votes on good and on
bad texts; a document stays if its posterior probability of being good is high enough,
so one mistaken rule does not throw it out, as it would if all rules had to pass.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text_statistics import with_text_statistics
from touchline.session import stored

# How often a rule fires on bad and on good texts, to start from. A bad text breaks
# few rules, but seldom looks ordinary in every respect.
_SPEAKS_AGAINST, _SPEAKS_FOR = (0.25, 0.01), (0.1, 0.9)
# Share of good texts assumed; estimated too, a corpus with few bad texts would talk itself out of them.
GOOD_SHARE = 0.9


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, tuple[Column, tuple[float, float]]]:
    """Each rule's condition, on which it votes, and its first rates. Where the
    condition does not hold, the rule abstains."""
    symbols, shouts = _share("n_symbols", "word_chars"), _share("n_shouts", "n_words")
    capitals, repeats = _share("n_capital_runs", "n_words"), _share("n_repeat_words", "n_words")
    lines, letters = _share("n_dup_lines", "n_lines"), _share("word_chars", "n_words")
    ordinary = (symbols < 0.02) & (shouts < 0.02) & (capitals < 0.1) & (repeats < 0.1) & letters.between(2, 15)
    return {
        "many_symbols": (symbols > 0.05, _SPEAKS_AGAINST),
        "shouting": (shouts > 0.1, _SPEAKS_AGAINST),
        "capitals": (capitals > 0.3, _SPEAKS_AGAINST),
        "repeated_words": (repeats > 0.2, _SPEAKS_AGAINST),
        "repeated_lines": ((lines > 0.5) & (F.col("n_lines") > 3), _SPEAKS_AGAINST),
        "odd_word_length": (~letters.between(2, 20), _SPEAKS_AGAINST),
        "ordinary": (ordinary, _SPEAKS_FOR),
    }


def _log_ratio(rates: tuple[float, float]) -> float:
    """What a vote adds to the log odds that a text is good."""
    return log(rates[1] / rates[0])


def fit_votes(voted: DataFrame, first_rates: dict[str, tuple[float, float]], rounds: int = 50) -> Column:
    """Probability that a row is good, given which rules voted on it.

    ``voted`` has a boolean column per rule. Spark counts the rows by pattern of
    votes; the estimation runs over those counts, at most 2 ** rules of them.
    """
    names = list(first_rates)
    patterns = [([name for name in names if row[name]], row["n"])
                for row in voted.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).orderBy(*names).collect()]
    rates, prior_odds = first_rates, log(GOOD_SHARE / (1 - GOOD_SHARE))
    for _ in range(rounds):
        # One row's weight of the first rates keeps rules usable that few rows inform.
        bad, good = 1.0, 1.0
        fired = {name: list(first_rates[name]) for name in names}
        for voting, count in patterns:
            if voting:
                odds = prior_odds + sum(_log_ratio(rates[name]) for name in voting)
                share = 1 / (1 + exp(-odds))
                bad, good = bad + count * (1 - share), good + count * share
                for name in voting:
                    fired[name][0] += count * (1 - share)
                    fired[name][1] += count * share
        rates = {name: (fired[name][0] / bad, fired[name][1] / good) for name in names}
    odds = reduce(lambda total, name: total + F.when(F.col(name), _log_ratio(rates[name])).otherwise(0.0),
                  names, F.lit(prior_odds))
    return 1 / (1 + F.exp(-odds))


def judge_quality(documents: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Statistics and verdict per input row.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 10 words, or more than a fifth of
    them in repeated 5-word windows), ``kept`` (not base_failed, and good with
    ``least_probability``) and ``good_probability``. Null, empty and blank texts have
    no words and fail. Repeated rows get equal results, other columns are ignored
    and an empty table gives an empty result.
    """
    voting = rules()
    voted = stored(with_text_statistics(documents).withColumns({
        rule: F.coalesce(condition, F.lit(False)) for rule, (condition, _) in voting.items()}), "voted")
    first_rates = {rule: rates for rule, (_, rates) in voting.items()}
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (voted.withColumn("good_probability", fit_votes(voted, first_rates))
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.col("good_probability") >= least_probability)).alias("kept"),
                    "good_probability"))


def judged_documents(spark, folder: str) -> DataFrame:
    """Judge all documents of a corpus."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
