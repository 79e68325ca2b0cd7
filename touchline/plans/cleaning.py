"""From landed lines to one typed, de-duplicated row per match.

The cleaning rules, in the order they reject a line:

1. ``blank``: division, date text and both teams all null or empty;
2. ``no_division``: no division code;
3. ``bad_date``: the date text does not parse;
4. ``no_team``: a team name is missing;
5. ``repeat``: the same (season, division, date, home, away) as a line
   with a smaller (line_no, file_id).

Repeats are found with a window partitioned by the full match key, whose
groups hold a handful of lines each, so no task ever holds a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from touchline.functions.columns import (
    is_blank, matchup_key, normalize_division, normalize_name, parse_day_first_date)
from touchline.session import dealt_out
from touchline.sources.feeds import all_file_lines, current_file_lines

MATCH_KEY = ["season", "division", "match_date", "home_team", "away_team"]
EXCLUDED_SEASONS = ("1920",)

# One bookmaker's prices on the result, and market averages on 2.5 total goals.
PRICE_COLUMNS = ["odds_home", "odds_draw", "odds_away", "bbav_over", "bbav_under"]

CLEAN_COLUMNS = MATCH_KEY + [
    "home_goals", "away_goals", "ht_home_goals", "ht_away_goals", "result",
    "home_shots", "away_shots", "max_over_odds", "max_under_odds", "avg_over_odds",
    "matchup"]


def parse_match_dates(lines: DataFrame) -> DataFrame:
    """One row per distinct (file_id, line_no) with its parsed match date."""
    return (lines.select("file_id", "line_no", "date_text")
            .dropDuplicates(["file_id", "line_no"])
            .withColumn("match_date", parse_day_first_date("date_text")))


def rejection_reason() -> F.Column:
    """First cleaning rule a line breaks (before the repeat test), or null."""
    blank = (is_blank("div") & is_blank("date_text")
             & is_blank("home_team") & is_blank("away_team"))
    return (F.when(blank, F.lit("blank"))
            .when(F.col("division").isNull(), F.lit("no_division"))
            .when(F.col("match_date").isNull(), F.lit("bad_date"))
            .when(F.col("home_team").isNull() | F.col("away_team").isNull(), F.lit("no_team")))


def typed_lines(tagged: DataFrame, *more: F.Column) -> DataFrame:
    """Add the normalized match key, typed values and a rejection reason to lines
    that already carry their file's fields. Each line is judged by itself, so
    the lines may be a stream. ``more`` columns of the lines are kept besides."""
    typed = tagged.select(
        *more,
        "file_id", "line_no", "feed", "season", "file_div", "version", "landed_at",
        "date_text",
        normalize_division("div").alias("division"),
        parse_day_first_date("date_text").alias("match_date"),
        normalize_name("home_team").alias("home_team"),
        normalize_name("away_team").alias("away_team"),
        F.col("fthg").alias("home_goals"), F.col("ftag").alias("away_goals"),
        F.col("hthg").alias("ht_home_goals"), F.col("htag").alias("ht_away_goals"),
        F.col("ftr").alias("result"),
        "home_shots", "away_shots",
        F.coalesce("bbmx_over", "max_over").alias("max_over_odds"),
        F.coalesce("bbmx_under", "max_under").alias("max_under_odds"),
        F.coalesce("bbav_over", "avg_over").alias("avg_over_odds"),
        *PRICE_COLUMNS,
        # raw columns some checks report on
        F.col("div"), F.col("home_team").alias("raw_home_team"),
        F.col("away_team").alias("raw_away_team"))
    return typed.withColumn("reason", rejection_reason())


def keyed_lines(tagged: DataFrame, key_scope: Sequence[str] = (), more: Sequence[F.Column] = ()) -> DataFrame:
    """``typed_lines`` with the repeat test.

    ``key_scope`` adds columns (such as ``file_id``) within which repeats are
    judged; by default a repeat may sit in any file.
    """
    typed = typed_lines(tagged, *more)
    # Valid lines group by their match key. A rejected line forms its own
    # group (its line id joins the partition key), so the many lines with
    # empty keys never pile up in one task.
    rejected = F.col("reason").isNotNull()
    w = Window.partitionBy(*key_scope, *MATCH_KEY,
                           F.when(rejected, F.col("file_id")), F.when(rejected, F.col("line_no")))
    order = F.struct("line_no", "file_id")
    return (typed
            .withColumn("first_of_key", ~rejected & (F.min(order).over(w) == order))
            .withColumn("rn", F.row_number().over(w.orderBy("line_no", "file_id"))))


def _clean_select(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        *MATCH_KEY, "home_goals", "away_goals", "ht_home_goals", "ht_away_goals", "result",
        "home_shots", "away_shots", "max_over_odds", "max_under_odds", "avg_over_odds",
        matchup_key("home_team", "away_team").alias("matchup"))


def _kept_lines(lines: DataFrame, files: DataFrame, exclude_seasons: Sequence[str]) -> DataFrame:
    files = files.where(~F.col("season").isin(*exclude_seasons)) if exclude_seasons else files
    keyed = keyed_lines(current_file_lines(lines, files))
    return keyed.where(F.col("reason").isNull() & (F.col("rn") == 1))


def clean_matches(lines: DataFrame, files: DataFrame,
                  exclude_seasons: Sequence[str] = EXCLUDED_SEASONS) -> DataFrame:
    """One typed row per match from the current file of each season and division.

    Team names are canonical (trimmed, single-spaced, upper case), the
    division is upper case, odds take the pre-1920 column name and fall back
    to the later one. Of repeated lines the one with the smallest line
    number is kept. Goals, shots and odds stay null when missing.
    """
    return _clean_select(_kept_lines(lines, files, exclude_seasons))


def valid_lines(tagged: DataFrame, *more: F.Column) -> DataFrame:
    """``typed_lines`` without the rejected ones. ``more`` columns may use ``day``, the
    parsed match date, besides those of the lines."""
    named = tagged.where(~is_blank("div") & ~is_blank("home_team") & ~is_blank("away_team"))
    # A filter on the parsed date would parse it twice; exploding leaves lines without one behind.
    dated = named.select("*", F.explode(F.array_compact(F.array(parse_day_first_date("date_text")))).alias("day"))
    return typed_lines(dated, F.col("day"), *more).drop("match_date").withColumnRenamed("day", "match_date")


def matches_by_home_club(lines: DataFrame, files: DataFrame, parts: int,
                         exclude_seasons: Sequence[str] = EXCLUDED_SEASONS) -> DataFrame:
    """The matches of ``clean_matches``, dealt to ``parts`` partitions by their home club.

    Lines are dealt out once, for finding repeats and for whatever follows by home club;
    only columns that are used later move. Rejected lines stay behind.
    """
    files = files.where(~F.col("season").isin(*exclude_seasons)) if exclude_seasons else files
    dealt = valid_lines(current_file_lines(lines, files)).repartition(parts, "home_team")
    first = Window.partitionBy("home_team", "match_date", "away_team", "season", "division").orderBy("line_no", "file_id")
    return _clean_select(dealt.withColumn("rn", F.row_number().over(first)).where("rn = 1"))


def priced_matches(lines: DataFrame, files: DataFrame,
                   exclude_seasons: Sequence[str] = EXCLUDED_SEASONS) -> DataFrame:
    """The matches of ``clean_matches`` with their goals and, from the line kept
    for each, the prices as the file gives them."""
    return _kept_lines(lines, files, exclude_seasons).select(
        *MATCH_KEY, "home_goals", "away_goals", *PRICE_COLUMNS)


def quarantine_bad_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every distinct line of a current file that cleaning rejects, with the
    first rule it breaks. Exact copies of a kept line are not repeats."""
    keyed = keyed_lines(current_file_lines(lines, files))
    flagged = keyed.withColumn(
        "reason", F.coalesce("reason", F.when(~F.col("first_of_key"), F.lit("repeat"))))
    return (flagged.where(F.col("reason").isNotNull())
            .select("file_id", "line_no", "reason", "date_text", "div")
            .dropDuplicates(["file_id", "line_no"]))


DROP_REASONS = ("blank", "no_division", "bad_date", "no_team", "repeat", "copy", "excluded_season")


def write_clean_matches(lines: DataFrame, files: DataFrame, path: str,
                        exclude_seasons: Sequence[str] = EXCLUDED_SEASONS) -> DataFrame:
    """Write the table of ``clean_matches`` to ``path`` and return the lines of current
    files that it drops, counted per ``reason``.

    Lines are read and judged once: the counts are taken while the table is written.
    Exact copies of a kept line count as ``copy``; lines of an excluded season that pass
    every other rule count as ``excluded_season``.
    """
    reason = F.coalesce(
        "reason",
        F.when(~F.col("first_of_key"), F.lit("repeat")),
        F.when(F.col("rn") > 1, F.lit("copy")),
        F.when(F.col("season").isin(*exclude_seasons), F.lit("excluded_season")))
    dropped = Observation("dropped_lines")
    judged = (keyed_lines(current_file_lines(lines, files)).withColumn("reason", reason)
              .observe(dropped, *[F.count_if(F.col("reason") == r).alias(r) for r in DROP_REASONS]))
    _clean_select(judged.where(F.col("reason").isNull())).write.mode("overwrite").parquet(path)
    return lines.sparkSession.createDataFrame(
        [(r, n) for r, n in dropped.get.items() if n], "reason string, lines bigint")


def file_matches(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Valid lines of every landed file (all versions, all seasons); repeats within one
    file keep the smallest line number. Lines are dealt out by match, so windows over a
    match's lines need no further shuffle."""
    first = Window.partitionBy(*MATCH_KEY, "file_id").orderBy("line_no")
    return (dealt_out(valid_lines(all_file_lines(lines, files)), lines, *MATCH_KEY)
            .withColumn("rn", F.row_number().over(first)).where("rn = 1"))


def drop_sparse_columns(lines: DataFrame, files: DataFrame, max_null_share: float = 0.2,
                        exclude_seasons: Sequence[str] = EXCLUDED_SEASONS) -> DataFrame:
    """Which raw columns the cleaned data keeps: share of nulls at most
    ``max_null_share`` after the row filters and repeat removal.

    The lines are read once, and one aggregation gives all counts; empty strings are values.
    """
    files = files.where(~F.col("season").isin(*exclude_seasons)) if exclude_seasons else files
    raw_cols = [c for c in lines.columns if c not in ("file_id", "line_no")]
    tagged = current_file_lines(lines, files)
    kept_lines = (keyed_lines(tagged, more=[F.struct(*raw_cols).alias("raw")])
                  .where(F.col("reason").isNull() & (F.col("rn") == 1)).select("raw.*"))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(c) for c in raw_cols]
    counts = kept_lines.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in raw_cols)
    long = counts.selectExpr("__rows as rows", f"stack({len(raw_cols)}, {stack}) as (column_name, nulls)")
    share = F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double"))
    return long.select("column_name", "rows", "nulls", share.alias("share"),
                       (F.coalesce(share, F.lit(0.0)) <= max_null_share).alias("kept"))


def team_name_variants(lines: DataFrame) -> DataFrame:
    """Spellings of each club name that differ only in case or white space.

    Each line contributes its home and its away name. Groups are spellings
    of one club, so the collected sets stay small.
    """
    sides = lines.select(F.explode(F.array("home_team", "away_team")).alias("raw"))
    sides = sides.where(F.col("raw").isNotNull()).withColumn("canonical", normalize_name("raw"))
    per_spelling = sides.groupBy("canonical", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (per_spelling.where(F.col("canonical").isNotNull())
            .groupBy("canonical")
            .agg(F.array_sort(F.collect_list("raw")).alias("variants"),
                 F.sum("n").alias("lines"))
            .where(F.size("variants") > 1))
