"""Landed files: versions, headers and the lines that belong to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import is_blank, season_label
from touchline.sources.tables import HEADER_COLUMNS

FILE_FIELDS = ["feed", "season", "file_div", "version", "landed_at"]


def latest_file_versions(files: DataFrame) -> DataFrame:
    """The current file of each (feed, season, div).

    The current file has the highest version; ties go to the later
    ``landed_at``, then the larger ``file_id``. ``files`` counts every landed
    file of the group. One aggregation with map-side partial maxima.
    """
    best = F.max(F.struct("version", "landed_at", "file_id"))
    return (files.groupBy("feed", "season", "div")
            .agg(best.alias("cur"), F.count(F.lit(1)).alias("files"))
            .select("feed", "season", "div",
                    F.col("cur.file_id").alias("file_id"),
                    F.col("cur.version").alias("version"),
                    F.col("cur.landed_at").alias("landed_at"),
                    "files"))


def file_attributes(files: DataFrame) -> DataFrame:
    """Per-file fields carried onto its lines, plus whether it sends a time."""
    return files.select(
        "file_id", "feed", "season", F.col("div").alias("file_div"), "version",
        "landed_at", "header",
        F.array_contains("header", "Time").alias("has_time_column"))


def current_file_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of current files only, tagged with their file's fields.

    The file table is tiny next to the lines; adaptive execution broadcasts
    it once its runtime size is known, so the lines are never shuffled here.
    """
    current = latest_file_versions(files).select("file_id")
    attrs = file_attributes(files).join(current, "file_id", "left_semi")
    return lines.join(attrs, "file_id", "inner")


def all_file_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every line of every landed file (all versions), tagged with file fields."""
    return lines.join(file_attributes(files), "file_id", "inner")


def header_mask(header_col: str = "header") -> dict[str, F.Column]:
    """Per line column, the condition that its file's header carries it.

    A line whose file has no header on record keeps its values.
    """
    h = F.col(header_col)
    return {col: h.isNull() | F.array_contains(h, name) for name, col in HEADER_COLUMNS.items()}


def ingest_season_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Every landed line with its file's season, division, version and feed.

    Values follow column names: each file's header decides which columns it
    carries, and a column the header lacks is null for that file's lines,
    whatever order the header lists its columns in. Lines whose file is not
    on record keep their values and get null file fields. Nothing is
    trimmed, re-cased or re-typed.
    """
    attrs = files.select("file_id", "feed", "season", F.col("div").alias("file_div"),
                         "version", "landed_at", "header")
    joined = lines.join(attrs, "file_id", "left")
    mask = header_mask()
    line_cols = [c for c in lines.columns if c not in ("file_id", "line_no")]
    cols = [F.col("file_id"), F.col("line_no")] + [F.col(c) for c in FILE_FIELDS]
    for c in line_cols:
        cols.append(F.when(mask[c], F.col(c)).alias(c) if c in mask else F.col(c))
    return joined.select(*cols)


def header_drift(files: DataFrame) -> DataFrame:
    """Per file and per column name seen in any header: position and presence.

    All names form one array in a single row, which every file's row is expanded
    against; no join pairs files with each other and no name reaches the driver.
    """
    names = (files.select(F.explode("header").alias("name")).distinct()
             .agg(F.sort_array(F.collect_list("name")).alias("__names")))
    vocab = F.col("__names")
    per_name = F.transform(vocab, lambda n: F.struct(
        n.alias("column_name"),
        F.nullif(F.array_position("header", n), F.lit(0)).cast("int").alias("position")))
    return (files.crossJoin(names).select("file_id", "season", "div", F.explode(per_name).alias("h"))
            .select("file_id", "season", "div", "h.column_name", "h.position",
                    F.col("h.position").isNotNull().alias("present")))


def restatement_lag(files: DataFrame) -> DataFrame:
    """How long after the first version of its season and division each
    restated file landed, in whole days rounded down."""
    first = (files.groupBy("season", "div")
             .agg(F.min(F.struct("version", "landed_at")).alias("first")))
    seconds = F.expr("timestampdiff(SECOND, first.landed_at, landed_at)")
    return (files.join(first, ["season", "div"])
            .where(F.col("version") > F.col("first.version"))
            .select("file_id", "season", "div", "version",
                    F.col("first.landed_at").alias("first_landed"), "landed_at",
                    F.floor(seconds / 86400).cast("int").alias("lag_days")))


def season_file_coverage(divisions: DataFrame, files: DataFrame, lines: DataFrame,
                         first_year: int = 2010, last_year: int = 2019) -> DataFrame:
    """What has landed for every season and division that should have files.

    ``lines`` counts the match lines of current files (those that name a home
    team); files without any do not count as landed.
    """
    expected = divisions.select(
        F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"),
        F.col("div").alias("division")).withColumn("season", season_label("year"))
    landed = files.groupBy("season", F.col("div").alias("division")).agg(
        F.count_distinct("feed").alias("feeds"), F.count(F.lit(1)).alias("files"),
        F.max("landed_at").alias("last_landed_at"))
    current = latest_file_versions(files).select("file_id", "season", F.col("div").alias("division"))
    held = (lines.where(~is_blank("home_team")).select("file_id", "line_no").distinct()
            .groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
            .join(current, "file_id").groupBy("season", "division").agg(F.sum("lines").alias("lines")))
    key = ["season", "division"]
    return (expected.join(landed, key, "left").join(held, key, "left")
            .fillna(0, ["feeds", "files", "lines"])
            .select(F.concat(F.lit("Sn"), "season").alias("season_label"), "division", "feeds", "files",
                    "last_landed_at", "lines", (F.col("lines") > 0).alias("landed")))
