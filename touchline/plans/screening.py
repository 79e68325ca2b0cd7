"""Predictor screening on the regression frame: correlations, near-zero
variance and summary statistics.

Correlations come from one matrix of products that all rows are added to;
value frequencies from one count per (column, value). Only results sized by
the number of columns reach the driver.
"""

from __future__ import annotations

import itertools
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.profiling import stack_columns

NUMERIC_FRAME_COLUMNS = [
    "home_prev_position", "away_prev_position", "hs_l1", "hsa_l1", "as_l1", "asa_l1",
    "hg_ravg_l1", "hga_ravg_l1", "hs_ravg_l1", "hsa_ravg_l1",
    "ag_ravg_l1", "aga_ravg_l1", "as_ravg_l1", "asa_ravg_l1", "avg_over_odds", "total_goals"]


def correlation_matrix(frame: DataFrame, cols=NUMERIC_FRAME_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal 1.

    A constant column has null correlation with every other column.
    """
    pairs = list(itertools.combinations(range(len(cols)), 2))
    rows = frame.select(*[F.col(c).cast("double").alias(c) for c in cols])
    found = None
    if len(rows.head(2)) == 2:
        vectors = VectorAssembler(inputCols=list(cols), outputCol="row", handleInvalid="keep").transform(rows)
        found = Correlation.corr(vectors.select("row"), "row").first()[0].toArray()
    out = []
    for i, a in enumerate(cols):
        out.append((a, a, 1.0))
    for i, j in pairs:
        v = None if found is None or math.isnan(found[i, j]) else float(found[i, j])
        out.append((cols[i], cols[j], v))
        out.append((cols[j], cols[i], v))
    return frame.sparkSession.createDataFrame(out, "col_a string, col_b string, corr double")


def correlated_features(matrix: DataFrame, cutoff: float = 0.7,
                        exclude: tuple = ("total_goals",)) -> DataFrame:
    """Columns to drop because they correlate above ``cutoff`` with another.

    For each pair above the cutoff the column with the larger mean absolute
    correlation is flagged (ties: the name sorting last). One pass.
    """
    m = matrix.where(~F.col("col_a").isin(*exclude) & ~F.col("col_b").isin(*exclude)
                     & (F.col("col_a") != F.col("col_b")))
    mean_abs = m.groupBy("col_a").agg(F.avg(F.abs("corr")).alias("mean_abs"))
    pairs = m.where((F.abs("corr") > cutoff) & (F.col("col_a") < F.col("col_b")))
    a = mean_abs.select(F.col("col_a"), F.col("mean_abs").alias("ma"))
    b = mean_abs.select(F.col("col_a").alias("col_b"), F.col("mean_abs").alias("mb"))
    j = pairs.join(a, "col_a").join(b, "col_b")
    flagged = j.select(F.when((F.col("ma") > F.col("mb")), F.col("col_a"))
                       .when(F.col("mb") > F.col("ma"), F.col("col_b"))
                       .otherwise(F.greatest("col_a", "col_b")).alias("column_name"))
    counts = flagged.groupBy("column_name").agg(F.count(F.lit(1)).alias("pairs"))
    return (counts.join(mean_abs.withColumnRenamed("col_a", "column_name"), "column_name")
            .select("column_name", "mean_abs", "pairs"))


def near_zero_variance(frame: DataFrame, cols, freq_cut: float = 19.0,
                       unique_cut: float = 10.0) -> DataFrame:
    """Constant and almost-constant predictors.

    freq_ratio is the count of the most frequent value over the second;
    unique_pct is 100 * distinct values / rows.
    """
    long = stack_columns(frame.select(*[F.col(c).cast("string").alias(c) for c in cols]),
                         [], cols, "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # How many values occur n times: far fewer rows than values, so a column's fit one task.
    often = counts.groupBy("column_name", "n").agg(F.count(F.lit(1)).alias("values"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"))
    second = F.when(F.col("values") > 1, F.col("n")).otherwise(F.lead("n").over(w))
    per = often.withColumn("second", second).groupBy("column_name").agg(
        F.sum(F.col("n") * F.col("values")).alias("rows"), F.sum("values").alias("distinct"),
        F.max("n").alias("top"), F.max_by("second", "n").alias("second"))
    ratio = F.try_divide(F.col("top").cast("double"), F.col("second").cast("double"))
    pct = 100.0 * F.col("distinct") / F.col("rows")
    zero = F.col("distinct") == 1
    return per.select("column_name", ratio.alias("freq_ratio"), pct.alias("unique_pct"),
                      zero.alias("zero_var"),
                      (zero | (F.coalesce(ratio > freq_cut, F.lit(False)) & (pct <= unique_cut)))
                      .alias("nzv"))
