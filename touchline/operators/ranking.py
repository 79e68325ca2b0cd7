"""Ranks that stay correct and cheap when one group holds most of the rows.

A plain ``rank().over(Window.partitionBy(g).orderBy(v))`` sorts every row of
group ``g`` in one task. The operators here rank through small tables
instead:

* ``rank_by_value`` counts rows per (group, value) first. The count table has
  one row per distinct value, so its window is tiny, and the rank joins
  back on (group, value).
* ``exact_position`` numbers rows 1..n within a group in a fixed
  pseudo-random order. Rows are spread over hash buckets; a small table of
  bucket sizes gives each bucket its offset, and rows are numbered only
  within their (group, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Top bits of a 64-bit hash that choose the bucket (2^10 buckets).
BUCKET_BITS = 10


def rank_by_value(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str,
                  descending: bool = True) -> DataFrame:
    """Add ``out_col``: 1 + number of rows in the group with a better value.

    Equal values share the lowest rank (1, 1, 3). Null values get a null rank
    and are not counted.
    """
    return rank_by_values(df, group_cols, [(value_col, out_col)], descending)


def _rank_table(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str,
                descending: bool) -> DataFrame:
    hist = (df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col)
            .agg(F.count(F.lit(1)).alias("__n")))
    order = F.desc(value_col) if descending else F.asc(value_col)
    w = (Window.partitionBy(*group_cols).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return hist.select(*group_cols, value_col,
                       (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias(out_col))


def rank_by_values(df: DataFrame, group_cols: Sequence[str],
                   specs: Sequence[tuple[str, str]], descending: bool = True) -> DataFrame:
    """Several ``rank_by_value`` ranks at once, each histogram built from the
    same input so that its plan is shared rather than nested."""
    out = df
    for value_col, out_col in specs:
        out = out.join(_rank_table(df, group_cols, value_col, out_col, descending),
                       [*group_cols, value_col], "left")
    return out


def hash_order(seed: int, cols: Sequence[str]) -> Column:
    """A 64-bit pseudo-random sort key fixed by ``seed`` and the row's values."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def hash_bucket(hash_col: str) -> Column:
    """The bucket of a 64-bit hash; buckets follow the order of the hashes."""
    return F.shiftright(F.col(hash_col), 64 - BUCKET_BITS)


def exact_position(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   tie_cols: Sequence[str], out_col: str) -> DataFrame:
    """Add ``out_col`` = 1-based position of the row within its group when
    rows are ordered by ``order_col`` (a long), then ``tie_cols``.

    The same input gives the same positions under any partitioning.
    """
    with_bucket = df.withColumn("__bucket", hash_bucket(order_col))
    sizes = with_bucket.groupBy(*group_cols, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w_off = (Window.partitionBy(*group_cols).orderBy("__bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*group_cols, "__bucket",
                           F.coalesce(F.sum("__n").over(w_off), F.lit(0)).alias("__offset"))
    w_in = Window.partitionBy(*group_cols, "__bucket").orderBy(order_col, *tie_cols)
    numbered = with_bucket.withColumn("__rn", F.row_number().over(w_in))
    return (numbered.join(offsets, [*group_cols, "__bucket"], "left")
            .withColumn(out_col, (F.col("__offset") + F.col("__rn")).cast("long"))
            .drop("__bucket", "__rn", "__offset"))
