"""File sinks and round trips: CSV, JSON lines and typed Parquet tables.

Writers replace earlier output at their path; readers give the schema
explicitly, so nothing is inferred from the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NA = "NA"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it is absent)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def completed_parts(spark: SparkSession, path: str, key: str) -> list[int]:
    """Numbers n of the sub-folders ``<key>=n`` that were written to the end, in order.

    A folder without Spark's success marker is what a stopped write left behind.
    """
    return sorted(int(name.split("=", 1)[1]) for name in list_dirs(spark, path)
                  if name.startswith(f"{key}=") and path_exists(spark, f"{path}/{name}/_SUCCESS"))


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """CSV with a header line, nulls written as ``NA``, replacing earlier output. A
    partition's rows meet first, so that it gets few files; large ones are split."""
    df = df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df
    w = df.write.mode("overwrite").option("header", True).option("nullValue", NA)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with the given schema; partition
    folders supply their columns as text."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", NA)
            .option("basePath", path).csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, keys equal to column names."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def checksum_columns(df: DataFrame) -> list:
    """Order-independent fingerprint of a table: row count and the sum of a
    64-bit hash of every row."""
    return [F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")).alias("hash_sum")]


def checksum(df: DataFrame) -> DataFrame:
    """The fingerprint of ``checksum_columns``, computed in one aggregation."""
    return df.agg(*checksum_columns(df))


def snapshot_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Save named tables as typed Parquet under ``root`` and read each back.
    A table is computed once: its fingerprint is taken while it is written.

    Returns one row per table with the rows and columns read back; raises if
    a read-back table differs from its source in schema, rows or content.
    """
    out = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        source = Observation()
        df.observe(source, *checksum_columns(df)).write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
        if back.schema.simpleString() != df.schema.simpleString():
            raise ValueError(f"{name}: schema changed on read-back")
        src, dst = source.get, checksum(back).first()
        if src != dst.asDict():
            raise ValueError(f"{name}: content changed on read-back ({src} != {dst})")
        out.append((name, int(dst["rows"]), len(back.columns)))
    return spark.createDataFrame(out, "table_name string, rows bigint, columns int")
