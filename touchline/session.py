"""Session settings and run folders shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: adaptive execution re-plans joins and
# coalesces partitions at runtime, and skewed joins are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "touchline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` must point at shared storage; it is
    used as it is and never replaced. A local session without the setting
    (tests, single-machine runs) gets a fresh temporary folder through the
    context, since the setting itself is fixed once the session exists.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of job ``name``.

    Folders live under the shared checkpoint folder so that every executor
    can write them and a restarted job can find them again.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{ensure_checkpoint_dir(spark)}/touchline/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the shared
    checkpoint folder and return the stored table.

    Later plans start from the stored files: lineage is cut, a lost executor
    re-reads files instead of recomputing the inputs, and reads stay
    columnar with pruning and pushed-down filters.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"stored/{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def stored_by(df: DataFrame, column: str, parts: int, name: str = "table") -> DataFrame:
    """``stored``, with the rows in ``parts`` buckets by ``column``: joins, windows and
    groups by that column read the table without dealing its rows out again."""
    spark = df.sparkSession
    path = run_folder(spark, f"stored/{name}")
    table = f"{name}_{uuid.uuid4().hex}"
    df.write.bucketBy(parts, column).option("path", path).format("parquet").saveAsTable(table)
    return spark.table(table)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Rows that a task sorts at once: its memory then depends on their width, not on the table's size.
TASK_ROWS = 500_000


def parts_for(table: DataFrame) -> int:
    """Into how many partitions the rows of a stored table are dealt out: the session's
    number, or more where tasks would get over ``TASK_ROWS``."""
    return max(shuffle_partitions(table.sparkSession), -(-table.count() // TASK_ROWS))


def dealt_out(df: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``df``, whose rows come from the stored ``table``, dealt out by ``columns``."""
    parts = parts_for(table)
    # Without a number of its own, adaptive execution may join small partitions.
    more = parts > shuffle_partitions(df.sparkSession)
    return df.repartition(parts, *columns) if more else df.repartition(*columns)
