"""Balanced shards by longest-processing-time scheduling.

Rows of equal text stay together. A group with more bytes than a packet's fair share
is scheduled by itself; smaller groups are dealt by hash into a fixed number of
packets. Groups and packets, largest first, go to the least loaded shard through a
heap. There can be no more large groups than packets, so the scheduler's work does
not grow with the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import stored


def schedule(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each packet or large group: the largest one left goes to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for packet, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(loads)
        placed[packet] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def balanced_shards(documents: DataFrame, shards: int = 24, packets_per_shard: int = 256) -> DataFrame:
    """Assign every row to a shard so that the shards' bytes are near equal.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` ("bytes"), ``shard``, ``slot`` (numbers the rows of a shard from 0
    without gaps) and ``grown_shard`` (null: a balanced deal has no rule for adding
    a shard). Equal texts share a shard; null texts count as empty. Repeated rows
    get slots of their own; other columns are ignored and an empty table gives an
    empty result.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    # The part is where a row was read; it bounds how many rows are numbered together.
    rows = stored(documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"), F.spark_partition_id().alias("part")), "sizes")
    packets = shards * packets_per_shard
    packet = F.pmod("group", F.lit(packets))
    total = rows.agg(F.sum("size")).first()[0] or 0
    # Packets are numbered from 0; a large group goes by its own hash.
    sizes = (rows.groupBy("group").agg(F.sum("size").alias("bytes"))
             .groupBy(F.when(F.col("bytes") > total / packets, F.col("group")).otherwise(packet).alias("unit"))
             .agg(F.sum("bytes").alias("bytes")))
    placed = spark.createDataFrame(
        list(schedule({r["unit"]: r["bytes"] for r in sizes.collect()}, shards).items()), "unit long, shard int")
    alone, dealt = placed.toDF("group", "own_shard"), placed.toDF("packet", "packet_shard")
    placed_rows = (rows.withColumn("packet", packet)
                   .join(F.broadcast(alone), "group", "left").join(F.broadcast(dealt), "packet", "left")
                   .withColumn("shard", F.coalesce("own_shard", "packet_shard")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed_rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("held"))
               .select("shard", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (placed_rows.withColumn("place", F.row_number().over(within) - 1)
            .join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("offset") + F.col("place")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def sharded_documents(spark, folder: str) -> DataFrame:
    """Deal the documents of a corpus into 24 shards of near equal bytes."""
    return balanced_shards(spark.read.parquet(f"{folder}/documents.parquet"))
