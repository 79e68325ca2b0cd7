"""Clean and encode a text corpus for training, one stored table per stage.

Documents of low quality go, one document of each near-duplicate group stays,
documents that hold benchmark passages go, secrets are blanked out, and what is
left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.byte_pairs import encode_documents
from touchline.llm.decontamination import drop_leaks
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.quality_classifier import drop_low_quality
from touchline.llm.secret_scan import redact_secrets
from touchline.session import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from the labels rejects."""
    return drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_unleaked),
    ("secret scan", blank_secrets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus and return the encoded ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
