"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes the documents that the one before it kept. Its result is written
as Parquet and read again, so a lost executor or a restart repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.llm.decontamination import without_benchmark_passages
from topicpulse.llm.frames import read
from topicpulse.llm.packing import pack_documents
from topicpulse.llm.passages import cleaned_documents
from topicpulse.llm.quality import good_documents
from topicpulse.llm.simhash import without_near_duplicates
from topicpulse.workspace import run_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    return good_documents(docs, read(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages out of texts that an earlier document has already."""
    return cleaned_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage."""
    return without_benchmark_passages(docs, read(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the token ids of the remaining documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("repeated_passages", repeated_passages),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the packed pieces."""
    folder = run_dir(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
