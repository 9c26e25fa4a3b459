"""Batch and streaming reads of the landed Parquet tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicpulse.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table as a batch DataFrame with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of landed ``name`` files as a stream with the declared schema."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def stream_landed_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landed table as a stream, whether it is stored as a folder or as one file.

    A single file is read through its parent folder with a file-name filter,
    since a streaming file source watches folders.
    """
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
