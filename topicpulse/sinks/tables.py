"""Keyed file tables with idempotent writes.

A batch's rows are written to their own partition and a re-delivered batch
overwrites that partition whole, so replays and retries never duplicate rows.

Tables of posts that later batches change are cut into parts by ranges of post ids. A
batch writes a new version of the parts that its posts fall into, named by the batch, and
leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Post ids hold their creation time in milliseconds above 22 other bits.
IDS_A_DAY = 86_400_000 << 22


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], page_rows: int | None = None) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are.

    Readers that look up a few values of a sorted column skip the pages without them, so
    such tables take pages of fewer rows (``page_rows``) than Parquet's default of 20,000.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if page_rows:
        writer = writer.option("parquet.page.row.count.limit", page_rows)
    writer.partitionBy(*partition_cols).parquet(path)


def append(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def read_if_exists(spark, path: str, schema: str):
    """The Parquet table at ``path`` with ``schema``, or None if nothing was written yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def part_of(post_id: str = "post_id", ids: int = IDS_A_DAY) -> Column:
    """The part that a post is in: about a day's posts, unless ``ids`` says otherwise."""
    return F.expr(f"{post_id} div {ids}")


def newest_parts(table: DataFrame) -> DataFrame:
    """The rows of the newest version of each part."""
    newest = table.groupBy("part").agg(F.max("batch_id").alias("batch_id"))
    return table.join(newest, ["part", "batch_id"])


def touched_parts(posts: DataFrame, path: str, schema: str, batch_id: int, part: Column | None = None) -> DataFrame | None:
    """What earlier batches stored at ``path`` in the parts that ``posts`` fall into; None before the first batch."""
    stored = read_if_exists(posts.sparkSession, path, schema)
    if stored is None:
        return None
    parts = posts.select((part_of() if part is None else part).alias("part")).distinct().collect()  # a number per part
    return stored.where(F.col("part").isin([r.part for r in parts]) & (F.col("batch_id") < F.lit(batch_id)))
