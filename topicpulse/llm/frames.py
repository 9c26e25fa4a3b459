"""Reading tables, joining by counted size and running functions over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

ROWS_AT_ONCE = 256
BATCH_ROWS = 2000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BROADCAST_ROWS = 500_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def join_sized(rows: DataFrame, few: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a table of narrow rows that is computed already. It is broadcast only if its counted rows allow it."""
    return rows.join(F.broadcast(few) if few.count() <= BROADCAST_ROWS else few, on, how)


def map_texts(
    docs: DataFrame,
    found: StructType,
    function: Callable[[list[bytes | None]], Iterable[tuple]],
    keep: list[str] | None = None,
    text: str = "text",
    beside: Column | None = None,
) -> DataFrame:
    """Run ``function`` over the UTF-8 texts and return ``row`` and ``found``.

    ``row`` is a struct of the columns in ``keep`` (default: all), so no name of
    the input can clash with one of the results. ``function`` gets some texts at
    a time, each whole or ``None``, and gives one tuple in the order of
    ``found`` for each. With ``beside``, a second list has its values.

    Texts can be long, so from here on the session sends at most BATCH_ROWS rows
    at a time to the workers; a lower setting stays.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(BATCH_SETTING, BATCH_ROWS)
    keep = docs.columns if keep is None else keep
    kind = to_arrow_type(found)
    with_values = beside is not None  # a column can't be sent to the tasks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = batch.column(0).field(text) if text in keep else batch.column("text")
                others = [batch.column("beside").to_pylist()] if with_values else []
                rows = list(function(texts.cast(pa.binary()).to_pylist(), *others))
                columns = list(zip(*rows)) or [()] * len(found)
                values = pa.StructArray.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, kind)], fields=list(kind)
                )
                yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["row", "found"])

    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    apart = {} if text in keep else {"text": F.col(f"`{text}`")}
    apart |= {} if beside is None else {"beside": beside}
    source = docs.select(row, *[column.alias(name) for name, column in apart.items()])
    return source.mapInArrow(run, StructType([source.schema["row"], StructField("found", found)]))
