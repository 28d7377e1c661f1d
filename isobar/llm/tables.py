"""Columns and Arrow batches of documents, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Functions over texts need many times a batch's size while they run.
BATCH_BYTES = 4 << 20


def filled_text(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    """A text column as one large_string array with nulls read as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def small_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Halve a batch until each part is small or a single row."""
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        half = batch.num_rows // 2
        yield from small_batches(batch.slice(0, half))
        yield from small_batches(batch.slice(half))
    elif batch.num_rows:
        yield batch


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function to the rows of a DataFrame, in Arrow batches of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch):
                yield function(part)

    return df.mapInArrow(run, schema)


def column(df: DataFrame, name: str, kind: str):
    """A column by name cast to a type, or typed nulls where the table lacks it."""
    return (F.col(f"`{name}`") if name in df.columns else F.lit(None)).cast(kind).alias(name)
