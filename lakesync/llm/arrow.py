"""Run numpy code over Arrow batches of text, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CHUNK_BYTES = 2_000_000


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8; NULL reads as empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


def small_slices(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` bytes of text (64 more for each row), one row at least.

    The numpy code needs some fifty bytes of memory for each byte of text, so
    this bound, not the session's batch size, sets the memory of a task.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64) + 64) // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def with_columns(
    docs: DataFrame, columns: str, make: Callable[[], Callable[[pa.RecordBatch], list]], text: str = "text"
) -> DataFrame:
    """Add ``columns`` (a DDL string) computed from batches of rows.

    ``make`` runs once in each task and returns the function that turns a
    batch into the new columns.  A column of ``docs`` with the name of a new
    one is replaced.  Select only what is needed first: every column passes
    through Arrow.
    """
    new = T.StructType.fromDDL(columns)
    kept = [field for field in docs.schema if field.name not in new.names]
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            for batch in small_slices(whole, text):
                old = [batch.column(name) for name in names]
                yield pa.RecordBatch.from_arrays(old + [pa.array(c) for c in compute(batch)], names + new.names)

    return docs.mapInArrow(run, T.StructType(kept + new.fields))
