"""Adding computed columns to a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(run: BatchFunction) -> BatchFunction:
    """``run`` for ``mapInArrow``, with Arrow's unused memory given back at the end of each task.

    Python workers wait for further tasks, and Arrow would keep what the largest batches took
    while other steps need the executor's memory.
    """

    @wraps(run)
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return whole


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose values in ``column`` hold about ``limit`` bytes;
    a longer value gets a slice of its own."""
    if not batch.num_rows:
        return
    sizes = batch.column(column)
    if pa.types.is_list(sizes.type):
        lengths = np.asarray(sizes.value_lengths().fill_null(0)) * 4
    else:
        lengths = np.asarray(pc.binary_length(sizes).fill_null(0))
    part = np.cumsum(lengths, dtype=np.int64) // limit
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    for a, b in zip(starts, np.r_[starts[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


def with_columns(
    df: DataFrame,
    source: str,
    fields: Sequence[T.StructField],
    compute: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """``df`` with the columns ``fields``, which ``compute`` makes from the column ``source``.

    Columns of ``df`` that have one of those names (in any case) are replaced. Rows keep
    their order and number.
    """
    added = {f.name.lower() for f in fields}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in added]
    at = [f.name.lower() for f in df.schema.fields].index(source.lower())
    schema = T.StructType([df.schema.fields[i] for i in kept] + list(fields))
    names = schema.names

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                new = compute(part.column(at))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *new], names=names)

    return df.mapInArrow(run, schema)
