"""Append columns computed in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 8 << 20


def bounded_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds at most ``max_bytes`` of ``column``, or one row.

    An item of a list column counts as eight bytes.
    """
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 8)
    else:
        sizes = pc.binary_length(values)
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each string, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def append_columns(df: DataFrame, text: str, schema: str,
                   compute: Callable[[pa.RecordBatch], list], max_bytes: int = SLICE_BYTES) -> DataFrame:
    """All columns of ``df`` followed by the columns of ``schema``.

    ``compute`` gets slices of at most ``max_bytes`` of the column ``text`` and returns one
    list or array for each new column. A column of ``df`` whose name equals a new
    one, in any case, gives way to it.
    """
    added = T.StructType.fromDDL(schema)
    taken = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    names = [f.name for f in kept] + added.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [to_arrow_type(f.dataType) for f in added]
        for batch in batches:
            for piece in bounded_slices(batch, text, max_bytes):
                made = [v.cast(kind) if isinstance(v, pa.Array) else pa.array(v, kind)
                        for v, kind in zip(compute(piece), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([piece.column(f.name) for f in kept] + made, names)

    return df.mapInArrow(run, T.StructType([*kept, *added]))
