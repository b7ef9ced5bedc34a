"""Small helpers shared by the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def bounded(batches: Iterable[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about ``most`` bytes of a text column, or items of a list column.

    A longer value stands alone, so the memory of a step follows the longest
    value and not the rows that Spark puts into a batch.
    """
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def with_field(df: DataFrame, field: StructField) -> StructType:
    """The schema of ``df`` with ``field`` at its end, in place of a column of that name."""
    return StructType([f for f in df.schema.fields if f.name.lower() != field.name.lower()] + [field])


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with one more column at its end, in place of a column of that name."""
    kept = [n for n in batch.schema.names if n.lower() != name.lower()]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), values], [*kept, name])
