"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formtrace.llm.frames import utf8_bytes_expr

# The NumPy kernels need about ten machine words of memory per byte of text, and are fastest when
# that working set fits in the CPU cache.
BATCH_BYTES = 1 << 18

Columns = Mapping[str, Sequence]


def batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int] = len, limit: int = BATCH_BYTES
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its size reaches or exceeds ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item) + 1
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def slice_by_size[A: (pa.Array, pa.RecordBatch)](
    data: A, limit: int = 4 << 20
) -> Iterator[A]:
    """Split ``data`` into slices with a fixed row count, averaging about ``limit`` bytes each."""
    rows_per_slice = max(1, len(data) * limit // max(1, data.nbytes))
    return (
        data.slice(start, rows_per_slice)
        for start in range(0, len(data), rows_per_slice)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting one slice at a time to Python objects to limit memory use."""
    for batch in batches:
        for chunk in slice_by_size(batch, BATCH_BYTES):
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string such as ``id long, name string`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_partition_rows(
    df: DataFrame, kernel: Callable[[Iterator[tuple]], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``kernel``, which yields batches of output columns."""
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(iter_rows(batches)):
            yield pa.RecordBatch.from_pydict(columns, schema)

    return df.mapInArrow(process_partition, ddl)


def apply_text_udf(kernel: Callable[[list[bytes]], Columns], ddl: str) -> Column:
    """Apply ``kernel`` to the ``text`` column in batches, returning one struct per row."""
    schema = ddl_to_arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def apply(texts: pa.Array) -> pa.Array:
        results = map(kernel, batch_by_size(text.as_py() for text in texts))
        batches = [pa.RecordBatch.from_pydict(columns, schema) for columns in results]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    return apply(F.expr(utf8_bytes_expr()))
