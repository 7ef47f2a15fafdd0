"""Row-wise partition mapping that returns results to Spark in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_READ_BATCH_ROWS = 256
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 256


def map_partition_rows(
    df: DataFrame,
    transform: Callable[[Iterable[tuple]], Iterable[tuple]],
    schema: pa.Schema,
    bulky: str | None = None,
) -> DataFrame:
    """Apply `transform` to each partition as a stream of tuples.

    `bulky` names a string, binary or array output column whose length counts towards batch size.
    """
    bulky_index = schema.get_field_index(bulky) if bulky else None

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _READ_BATCH_ROWS):
                columns = batch.slice(start, _READ_BATCH_ROWS).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in transform(iter_rows(batches)):
            buffer.append(row)
            size += (
                _ROW_BYTES
                if bulky_index is None
                else _ROW_BYTES + len(row[bulky_index])
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(buffer, pa.struct(schema))
                )
                buffer, size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))

    return df.mapInArrow(transform_batches, from_arrow_schema(schema))
