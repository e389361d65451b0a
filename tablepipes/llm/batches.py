"""Arrow record batches as rows, for functions that Spark runs with ``mapInArrow``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def in_slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[list[list]]:
    """The columns of at most ``rows`` rows at a time, as Python lists with None for null."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield [column.to_pylist() for column in batch.slice(at, rows).columns]


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows, of which there is at least one, as a record batch."""
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
                                      schema=schema)
