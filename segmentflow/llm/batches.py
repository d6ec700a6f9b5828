"""Apply a Python function to chosen columns of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows that go back to Spark at once.
ROWS = 5_000


def map_rows(
    frame: DataFrame,
    inputs: dict[str, Column],
    function: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """One output row for each input row.

    ``function`` gets the values of ``inputs`` in their order and returns the
    values of ``schema``. Other columns of ``frame`` don't reach Python, so
    their names never clash with the output's.
    """
    return map_batches(frame, inputs, lambda *columns: map(function, *columns), schema)


def map_batches(
    frame: DataFrame,
    inputs: dict[str, Column],
    function: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """As :func:`map_rows`, but ``function`` gets whole columns of a batch as
    lists and yields any number of output rows."""
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = iter(function(*(c.to_pylist() for c in batch.columns)))
            while some := list(islice(rows, ROWS)):
                columns = [pa.array(c, f.type) for c, f in zip(zip(*some), arrow)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return frame.select(*(c.alias(n) for n, c in inputs.items())).mapInArrow(run, schema)
