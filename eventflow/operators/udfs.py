"""Caller-supplied Python functions applied to DataFrames, on Arrow batches.

These are the fallback for logic that built-in column expressions cannot state.  Rows travel to
Python workers in Arrow batches (``mapInArrow``), never one call per row across the JVM
boundary.  Values reach the function as plain Python values: nulls as ``None``, integers exact.

- :func:`map_rows` applies a row function (dict -> dict, or ``None`` to drop the row) or a
  predicate to every row;
- :func:`flat_map_rows` applies a one-to-many function (dict -> iterable of dicts);
- :func:`fold_per_key` folds a binary function over each key in arrival order and emits every
  step.  An arbitrary fold is sequential within a key, so each key's rows are streamed through
  one task in order (memory holds one accumulator per key, never a key's rows); for
  associative aggregates use :func:`eventflow.operators.prefix.keyed_running`, which splits a
  key over many tasks.

Everything that runs on executors is a closure built here, so it is shipped by value and the
workers need nothing but PyArrow; a caller's own function must be importable there or be a
closure too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_rows(df: DataFrame, fn: Callable[[dict], dict | None], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every row; a ``None`` result drops the row."""
    schema = _schema(df, schema)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [r for r in map(fn, batch.to_pylist()) if r is not None]
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return df.mapInArrow(run, schema)


def filter_rows(df: DataFrame, predicate: Callable[[dict], bool]) -> DataFrame:
    """Keep the rows for which ``predicate`` is true."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([bool(predicate(row)) for row in batch.to_pylist()], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType | str) -> DataFrame:
    """Apply a one-to-many ``fn`` to every row and concatenate the results."""
    schema = _schema(df, schema)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([r for row in batch.to_pylist() for r in fn(row)], schema=arrow)

    return df.mapInArrow(run, schema)


def fold_per_key(df: DataFrame, key: str, order: Sequence[str], fn: Callable[[dict, dict], dict]) -> DataFrame:
    """Fold ``fn(accumulator, row)`` over each key's rows in ``order``, emitting every step.

    A key's first row is emitted unchanged and becomes the accumulator; each later row emits
    ``fn(accumulator, row)``, which becomes the new accumulator.  The output has the input
    schema.
    """
    arrow = to_arrow_schema(df.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by key, so only the current key's accumulator is kept.
        current, acc = object(), None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                k = row[key]
                acc = fn(acc, row) if k == current else row
                current = k
                out.append(acc)
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    ordered = df.repartition(key).sortWithinPartitions(key, *order)
    return ordered.mapInArrow(run, df.schema)


def _schema(df: DataFrame, schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return df.sparkSession.createDataFrame([], schema).schema
