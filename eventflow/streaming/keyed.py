"""Per-key running aggregates on a stream, emitted for every record.

The totals per key are a streaming aggregation, so Spark's state store holds them: a micro-batch
reads and writes the totals of its own keys only, however many keys were seen before.  The stream
carries its rows beside those totals, and each batch puts them together:

1. a key's total up to this batch, less its rows in the batch, is what earlier batches add;
2. from there, :func:`eventflow.operators.prefix.keyed_running` gives every row its key's running count
   in arrival order, block-wise, so a hot key is split over many tasks.

Across batches, the order is arrival order.  A replayed batch starts from the same state and keeps
the outputs it already committed, so a restart neither loses nor repeats a record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.prefix import keyed_running
from eventflow.streaming.runner import run_to_end
from eventflow.streaming.state import persisted, read_batches, write_batch


def key_totals(rows: DataFrame, *, key: str, order: str, then_by: Sequence[str] = (),
               first_col: str | None = None) -> DataFrame:
    """``key, seen, first``: how many rows each key has and the first row's ``first_col``."""
    first = F.min_by(first_col, F.struct(order, *then_by)) if first_col else F.lit(None).cast("int")
    return rows.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("seen"), first.alias("first"))


def running_batch(batch: DataFrame, totals: DataFrame, *, key: str, order: str, then_by: Sequence[str] = (),
                  first_col: str | None = None, block_size: int = 1_000_000) -> DataFrame:
    """The rows of one micro-batch with ``running_count`` (and ``first_value``), where ``totals``
    are the :func:`key_totals` of all rows up to and including the batch."""
    own = batch.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_own"))
    earlier = (own.join(totals, F.col("_key").eqNullSafe(F.col("key")))
               .select("key", (F.col("seen") - F.col("_own")).alias("seen"), "first"))
    return keyed_running(batch, key=key, order=order, then_by=then_by, first_col=first_col, block_size=block_size,
                         earlier=earlier)


def run_running_per_key(spark: SparkSession, stream: DataFrame, out_dir: str, *, key: str, order: str,
                        then_by: Sequence[str] = (), first_col: str | None = None,
                        block_size: int = 1_000_000,
                        finish: Callable[[DataFrame], DataFrame] | None = None,
                        counted: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                        beside: Callable[[DataFrame, int], None] | None = None) -> None:
    """Run the stream to its end, writing ``<out_dir>/rows`` per batch (``finish`` may reshape
    the rows first).

    ``counted`` picks the rows to count.  ``beside`` is called with all rows of a batch and its id,
    to write the others without reading the stream again.
    """
    how = {"key": key, "order": order, "then_by": then_by, "first_col": first_col}
    rows, totals = F.struct(*stream.columns).alias("row"), F.struct("key", "seen", "first").alias("total")
    both = stream.select(rows).unionByName(key_totals(counted(stream), **how).select(totals), allowMissingColumns=True)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            if batch.isEmpty():
                return
            rows = batch.where("row IS NOT NULL").select("row.*")
            if beside:
                beside(rows, batch_id)
            running = running_batch(counted(rows), batch.where("total IS NOT NULL").select("total.*"),
                                    block_size=block_size, **how)
            write_batch(finish(running) if finish else running, f"{out_dir}/rows", batch_id)

    run_to_end(both.writeStream.outputMode("update").foreachBatch(batch_fn), f"{out_dir}/checkpoint")


def read_rows(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Every emitted row of a :func:`run_running_per_key` job."""
    return read_batches(spark, f"{out_dir}/rows", schema).drop("batch_id")
