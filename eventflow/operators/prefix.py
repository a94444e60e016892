"""Per-key running aggregates in arrival order, without putting a key in one task.

``keyed_running`` gives every row the count, sum and first value of its key's rows up to and
including it, in the order of a numeric ``order`` column (e.g. a line number) with optional
secondary ordering.  It is a two-level prefix computation:

1. rows are grouped by ``(key, block)`` where ``block = order div block_size``; a window inside
   each block gives the in-block running values;
2. per ``(key, block)`` totals (partial aggregation) are prefixed across blocks with a window
   over the key, whose size per key is the number of blocks, not the number of rows;
3. the block offsets are joined back on ``(key, block)``.

A hot key therefore spreads over all blocks it appears in.  Sums of doubles are added in order
inside a block and block by block; rounding can differ from a strictly sequential sum in the
last bits, while NaN and infinities propagate the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keyed_running(
    df: DataFrame,
    *,
    key: str,
    order: str,
    then_by: Sequence[str] = (),
    sum_col: str | None = None,
    first_col: str | None = None,
    block_size: int = 1_000_000,
    count_name: str = "running_count",
    sum_name: str = "running_sum",
    first_name: str = "first_value",
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add ``running_count`` (and ``running_sum`` of ``sum_col``, ``first_value`` of
    ``first_col`` when given) per ``key`` in ``(order, *then_by)`` order.

    ``earlier`` (``key``, ``seen``, ``first``) continues the counts of earlier rows: for every key of
    ``df``, how many there were and the first value that all its rows get.
    """
    block = F.floor(F.col(order) / F.lit(block_size))
    # The key wrapped in a struct is never null, and structs with null fields compare equal, so
    # rows with a null key form one group in the windows and the join alike, while the join
    # keeps the windows' partitioning (no extra shuffle).
    base = df.withColumn("_kk", F.struct(F.col(key).alias("k"))).withColumn("_blk", block)
    w = Window.partitionBy("_kk", "_blk").orderBy(order, *then_by)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.count(F.lit(1)).over(running).alias("_c_in")]
    place = F.struct(order, *then_by)
    aggs = [F.count(F.lit(1)).alias("_c_blk")]
    if sum_col:
        cols.append(F.sum(sum_col).over(running).alias("_s_in"))
        # The block's last running sum: its values added in order, so that every run gives the same.
        aggs.append(F.max_by("_s_in", place).alias("_s_blk"))
    if first_col:
        cols.append(F.first(first_col).over(running).alias("_f_in"))
        aggs.append(F.min_by(first_col, place).alias("_f_blk"))
    inside = base.select("*", *cols)

    per_block = (inside if sum_col else base).groupBy("_kk", "_blk").agg(*aggs)
    before = (Window.partitionBy("_kk").orderBy("_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offs = [F.coalesce(F.sum("_c_blk").over(before), F.lit(0)).alias("_c_off")]
    if sum_col:
        offs.append(F.sum("_s_blk").over(before).alias("_s_off"))
    if first_col:
        offs.append(F.first("_f_blk").over(before).alias("_f_off"))
    offsets = per_block.select("_kk", "_blk", *offs)
    if earlier is not None:
        # Joined to the blocks, not to the rows, which would be shuffled again, a busy key into one task.
        known = earlier.select(F.struct(F.col("key").alias("k")).alias("_kk"), F.col("seen").alias("_seen"),
                               F.col("first").alias("_first"))
        offsets = offsets.join(known, "_kk").withColumn("_c_off", F.col("_c_off") + F.col("_seen"))

    out = inside.join(offsets, ["_kk", "_blk"], "left")
    result: list[Column] = [F.col(c) for c in df.columns]
    result.append((F.col("_c_in") + F.col("_c_off")).alias(count_name))
    if sum_col:
        result.append(F.when(F.col("_s_off").isNull(), F.col("_s_in"))
                      .otherwise(F.col("_s_off") + F.col("_s_in")).alias(sum_name))
    if first_col:
        first = F.when(F.col("_c_off") > 0, F.col("_f_off")).otherwise(F.col("_f_in"))
        result.append((first if earlier is None else F.col("_first")).alias(first_name))
    return out.select(*result)
