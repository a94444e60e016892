"""Gaps in the landed topics: the unbroken ranges of offsets in each topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.plans.events import CLICKS, PURCHASES, load
from eventflow.sources.landed import MESSAGE_KEY

PARTITION = ["topic", "log_partition"]


def offset_ranges(messages: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Per topic partition, each longest run of consecutive offsets, and how many are missing before it.

    Offsets are first joined into ranges within blocks of ``block_size``, so a busy topic partition is
    spread over many tasks.  Only the ranges, at least one for each block, are joined across blocks.
    """
    in_block = Window.partitionBy(*PARTITION, "block").orderBy("log_offset")
    partial = (messages.groupBy(*MESSAGE_KEY).agg(F.min("written_at").alias("written_at"))
               .withColumn("block", F.floor(F.col("log_offset") / block_size))
               .withColumn("run", F.col("log_offset") - F.row_number().over(in_block))
               .groupBy(*PARTITION, "block", "run").agg(
                   F.min("log_offset").alias("first"), F.max("log_offset").alias("last"),
                   F.min_by("written_at", "log_offset").alias("first_at"), F.max_by("written_at", "log_offset").alias("last_at")))
    in_order = Window.partitionBy(*PARTITION).orderBy("first")
    missing = F.col("first") - F.lag("last").over(in_order) - 1
    starts = F.when(F.coalesce(F.col("missing"), F.lit(-1)) != 0, F.col("first"))
    return (partial.withColumn("missing", missing)
            .withColumn("first_offset", F.last(starts, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*PARTITION, "first_offset").agg(
                F.max("last").alias("last_offset"), F.min_by("first_at", "first").alias("first_written_at"),
                F.max_by("last_at", "first").alias("last_written_at"), F.min_by("missing", "first").alias("missing_before")))


def landed_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranges of both landed feeds; a range with ``missing_before`` follows messages lost in landing."""
    columns = [*MESSAGE_KEY, "written_at"]
    return offset_ranges(load(spark, tables_dir, CLICKS).select(*columns).unionByName(
        load(spark, tables_dir, PURCHASES).select(*columns)))


# DuckDB reference SQL over the landed tables.
LANDED_OFFSET_RANGES_SQL = """
WITH m AS (SELECT DISTINCT topic, log_partition, log_offset, written_at
           FROM (SELECT * FROM click_feed UNION ALL SELECT * FROM purchase_feed)),
r AS (SELECT *, log_offset - row_number() OVER (PARTITION BY topic, log_partition ORDER BY log_offset) AS run FROM m),
g AS (SELECT topic, log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
             arg_min(written_at, log_offset) AS first_written_at, arg_max(written_at, log_offset) AS last_written_at
      FROM r GROUP BY topic, log_partition, run)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY topic, log_partition ORDER BY first_offset) - 1 AS missing_before
FROM g
"""
