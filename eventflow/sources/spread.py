"""Spreading narrow scans across the cluster's cores.

A landed file with a single Parquet row group is read by a single task, however many cores
there are, and everything fused after the scan (JSON parsing, regular expressions) then runs on
one core.  ``spread`` hash-distributes such a scan over ``defaultParallelism`` partitions.  A
scan that already has at least that many partitions (the normal case on large tables) is left
untouched, so no shuffle is added at scale.  Hashing on the message key also places copies of a
message together, which lets a later de-duplication on that key reuse the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *by: str) -> DataFrame:
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *by)
