"""Streaming sensor jobs over arriving sensor lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.plans.sensors import (
    ROLLING_TEMPERATURE_STEP,
    latest_readings,
    readings,
    side_routes,
    split_union,
    with_parsed,
)
from eventflow.session import fresh_dir
from eventflow.sources.lines import stream_sensor_lines
from eventflow.sources.paths import table_path
from eventflow.streaming.keyed import read_rows, run_running_per_key
from eventflow.streaming.runner import run_to_end
from eventflow.streaming.state import VersionedState, read_batches, write_batch

SENSORS = "sensor_lines"
READING_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("source_file", T.StringType()),
    T.StructField("id", T.StringType()), T.StructField("time", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])
REDUCED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("time", T.LongType()), T.StructField("temperature", T.DoubleType()),
])


def _sink(df: DataFrame, out: str, name: str) -> None:
    run_to_end(df.writeStream.format("parquet").option("path", f"{out}/{name}"), f"{out}/checkpoint-{name}")


def run_rolling_reduce(spark: SparkSession, lines_path: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Rolling per-sensor reduce, one record per reading; failing lines go to a quarantine.
    Per-sensor count and first time live in the state store, so a restart continues
    them; the running counts inside a batch are computed block-wise, so a busy sensor is not
    gathered into one task."""
    failing = F.col("reason").isNotNull()
    # Only failing lines keep their text and file, so that a batch holds no more than it writes.
    parsed = with_parsed(stream_sensor_lines(spark, lines_path, max_files_per_trigger)).withColumns(
        {name: F.when(failing, F.col(name)) for name in ("value", "source_file")})

    def set_aside(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.where(failing).select("seq", "source_file", "value", "reason"), f"{out}/quarantine", batch_id)

    def reduce_step(rows: DataFrame) -> DataFrame:
        n = F.col("running_count")
        return rows.select(
            "seq", "id",
            F.when(n == 1, F.col("time")).otherwise(F.col("first_value") + n - 1).alias("time"),
            F.when(n == 1, F.col("temperature")).otherwise(F.col("temperature") + ROLLING_TEMPERATURE_STEP)
            .alias("temperature"))

    run_running_per_key(spark, parsed, f"{out}/reduced", key="id", order="seq", first_col="time", finish=reduce_step,
                        counted=readings, beside=set_aside)


def rolling_reduced(spark: SparkSession, out: str) -> DataFrame:
    """Every reading emitted by :func:`run_rolling_reduce`."""
    return read_rows(spark, f"{out}/reduced", REDUCED_SCHEMA)


def sensor_rolling_reduce_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "sensor-rolling")
    run_rolling_reduce(spark, table_path(tables_dir, SENSORS), out)
    return rolling_reduced(spark, out).select("seq", "id", "time", "temperature")


def run_split_union(spark: SparkSession, lines_path: str, out: str, max_files_per_trigger: int | None = None) -> None:
    _sink(split_union(readings(stream_sensor_lines(spark, lines_path, max_files_per_trigger))), out, "union")


def sensor_split_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "sensor-split-union")
    run_split_union(spark, table_path(tables_dir, SENSORS), out)
    return spark.read.parquet(f"{out}/union").select("seq", "id", "time", "temperature", "tag")


ROUTE_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("route", T.StringType()),
                             T.StructField("id", T.StringType())])


def _side_output_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    routed = side_routes(readings(batch)).persist()
    for route in ("tag1", "tag2"):
        write_batch(routed.where(F.col("route") == route).select("seq", "id"), f"{out}/side/{route}", batch_id)
    write_batch(routed.limit(0).select("seq", "id"), f"{out}/main", batch_id)
    routed.unpersist()


def run_side_outputs(spark: SparkSession, lines_path: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Each route's ids to its own labelled output (``side/tag1``, ``side/tag2``); the main
    output receives no rows."""
    lines = stream_sensor_lines(spark, lines_path, max_files_per_trigger)
    run_to_end(lines.writeStream.foreachBatch(lambda b, i: _side_output_batch(b, i, out)), f"{out}/checkpoint")


def read_side_outputs(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType())])
    return read_batches(spark, f"{out}/side/tag1", schema).select("seq", F.lit("tag1").alias("route"), "id") \
        .unionByName(read_batches(spark, f"{out}/side/tag2", schema).select("seq", F.lit("tag2").alias("route"), "id"))


def sensor_side_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "sensor-side-outputs")
    run_side_outputs(spark, table_path(tables_dir, SENSORS), out)
    return read_side_outputs(spark, out)


def label_lines(df: DataFrame, label: str) -> DataFrame:
    """``label> value`` text lines, as a console print with a label shows them."""
    return df.select(F.concat(F.lit(f"{label}> "), F.coalesce(F.col("value"), F.lit(""))).alias("value"))


def run_echo(spark: SparkSession, lines_path: str, out: str, label: str = "sensor",
             max_files_per_trigger: int | None = None) -> None:
    """Every raw line unchanged (``messages``) and as labelled text (``printed``), whose files
    follow each other in ``seq`` order."""
    lines = stream_sensor_lines(spark, lines_path, max_files_per_trigger).select("seq", "value")

    def batch(b: DataFrame, batch_id: int) -> None:
        b = b.persist()
        write_batch(b, f"{out}/messages", batch_id)
        write_batch(label_lines(b.orderBy("seq"), label), f"{out}/printed", batch_id, fmt="text")
        b.unpersist()

    run_to_end(lines.writeStream.foreachBatch(batch), f"{out}/checkpoint")


def sensor_topic_echo(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "sensor-echo")
    run_echo(spark, table_path(tables_dir, SENSORS), out)
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("value", T.StringType())])
    return read_batches(spark, f"{out}/messages", schema).select("seq", "value")


LATEST_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("seq", T.LongType()),
                              T.StructField("time", T.LongType()), T.StructField("temperature", T.DoubleType())])


def run_latest_upsert(spark: SparkSession, lines_path: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Merge each batch's readings into the per-sensor table: the largest seq per id wins, so a
    replayed or repeated batch leaves the table unchanged."""
    table = VersionedState(spark, f"{out}/latest", LATEST_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merged = table.before(batch_id).unionByName(latest_readings(readings(batch)))
        table.write(batch_id, latest_readings(merged.withColumn("source_file", F.lit(None))))

    lines = stream_sensor_lines(spark, lines_path, max_files_per_trigger)
    run_to_end(lines.writeStream.foreachBatch(merge), f"{out}/checkpoint")


def sensor_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "sensor-latest")
    run_latest_upsert(spark, table_path(tables_dir, SENSORS), out)
    return VersionedState(spark, f"{out}/latest", LATEST_SCHEMA).latest()


SUMMARY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("hour", T.LongType()), T.StructField("readings", T.LongType()),
    T.StructField("finite", T.LongType()), T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
])


def run_hourly_summary(spark: SparkSession, lines_path: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Each batch's readings, summed up by sensor and hour.

    The parts of an hour are put together when the summary is read.  No state is held, and a reading
    counts in its own hour however late it arrives.
    """
    def batch(lines: DataFrame, batch_id: int) -> None:
        t = F.col("temperature")
        finite = F.when(~F.isnan(t) & (F.abs(t) != float("inf")), t)
        write_batch(readings(lines).groupBy("id", F.floor(F.col("time") / 3600).alias("hour")).agg(
            F.count(F.lit(1)).alias("readings"), F.count(finite).alias("finite"), F.min(finite).alias("low"),
            F.max(finite).alias("high"), F.sum(finite).alias("total")), f"{out}/parts", batch_id)

    lines = stream_sensor_lines(spark, lines_path, max_files_per_trigger)
    run_to_end(lines.writeStream.foreachBatch(batch), f"{out}/checkpoint")


def hourly_summary(spark: SparkSession, out: str) -> DataFrame:
    """Per sensor and hour since 1970: readings, and the span and mean of the finite temperatures."""
    return read_batches(spark, f"{out}/parts", SUMMARY_SCHEMA).groupBy("id", "hour").agg(
        F.sum("readings").alias("readings"), (F.sum("readings") - F.sum("finite")).alias("non_finite"),
        F.min("low").alias("min_temperature"), F.max("high").alias("max_temperature"),
        (F.sum("total") / F.sum("finite")).alias("mean_temperature"))


def sensor_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the landed sensor lines and return the summary of every hour."""
    out = fresh_dir(spark, "sensor-hours")
    run_hourly_summary(spark, table_path(tables_dir, SENSORS), out)
    return hourly_summary(spark, out)
