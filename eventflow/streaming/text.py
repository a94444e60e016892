"""Streaming text jobs: line-feed ingest, word counts and per-token running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.tokens import whitespace_tokens
from eventflow.session import fresh_dir
from eventflow.sources.lines import stream_text_lines
from eventflow.sources.paths import table_path
from eventflow.streaming.keyed import read_rows, run_running_per_key
from eventflow.streaming.runner import run_to_end
from eventflow.streaming.state import read_batches, write_batch

TEXT = "text_lines"


def run_line_feed(spark: SparkSession, lines_path: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Append arriving lines, unchanged, to ``out_dir/lines``; the file sink and checkpoint make
    a restart neither skip nor repeat a line."""
    lines = stream_text_lines(spark, lines_path, max_files_per_trigger)
    run_to_end(lines.writeStream.format("parquet").option("path", f"{out_dir}/lines"), f"{out_dir}/checkpoint")


def line_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "line-feed")
    run_line_feed(spark, table_path(tables_dir, TEXT), out)
    return spark.read.parquet(f"{out}/lines").select("seq", "source_file", "arrived_at", "value")


def token_stream(lines: DataFrame) -> DataFrame:
    return lines.select("seq", F.posexplode(whitespace_tokens(F.col("value"))).alias("pos", "word")) \
        .select("seq", (F.col("pos") + 1).cast("int").alias("pos"), "word")


COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def run_word_count(spark: SparkSession, lines_path: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Streaming aggregation in update mode; each micro-batch's updated counts are written under
    its batch id, and a word's current count is its row from the latest batch."""
    counts = token_stream(stream_text_lines(spark, lines_path, max_files_per_trigger)) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda b, i: write_batch(b, f"{out_dir}/updates", i))
    run_to_end(writer, f"{out_dir}/checkpoint")


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = read_batches(spark, f"{out_dir}/updates", COUNT_SCHEMA)
    latest = updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
    return latest.select("word", F.col("count").cast("long").alias("count"))


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "word-count")
    run_word_count(spark, table_path(tables_dir, TEXT), out)
    return current_counts(spark, out)


RUNNING_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("word", T.StringType()), T.StructField("running_count", T.LongType()),
])


def run_running_count(spark: SparkSession, lines_path: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Emit every token with the number of equal tokens seen so far (per-word state)."""
    tokens = token_stream(stream_text_lines(spark, lines_path, max_files_per_trigger))
    run_running_per_key(spark, tokens, out_dir, key="word", order="seq", then_by=["pos"], block_size=100_000,
                        finish=lambda rows: rows.select(*RUNNING_SCHEMA.fieldNames()))


def running_tokens(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every token emitted by :func:`run_running_count` with its running count."""
    return read_rows(spark, out_dir, RUNNING_SCHEMA).select(*RUNNING_SCHEMA.fieldNames())


def stream_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "running-count")
    run_running_count(spark, table_path(tables_dir, TEXT), out)
    return running_tokens(spark, out)
