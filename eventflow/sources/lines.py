"""Landed text files, one row per line, with the line number in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventflow.sources.paths import stream_table

SENSOR_LINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def read_sensor_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SENSOR_LINE_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TEXT_LINE_SCHEMA).parquet(path)


def stream_sensor_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, SENSOR_LINE_SCHEMA, max_files_per_trigger)


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, path, TEXT_LINE_SCHEMA, max_files_per_trigger)


def read_raw_text(spark: SparkSession, path: str, schema: str = "value string") -> DataFrame:
    """Plain text files, one row per line; only a line feed ends a line.

    ``schema`` can also name the columns by which the folder is partitioned.
    """
    return spark.read.schema(schema).option("lineSep", "\n").text(path)
