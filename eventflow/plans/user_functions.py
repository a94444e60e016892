"""Examples of caller-supplied functions run over the landed tables: a row function and a
predicate over sensor lines, a one-to-many tokenizer over text lines, and the rolling fold of
sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventflow.operators.udfs import filter_rows, flat_map_rows, fold_per_key, map_rows
from eventflow.plans.sensors import readings
from eventflow.sources.lines import read_sensor_lines, read_text_lines
from eventflow.sources.paths import table_path

PARSED_LINE = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("time", T.LongType()), T.StructField("temperature", T.DoubleType()),
])


def user_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's row function and predicate over every sensor line: parse, then keep readings
    above zero degrees."""
    def parse_line(row: dict) -> dict | None:
        """The three comma-separated fields, trimmed; None for a bad line."""
        fields = [f.strip("".join(chr(c) for c in range(0x21))) for f in (row["value"] or "").split(",")]
        if len(fields) < 3:
            return None
        try:
            time, temperature = int(fields[1]), float(fields[2])
        except ValueError:
            return None
        if not -2**63 <= time < 2**63:
            return None
        return {"seq": row["seq"], "id": fields[0], "time": time, "temperature": temperature}

    lines = read_sensor_lines(spark, table_path(tables_dir, "sensor_lines"))
    parsed = map_rows(lines, parse_line, PARSED_LINE)
    return filter_rows(parsed, lambda r: r["temperature"] is not None and r["temperature"] > 0)


TOKEN_ROW = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("token", T.StringType()),
])


def user_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's one-to-many function over every text line: its words with their places."""
    def split_words(row: dict):
        for i, token in enumerate((row["value"] or "").split(), start=1):
            yield {"seq": row["seq"], "pos": i, "token": token}

    lines = read_text_lines(spark, table_path(tables_dir, "text_lines"))
    return flat_map_rows(lines, split_words, TOKEN_ROW)


def user_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's binary fold over each sensor's readings in arrival order: the accumulator's
    time plus one and the new reading's temperature plus ten (the rolling reduce)."""
    def rolling_step(acc: dict, row: dict) -> dict:
        return {**row, "time": acc["time"] + 1, "temperature": row["temperature"] + 10.0}

    r = readings(read_sensor_lines(spark, table_path(tables_dir, "sensor_lines")))
    return fold_per_key(r.select("seq", "id", "time", "temperature"), "id", ["seq"], rolling_step)
