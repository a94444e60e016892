"""Sensor reading jobs: parsing, tagging and routing, running per-sensor values, latest
readings and file quality.

Readings are ordered by ``seq``, the line number in arrival order.  Tags compare temperatures
with ``>``; NaN is never greater, so it tags ``low`` / ``tag2`` like the JVM comparison does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.once import with_columns_once
from eventflow.functions.readings import line_texts, parse_reading, text_numbers
from eventflow.operators.prefix import keyed_running
from eventflow.operators.store import latest_per_key
from eventflow.session import fresh_dir
from eventflow.sinks.checked import land_checked
from eventflow.sources.lines import read_sensor_lines
from eventflow.sources.paths import table_path
from eventflow.sources.spread import spread

SENSORS = "sensor_lines"
HIGH_ABOVE = 30.0     # split threshold for high / low tags
ROUTE_ABOVE = 10.0    # side-output threshold for tag1 / tag2
ROLLING_TEMPERATURE_STEP = 10.0


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_sensor_lines(spark, table_path(tables_dir, SENSORS)), "seq")


def with_parsed(lines: DataFrame) -> DataFrame:
    """Lines plus ``id``, ``time``, ``temperature`` and the failure ``reason`` (null if parsed)."""
    texts, numbers = ("_id", "_time", "_temperature"), ("_seconds", "_degrees")
    split = lines.withColumns(dict(zip(texts, line_texts(F.col("value")))))
    converted = split.withColumns(dict(zip(numbers, text_numbers(*map(F.col, texts[1:])))))
    reading = parse_reading(F.col("value"), [F.col(c) for c in texts], [F.col(c) for c in numbers])
    parsed = with_columns_once(converted, {"_r": reading})
    return parsed.select(*lines.columns, "_r.id", "_r.time", "_r.temperature", "_r.reason")


def readings(lines: DataFrame) -> DataFrame:
    """Parsed readings: ``seq, source_file, id, time, temperature``, from lines or :func:`with_parsed` lines."""
    parsed = lines if "reason" in lines.columns else with_parsed(lines)
    return parsed.where(F.col("reason").isNull()).select(
        "seq", "source_file", "id", "time", "temperature")


def greater(c: Column, threshold: float) -> Column:
    """``c > threshold`` with NaN never greater (Spark orders NaN above every number)."""
    return ~F.isnan(c) & (c > F.lit(threshold))


def high_low(c: Column) -> Column:
    return F.when(greater(c, HIGH_ABOVE), F.lit("high")).otherwise(F.lit("low"))


def run_sensor_ingest(lines: DataFrame, target_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land ``lines`` in ``target_dir`` and return the ``(readings, quarantine)`` tables written there."""
    landed = land_checked(with_parsed(lines), target_dir)
    return (landed.where("status = 'good'").select("seq", "source_file", "id", "time", "temperature"),
            landed.where("status = 'quarantine'").select("seq", "source_file", "value", "reason"))


def sensor_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the sensor lines and return the typed table of readings."""
    return run_sensor_ingest(_lines(spark, tables_dir), fresh_dir(spark, "readings"))[0]


def sensor_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: lines, parsed readings and failures by reason."""
    p = with_parsed(_lines(spark, tables_dir))
    reason = F.col("reason")
    return p.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(reason.isNull(), 1)).alias("parsed"),
        F.count(F.when(reason == "fields", 1)).alias("bad_fields"),
        F.count(F.when(reason == "time", 1)).alias("bad_time"),
        F.count(F.when(reason == "temperature", 1)).alias("bad_temperature"),
    )


def split_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with a one-element tag list."""
    r = readings(_lines(spark, tables_dir))
    return r.select("seq", "id", "time", "temperature", F.array(high_low(F.col("temperature"))).alias("tags"))


def select_by_tags(r: DataFrame, *selections: Sequence[str]) -> DataFrame:
    """The readings that each selection of tags takes, as one bag (no distinct).

    All selections are made in one pass: a reading comes once for each that wants its tag.
    """
    tagged = r.withColumn("tags", F.array(high_low(F.col("temperature"))))
    taken = [F.arrays_overlap("tags", F.array(*[F.lit(t) for t in wanted])) for wanted in selections]
    if len(taken) == 1:
        chosen = tagged.where(taken[0])
    else:
        chosen = tagged.select("*", F.explode(F.filter(F.array(*taken), lambda wants: wants)))
    return chosen.select("seq", "id", "time", "temperature", F.col("tags")[0].alias("tag"))


def select_tags(spark: SparkSession, tables_dir: str, *, wanted: Sequence[str] = ("high",)) -> DataFrame:
    return select_by_tags(readings(_lines(spark, tables_dir)), wanted)


def split_union(r: DataFrame) -> DataFrame:
    """High readings, low readings and high readings again, as one bag (no distinct)."""
    return select_by_tags(r, ["high"], ["low"], ["high"])


def sensor_split_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_union(readings(_lines(spark, tables_dir)))


def side_routes(r: DataFrame) -> DataFrame:
    """``seq, route, id``: tag1 when temperature exceeds 10, else tag2."""
    route = F.when(greater(F.col("temperature"), ROUTE_ABOVE), F.lit("tag1")).otherwise(F.lit("tag2"))
    return r.select("seq", route.alias("route"), "id")


def sensor_side_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return side_routes(readings(_lines(spark, tables_dir)))


def connect_comap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two shapes merged: warnings with temperature for high readings, healthy without it."""
    r = readings(_lines(spark, tables_dir))
    hot = greater(F.col("temperature"), HIGH_ABOVE)
    warnings = r.where(hot).select("seq", "id", "temperature", F.lit("warning").alias("status"))
    healthy = r.where(~hot).select("seq", "id", F.lit("healthy").alias("status"))
    return warnings.unionByName(healthy, allowMissingColumns=True).select("seq", "id", "temperature", "status")


def running_sum(r: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """Per id in seq order: the id's first time and the running sum of temperatures."""
    out = keyed_running(r, key="id", order="seq", sum_col="temperature", first_col="time",
                        block_size=block_size)
    return out.select("seq", "id", F.col("first_value").alias("time"), F.col("running_sum").alias("temperature"))


def running_sum_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_sum(readings(_lines(spark, tables_dir)))


def rolling_reduce(r: DataFrame, block_size: int = 1_000_000) -> DataFrame:
    """The per-sensor rolling reduce: the n-th reading of an id is unchanged for n = 1, else
    ``(id, first time + n - 1, own temperature + 10)``."""
    out = keyed_running(r, key="id", order="seq", first_col="time", block_size=block_size)
    n = F.col("running_count")
    first = n == 1
    return out.select(
        "seq", "id",
        F.when(first, F.col("time")).otherwise(F.col("first_value") + n - 1).alias("time"),
        F.when(first, F.col("temperature")).otherwise(F.col("temperature") + ROLLING_TEMPERATURE_STEP)
        .alias("temperature"))


def rolling_reduce_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_reduce(readings(_lines(spark, tables_dir)))


def warning_episodes(r: DataFrame, above: float = HIGH_ABOVE, block_size: int = 1_000_000) -> DataFrame:
    """Each sensor's unbroken runs of readings above ``above``, in arrival order.

    The readings of a run have the same number of lower ones before them.  That number is a running
    sum in blocks, so neither a busy sensor nor a long run is gathered in one task.
    """
    high = greater(F.col("temperature"), above)
    counted = keyed_running(r.withColumn("lower", (~high).cast("long")), key="id", order="seq", sum_col="lower",
                            block_size=block_size)
    return counted.where(high).groupBy("id", "running_sum").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.min_by("time", "seq").alias("start_time"),
        F.max_by("time", "seq").alias("end_time"), F.count(F.lit(1)).alias("readings"),
        F.max("temperature").alias("max_temperature")).drop("running_sum")


def sensor_warning_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning episodes of all sensors, one row for each."""
    return warning_episodes(readings(_lines(spark, tables_dir)))


def latest_readings(r: DataFrame) -> DataFrame:
    """Per id the reading with the largest seq (arrival order beats a late timestamp)."""
    return latest_per_key(r, "id", ["seq"], ["seq", "time", "temperature"])


def sensor_latest_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_readings(readings(_lines(spark, tables_dir)))


def sensor_echo_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select("seq", "value")


# DuckDB reference SQL over the landed sensor table (view sensor_lines).
_TRIM = r"regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_READINGS_CTE = r"""WITH s AS (SELECT seq, source_file, value, string_split(value, ',') AS fs FROM sensor_lines),
t AS (SELECT *, len(fs) AS n,
        regexp_replace(fs[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
        regexp_replace(fs[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
        regexp_replace(fs[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3 FROM s),
v AS (SELECT *,
        CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS time,
        CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f3 AS DOUBLE)
             WHEN regexp_full_match(f3, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
             WHEN f3 = '-Infinity' THEN CAST('-Infinity' AS DOUBLE)
             WHEN regexp_full_match(f3, '[+]?Infinity') THEN CAST('Infinity' AS DOUBLE) END AS temperature FROM t),
c AS (SELECT *, CASE WHEN n < 3 THEN 'fields' WHEN time IS NULL THEN 'time'
                     WHEN temperature IS NULL THEN 'temperature' END AS reason FROM v),
readings AS (SELECT seq, source_file, f1 AS id, time, temperature FROM c WHERE reason IS NULL)
"""

SENSOR_INGEST_SQL = _READINGS_CTE + "SELECT * FROM readings"

SENSOR_HOURLY_SUMMARY_SQL = _READINGS_CTE + """
SELECT id, CAST(floor(time / 3600.0) AS BIGINT) AS hour, count(*) AS readings, count(*) FILTER (WHERE NOT isfinite(temperature)) AS non_finite,
       min(temperature) FILTER (WHERE isfinite(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE isfinite(temperature)) AS max_temperature,
       avg(temperature) FILTER (WHERE isfinite(temperature)) AS mean_temperature
FROM readings GROUP BY ALL
"""

SENSOR_QUALITY_BY_FILE_SQL = _READINGS_CTE + """
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS parsed,
       count(*) FILTER (WHERE reason = 'fields') AS bad_fields, count(*) FILTER (WHERE reason = 'time') AS bad_time,
       count(*) FILTER (WHERE reason = 'temperature') AS bad_temperature
FROM c GROUP BY source_file
"""

_HIGH = "(NOT isnan(temperature) AND temperature > 30)"

SPLIT_TAGS_SQL = _READINGS_CTE + f"""
SELECT seq, id, time, temperature, [CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END] AS tags FROM readings
"""

SELECT_TAGS_SQL = _READINGS_CTE + f"""
SELECT seq, id, time, temperature, 'high' AS tag FROM readings WHERE {_HIGH}
"""

SENSOR_SPLIT_UNION_SQL = _READINGS_CTE + f"""
SELECT seq, id, time, temperature, 'high' AS tag FROM readings WHERE {_HIGH}
UNION ALL SELECT seq, id, time, temperature, 'low' FROM readings WHERE NOT {_HIGH}
UNION ALL SELECT seq, id, time, temperature, 'high' FROM readings WHERE {_HIGH}
"""

SENSOR_SIDE_OUTPUT_SQL = _READINGS_CTE + """
SELECT seq, CASE WHEN NOT isnan(temperature) AND temperature > 10 THEN 'tag1' ELSE 'tag2' END AS route, id FROM readings
"""

SENSOR_WARNING_EPISODES_SQL = _READINGS_CTE + f""",
runs AS (SELECT *, seq_in_id - row_number() OVER (PARTITION BY id ORDER BY seq) AS run
         FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS seq_in_id FROM readings) WHERE {_HIGH})
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(time, seq) AS start_time, arg_max(time, seq) AS end_time,
       count(*) AS readings, max(temperature) AS max_temperature FROM runs GROUP BY id, run
"""

CONNECT_COMAP_SQL = _READINGS_CTE + f"""
SELECT seq, id, CASE WHEN {_HIGH} THEN temperature END AS temperature,
       CASE WHEN {_HIGH} THEN 'warning' ELSE 'healthy' END AS status FROM readings
"""

RUNNING_SUM_SQL = _READINGS_CTE + """
SELECT seq, id, first_value(time) OVER w AS time, sum(temperature) OVER w AS temperature
FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""

SENSOR_ROLLING_REDUCE_SQL = _READINGS_CTE + """
SELECT seq, id, CASE WHEN n = 1 THEN time ELSE first_t + n - 1 END AS time,
       CASE WHEN n = 1 THEN temperature ELSE temperature + 10 END AS temperature
FROM (SELECT *, row_number() OVER w AS n, first_value(time) OVER w AS first_t
      FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING))
"""

SENSOR_LATEST_UPSERT_SQL = _READINGS_CTE + """
SELECT id, seq, time, temperature FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM readings)
WHERE rn = 1
"""

SENSOR_TOPIC_ECHO_SQL = "SELECT seq, value FROM sensor_lines"
