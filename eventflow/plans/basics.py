"""The small building blocks of the jobs, each run over the landed tables.

The larger jobs chain these steps; here each one stands alone so it can be used, tested and
timed on its own: reading lines, rendering rows as text, pairing a key with its message,
projecting token pairs, dropping empty tokens, building store keys and treating blank store
values as misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.store_keys import blank_as_missing, prefixed_key
from eventflow.functions.tokens import space_tokens
from eventflow.plans import sensors, text, verdicts
from eventflow.plans.events import PURCHASES, decode_events, duckdb_decoded_sql, load
from eventflow.session import fresh_dir
from eventflow.sources.landed import MESSAGE_KEY
from eventflow.sources.lines import stream_sensor_lines
from eventflow.sources.paths import table_path
from eventflow.streaming.runner import run_to_end


def text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed text line, one row per line: ``seq, value``."""
    return text.text_line_table(spark, tables_dir).select("seq", "value")


def run_text_stream(spark: SparkSession, lines_path: str, out_dir: str) -> str:
    """Read landed sensor lines as a stream that ends when everything landed so far is read, and
    append them to ``<out_dir>/lines``; a rerun resumes from the checkpoint."""
    lines = stream_sensor_lines(spark, lines_path).select("seq", "value")
    writer = lines.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/lines")
    run_to_end(writer, f"{out_dir}/checkpoint")
    return f"{out_dir}/lines"


def text_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor lines read as a finite stream: ``seq, value``."""
    out = run_text_stream(spark, table_path(tables_dir, sensors.SENSORS), fresh_dir(spark, "text-stream"))
    return spark.read.parquet(out).select("seq", "value")


def render_pair(first, second) -> F.Column:
    """A pair rendered as ``(first,second)``, the printed form of a two-field tuple."""
    return F.concat(F.lit("("), F.coalesce(first.cast("string"), F.lit("null")), F.lit(","),
                    F.coalesce(second.cast("string"), F.lit("null")), F.lit(")"))


def print_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch word count as printed text, one ``(word,count)`` line per word."""
    counts = text.word_count(spark, tables_dir)
    return counts.select("word", render_pair(F.col("word"), F.col("count")).alias("line"))


def render_reading(label: str | None = None) -> F.Column:
    """A parsed reading rendered as ``SensorReading(id,time,temperature)``, after ``label> ``
    when a label is given."""
    body = F.concat(F.lit("SensorReading("), F.coalesce(F.col("id"), F.lit("null")), F.lit(","),
                    F.col("time").cast("string"), F.lit(","), F.col("temperature").cast("string"), F.lit(")"))
    return F.concat(F.lit(f"{label}> "), body) if label else body


def run_print_stream(spark: SparkSession, lines_path: str, out_dir: str, label: str = "sensor") -> str:
    """Parse sensor lines as a stream and append each reading's printed line, with its line
    number, to ``<out_dir>/printed``; a single file sink replaces a console writer."""
    parsed = sensors.readings(stream_sensor_lines(spark, lines_path))
    printed = parsed.select("seq", render_reading(label).alias("line"))
    writer = printed.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/printed")
    run_to_end(writer, f"{out_dir}/checkpoint")
    return f"{out_dir}/printed"


def print_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed sensor reading as a labelled printed line: ``seq, line``."""
    out = run_print_stream(spark, table_path(tables_dir, sensors.SENSORS), fresh_dir(spark, "print-stream"))
    return spark.read.parquet(out).select("seq", "line")


def key_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase message whose body has a string uid, as ``(uid, value)`` with the body
    unchanged; repeated deliveries of one message appear once."""
    m = decode_events(load(spark, tables_dir, PURCHASES)).where(F.col("uid").isNotNull())
    return m.dropDuplicates(MESSAGE_KEY).select(*MESSAGE_KEY, "uid", "value")


def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each single-space token paired with the constant 1, ready to be summed per word."""
    tokens = text.space_token_rows(text.text_line_table(spark, tables_dir))
    return tokens.select("seq", "pos", F.col("token").alias("word"), F.lit(1).cast("long").alias("one"))


def filter_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single-space tokens with the empty ones dropped."""
    lines = text.text_line_table(spark, tables_dir)
    tokens = lines.select("seq", F.posexplode(space_tokens(F.col("value"))).alias("pos", "token"))
    return tokens.where(F.length("token") > 0).select("seq", (F.col("pos") + 1).cast("int").alias("pos"), "token")


def prefixed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store key each purchase message with a string uid is written under."""
    return key_payload(spark, tables_dir).select(*MESSAGE_KEY, "uid", prefixed_key(F.col("uid")).alias("store_key"))


def lookup_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uid lookup of every click with ``found``: false when the stored value is null, empty
    or white space only, which the click job treats as nothing stored."""
    looked_up = verdicts.lookup_join(spark, tables_dir)
    return looked_up.select("log_partition", "log_offset", "uid", "purchase_value",
                            (~blank_as_missing(F.col("purchase_value"))).alias("found"))


# DuckDB reference SQL over the landed tables (views text_lines, sensor_lines, purchase_feed,
# click_feed), used by the tests.
TEXT_SCAN_SQL = "SELECT seq, value FROM text_lines"

TEXT_STREAM_SQL = "SELECT seq, value FROM sensor_lines"

PRINT_BATCH_SQL = f"""
SELECT word, '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line FROM ({text.WORD_COUNT_SQL})
"""

KEY_PAYLOAD_SQL = f"""
SELECT topic, log_partition, log_offset, uid, value FROM ({duckdb_decoded_sql('purchase_feed')}) WHERE uid IS NOT NULL
"""

PROJECT_SQL = f"SELECT seq, pos, token AS word, CAST(1 AS BIGINT) AS one FROM ({text.TOKENIZE_SPACE_SQL})"

FILTER_NON_EMPTY_SQL = f"SELECT seq, pos, token FROM ({text.TOKENIZE_SPACE_SQL}) WHERE length(token) > 0"

PREFIXED_KEY_SQL = f"SELECT topic, log_partition, log_offset, uid, 'BUY_' || uid AS store_key FROM ({KEY_PAYLOAD_SQL})"

LOOKUP_HITS_SQL = f"""
SELECT log_partition, log_offset, uid, purchase_value,
       purchase_value IS NOT NULL AND NOT regexp_full_match(purchase_value, '\\s*') AS found
FROM ({verdicts.LOOKUP_JOIN_SQL})
"""
