"""Word counting and tokenising over landed text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.tokens import space_tokens, whitespace_tokens
from eventflow.operators.prefix import keyed_running
from eventflow.sources.lines import read_text_lines
from eventflow.sources.paths import table_path
from eventflow.sources.spread import spread

TEXT = "text_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_text_lines(spark, table_path(tables_dir, TEXT)), "seq")


def space_token_rows(lines: DataFrame) -> DataFrame:
    """``seq, pos, token`` for single-space tokens (empty tokens counted in ``pos``)."""
    return lines.select("seq", F.posexplode(space_tokens(F.col("value"))).alias("pos", "token")) \
        .select("seq", (F.col("pos") + 1).cast("int").alias("pos"), "token")


def whitespace_token_rows(lines: DataFrame) -> DataFrame:
    """``seq, pos, token`` for non-empty tokens between ASCII white space."""
    return lines.select("seq", F.posexplode(whitespace_tokens(F.col("value"))).alias("pos", "token")) \
        .select("seq", (F.col("pos") + 1).cast("int").alias("pos"), "token")


def count_words(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Occurrences per distinct token; partial counts are combined before the shuffle, so a very
    common word costs one row per task."""
    return tokens.groupBy(F.col(token_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch word count over single-space tokens, case and punctuation kept."""
    tokens = _lines(spark, tables_dir).select(F.explode(space_tokens(F.col("value"))).alias("token"))
    return count_words(tokens)


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space_token_rows(_lines(spark, tables_dir))


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whitespace_token_rows(_lines(spark, tables_dir))


def whitespace_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final count per non-empty whitespace token (the end state of the streaming count)."""
    tokens = _lines(spark, tables_dir).select(F.explode(whitespace_tokens(F.col("value"))).alias("token"))
    return count_words(tokens)


def running_token_counts(tokens: DataFrame, block_size: int = 100_000) -> DataFrame:
    """For each token row (``seq``, ``pos``, ``word``), how often the word has been seen at or
    before it in ``(seq, pos)`` order, computed per block of lines and prefixed across blocks."""
    return keyed_running(tokens, key="word", order="seq", then_by=["pos"], block_size=block_size)


def stream_running_count_view(spark: SparkSession, tables_dir: str, block_size: int = 100_000) -> DataFrame:
    tokens = whitespace_token_rows(_lines(spark, tables_dir)).withColumnRenamed("token", "word")
    return running_token_counts(tokens, block_size).select("seq", "pos", "word", "running_count")


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent whitespace tokens with their counts, ranked.

    Counts come from a combining aggregation (exact, so well within any stated error), and the
    top ``k`` is taken per partition before the final merge (``TakeOrderedAndProject``).
    """
    counts = whitespace_word_count(spark, tables_dir)
    top = counts.orderBy(F.col("count").desc(), F.col("word")).limit(k)
    ranked = top.select("word", F.col("count").alias("est_count"),
                        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word")))
                        .cast("int").alias("rank"))
    return ranked.select("rank", "word", "est_count")


def text_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines as landed (batch form of the line-feed ingest)."""
    return _lines(spark, tables_dir).select("seq", "source_file", "arrived_at", "value")


# DuckDB reference SQL over the landed text table (view text_lines).
_SPACE_SPLIT = """CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(value, ' '), ' ') END"""
_WS_SPLIT = r"list_filter(regexp_split_to_array(value, '[ \t\n\v\f\r]+'), lambda x: x <> '')"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_SPACE_SPLIT}) AS word FROM text_lines) GROUP BY word
"""

TOKENIZE_SPACE_SQL = f"""
SELECT seq, CAST(pos AS INT) AS pos, toks[pos] AS token
FROM (SELECT seq, {_SPACE_SPLIT} AS toks FROM text_lines), LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos)
"""

TOKENIZE_WHITESPACE_SQL = f"""
SELECT seq, CAST(pos AS INT) AS pos, toks[pos] AS token
FROM (SELECT seq, {_WS_SPLIT} AS toks FROM text_lines), LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos)
"""

STREAM_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_WS_SPLIT}) AS word FROM text_lines) GROUP BY word
"""

STREAM_RUNNING_COUNT_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS running_count
FROM (SELECT seq, CAST(pos AS INT) AS pos, toks[pos] AS word
      FROM (SELECT seq, {_WS_SPLIT} AS toks FROM text_lines),
           LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS pos))
"""

LINE_FEED_INGEST_SQL = "SELECT seq, source_file, arrived_at, value FROM text_lines"
