"""An index of plain text files: which files hold a word, how often and on how many lines.

The index is a Parquet table in order of words.  Each of its files covers a range of words, so looking
one up skips all the others by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.once import with_columns_once
from eventflow.functions.tokens import whitespace_tokens
from eventflow.sources.lines import read_raw_text


def word_files(lines: DataFrame) -> DataFrame:
    """``word, source_file, occurrences, lines`` for lines with ``source_file`` and ``value``."""
    # Equal words of a line are neighbours once sorted; the first of them counts the line.
    sorted_lines = with_columns_once(lines.select("source_file", "value"), {"words": F.array_sort(whitespace_tokens(F.col("value")))})
    marked = F.transform("words", lambda word, i: F.struct(
        word.alias("word"), F.coalesce(F.get("words", i - 1) != word, F.lit(True)).alias("first")))
    found = sorted_lines.select("source_file", F.inline(marked))
    return found.groupBy("word", "source_file").agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("lines"))


def index_text_files(spark: SparkSession, text_folder: str, index_path: str) -> None:
    """Index the files under ``text_folder`` in a new table at ``index_path``.

    The folder is laid out as ``source_file=<name>/<any files>``.
    """
    found = word_files(read_raw_text(spark, text_folder, "value string, source_file string"))
    found.repartitionByRange("word", "source_file").sortWithinPartitions("word", "source_file").write.parquet(index_path)


def look_up(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """The files that hold ``word``."""
    return spark.read.parquet(index_path).where(F.col("word") == word)


# DuckDB reference SQL over the lines of the files (view text_lines).
WORD_FILE_INDEX_SQL = r"""
WITH t AS (SELECT seq, source_file, unnest(string_split_regex(value, '[ \t\n\x0B\f\r]+')) AS word FROM text_lines)
SELECT word, source_file, count(*) AS occurrences, count(DISTINCT seq) AS lines FROM t WHERE word <> '' GROUP BY ALL
"""
