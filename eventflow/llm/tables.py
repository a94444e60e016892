"""Reading the corpus tables and cutting long lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.session import fresh_dir
from eventflow.sources.paths import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a Parquet table in the shared work folder.

    Later steps read the table, also after executors are lost.  It is a fraction of the size of a
    checkpoint, and its measured size lets Spark choose better joins.
    """
    path = fresh_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
