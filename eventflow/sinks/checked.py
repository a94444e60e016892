"""Landing checked rows: the good ones and the quarantine, from one pass over the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.streaming.state import path_exists


def land_checked(checked: DataFrame, target: str) -> DataFrame:
    """Write ``checked`` to ``<target>/status=good`` and ``<target>/status=quarantine``, and read it back.

    Rows with a ``reason`` are quarantined.  Both parts are one Spark write, so they appear together.
    A ``target`` that is complete is left as it is, which makes a rerun harmless; one that another
    writer left incomplete is refused.
    """
    spark = checked.sparkSession
    labelled = checked.withColumn("status", F.when(F.col("reason").isNull(), "good").otherwise("quarantine"))
    if not path_exists(spark, f"{target}/_SUCCESS"):
        labelled.write.mode("errorifexists").partitionBy("status").parquet(target)
    return spark.read.schema(labelled.schema).parquet(target)
