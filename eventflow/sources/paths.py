"""Path helpers shared by the readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Most files that one micro-batch reads, so that a backlog is worked off in parts.
FILES_PER_BATCH = 1000


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landed table ``name`` inside ``tables_dir`` (one Parquet file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source lists a folder or a glob; a bracket around the last character turns
    a single landed file into a one-entry glob while a folder still matches as itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    """Streaming read of a landed table, at most ``max_files_per_trigger`` files in a batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH))
            .parquet(stream_glob(path)))
