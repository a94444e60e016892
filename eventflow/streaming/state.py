"""Per-batch outputs and versioned state tables for ``foreachBatch`` jobs, and the state store of large streams."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventflow.session import fresh_dir

ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
# Spark's default keeps the state in the executors' heap, where a long backlog does not fit.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",          # one store for a join's task, not four
    f"{ROCKSDB}.trackTotalNumberOfRows": "false",                # else each write reads first
    f"{ROCKSDB}.boundedMemoryUsage": "true",
    f"{ROCKSDB}.maxMemoryUsageMB": "1000",
}


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams that start while the block runs keep their state on the executors' disks, in bounded memory.

    A stream that goes on from a checkpoint keeps the kind of store it began with.
    """
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stored(spark: SparkSession, df: DataFrame):
    """``df`` computed once into a table of its own, which is removed when the block ends.

    Jobs that read a persisted frame before it is complete compute its missing parts themselves, each
    on its own executor.  For a micro-batch that means its scan, decoding and de-duplication.
    """
    path = fresh_dir(spark, "batch")
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, hpath = _fs(spark, path)
        fs.delete(hpath, True)


@contextmanager
def persisted(df: DataFrame):
    """``df`` kept (memory, spilling to disk) while the block runs, then released.

    A ``foreachBatch`` function that writes several outputs from one micro-batch would otherwise
    run the batch's plan (scan, decode, de-duplication state) once per output.  A lost cached
    block is recomputed from the batch's fixed source offsets.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches under ``root`` (folders ``batch_id=<n>``), complete or not, newest first."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")), reverse=True)


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches under ``root`` whose write completed."""
    return sorted(b for b in _batch_ids(spark, root) if _committed(spark, f"{root}/batch_id={b}"))


def _committed(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write one batch's rows to ``root/batch_id=<n>`` once.

    A batch replayed after a failure computes the same rows from the same state versions, so an
    output that was already committed is kept as it is.  Only an uncommitted, partial attempt of
    this same batch folder is replaced.
    """
    folder = f"{root}/batch_id={batch_id}"
    if _committed(df.sparkSession, folder):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(folder)


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch outputs under ``root`` (with a ``batch_id`` column); empty when none."""
    if not committed_batches(spark, root):
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())]))
    return spark.read.option("basePath", root).parquet(f"{root}/batch_id=*")


class VersionedState:
    """A state table rewritten once per micro-batch under ``root/batch_id=<n>``.

    ``before(n)`` returns the last version written by an earlier batch, so a replayed batch sees
    the same state as its first attempt and computes the same next version.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def before(self, batch_id: int) -> DataFrame:
        for earlier in _batch_ids(self.spark, self.root):
            folder = f"{self.root}/batch_id={earlier}"
            if earlier < batch_id and _committed(self.spark, folder):
                return self.spark.read.schema(self.schema).parquet(folder)
        return self.spark.createDataFrame([], self.schema)

    def latest(self) -> DataFrame:
        return self.before(1 << 62)

    def write(self, batch_id: int, df: DataFrame) -> None:
        write_batch(df.select(*[f.name for f in self.schema.fields]), self.root, batch_id)
