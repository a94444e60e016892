"""Finding embeddings that point in nearly the same direction.

Two vectors with the same label are linked when their cosine is at least 0.98.  Candidates come
from cross-polytope hashing: a vector is turned by a random rotation, made of sign flips and fast
Hadamard transforms, and its hash is the axis, with its sign, that it then lies nearest to.  Two
such hashes and the label name a bucket.  Each vector also enters the buckets of the axes that it
nearly chose, which finds more pairs with fewer tables.  Every candidate pair is checked exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.buckets import compare_in_buckets
from eventflow.llm.components import connected_components
from eventflow.llm.tables import read, settle
from eventflow.llm.wordhash import mix

COSINE = 0.98
TABLES = 4
# For each of a bucket's two hashes, which nearest axis it takes (0 is the nearest).
PROBES = ((0, 0), (0, 1), (1, 0), (1, 1), (0, 2), (2, 0))


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, width)


def _nearest_axes(vectors: np.ndarray, rotation: int, axes: int = 3) -> np.ndarray:
    """The nearest signed axes of each vector after one of the random rotations."""
    width = vectors.shape[1]
    for turn in range(3):
        bits = mix(np.arange(width, dtype=np.uint64) + np.uint64((3 * rotation + turn + 1) << 32))
        vectors = _hadamard(vectors * np.where(bits & np.uint64(1), 1.0, -1.0)) / np.sqrt(width)
    near = np.argsort(-np.abs(vectors), axis=1, kind="stable")[:, :axes]
    sign = np.take_along_axis(vectors, near, axis=1) < 0
    return np.pad(2 * near + sign, ((0, 0), (0, max(0, axes - width))), mode="edge")


def bucket_numbers(vectors: np.ndarray, groups: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """One row of buckets for each vector; vectors of different ``groups`` never share one."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit = np.pad(unit / np.linalg.norm(unit, axis=1, keepdims=True), ((0, 0), (0, width - vectors.shape[1])))
    seed = mix(groups.astype(np.uint64) ^ np.uint64(vectors.shape[1] << 40))
    out = []
    for table in range(tables):
        first, second = _nearest_axes(unit, 2 * table), _nearest_axes(unit, 2 * table + 1)
        for a, b in PROBES:
            chosen = (first[:, a] << 32 | second[:, b]).astype(np.uint64)
            out.append(mix(mix(chosen ^ np.uint64(table << 24)) ^ seed))
    return np.stack(out, axis=1).view(np.int64)


def alike_vectors(cosine: float):
    """A comparison of vectors by cosine in double precision, for ``compare_in_buckets``."""
    def alike(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows = values.astype(np.float64).reshape(len(offsets) - 1, -1)
        rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        return rows @ rows.T >= cosine

    return alike


def group_vectors(vectors: DataFrame, cosine: float = COSINE, tables: int = TABLES) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id, embedding, label``.  ``n_links`` counts the other vectors linked
    with this one, ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept`` is
    true for that vector.  Rows without a label or embedding, and embeddings that are empty, zero
    or hold null, infinite or undefined values, link with nothing.  Vectors of different length are
    not compared.  Rows with equal embeddings and labels are links of each other, also where they
    repeat a ``vec_id``.  Other columns are ignored.
    """
    def assign(batches):
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(part), -1)
                buckets = bucket_numbers(values, part.column(2).to_numpy(), tables)
                yield pa.record_batch([pa.array(buckets.ravel()),
                                       pa.array(np.repeat(part.column(0).to_numpy(), buckets.shape[1]))],
                                      names=["bucket", "id"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"))
    sound = (F.col("label").isNotNull() & F.exists("embedding", lambda v: v != 0)
             & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))))
    classes = settle(rows.filter(sound).groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")))
    buckets = settle(classes.select("id", "embedding", "label").mapInArrow(assign, "bucket long, id long").distinct())
    links = settle(compare_in_buckets(buckets, classes.select("id", "weight", F.col("embedding").alias("content")),
                                      alike_vectors(cosine)))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(groups, "id", "left"))
    return (rows.join(linked, ["label", "embedding"], "left")
            .select("vec_id", (F.coalesce("weight", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("vec_id")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal embeddings that each vector belongs to."""
    return group_vectors(read(spark, tables_dir, "embeddings"))
