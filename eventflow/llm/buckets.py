"""Comparing the members of buckets, without writing out pairs.

Locality-sensitive hashing puts rows that may be alike into common buckets.  Here each bucket's
rows are compared exactly.  Buckets with the same members are compared once.  Large buckets are cut
into blocks, and every two blocks meet in a task of their own, so no task gathers a large bucket.
For each row the tasks return how many rows it is linked with and one row that it is connected
to, not the links themselves, which would grow with the square of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 512


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of rows with equal values in the first three columns."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        batch = pa.concat_batches([rest, batch]) if rest is not None and len(rest) else batch
        keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        starts = [0, *cuts.tolist()]
        for start, stop in zip(starts, starts[1:]):
            yield batch.slice(start, stop - start)
        rest = batch.slice(starts[-1])
    if rest is not None and len(rest):
        yield rest


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)])


def _not_met_before(pairs: np.ndarray, buckets: np.ndarray, offsets: np.ndarray, bucket: int) -> np.ndarray:
    """``pairs`` without those rows that also share a bucket with a smaller number."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    earlier = buckets < bucket
    order = np.argsort(buckets[earlier], kind="stable")
    shared, rows = buckets[earlier][order], owner[earlier][order]
    first = pairs.copy()
    for members in np.split(rows, np.flatnonzero(np.diff(shared)) + 1):
        if len(members) > 1:
            first[np.ix_(members, members)] = False
    return first


def _local_roots(pairs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through ``pairs``."""
    roots = ids.copy()
    linked = np.flatnonzero(pairs.any(axis=1))
    near = pairs[np.ix_(linked, linked)]
    while len(linked):
        reached = np.minimum(roots[linked], np.where(near, roots[linked][None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reached == roots[linked]).all():
            break
        roots[linked] = reached
    return roots


def compare_in_buckets(members: DataFrame, rows: DataFrame,
                       alike: Callable[[np.ndarray, np.ndarray], np.ndarray],
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id, root, links``, one or more rows for each id that has a link.

    ``members`` has ``bucket, id``, without repeated rows.  ``rows`` has ``id``, unique, ``weight``
    (how many equal rows it stands for) and ``content``, an array.  ``alike`` gets the contents of
    some rows, joined, with their offsets, and returns a square truth table.  ``links`` adds up the
    weights of the rows linked with ``id``, each counted in one bucket only; ``root`` is connected
    with ``id``.
    """
    same = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"))
            .filter("n > 1").groupBy("n", "who").agg(F.min("bucket").alias("bucket")))
    placed = (members.join(same.select("bucket", "n"), "bucket")
              .groupBy("id").agg(F.collect_list(F.struct("bucket", "n")).alias("places")))
    blocks = F.ceil(F.col("place.n") / block_rows).cast("int")
    met = (rows.join(placed, "id")
           .select("id", "weight", "content", F.col("places.bucket").alias("buckets"), F.explode("places").alias("place"))
           .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select(F.col("place.bucket").alias("bucket"), F.least("block", "other").alias("low"),
                   F.greatest("block", "other").alias("high"), "block", "id", "weight", "buckets", "content"))

    def compare(batches):
        found: list[list[np.ndarray]] = []
        for group in _groups(batches):
            if len(group) < 2:
                continue
            bucket, low, high = (group.column(k)[0].as_py() for k in range(3))
            block, ids, weight = (group.column(k).to_numpy() for k in range(3, 6))
            pairs = alike(*_flat(group.column(7)))
            np.fill_diagonal(pairs, False)
            if low != high:
                pairs &= block[:, None] != block[None, :]
            linked = np.flatnonzero(pairs.any(axis=1))
            if not len(linked):
                continue
            counted = _not_met_before(pairs, *_flat(group.column(6)), bucket)
            found.append([ids[linked], _local_roots(pairs, ids)[linked], (counted @ weight)[linked]])
            if sum(len(f[0]) for f in found[-64:]) > 50_000 or len(found) >= 5000:
                yield pa.record_batch([np.concatenate(c) for c in zip(*found)], names=["id", "root", "links"])
                found = []
        if found:
            yield pa.record_batch([np.concatenate(c) for c in zip(*found)], names=["id", "root", "links"])

    return (met.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .mapInArrow(compare, "id long, root long, links long"))
