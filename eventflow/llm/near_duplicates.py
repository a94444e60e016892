"""Joining documents with nearly the same words.

Two documents are linked when at least 0.8 of their distinct sequences of five words (shingles)
are common to both, by Jaccard similarity.  Documents with equal shingles form a class, and only
one of each class is compared.

Candidates come from chosen paths.  A set of documents is split by a randomly chosen common token:
one of 64 minimal hashes of their shingles.  Each split picks so many hashes that a pair at the
threshold is expected to stay together in one of the parts.  Parts of up to ``SMALL`` documents are
compared outright and larger ones are split again, unless splitting has stopped to part them, as
in a large group of near copies.  All of this is repeated in independent runs,
as many as it takes to reach the target recall.  Every candidate pair is checked on its whole sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.buckets import compare_in_buckets
from eventflow.llm.components import connected_components
from eventflow.llm.tables import read, settle
from eventflow.llm.wordhash import chunks, mix, word_hashes

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
SKETCH = 64
SMALL = 128
DEPTH = 4
# A part that keeps this much of what it was split from holds near copies; splits do not part them.
STUCK = 0.7

_SALT = mix(np.arange(1, SKETCH + 1, dtype=np.uint64))
_STRETCH = mix(np.arange(101, SKETCH + 101, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted, distinct shingles of each text; one of all words where there are fewer."""
    hashes, first = word_hashes(texts)
    factor = np.uint64(0xD6E8FEB86659FD93)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        rolled[:len(hashes) - k] = rolled[:len(hashes) - k] * factor + hashes[k:]
    rolled = mix(rolled)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            out.append(np.unique(rolled[a:b - words + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _sketch(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SKETCH, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[at:at + 4096, None] ^ _SALT) * _STRETCH).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def survival(threshold: float, depth: int) -> float:
    """The chance that a pair at the threshold is still together after ``depth`` splits."""
    together = 1.0
    for _ in range(depth):
        one, picks = threshold * together, 1 / threshold
        more = picks - int(picks)
        together = 1 - (1 - one) ** int(picks) * (1 - more * one)
    return together


def runs_needed(threshold: float, depth: int, recall: float) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - survival(threshold, depth)))


def split(paths: np.ndarray, sketches: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row the paths that it takes below ``paths``, and the rows' numbers."""
    picks, out, rows = 1 / threshold, [], []
    first = (mix(paths) % np.uint64(SKETCH)).astype(np.int64)
    stride = (mix(paths + np.uint64(1)) % np.uint64(SKETCH // 2)).astype(np.int64) * 2 + 1
    chance = mix(paths + np.uint64(2)) / 2.0**64
    for k in range(math.ceil(picks)):
        taken = np.flatnonzero(chance < picks - k)
        column = ((first + k * stride) % SKETCH)[taken]
        token = sketches[taken, column].astype(np.uint64) | (column.astype(np.uint64) << np.uint64(32))
        out.append(mix(mix(token) ^ paths[taken]))
        rows.append(taken)
    return np.concatenate(out), np.concatenate(rows)


def choose_paths(sets: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                 small: int = SMALL, depth: int = DEPTH) -> DataFrame:
    """``bucket, id``: the small parts into which ``sets`` (``id, sketch``) are split."""
    runs = mix(np.arange(1, 1 + runs_needed(threshold, depth, recall), dtype=np.uint64))

    def descend(batches):
        for batch in batches:
            sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), "<u4").reshape(-1, SKETCH)
            ids, parents = batch.column("id").to_numpy(), batch.column("parent").to_numpy()
            starts = [batch.column("path").to_numpy().view(np.uint64)] if "path" in batch.schema.names else [
                np.full(len(ids), run) for run in runs]
            for start in starts:
                paths, rows = split(start, sketches, threshold)
                yield pa.record_batch([pa.array(paths.view(np.int64)), pa.array(ids[rows]), pa.array(parents[rows])],
                                      names=["path", "id", "parent"])

    done, open_ = [], sets.select("id", "sketch", F.lit(1 << 62).alias("parent"))
    for level in range(1, depth + 1):
        parts = open_.mapInArrow(descend, "path long, id long, parent long")
        if level == depth:
            done.append(parts.select("path", "id"))
            break
        sizes = parts.groupBy("path").agg(F.count("*").alias("n")).filter("n > 1")
        sized = settle(parts.join(sizes, "path"))
        last = (F.col("n") <= small) | (F.col("n") >= STUCK * F.col("parent"))
        done.append(sized.filter(last).select("path", "id"))
        large = sized.filter(~last).select("path", "id", F.col("n").alias("parent"))
        if large.isEmpty():
            break
        open_ = large.join(sets.select("id", "sketch"), "id")
    found = done[0]
    for part in done[1:]:
        found = found.union(part)
    return found.withColumnRenamed("path", "bucket")


def alike_sets(threshold: float):
    """A comparison of sorted sets by Jaccard similarity, for ``compare_in_buckets``."""
    def alike(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sizes = np.diff(offsets)
        n = len(sizes)
        owner = np.repeat(np.arange(n), sizes)
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        column = np.cumsum(new) - 1
        shared = np.bincount(column)[column] > 1
        owner, column = owner[order][shared], column[shared]
        common = np.zeros((n, n), np.float32)
        if len(column):
            column = np.cumsum(np.append(False, column[1:] != column[:-1]))
            width = max(64, (1 << 22) // n)
            cuts = np.searchsorted(column, np.arange(0, column[-1] + width + 1, width))
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    table = np.zeros((n, min(width, column[-1] + 1 - k * width)), np.float32)
                    table[owner[a:b], column[a:b] - k * width] = 1
                    common += table @ table.T
        # Compared in whole numbers, so that a pair exactly at the threshold is linked.
        either = sizes[:, None] + sizes[None, :] - common
        return common * 1000 >= np.round(threshold * 1000) * either

    return alike


def group_documents(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``doc_id, group_id, n_links, kept`` for every document with a non-null ``doc_id``.

    ``n_links`` counts the documents linked with this one, ``group_id`` is the smallest ``doc_id``
    that links lead to, and ``kept`` is true for that document.  Documents without any word link
    with nothing.  Rows that repeat a ``doc_id`` count as copies if their texts are alike; the
    document is then returned once for each row.  Other columns are ignored.
    """
    def describe(batches):
        for batch in batches:
            for part in chunks(batch, 1):
                sets = shingle_sets(part.column(1))
                yield pa.record_batch([
                    part.column(0), pa.array([len(s) for s in sets], pa.int32()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array([_sketch(s).tobytes() for s in sets], pa.binary())],
                    names=["doc_id", "size", "sum", "mixed", "sketch"])

    def list_shingles(batches):
        for batch in batches:
            for part in chunks(batch, 1):
                sets = shingle_sets(part.column(1))
                offsets = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
                flat = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
                yield pa.record_batch([part.column(0), part.column(2), pa.ListArray.from_arrays(offsets, pa.array(flat))],
                                      names=["id", "weight", "content"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    described = settle(texts.mapInArrow(describe, "doc_id long, size int, sum long, mixed long, sketch binary"))
    same = ["size", "sum", "mixed"]
    classes = settle(described.filter("size > 0").groupBy(*same)
                     .agg(F.min("doc_id").alias("id"), F.count("*").alias("weight"), F.first("sketch").alias("sketch")))
    buckets = settle(choose_paths(classes, threshold, recall))
    candidates = buckets.select("id").distinct().join(classes.select("id", "weight"), "id")
    contents = (texts.join(candidates.withColumnRenamed("id", "doc_id"), "doc_id")
                .dropDuplicates(["doc_id"]).select("doc_id", "text", "weight")
                .mapInArrow(list_shingles, "id long, weight long, content array<bigint>"))
    links = settle(compare_in_buckets(buckets, contents, alike_sets(threshold)))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (classes.select(*same, "id", "weight")
              .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(groups, "id", "left"))
    return (described.select("doc_id", *same).join(linked, same, "left")
            .select("doc_id", F.coalesce("component", "id", "doc_id").alias("group_id"),
                    (F.coalesce("weight", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
            .withColumn("kept", F.col("group_id") == F.col("doc_id")))


def one_of_each_group(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that are nearly the same as a kept one; all columns stay."""
    extra = group_documents(docs, threshold).filter("not kept").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_documents(read(spark, tables_dir, "documents"))
