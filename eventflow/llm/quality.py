"""A quality score by the votes of similar labelled documents.

Documents are turned into counts of terms: hashed words, immediate repetitions of a word, and
patterns of three neighbouring characters by kind (letter case, digits, white space, each
punctuation mark).  Latent semantic analysis of a labelled sample reduces the weighted counts to a
short vector.  The labelled vectors go to every task, each document is compared with all of them
by cosine, and the most similar ones vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.tables import read
from eventflow.llm.wordhash import chunks, mix, text_bytes, word_hashes

WORD_TERMS, SHAPE_TERMS = 512, 1536
TERMS = WORD_TERMS + SHAPE_TERMS
DIMENSIONS = 64
# The most labelled documents to learn from.  They are held by the driver and by every task.
MAX_LABELLED = 6000
NEIGHBOURS = 25
SHARPNESS = 8.0
ACCEPT = 0.3

_KIND = np.array([0 if b in (9, 10, 13, 32) else 1 if chr(b).islower() or b >= 0x80 else 2 if chr(b).isupper()
                  else 3 if chr(b).isdigit() else b for b in range(256)], np.uint64)


def term_shares(texts: pa.Array) -> np.ndarray:
    """For each text one row with the square root of every term's share of all its terms."""
    n = len(texts)
    words, first = word_hashes(texts)
    owner = np.repeat(np.arange(n), np.diff(first))
    term = (words % np.uint64(WORD_TERMS - 1)).astype(np.int64) + 1
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    term[again] = 0
    counts = np.bincount(owner * WORD_TERMS + term, minlength=n * WORD_TERMS).reshape(n, WORD_TERMS)
    data, offsets = text_bytes(texts)
    kinds = _KIND[data]
    owner = np.repeat(np.arange(n), np.diff(offsets))
    if len(data) > 2:
        triple = (kinds[:-2] << np.uint64(16)) | (kinds[1:-1] << np.uint64(8)) | kinds[2:]
        # The most common pattern, all small letters, tells nothing and would outweigh the rest.
        told = (owner[2:] == owner[:-2]) & (triple != 0x010101)
        term = (mix(triple[told]) % np.uint64(SHAPE_TERMS)).astype(np.int64)
        shapes = np.bincount(owner[2:][told] * SHAPE_TERMS + term, minlength=n * SHAPE_TERMS).reshape(n, SHAPE_TERMS)
    else:
        shapes = np.zeros((n, SHAPE_TERMS), np.int64)
    rows = np.hstack([counts, shapes]).astype(np.float32)
    return np.sqrt(rows / np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class QualityModel:
    """Labelled vectors and how to bring other documents into their space."""

    term_weight: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray

    def place(self, shares: np.ndarray) -> np.ndarray:
        """Unit vectors for rows of term shares; zero for texts without terms."""
        vectors = shares * self.term_weight @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, shares: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of the neighbours' votes for good quality."""
        cosines = self.place(shares) @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0.0).astype(np.float64) ** SHARPNESS + 1e-9
        return (weight * self.votes[near]).sum(axis=1) / weight.sum(axis=1)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """A model of the texts in ``docs`` that ``labels`` calls good (``quality`` 1) or poor (0).

    Both have ``doc_id``; labels that are null are left out and copies of a text count once.  Of
    more than ``max_labelled`` texts, those with the smallest hashes are used.  Without any, the
    model gives every text 0.5.
    """
    chosen = (docs.select("doc_id", F.xxhash64("text").alias("place"))
              .join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
              .groupBy("place").agg(F.min_by(F.struct("doc_id", "quality"), "doc_id").alias("one"))
              .orderBy("place").limit(max_labelled)
              .select("one.doc_id", F.col("one.quality").cast("int").alias("quality")))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select(F.coalesce("text", F.lit("")).alias("text"), "quality"))

    def describe(batches):
        for batch in batches:
            for part in chunks(batch, 0):
                shares = term_shares(part.column(0)).astype("<f2")
                yield pa.record_batch([pa.array([row.tobytes() for row in shares], pa.binary()), part.column(1)],
                                      names=["shares", "quality"])

    rows = sample.mapInArrow(describe, "shares binary, quality int").toArrow()
    if not len(rows):
        return QualityModel(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((1, 1), np.float32), np.array([0.5]))

    def blocks():
        """The sample's rows, a few at a time, as the driver's memory holds them in half precision."""
        for batch in rows.to_batches(max_chunksize=500):
            yield np.frombuffer(b"".join(batch.column(0).to_pylist()), "<f2").reshape(-1, TERMS).astype(np.float32)

    spread = sum((block > 0).sum(axis=0) for block in blocks())
    weight = np.log((1 + len(rows)) / (1 + spread)).astype(np.float32) + np.float32(0.1)
    _, axes = np.linalg.eigh(sum((block * weight).T @ (block * weight) for block in blocks()))
    model = QualityModel(weight, np.ascontiguousarray(axes[:, :-DIMENSIONS - 1:-1]), np.zeros(0),
                         rows["quality"].to_numpy().astype(np.float64))
    model.vectors = np.concatenate([model.place(block) for block in blocks()])
    return model


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with all columns and ``score``, from 0 (poor) to 1 (good).

    Null texts count as empty; those get the score of the labelled documents in general, as no
    neighbour is nearer than another.  A ``score`` column of ``docs`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c.lower() != "score"]
    schema = docs.select(*columns).withColumn("score", F.lit(0.0)).schema
    at = columns.index("text")

    def score(batches):
        for batch in batches:
            for part in chunks(batch, at):
                scores = sent.value.score(term_shares(part.column(at)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=[*columns, "score"])

    return docs.select(*columns).mapInArrow(score, schema)


def held_out(doc_id: str):
    """The fifth of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def good_documents(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` that score at least ``accept``, with their columns."""
    scored = score_documents(docs, fit(docs, labels.filter(~held_out("doc_id"))))
    return scored.filter(F.col("score") >= accept).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, by a model of the labels that are not held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(docs, read(spark, tables_dir, "labels").filter(~held_out("doc_id")))
    return score_documents(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
