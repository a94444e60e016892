"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut the bytes of a text, at different places.  A dictionary maps each end of a
token to its index, one dictionary for each tokenizer.  The keys that both share, sorted, cut the
two lists of ids into groups that stand for the same bytes.  Two tokens whose ranges end together
are linked.

How often two ids are linked over all documents tells which id of one vocabulary translates the
other's best.  The most frequent links, a bounded number, are sent to all tasks; rarer ones are
joined.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.tables import read, settle
from eventflow.llm.token_counts import SPLIT_PATTERN

FREQUENT = 1 << 19             # links whose counts are sent to all tasks, 16 bytes each
BATCH_CHARS = 1 << 18          # text taken at once


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for the bytes left over, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class ByteTokenizer:
    """A byte-level vocabulary in a ``tokenizer.json`` file, whose ids are in merging order."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special, of = {t["content"] for t in content["added_tokens"]}, printable_bytes()
        ranks = {bytes(map(of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.pieces[i] = token

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A SentencePiece model, which puts a space before the text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = range(self.model.vocab_size())
        self.pieces = [bytes([int(t[3:5], 16)]) if self.model.is_byte(i) else t.replace("▁", " ").encode()
                       for i, t in zip(n, map(self.model.id_to_piece, n))]

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def shared_ends(widths_a: np.ndarray, widths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each side has up to every byte at which tokens of both end.

    The widths are the tokens' lengths in bytes, none of which is 0.
    """
    ends_a, ends_b = (dict(zip(np.cumsum(w).tolist(), range(1, len(w) + 1))) for w in (widths_a, widths_b))
    common = sorted(ends_a.keys() & ends_b.keys())
    return tuple(np.fromiter(map(ends.__getitem__, common), np.int64, len(common)) for ends in (ends_a, ends_b))


class Aligned(NamedTuple):
    """The aligned tokens of some texts."""

    sizes_a: np.ndarray        # tokens of each text
    sizes_b: np.ndarray
    digests: list[str]
    links: np.ndarray          # a * (number of b ids) + b, text after text
    sizes: np.ndarray          # links of each text


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (a) with a model's pieces (b)."""

    def __init__(self, byte_file: str, piece_file: str):
        self.tokenizers = ByteTokenizer(byte_file), PieceTokenizer(piece_file)
        self.widths = [np.array([len(p) for p in t.pieces]) for t in self.tokenizers]
        self.n_b = len(self.widths[1])
        names = [str(i).encode() for i in range(max(map(len, self.widths)))]
        self.digits = np.array(names, f"S{len(names[-1]) + 1}").view(np.uint8).reshape(len(names), -1)
        self.n_digits = np.array([len(n) for n in names])

    def align(self, texts: Sequence[str]) -> Aligned:
        """Empty texts, and those that a tokenizer does not spell, have no tokens."""
        lists = [t.encode(texts) for t in self.tokenizers]
        for at, text in enumerate(texts):
            data = (" " + text).encode()
            if not text or any(b"".join(map(t.pieces.__getitem__, ids[at])) != data for t, ids in zip(self.tokenizers, lists)):
                lists[0][at] = lists[1][at] = []
        sizes = [np.array([len(ids) for ids in side], np.int64) for side in lists]
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(lists, sizes))
        # Both sides spell the same bytes, so a text's end is an end of both and no group crosses it.
        cut_a, cut_b = shared_ends(self.widths[0][a], self.widths[1][b])
        upto = [np.concatenate([[0], np.cumsum(n)]) for n in sizes]
        counts = np.diff(np.searchsorted(cut_a, upto[0], "right"))
        return Aligned(*sizes, self._digests(a, b, cut_a, cut_b, upto[0] + upto[1]), a[cut_a - 1] * self.n_b + b[cut_b - 1], counts)

    def _digests(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, upto: np.ndarray) -> list[str]:
        """Digests of the groups as text, ``a1,a2|b1;a3|b2,b3``, where ``upto`` are the texts' tokens of both sides."""
        ids = np.empty(len(a) + len(b), np.int64)
        before_b = np.concatenate([[0], cut_b])[:-1]
        ids[np.arange(len(a)) + np.repeat(before_b, np.diff(cut_a, prepend=0))] = a
        ids[np.arange(len(b)) + np.repeat(cut_a, np.diff(cut_b, prepend=0))] = b
        signs = np.full(len(ids), ord(","), np.uint8)
        signs[cut_a + before_b - 1], signs[cut_a + cut_b - 1] = ord("|"), ord(";")
        rows, n_digits = self.digits[ids], self.n_digits[ids]
        rows[np.arange(len(ids)), n_digits] = signs
        data = rows[rows > 0].tobytes()
        ends = np.concatenate([[0], np.cumsum(n_digits + 1)])[upto].tolist()
        return [hashlib.sha256(data[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def load_aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, groups_sha256, links`` for every row; a link is ``a * (number of b ids) + b``."""
    def align(batches):
        aligner = load_aligner(byte_file, piece_file)
        for batch in batches:
            step = max(1, BATCH_CHARS * len(batch) // max(1, batch.column(1).nbytes))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                found = aligner.align([t or "" for t in part.column(1).to_pylist()])
                offsets = pa.array(np.concatenate([[0], np.cumsum(found.sizes)]), pa.int32())
                yield pa.record_batch(
                    [part.column(0), pa.array(found.sizes_a), pa.array(found.sizes_b), pa.array(found.digests, pa.string()),
                     pa.ListArray.from_arrays(offsets, pa.array(found.links))],
                    names=["doc_id", "n_a", "n_b", "groups_sha256", "links"])

    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, groups_sha256 string, "
               "links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n``: how often each pair of ids is linked in all texts."""
    def count(batches):
        for batch in batches:
            link, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.record_batch({"link": link, "n": n})

    return aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def _look_up(aligned: DataFrame, top: pa.Table) -> DataFrame:
    """``aligned`` with the sums over the links in ``top`` and, as ``rare``, each row's other links."""
    link, n, best = (top[c].to_numpy() for c in ("link", "n", "best"))
    order = np.argsort(link)
    link, n = np.append(link[order], np.iinfo(np.int64).max), np.append(n[order], 0)
    is_best = np.append((n[:-1] == best[order]), False)

    def look_up(batches):
        for batch in batches:
            links = batch.column(batch.num_columns - 1)
            own, sizes = links.flatten().to_numpy(), links.value_lengths().to_numpy()
            at = np.searchsorted(link, own)
            known = link[at] == own
            ends = np.concatenate([[0], np.cumsum(sizes)])
            sums = [np.diff(np.concatenate([[0], np.cumsum(np.where(known, v[at], 0))])[ends]) for v in (is_best, n)]
            rare = np.concatenate([[0], np.cumsum(~known)])[ends]
            yield pa.record_batch([*batch.columns[:-1], pa.array(sizes, pa.int64()), *[pa.array(v, pa.int64()) for v in sums],
                                   pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(own[~known]))],
                                  names=[*batch.schema.names[:-1], "n_links", "n_best", "count_sum", "rare"])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema.fields[:-1])
    return aligned.mapInArrow(look_up, f"{kept}, n_links long, n_best long, count_sum long, rare array<long>")


def link_tokens(docs: DataFrame, byte_file: str, piece_file: str, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups_sha256, n_links, n_best, count_sum`` for every row of ``docs``.

    a are the byte-level tokens of a space and the text, b the pieces.  ``n_best`` counts the links
    that are the most frequent ones of their b id, ``count_sum`` adds up how often each link's ids
    are linked in all texts.  ``groups_sha256`` is the digest of the groups, ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that the tokens of a or b do not spell, have zeros and an empty
    digest.  Repeated rows count each time.  Other columns are ignored.  Both files have to be at the
    same path on every machine.
    """
    aligned = settle(align_documents(docs, byte_file, piece_file).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "groups_sha256", "links"))
    b_id = F.col("link") % len(PieceTokenizer(piece_file).pieces)
    counts = settle(link_counts(aligned).withColumn("b", b_id))
    best = F.broadcast(counts.groupBy("b").agg(F.max("n").alias("best")))      # one row for each piece at most
    counts = counts.join(best, "b").drop("b")
    rows = _look_up(aligned, counts.orderBy(F.desc("n"), "link").limit(frequent).toArrow())
    rare = (rows.select("row", F.explode("rare").alias("link")).groupBy("link", "row").agg(F.count("*").alias("times"))
            .join(counts, "link").groupBy("row")
            .agg(F.sum(F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                 F.sum(F.col("times") * F.col("n")).alias("more_count")))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document aligned between the tokenizers in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return link_tokens(read(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                       os.path.join(folder, "piece_bpe_32k.model"))
