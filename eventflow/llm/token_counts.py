"""Token counts that follow edits without encoding whole texts again.

A text is cut before every run of white space.  The tokenizer's split pattern never crosses such a
cut, so the segments between cuts are encoded independently and their counts add up.  Each
document has a tree over its segments: the leaves hold the segments' token counts, every inner
node the sum of its two children.  An edit touches a range of characters; only the segments that
it touches, up to the cuts around them, are encoded again, and only the sums above them change.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# How the tokenizer cuts a text before merging bytes: contractions, words, numbers, other signs
# (each with the space before it) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the split pattern has it.
_SPACES = np.array([*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                    0x2028, 0x2029, 0x202F, 0x205F, 0x3000], np.uint32)


def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer in a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class TokenTree:
    """Token counts of one text's segments, with sums over them."""

    def __init__(self, text: str, encoding: tiktoken.Encoding, token_bytes: np.ndarray):
        self.encode = lambda piece: encoding.encode_to_numpy(piece, disallowed_special=())
        self.text = text
        self.encoded_chars = len(text)
        ids = self.encode(text)
        data = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        space = np.isin(data, _SPACES)
        self.starts = np.concatenate([[0], np.flatnonzero(space[1:] & ~space[:-1]) + 1]) if len(data) else np.zeros(1, np.int64)
        width = 1 + (data > 0x7F).astype(np.int64) + (data > 0x7FF) + (data > 0xFFFF)
        first_byte = np.concatenate([[0], np.cumsum(width)])[self.starts]
        token_start = np.concatenate([[0], np.cumsum(token_bytes[ids])])[:-1]
        leaves = np.diff(np.append(np.searchsorted(token_start, first_byte), len(ids)))
        self.size = 1 << max(0, int(len(leaves) - 1).bit_length())
        self.sums = np.zeros(2 * self.size, np.int64)
        self.sums[self.size:self.size + len(leaves)] = leaves
        low = self.size
        while low > 1:
            self.sums[low // 2:low] = self.sums[low:2 * low:2] + self.sums[low + 1:2 * low:2]
            low //= 2

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def _set(self, leaf: int, count: int) -> None:
        node = self.size + leaf
        change = count - self.sums[node]
        while change and node:
            self.sums[node] += change
            node //= 2

    def edit(self, edits: Iterable[tuple[int, int, str]]) -> int:
        """The token count after replacing ``length`` characters at ``start`` for each edit.

        Edits refer to the original text and must not overlap.  Insertions at one place keep
        their order.
        """
        edits = sorted(edits, key=lambda e: e[:2])
        at = 0
        while at < len(edits):
            start, length, new = edits[at]
            # The segment before the edit takes part: the new text may join its end.
            first = max(0, int(np.searchsorted(self.starts, start, "right")) - 1)
            first -= first > 0 and start == self.starts[first]
            begin, reached, parts = int(self.starts[first]), int(self.starts[first]), []
            while True:
                parts += [self.text[reached:start], new]
                reached = start + length
                last = int(np.searchsorted(self.starts, reached, "right"))
                end = int(self.starts[last]) if last < len(self.starts) else len(self.text)
                at += 1
                if at == len(edits) or edits[at][0] > end:
                    break
                start, length, new = edits[at]
            region = "".join(parts) + self.text[reached:end]
            self.encoded_chars += end - begin
            self._set(first, len(self.encode(region)))
            for leaf in range(first + 1, last):
                self._set(leaf, 0)
        return self.total



@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    encoding = load_encoding(path)
    return encoding, np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def count_after_edits(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, n_tokens, edited_tokens, n_chars, encoded_again`` for every row of ``docs``.

    ``docs`` has ``doc_id, text`` and ``edits``, an array of ``start, length, text``: each edit
    replaces ``length`` characters at ``start`` (from 0) of the original text.  The edits of a
    document must not overlap.  Null texts count as empty, null edits as none.
    ``encoded_again`` is how many characters of the original the edits had encoded anew.
    ``rank_file`` is the tokenizer's file, at the same path on every machine.
    """
    def count(batches):
        encoding, token_bytes = _tokenizer(rank_file)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column(1), batch.column(2)):
                text = text.as_py() or ""
                tree = TokenTree(text, encoding, token_bytes)
                before, read = tree.total, tree.encoded_chars
                after = tree.edit((e["start"], e["length"], e["text"] or "") for e in edits.as_py() or ())
                rows.append((before, after, len(text), tree.encoded_chars - read))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.record_batch([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]],
                                  names=["doc_id", "n_tokens", "edited_tokens", "n_chars", "encoded_again"])

    return docs.select("doc_id", "text", "edits").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
               "n_tokens long, edited_tokens long, n_chars long, encoded_again long")
