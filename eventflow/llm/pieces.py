"""Encoding text as SentencePiece ids and back.

Works with byte-pair models that fall back to bytes.  Spaces become ``▁`` and no piece crosses
from another character to a ``▁``, so a text falls apart into words that are encoded
independently; each distinct word of a batch is encoded once.

To encode the words, their concatenated text is indexed by a suffix array.  A binary search for
every piece gives the range of suffixes that start with it, which are all of its occurrences.
Each occurrence is an edge from its first to its last character.  The edges are sorted by where
they end and relaxed in that order: the encoding of a prefix ends in the one piece that byte-pair
merging leaves standing next to the encoding of what comes before it.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from eventflow.llm.tables import read

SPACE = "▁"
NEVER = 1 << 40
BATCH_CHARS = 1 << 19          # text taken at once
INDEX_CHARS = 1 << 18          # new words indexed at once
KNOWN_BYTES = 48 << 20         # encoded words that a task keeps for its next texts
WORD_BYTES = 150               # what a word takes beside its characters and ids


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] ... starts[i] + lengths[i] - 1`` for each i, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class PieceModel:
    """The pieces of a model and how merging builds them."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.ids = {t: i for i, t in enumerate(self.texts) if not special[i]}
        spaces = [t for t in self.ids if len(t) > 1 and not t.strip(SPACE)]
        order = sorted((t for t in self.ids if len(t) > 1), key=lambda t: (-model.get_score(self.ids[t]), self.ids[t]))
        self.rank = {t: r for r, t in enumerate(order)} | {t: len(order) for t in spaces}
        self.unknown = size
        self.length = np.array([*[len(t) for t in self.texts], 1])
        # For each piece: when it is merged (-1 for characters) and the two pieces it is merged from.
        self.merged_at = np.full(size + 1, -1, np.int64)
        self.left, self.right = np.arange(size + 1), np.arange(size + 1)
        usable = []
        for text, i in self.ids.items():
            if len(text) > 1 and text.strip(SPACE):
                parts, last = self.merge(text)
                if len(parts) > 1:
                    continue
                self.merged_at[i] = self.rank[text]
                self.left[i], self.right[i] = self.ids[last[0]], self.ids[last[1]]
            if len(text) == 1 or text.strip(SPACE):
                usable.append(i)
        pairs = sorted((self.ids[t[:k]] * (size + 1) + self.ids[t[k:]], r) for t, r in self.rank.items() if t.strip(SPACE)
                       for k in range(1, len(t)) if t[:k] in self.ids and t[k:] in self.ids)
        self.pairs = np.array([p for p, _ in pairs] + [NEVER])
        self.pair_rank = np.array([r for _, r in pairs] + [NEVER])
        self.usable = np.array(usable)
        alphabet = sorted({c for i in usable for c in self.texts[i]})
        self.alphabet = np.array([ord(c) for c in alphabet], np.uint32)
        self.longest = max(len(self.texts[i]) for i in usable)
        chars = np.zeros((len(usable), self.longest), np.int64)
        for row, i in enumerate(usable):
            chars[row, :len(self.texts[i])] = self.symbols(np.array([ord(c) for c in self.texts[i]], np.uint32))
        self.first_key = self.keys(chars)
        self.last_key = self.keys(np.where(chars == 0, 0xFFFF, chars))
        raw = [bytes([int(t[3:5], 16)]) if model.is_byte(i) else b"" if special[i] else t.replace(SPACE, " ").encode()
               for i, t in enumerate(self.texts)]
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_length = np.array([len(r) for r in raw])
        self.raw_start = np.cumsum(self.raw_length) - self.raw_length
        self._seen, self._fits = np.full(1 << 19, -1, np.int64), np.zeros(1 << 19, bool)

    def merge(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """The pieces that merging leaves of ``text``, and the last two that it joined."""
        parts, last = list(text), None
        while len(parts) > 1:
            rank, k = min((self.rank.get(parts[k] + parts[k + 1], NEVER), k) for k in range(len(parts) - 1))
            if rank == NEVER:
                break
            last = (parts[k], parts[k + 1])
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts, last

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """Numbers of two non-zero bytes for characters, in order; 0 for those in no piece."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, (1 + at // 254) * 256 + 1 + at % 254, 0).astype(np.uint16)

    @staticmethod
    def keys(symbols: np.ndarray) -> np.ndarray:
        """Each row of symbols as one byte string that sorts like it."""
        return np.ascontiguousarray(symbols.astype(">u2")).view(f"S{2 * symbols.shape[1]}").ravel()

    def stand_apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether merging their joined text leaves each two neighbouring pieces as they are."""
        pair = before * (self.unknown + 1) + after
        slot = (pair * 0x9E3779B1 >> 7) & (len(self._seen) - 1)
        new = self._seen[slot] != pair
        if new.any():
            fresh = np.unique(pair[new])
            fits = self._replay(fresh // (self.unknown + 1), fresh % (self.unknown + 1))
            out = np.where(new, False, self._fits[slot])
            out[new] = fits[np.searchsorted(fresh, pair[new])]
            place = (fresh * 0x9E3779B1 >> 7) & (len(self._seen) - 1)
            self._seen[place] = -1
            place, first = np.unique(place, return_index=True)
            self._seen[place], self._fits[place] = fresh[first], fits[first]
            return out
        return self._fits[slot]

    def _replay(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undo the merges next to the border, latest first, looking for one across it.

        Of two equal merges the left one comes first.
        """
        fits, open_ = np.ones(len(a), bool), np.arange(len(a))
        until = np.full(len(a), NEVER)
        while len(open_):
            pair = a * (self.unknown + 1) + b
            at = np.searchsorted(self.pairs, pair)
            across = np.where(self.pairs[at] == pair, self.pair_rank[at], NEVER)
            fits[open_[across < until]] = False
            made_a, made_b = self.merged_at[a], self.merged_at[b]
            go = (across >= until) & ((made_a >= 0) | (made_b >= 0))
            left = made_a > made_b
            until = np.where(left, made_a, made_b + 1)[go]
            a, b = np.where(left, self.right[a], a)[go], np.where(left, b, self.left[b])[go]
            open_ = open_[go]
        return fits

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in one array, and how many each word has.

        A word holds ``▁`` at its start only, and once at most.
        """
        sizes = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(sizes)
        begins = ends - sizes
        inside = np.arange(len(codes)) - np.repeat(begins, sizes)
        # Suffixes of the joined text, cut where their word ends.
        padded = np.concatenate([self.symbols(codes), np.zeros(self.longest, np.uint16)])
        window = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[:len(codes)]
        rest = np.repeat(ends, sizes) - np.arange(len(codes))
        suffix = self.keys(np.where(np.arange(self.longest) < rest[:, None], window, np.uint16(0)))
        order = np.argsort(suffix)
        ordered = suffix[order]
        low, high = np.searchsorted(ordered, self.first_key), np.searchsorted(ordered, self.last_key, "right")
        start = order[_ragged(low, high - low)]
        piece = np.repeat(self.usable, high - low)
        lost = np.flatnonzero(padded[:len(codes)] == 0)
        start, piece = np.concatenate([start, lost]), np.concatenate([piece, np.full(len(lost), self.unknown)])
        length = self.length[piece]
        key = (inside[start] + length) * (self.longest + 1) + self.longest - length
        by_end = np.argsort(key, kind="stable")
        start, piece, key = start[by_end], piece[by_end], key[by_end]
        last = np.full(len(codes) + 1, -1)          # last piece of the encoding up to a character
        groups = np.flatnonzero(np.diff(key, prepend=-1))
        for lo, hi in zip(groups, np.append(groups[1:], len(key))):
            s, p = start[lo:hi], piece[lo:hi]
            e = s + self.length[p[0]] - 1
            free = last[e] < 0
            s, p, e = s[free], p[free], e[free]
            if len(s):
                fits = inside[s] == 0
                fits[~fits] = self.stand_apart(last[s[~fits] - 1], p[~fits])
                last[e[fits]] = p[fits]
        chosen, at, begin = np.zeros(len(codes), bool), ends - 1, begins
        while len(at):
            chosen[at] = True
            at = at - self.length[last[at]]
            more = at >= begin
            at, begin = at[more], begin[more]
        where = np.flatnonzero(chosen)
        ids = last[where]
        counts = np.diff(np.searchsorted(where, np.append(begins, len(codes))))
        if len(lost):
            data = [chr(c).encode("utf-8", "replace") for c in codes[where[ids == self.unknown]]]
            widths = np.ones(len(ids), np.int64)
            widths[ids == self.unknown] = [len(d) for d in data]
            counts = np.add.reduceat(np.append(widths, 0), np.cumsum(counts) - counts)
            unknown = np.repeat(ids == self.unknown, widths)
            ids = np.repeat(ids, widths)
            ids[unknown] = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        return ids, counts


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.size = 0
        self.ids, self.start, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        parts, at = [], 0
        while at < len(words):
            stop, size = at, 0
            while stop < len(words) and (size < INDEX_CHARS or stop == at):
                size += len(words[stop])
                stop += 1
            parts.append(self._encode_new(words[at:stop]))
            self.size += 4 * size + (stop - at) * WORD_BYTES
            at = stop
        ids = [self.ids, *[p[0].astype(np.int32) for p in parts]]
        self.count = np.concatenate([self.count, *[p[1] for p in parts]])
        self.ids = np.concatenate(ids)
        self.start = np.cumsum(self.count) - self.count

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``, for words that stand after one more ``▁``."""
        ids, counts = self.model.encode_words([SPACE + w.lstrip(SPACE) for w in words])
        runs = [k for k, w in enumerate(words) if w.startswith(SPACE)]
        if not runs:
            return ids, counts
        # Runs of spaces merge last, with the word's first piece where that is a lone space.
        split = np.split(ids, np.cumsum(counts)[:-1])
        for k in runs:
            spaces = len(words[k]) - len(words[k].lstrip(SPACE))
            lone = split[k][0] == self.model.ids[SPACE]
            lead = [self.model.ids[p] for p in self.model.merge(SPACE * (spaces + lone))[0]]
            split[k] = np.concatenate([lead, split[k][int(lone):]])
        return np.concatenate(split).astype(np.int64), np.array([len(s) for s in split])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and how many each text has."""
        if self.size > KNOWN_BYTES:
            self.forget()
        numbers, met, sizes = self.numbers, [], []
        known = len(numbers)
        for text in texts:
            if SPACE in text:
                text = text.replace(SPACE, " ")
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                words = [w[1:].replace(" ", SPACE) for w in re.findall(" *[^ ]+| +$", " " + text)]
            else:
                words = text.split(" ") if text else []
            met.extend(map(numbers.__getitem__, words))
            sizes.append(len(words))
        if len(numbers) > known:
            self._learn(list(numbers)[known:])
        met = np.array(met, np.int64)
        counts = self.count[met]
        upto = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]
        return self.ids[_ragged(self.start[met], counts)], np.diff(upto)


def decode(model: PieceModel, ids: np.ndarray, counts: np.ndarray) -> list[str]:
    """The texts of consecutive runs of ``counts`` ids; bytes that are not UTF-8 become U+FFFD."""
    widths = model.raw_length[ids]
    data = model.raw[_ragged(model.raw_start[ids], widths)].tobytes()
    ends = np.concatenate([[0], np.cumsum(widths)])[np.concatenate([[0], np.cumsum(counts)])]
    return [data[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends[:-1], ends[1:])]


def _some_at_a_time(batches):
    for batch in batches:
        sizes = batch.column(1).nbytes // max(1, len(batch))
        step = max(1, BATCH_CHARS // max(1, sizes))
        for at in range(0, len(batch), step):
            yield batch.slice(at, step)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, round_trip`` for every row of ``docs``.

    ``piece_ids`` are the ids that the model gives for ``text``; null and empty texts have none.
    ``round_trip`` tells whether decoding them gives the text back.  ``▁`` in a text is decoded as
    a space, as the format has one sign for both.  Other columns are ignored.  ``model_file`` has
    to be at the same path on every machine.
    """
    def encode(batches):
        model = load_model(model_file)
        # Workers outlive their tasks: words kept for longer would take memory from whatever runs next.
        encoder = Encoder(model)
        for batch in _some_at_a_time(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids, counts = encoder.encode(texts)
            same = [a == b for a, b in zip(decode(model, ids, counts), texts)]
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                 pa.array(counts, pa.int32()), pa.array(same, pa.bool_())],
                names=["doc_id", "piece_ids", "n_pieces", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                "piece_ids array<int>, n_pieces int, round_trip boolean")


def default_model() -> str:
    """The byte-pair model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids."""
    return encode_documents(read(spark, tables_dir, "documents"), default_model())
