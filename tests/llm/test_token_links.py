"""Token alignment against a plain version that compares all ends.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventflow.llm import token_links

DOCS = "doc_id long, text string, n_a string, link string, row string"
TEXTS = [None, "", " ", "one", "Words, words and words.", "Words, words and words.", "  two  spaces ", "a\tb\n\nc\r\n", "x" * 3000,
         "日本語のテキスト、例 🙂🙂 ok", "<|endoftext|> </s> <s>", "▁ not spelled", "naïve café №5 ﬁ", "word and number 12345 " * 2000]


def plain(texts, byte_file, piece_file):
    a_tokenizer = Tokenizer.from_file(byte_file)
    a_tokenizer.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    of = token_links.printable_bytes()

    def a_bytes(i):
        return bytes(of[c] for c in a_tokenizer.id_to_token(i))

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    def ends(ids, spell):
        at = 0
        for i in ids:
            at += len(spell(i))
            yield at

    rows, counts = [], Counter()
    for text in texts:
        a = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        if not text or {b"".join(map(a_bytes, a)), b"".join(map(b_bytes, b))} != {(" " + text).encode()}:
            a = b = []
        ends_a, ends_b = list(ends(a, a_bytes)), list(ends(b, b_bytes))
        at_b = dict(zip(ends_b, b))
        links = [(x, at_b[at]) for x, at in zip(a, ends_a) if at in at_b]
        groups = defaultdict(lambda: ([], []))
        shared = sorted(set(ends_a) & set(ends_b))
        for side, (ids, own) in enumerate(((a, ends_a), (b, ends_b))):
            k = 0
            for i, at in zip(ids, own):
                groups[k][side].append(str(i))
                k += at == shared[k]
        text_of = ";".join(f"{','.join(x)}|{','.join(y)}" for _, (x, y) in sorted(groups.items()))
        rows.append((len(a), len(b), len(shared), links, hashlib.sha256(text_of.encode()).hexdigest() if a else ""))
        counts.update(links)
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(n_a, n_b, n, len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), digest)
            for n_a, n_b, n, links, digest in rows]


@pytest.mark.parametrize("frequent", [token_links.FREQUENT, 3, 0])
def test_equals_a_plain_alignment(spark, frequent):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    docs = spark.createDataFrame([(i, t, "taken", "taken", "taken") for i, t in enumerate(TEXTS)], DOCS)
    got = token_links.link_tokens(docs, *files, frequent=frequent).orderBy("doc_id").collect()
    want = plain(TEXTS, *files)
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got] == want
    assert want[0] == want[1] == want[11] == (0, 0, 0, 0, 0, 0, "")
    assert token_links.link_tokens(docs.limit(0), *files, frequent=frequent).collect() == []
