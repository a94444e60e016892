"""Licences, URL filter, chats, fingerprints, token counts, pieces and quality on small made-up rows."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from eventflow.llm import chat_format, fingerprints, licenses, pieces, quality, token_counts, url_filter, wordhash

DOCS = "doc_id long, text string, license string, score double"
# Made-up texts with the odd cases that every job has to take.
TEXTS = [None, "", " ", "\n\n", "one", "a  b\n\tc ", "word " * 3000, "x" * 5000, "日本語のテキスト、例", "🙂 ok\r\n", "same", "same"]


def rows(texts):
    return [(i, t, "taken", 1.0) for i, t in enumerate(texts)]


def test_licences_by_line_and_whole_text(spark):
    mit = licenses.resources.files("eventflow.llm").joinpath("known_licenses/MIT.txt").read_text("utf-8")
    texts = [mit, mit.upper().replace("<year>", "2019").replace("copyright holders", "Jane Roe").replace("\n\n", "\n"),
             "Some words.\nreleased under the  MIT licence", "Released under the MIT License. Or not.", None, ""]
    got = licenses.scan_licenses(spark.createDataFrame(rows(texts), DOCS), licenses.known_licenses(spark))
    got = {r.doc_id: (r.licenses, r.whole_text) for r in got.collect()}
    assert got == {0: (["MIT"], True), 1: (["MIT"], True), 2: (["MIT"], False),
                   3: ([], False), 4: ([], False), 5: ([], False)}


def test_common_licences_are_found_as_whole_texts(spark):
    folder = licenses.resources.files("eventflow.llm").joinpath("known_licenses")
    texts = [(f.name.removesuffix(".txt").partition("_")[0], f.read_text("utf-8")) for f in folder.iterdir()]
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only",
            "MPL-2.0"} <= {name for name, _ in texts}
    by_name = dict(texts)
    # A made-up owner, other line breaks, and a text without its appendix.
    bsd = by_name["BSD-2-Clause"].replace("<year>, <copyright holders>", "2019, Jane Roe\nAll rights reserved.")
    texts += [("BSD-2-Clause", bsd.replace("COPYRIGHT HOLDER", "COPYRIGHT\nHOLDER")),
              ("Apache-2.0", by_name["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2019 Jane Roe")),
              ("Apache-2.0", by_name["Apache-2.0"].partition("APPENDIX")[0])]
    docs = spark.createDataFrame(rows([text for _, text in texts]), DOCS)
    got = licenses.scan_licenses(docs, licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [(r.licenses, r.whole_text) for r in got] == [([name], True) for name, _ in texts]


def test_pages_by_rules_and_blocked_domains(spark):
    urls = ["http://WWW.Example.com/en/1?x", "http://example.com/en/", "https://a.example.com/de#t", "http://a.net/es/2",
            "http://a.bad.org/x", "http://bad.org", "http://notbad.org/", None, "no scheme", "http://x.com?q", "a://b.org:80/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    blocked = spark.createDataFrame([("bad.org",), ("unseen.org",)], "domain string")
    want = [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block"),
            (None, "block"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    for cascade_bytes in (1 << 20, 1):     # 1: the domains are split into several cascades
        got = url_filter.judge_pages(pages, blocked, cascade_bytes=cascade_bytes).orderBy("page_id").collect()
        assert [(r.rule, r.verdict) for r in got] == want
    assert url_filter.judge_pages(pages.limit(0), blocked).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    names = spark.range(5000).select(F.concat(F.lit("d"), "id").alias("domain"))
    listed = names.filter(F.crc32("domain") % 3 == 0)
    domains = url_filter.domain_keys(names, listed)
    assert url_filter.cascades_needed(domains) == 1 and url_filter.cascades_needed(domains, 1000) == 3
    cascade = url_filter.build_cascade(domains)
    assert len(cascade.levels) > 1
    keys = names.select(F.xxhash64("domain").alias("k"), (F.crc32("domain") % 3 == 0).alias("listed")).toPandas()
    assert (cascade.contains(keys.k.to_numpy()) == keys.listed.to_numpy()).all()


def test_every_reply_is_trained_once(spark):
    # Made-up chats; texts hold the template's own control strings.
    turns = [(1, 0, "system", "be <|end|> kind"), (1, 1, "user", r"<\|start|>"), (1, 2, "assistant", "a<|message|>b"),
             (1, 3, "user", None), (1, 4, "assistant", "é🙂"), (1, 5, "user", "bye"), (2, 0, "user", "only"),
             (3, 1, "assistant", "x"), (3, 1, "assistant", "x")]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, example int")
    examples = chat_format.reply_examples(table).collect()
    assert len([e for e in examples if e.conv_id == 1]) == 3
    for e in examples:
        part = e.text[e.loss_start:e.loss_start + e.loss_chars]
        assert not e.loss_chars or e.text[e.loss_start + e.loss_chars:] == chat_format.END and part
    got = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    for conv in (1, 2, 3):
        own = [(r, t or "") for c, _, r, t in turns if c == conv]
        trained = "".join(t for r, t in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_fingerprints_recover_the_difference(spark):
    random.seed(3)
    lines = [f"line {i} of the made-up text" for i in range(400)]
    cases = [([], []), (lines[:5], lines[:5]), (lines[:40], lines[5:45]), (lines[:200], lines[200:]), (lines, lines[:-1])]
    table = spark.createDataFrame([("\n".join(a), "\n".join(b)) for a, b in cases], "a string, b string")
    got = table.select(fingerprints.sketched(F.col("a")).alias("a"), fingerprints.sketched(F.col("b")).alias("b"))
    got = got.select("a.digests", F.col("b.digests").alias("others"), fingerprints.differing_digests(F.col("a"), F.col("b")).alias("d"),
                     fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()
    for r in got:
        a, b = set(r.digests), set(r.others)
        assert sorted(r.d) == sorted(a ^ b)
        assert r.near == pytest.approx(len(a & b) / len(a | b) if a or b else 1.0)


def test_fingerprints_see_an_unchanged_half(spark):
    # Made-up texts: a short one, a long line without a full stop, a run without white space.
    texts = [" ".join(f"word{i}" for i in range(n)) for n in (40, 1500)] + ["".join(map(str, range(500)))]
    halves = [(i, t, t[:len(t) // 2] + "#" * (len(t) // 2), None) for i, t in enumerate(texts)]
    table = spark.createDataFrame(halves, "doc_id long, text string, edited string, next_text string")
    got = fingerprints.fingerprint_versions(table).orderBy("doc_id").collect()
    assert all(r.near_edited > 0.2 and r.near_next == 0 for r in got)


def test_fingerprints_of_odd_texts(spark):
    table = spark.createDataFrame([(i, t, t, None) for i, t in enumerate(TEXTS)],
                                  "doc_id long, text string, edited string, next_text string")
    got = fingerprints.fingerprint_versions(table).orderBy("doc_id").collect()
    assert all(r.fingerprint == r.edited_fingerprint and r.near_edited == 1 for r in got)
    assert got[10].fingerprint == got[11].fingerprint != got[4].fingerprint


def test_token_counts_follow_edits(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, random_ = token_counts.load_encoding(rank_file), random.Random(5)
    table, want = [], {}
    for i, text in enumerate(TEXTS * 3):
        edits, reached, after = [], 0, ""
        for _ in range(3):
            start = random_.randint(reached, len(text or ""))
            length = random_.randint(0, min(9, len(text or "") - start))
            new = random_.choice(["", "  ", " hello wor", "'s", "\n", "é"])
            edits.append((start, length, new))
            after += (text or "")[reached:start] + new
            reached = start + length
        after += (text or "")[reached:]
        table.append((i, text, edits))
        want[i] = (len(encoding.encode_ordinary(text or "")), len(encoding.encode_ordinary(after)))
    docs = spark.createDataFrame(table, "doc_id long, text string, edits array<struct<start int, length int, text string>>")
    got = {r.doc_id: (r.n_tokens, r.edited_tokens) for r in token_counts.count_after_edits(docs, rank_file).collect()}
    assert got == want


def test_pieces_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    texts = [*TEXTS, "   indented\n        code", "<0x0A> </s>", "a ", "ab" * 300, "▁marked ▁"]
    got = pieces.encode_documents(spark.createDataFrame(rows(texts), DOCS), pieces.default_model()).orderBy("doc_id").collect()
    assert [r.piece_ids for r in got] == [model.encode(t or "") for t in texts]
    assert [r.round_trip for r in got] == [True] * (len(texts) - 1) + [False]


def test_quality_of_held_out_documents(spark, sf001):
    got = quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    held = got.filter("held_out").select("quality", "predicted").toPandas()
    assert len(held) > 50 and (held.quality == held.predicted).mean() > 0.95


def test_quality_takes_odd_texts(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    got = quality.score_documents(spark.createDataFrame(rows(TEXTS), DOCS), quality.fit(docs, labels)).collect()
    assert len(got) == len(TEXTS) and all(0 <= r.score <= 1 and r.license == "taken" for r in got)
    assert len(quality.term_shares(pa.array([], pa.string()))) == 0
    assert np.isfinite(quality.term_shares(pa.array([None, ""]))).all()


def test_quality_without_anything_to_learn_from(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(spark.createDataFrame([], DOCS), labels)
    assert quality.score_documents(spark.createDataFrame([], DOCS), model).collect() == []
    assert {r.score for r in quality.score_documents(spark.createDataFrame(rows(TEXTS), DOCS), model).collect()} == {0.5}


def test_pieces_and_fingerprints_of_empty_tables(spark):
    assert pieces.encode_documents(spark.createDataFrame([], DOCS), pieces.default_model()).collect() == []
    versions = spark.createDataFrame([], "doc_id long, text string, edited string, next_text string")
    assert fingerprints.fingerprint_versions(versions).collect() == []


def test_pieces_stay_right_when_words_are_forgotten(spark, monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN_BYTES", 500)
    encoder = pieces.Encoder(pieces.load_model(pieces.default_model()))
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for text in ["some words and some more", "other words, and more", "some words again"] * 2:
        assert encoder.encode([text])[0].tolist() == model.encode(text)


def test_workers_keep_no_words_after_encoding(spark):
    def known(batches):
        list(batches)
        gc.collect()
        kept = sum(len(e.numbers) for e in gc.get_objects() if type(e).__name__ == "Encoder")
        yield pa.record_batch([pa.array([kept], pa.int64())], names=["kept"])

    docs = spark.createDataFrame(rows(TEXTS), DOCS).repartition(4)
    assert pieces.encode_documents(docs, pieces.default_model()).count() == len(TEXTS)
    assert {r.kept for r in spark.range(0, 16, 1, 16).mapInArrow(known, "kept long").collect()} == {0}


def test_scoring_takes_little_memory_beside_the_texts():
    batch = pa.record_batch([pa.array(["some words of a long made-up text " * 3000] * 80)], names=["text"])
    tracemalloc.start()
    try:
        for part in wordhash.chunks(batch, 0):
            quality.term_shares(part.column(0))
        assert tracemalloc.get_traced_memory()[1] < 60 << 20
    finally:
        tracemalloc.stop()
