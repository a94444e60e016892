"""Near duplicates and source mixing against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import buckets, components, mixing, near_duplicates, near_vectors


def reachable(n, linked):
    """The smallest number that each of ``n`` reaches through ``linked`` pairs."""
    root = list(range(n))
    for _ in range(n):
        new = [min([root[i], *[root[j] for j in range(n) if linked[i][j]]]) for i in range(n)]
        if new == root:
            return root
        root = new
    return root


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (100, 102), (7, 7), (50, 3)]
    got = {r.id: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 0, 100: 100, 101: 100, 102: 100}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def made_up_documents():
    random_ = random.Random(2)
    texts = []
    for _ in range(12):
        words = [f"w{random_.randrange(5000)}" for _ in range(random_.choice([30, 80, 200]))]
        for _ in range(random_.choice([1, 3, 15])):
            copy = list(words)
            for _ in range(random_.randrange(4)):
                copy[random_.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts + [None, "", "...", "two words", "Two, words!", "two", texts[0], texts[0].upper()]


def test_documents_against_brute_force(spark):
    texts = made_up_documents()
    table = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int, weight int")
    got = near_duplicates.group_documents(table).orderBy("doc_id").collect()

    def shingles(text):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    linked = [[i != j and bool(a | b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    assert [r.n_links for r in got] == [sum(row) for row in linked]
    assert [r.group_id for r in got] == reachable(len(texts), linked)
    kept = near_duplicates.one_of_each_group(table)
    assert kept.columns == table.columns and kept.count() == len({r.group_id for r in got})
    assert near_duplicates.group_documents(table.limit(0)).count() == 0


def test_vectors_against_brute_force(spark):
    g = np.random.default_rng(4)
    base = g.normal(size=(30, 12))
    vectors = [(base[i % 30] * g.uniform(0.5, 2) + g.normal(size=12) * 0.1).astype(np.float32).tolist() for i in range(240)]
    labels = [i % 3 for i in range(240)]
    vectors += [vectors[0], None, [], [0.0] * 12, [float("nan")] * 12, [1.0, None] * 6, vectors[1], vectors[0][:5]]
    labels += [0, 1, 1, 1, 1, 1, None, 0]
    table = spark.createDataFrame([(i, v, la, 0) for i, (v, la) in enumerate(zip(vectors, labels))],
                                  "vec_id long, embedding array<float>, label int, id int")
    got = near_vectors.group_vectors(table).orderBy("vec_id").collect()

    def alike(i, j):
        if i == j or labels[i] is None or labels[i] != labels[j] or len(vectors[i] or []) != len(vectors[j] or []):
            return False
        a, b = (np.array(vectors[k] or [0], dtype=float) for k in (i, j))
        return bool(a @ b / max(1e-300, np.linalg.norm(a) * np.linalg.norm(b)) >= 0.98)

    linked = [[alike(i, j) for j in range(len(vectors))] for i in range(len(vectors))]
    assert sum(map(sum, linked)) > 300
    assert [r.n_links for r in got] == [sum(row) for row in linked]
    assert [r.component_id for r in got] == reachable(len(vectors), linked)


def test_large_buckets_are_compared_in_blocks(spark):
    members = spark.range(300).select(F.explode(F.array(F.lit(7), F.lit(9))).alias("bucket"), "id")
    members = members.filter("bucket = 7 or id < 100")
    rows = spark.range(300).select("id", F.lit(1).cast("long").alias("weight"),
                                   F.array((F.col("id") % 3).cast("double")).alias("content"))
    got = buckets.compare_in_buckets(members, rows, lambda v, _: v[:, None] == v[None, :], block_rows=64)
    got = {r.id: r.links for r in got.groupBy("id").agg(F.sum("links").alias("links")).collect()}
    assert got == {i: 99 for i in range(300)}


@pytest.mark.parametrize("total", [600.0, 5000.0])
def test_budgets_go_to_siblings_first(spark, total):
    sources = spark.createDataFrame([(["a", "x"], 100), (["a", "y"], 1000), (["b", "x"], 1000)], "leaf array<string>, tokens long")
    got = mixing.source_budgets(sources, 2, {"a": 2.0}, total, 1)
    got = {tuple(r.leaf): r.budget for r in got.collect()}
    want = {600.0: [100, 300, 200], 5000.0: [100, 1000, 1000]}[total]
    assert [got["a", "x"], got["a", "y"], got["b", "x"]] == pytest.approx(want)


def test_mix_fills_each_budget_and_keeps_columns(spark):
    docs = [(i, "w " * (1 + i % 5), "en" if i % 2 else None, "s", i) for i in range(2000)] + [(-1, None, "en", "s", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, tokens int")
    got = mixing.mix(table, [F.col("lang")], {"en": 3.0}, total=8000, max_epochs=3)
    assert got.columns == [*table.columns, "epoch"]
    spent = {r.lang: r.n for r in got.groupBy("lang").agg(F.sum(mixing.words(F.col("text"))).alias("n")).collect()}
    assert 5990 <= spent["en"] <= 6000 and 1990 <= spent[None] <= 2000
    copies = got.filter("lang = 'en' and doc_id >= 0").groupBy("doc_id").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(copies) == (2, 2) or copies[1] - copies[0] == 1
    again = mixing.mix(table, [F.col("lang")], {"en": 3.0}, total=8000, max_epochs=3)
    assert sorted(map(tuple, got.select("doc_id", "epoch").collect())) == sorted(map(tuple, again.select("doc_id", "epoch").collect()))
    assert mixing.mix(table.limit(0), [F.col("lang")], {}).count() == 0


def test_a_source_with_one_long_document_stays_in_the_mix(spark):
    docs = [(1, "long", "word " * 500)] + [(i, "other", "word " * 10) for i in range(2, 102)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string")
    got = mixing.mix(table, [F.col("source")], {"long": 0.01}, total=1000.0).groupBy("source").count().collect()
    # The other source takes what is left, 990 words, to the nearest document.
    assert {r.source: r["count"] for r in got} == {"long": 1, "other": 99}


def test_sources_end_at_the_document_nearest_to_their_budget(spark):
    table = spark.createDataFrame([(i, "s", "word " * 10) for i in range(50)], "doc_id long, source string, text string")
    for total, want in ((104.0, 10), (106.0, 11), (1.0, 1)):
        assert mixing.mix(table, [F.col("source")], {}, total=total).count() == want
