"""Mixing text sources to target weights.

Sources form a tree, for example domain, then language, then source.  A token budget is handed
down the tree in proportion to the weights of siblings.  No source can give more than
``max_epochs`` times its tokens.  What a source cannot give goes to its siblings, in proportion to
their weights; only what a whole branch cannot give goes to the branch's own siblings.

Each source then fills its budget from passes (epochs) over its documents: full passes first, then
the first documents of one more pass, in a seeded random order, up to the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.tables import read, settle

# The random order of a source is cut into this many slices.  Only the slice in which the budget
# ends is sorted.
SLICES = 4096

# Target weights by path in the tree; anything else weighs 1 among its siblings.
WEIGHTS = {
    "crawl": 1.0, "curated": 3.0,
    "crawl/en": 5.0, "crawl/de": 2.0, "crawl/es": 2.0, "crawl/fr": 2.0,
    "curated/en": 5.0, "curated/de": 2.0, "curated/es": 2.0, "curated/fr": 2.0,
}


def domain_of(source: Column) -> Column:
    """The bulk web crawl ``src0``, or one of the curated sources."""
    return F.when(source == "src0", "crawl").otherwise("curated")


def words(text: Column) -> Column:
    """Number of words between white space, the default measure of a document's tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _share(nodes: DataFrame, parent: Sequence[str], budget: str) -> DataFrame:
    """``nodes`` with ``given``: each parent's ``budget`` dealt to its children by ``weight``.

    A child whose ``capacity`` is below its share gets its capacity.  Children are taken in the
    order in which rising shares would fill them, so running sums tell which ones are full.
    """
    all_children = Window.partitionBy(*parent)
    filling = all_children.orderBy("fills_at", "weight", "node").rowsBetween(Window.unboundedPreceding, 0)
    return (nodes
            .withColumn("fills_at", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight"))
                        .otherwise(F.lit(float("inf"))))
            .withColumn("open_weight", F.sum("weight").over(all_children) - F.sum("weight").over(filling))
            .withColumn("full", (F.col("weight") > 0) & (
                F.sum("capacity").over(filling) + F.col("fills_at") * F.greatest("open_weight", F.lit(0.0))
                <= F.col(budget)))
            .withColumn("left_over", F.col(budget) - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0))
                        .over(all_children))
            .withColumn("rest_weight", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(all_children))
            .withColumn("given", F.when(F.col("full"), F.col("capacity"))
                        .when(F.col("weight") > 0, F.least("capacity", F.col("left_over") * F.col("weight")
                                                           / F.col("rest_weight")))
                        .otherwise(0.0))
            .drop("fills_at", "open_weight", "full", "left_over", "rest_weight"))


def source_budgets(sources: DataFrame, levels: int, weights: Mapping[str, float], total: float,
                   max_epochs: int) -> DataFrame:
    """``leaf, tokens, budget`` for every source.

    ``sources`` has ``leaf``, an array with one name for each of the ``levels``, and ``tokens``.
    A path without an entry in ``weights`` weighs 1; a weight of 0 leaves a branch out.
    """
    weight_of = F.create_map(*[F.lit(x) for pair in (weights or {"": 1.0}).items() for x in pair])
    tree = sources.withColumn("budget", F.lit(float(total)))
    for level in range(1, levels + 1):
        node = F.array_join(F.slice("leaf", 1, level), "/")
        tree = tree.withColumn("node", node).withColumn("parent", F.array_join(F.slice("leaf", 1, level - 1), "/"))
        nodes = (tree.groupBy("parent", "node")
                 .agg((F.sum("tokens") * float(max_epochs)).alias("capacity"), F.first("budget").alias("budget"))
                 .withColumn("weight", F.coalesce(F.try_element_at(weight_of, F.col("node")), F.lit(1.0)).cast("double")))
        shares = _share(nodes, ["parent"], "budget").select("parent", "node", F.col("given").alias("budget"))
        tree = tree.drop("budget").join(shares, ["parent", "node"]).drop("parent", "node")
    return tree


def mix(docs: DataFrame, tree: Sequence[Column], weights: Mapping[str, float], total: float | None = None,
        max_epochs: int = 4, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The mixed corpus: rows of ``docs`` with all their columns, and ``epoch`` from 0.

    ``tree`` has one column for each level, from the root down; null names count as empty.
    ``total`` is the token budget, by default as many tokens as ``docs`` has.  ``tokens`` measures
    a document, by default in words.  A document appears once for each pass that holds it, so a
    wanted source is repeated and an unwanted one is cut, at the document that brings it nearest to
    its budget; every source with a budget keeps a document.  Documents without tokens come along
    with every pass.  Repeated rows are separate documents.  An ``epoch`` column of ``docs`` is
    replaced.
    """
    tokens = words(F.col("text")) if tokens is None else tokens
    names = [F.coalesce(c.cast("string"), F.lit("")) for c in tree]
    rows = docs.select(F.struct("*").alias("row"), F.array(*names).alias("leaf"), tokens.alias("tokens"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"))
    rows = rows.withColumn("slice", F.shiftrightunsigned("place", 52).cast("int"))
    slices = settle(rows.groupBy("leaf", "slice").agg(F.sum("tokens").alias("tokens")))
    sources = slices.groupBy("leaf").agg(F.sum("tokens").alias("tokens"))
    if total is None:
        total = sources.agg(F.sum("tokens")).first()[0] or 0
    budgets = (source_budgets(sources, len(tree), weights, total, max_epochs)
               .withColumn("passes", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(1))
               .withColumn("rest", F.when(F.col("tokens") > 0, F.col("budget") - F.col("passes") * F.col("tokens"))
                           .otherwise(0.0)))
    upto = Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    last = (slices.withColumn("upto", F.sum("tokens").over(upto))
            .join(budgets.select("leaf", "passes", "rest"), "leaf")
            .groupBy("leaf", "passes", "rest")
            .agg(F.min(F.when(F.col("upto") > F.col("rest"), F.struct(
                "slice", (F.col("upto") - F.col("tokens")).alias("before")))).alias("last")))
    plan = settle(last.select("leaf", F.col("passes").cast("int").alias("passes"), "rest",
                              F.coalesce("last.slice", F.lit(SLICES)).alias("last_slice"),
                              F.coalesce("last.before", F.lit(0)).alias("before")))
    planned = rows.join(plan, "leaf")
    clear = planned.filter(F.col("slice") != F.col("last_slice")).select(
        "row", (F.col("passes") + (F.col("slice") < F.col("last_slice")).cast("int")).alias("copies"))
    running = Window.partitionBy("leaf").orderBy("place", "row.doc_id").rowsBetween(Window.unboundedPreceding, 0)
    # The document that crosses the budget is taken if most of it fits, or if the source had none otherwise.
    fits = F.col("upto") - F.col("tokens") / 2 <= F.col("rest")
    only = (F.col("passes") == 0) & (F.col("rest") > 0) & (F.col("upto") == F.col("tokens"))
    split = (planned.filter(F.col("slice") == F.col("last_slice"))
             .withColumn("upto", F.col("before") + F.sum("tokens").over(running))
             .select("row", (F.col("passes") + (fits | only).cast("int")).alias("copies")))
    return (clear.unionByName(split).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "epoch"], "epoch"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by domain, language and source to the target weights."""
    return mix(docs, [domain_of(F.col("source")), F.col("lang"), F.col("source")], WEIGHTS)


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, epoch, lang, source`` of every document drawn into the mixed corpus."""
    return mix_documents(read(spark, tables_dir, "documents")).select("doc_id", "epoch", "lang", "source")
