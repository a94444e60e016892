"""Allowing and blocking web pages by URL.

Two sources decide.  A short list of rules (host and path prefix) comes first; the longest rule
that fits wins.  Every other page is blocked when its host, or a domain above it, is on a list of
blocked domains.

The domain list is held as a cascade of Bloom filters.  The first filter encodes the listed
domains; the second encodes those unlisted domains of the corpus that the first one accepts by
mistake; the third encodes the listed domains that the second accepts, and so on until no mistake
is left.  As every domain of the corpus took part in building it, the cascade answers exactly for
each of them, and the pages themselves are never joined or shuffled.

A worker holds one cascade at a time.  A list that needs more than ``CASCADE_BYTES`` is split by the
domains' hash into several cascades, and the pages pass through one after the other.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.tables import read, settle

BITS_PER_KEY = 12
HASHES = 6
CASCADE_BYTES = 64 << 20

# (verdict, host, path prefix): the site sections that were reviewed by hand.
REVIEWED_SECTIONS = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Domains blocked with everything below them.
BLOCKED_DOMAINS = tuple(
    f"{name}.example.{top}"
    for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for top in ("com", "net", "org"))


def url_host(url: Column) -> Column:
    """Host between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII lower-cased.

    Empty for a null URL and for one without ``://``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?``, ``#`` or the end; empty where the host is."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]],
                  give: str = "rule") -> Column:
    """The longest rule that fits, as ``host/path`` text or as its verdict; null where none fits.

    Between rules of equal length the one with the longer host wins.
    """
    found = F.lit(None).cast("string")
    for verdict, rule_host, rule_path in sorted(
            rules, key=lambda r: (len(r[1]) + len(r[2]), len(r[1]))):
        fits = (((host == F.lit(rule_host)) | host.endswith("." + rule_host))
                & path.startswith(rule_path))
        found = F.when(fits, F.lit(rule_host + rule_path if give == "rule" else verdict)).otherwise(found)
    return found


def domains_of(host: Column) -> Column:
    """The host and every domain above it: ``a.b.org``, ``b.org``, ``org``."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _bit_positions(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """``HASHES`` bit positions for each 64-bit key, one row a key."""
    x = keys.astype(np.uint64)[:, None] + np.uint64(0x9E3779B97F4A7C15) * (
        np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(level * HASHES))[None, :]
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(bits)).astype(np.int64)


@dataclass
class Cascade:
    """Bloom filters by level, each an array of 64-bit words."""

    levels: list[np.ndarray]

    def accepts(self, keys: np.ndarray, level: int) -> np.ndarray:
        words = self.levels[level]
        at = _bit_positions(keys, level, 64 * len(words))
        return ((words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).all(axis=1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for the keys that the cascade was built over."""
        listed = np.full(len(keys), len(self.levels) % 2 == 1)
        open_ = np.arange(len(keys))
        for level in range(len(self.levels)):
            passed = self.accepts(keys[open_], level)
            listed[open_[~passed]] = level % 2 == 1
            open_ = open_[passed]
        return listed


def _filter_words(keys: DataFrame, level: int, n_words: int) -> np.ndarray:
    """One Bloom filter of ``n_words`` words; bits are merged before and after one shuffle."""
    def words(batches):
        for batch in batches:
            at = np.unique(_bit_positions(batch.column(0).to_numpy(), level, 64 * n_words))
            word, first = np.unique(at >> 6, return_index=True)
            bits = (np.bitwise_or.reduceat(np.uint64(1) << (at & 63).astype(np.uint64), first)
                    if len(at) else np.zeros(0, np.uint64))
            yield pa.record_batch({"word": pa.array(word, pa.int64()),
                                   "bits": pa.array(bits.view(np.int64), pa.int64())})

    merged = (keys.mapInArrow(words, "word long, bits long")
              .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    out = np.zeros(n_words, np.int64)
    out[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return out.view(np.uint64)


def domain_keys(universe: DataFrame, listed: DataFrame) -> DataFrame:
    """``key, listed`` for each domain of ``universe``: its hash, and whether ``listed`` holds it.

    Both frames hold one text column ``domain``.
    """
    return settle(universe.distinct().join(listed.distinct().withColumn("listed", F.lit(True)), "domain", "left")
                  .select(F.xxhash64("domain").alias("key"), F.coalesce("listed", F.lit(False)).alias("listed")))


def cascades_needed(keys: DataFrame, cascade_bytes: int = CASCADE_BYTES) -> int:
    """Into how many cascades the keys have to be split.

    A filter accepts fewer than one in a hundred unlisted keys by mistake, so the levels after the
    first take less than a hundredth of all keys would.
    """
    n, listed = keys.agg(F.count(F.lit(1)), F.count_if("listed")).first()
    return 1 + (listed + n // 100) * BITS_PER_KEY // 8 // cascade_bytes


def build_cascade(keys: DataFrame) -> Cascade:
    """A cascade that tells the listed from the unlisted ``keys``."""
    cascade = Cascade([])
    inside, outside = keys.filter("listed").select("key"), keys.filter("not listed").select("key")
    while n := inside.count():
        level = len(cascade.levels)
        cascade.levels.append(_filter_words(inside, level, -(-n * BITS_PER_KEY // 64) + 1))
        mistakes = _accepted(outside, cascade, level)
        inside, outside = mistakes, inside
    return cascade


def _accepted(keys: DataFrame, cascade: Cascade, level: int) -> DataFrame:
    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(cascade.accepts(batch.column(0).to_numpy(), level)))

    return keys.mapInArrow(keep, "key long")


def in_part(key: Column, part: int, parts: int) -> Column:
    return F.pmod(key, F.lit(parts)) == part


def on_list(domains: Column, cascade: Cascade, part: int = 0, parts: int = 1) -> Column:
    """Whether ``cascade``, built over one part of the keys, lists any of the ``domains`` (an array of texts)."""
    @F.arrow_udf("boolean")
    def any_listed(keys: pa.Array) -> pa.Array:
        found = cascade.contains(keys.flatten().to_numpy(zero_copy_only=False))
        ends = np.cumsum(np.concatenate([[0], found]))
        sizes = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False))])
        return pa.array(ends[sizes[1:]] > ends[sizes[:-1]])

    return any_listed(F.filter(F.transform(domains, lambda d: F.xxhash64(d)), lambda key: in_part(key, part, parts)))


def judge_pages(pages: DataFrame, blocked: DataFrame,
                rules: Sequence[tuple[str, str, str]] = REVIEWED_SECTIONS,
                cascade_bytes: int = CASCADE_BYTES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``blocked`` holds one text column ``domain``.  Pages with a null URL or without a host are
    allowed unless a rule fits.  Repeated pages are judged one by one; other columns are ignored.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    universe = judged.select("host").distinct().select(F.explode(domains_of(F.col("host"))).alias("domain"))
    keys = domain_keys(universe, blocked)
    parts = cascades_needed(keys, cascade_bytes)
    judged = judged.withColumn("listed", F.lit(False))
    for part in range(parts):
        if part:
            judged = settle(judged)     # ends the pass, so that workers drop the cascade before
        cascade = build_cascade(keys.filter(in_part(F.col("key"), part, parts)))
        judged = judged.withColumn("listed", F.col("listed") | on_list(domains_of(F.col("host")), cascade, part, parts))
    host, path = F.col("host"), F.col("path")
    return judged.select(
        "page_id", "host", "path", matching_rule(host, path, rules).alias("rule"),
        F.coalesce(matching_rule(host, path, rules, "verdict"),
                   F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page judged by the reviewed sections and the blocked domains."""
    blocked = spark.createDataFrame([(d,) for d in BLOCKED_DOMAINS], "domain string")
    return judge_pages(read(spark, tables_dir, "pages"), blocked)
