"""From raw documents to training data: filter, remove near duplicates, mix, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm import mixing, near_duplicates, pieces, quality
from eventflow.llm.tables import read
from eventflow.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble good ones more than poor ones."""
    return quality.good_documents(docs, read(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the wanted mix of domains, languages and sources, some repeated, some left out."""
    return mixing.mix_documents(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' piece ids."""
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written and read by the next one."""
    docs, folder = read(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
