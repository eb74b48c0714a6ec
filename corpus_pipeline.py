"""From raw documents to token ids: quality rules, exact and near duplicates, source mix, encoding.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables,
and returns a DataFrame; ``run`` writes every stage's result once and hands on what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import byte_bpe, exact_dedup, mixing, quality_rules, simhash
from ledgerloom.llm.queries import rank_file
from ledgerloom.llm.text import documents
from ledgerloom.plans.workspace import materialize
from ledgerloom.sources.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed rules and those learned from the folder's labels."""
    return quality_rules.drop_poor(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.take_copies(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document."""
    return byte_bpe.encode_documents(docs, rank_file())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
