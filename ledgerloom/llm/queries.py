"""The corpus operators applied to the ``documents`` table of a folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    byte_bpe, decontamination, exact_dedup, language_model, line_dedup, mixing, passages, phrases, quality_rules, simhash,
    toxicity,
)
from ledgerloom.llm import personal_data as personal_data_spans
from ledgerloom.llm.text import documents
from ledgerloom.sources.tables import table_path


def rank_file() -> str:
    """The vocabulary used by default, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources are mixed to their target weights."""
    mix = mixing.mix_sources(documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                      "source", "copies")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every text, with digests of its ids and of the bytes they decode to."""
    tokens = byte_bpe.encode_documents(documents(spark, folder), rank_file())
    decoded = byte_bpe.decode_tokens(tokens, rank_file())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all documents with its text."""
    found = exact_dedup.find_duplicates(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts of the most common kinds."""
    found = personal_data_spans.find_personal_data(documents(spark, folder))
    base = personal_data_spans.BASE_KINDS
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(personal_data_spans.span_list(*base), 256).alias("base_sha256"),
        personal_data_spans.span_list(*[k.name for k in personal_data_spans.KINDS]).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labels of four fifths of them."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    judged = quality_rules.judge_quality(documents(spark, folder), labels)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "rule")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents hold."""
    return passages.shared_passages(documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every place of the paragraphs that the corpus holds more than once, and which place stays."""
    return line_dedup.repeated_lines(documents(spark, folder))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is to a model learned from six sevenths of them."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.train_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which ones."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    found = decontamination.find_benchmark_text(documents(spark, folder), items)
    n_hit = decontamination.count_hits(F.col("hits"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, folder))
