"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and
returns a DataFrame. They read ``documents`` (``doc_id``, ``text``, ``source``),
``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``, ``url``,
``html``) and ``benchmark`` (``item_id``, ``text``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import (credential_scan, curriculum, decontamination, filter_audit, main_text, near_duplicates,
                             packing, quality, repeated_passages, resampling, toxicity, url_filter)
from ledgermatch.llm.fingerprints import as_hex
from ledgermatch.sources.tables import read_table

#: Words per shingle and differing bits that make two documents near copies.
SHINGLE, RADIUS = 3, 3
SEQUENCE_TOKENS = 1024
#: Well-written toxic documents, toxic junk, and last the verdict, which builds on both.
TOXIC_CATEGORIES = ("toxic_prose", "toxic_junk", "toxic")
#: Source weights, and when in the training each weight's sources are used: the
#: heaviest more and more, the lightest less and less.
MIX_WEIGHTS, MIX_SCHEDULES = (5, 2, 1), ((1, 3), (1, 1), (3, 1))


def tokenizer_file(folder: str | None = None) -> str:
    """The ranks of the byte-level BPE tokenizer in ``folder`` or the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by the rules for their sites."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=SHINGLE, radius=RADIUS)
    return found.select("doc_id", as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def toxicity_models(docs: DataFrame, labels: DataFrame) -> list[tuple]:
    toxic, good = F.col("toxic") == 1, F.coalesce(F.col("quality"), F.lit(1)) == 1
    known = labels.select("doc_id", "toxic", (toxic & good).cast("int").alias("toxic_prose"),
                          (toxic & ~good).cast("int").alias("toxic_junk"))
    return toxicity.fit_chain(docs, known, TOXIC_CATEGORIES)


def judge_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability for every toxicity category, and the verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    models = toxicity_models(docs, read_table(spark, tables_dir, "labels"))
    return (toxicity.score_toxicity(docs, models, TOXIC_CATEGORIES)
            .select("doc_id", *(F.col("toxicity")[c].alias(f"p_{c}") for c in TOXIC_CATEGORIES), "is_toxic"))


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir),
                                  SEQUENCE_TOKENS).drop("ids")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its place."""
    return decontamination.find_benchmark_items(read_table(spark, tables_dir, "documents"),
                                                read_table(spark, tables_dir, "benchmark"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    kept = repeated_passages.without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = main_text.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def scan_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in documents, with their places and probabilities."""
    return credential_scan.find_credentials(read_table(spark, tables_dir, "documents")).drop("text_hash")


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    ranking = quality.fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(docs, ranking).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def draw_benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's weight by its likeness to the benchmark, and its rank if it is among the drawn 5 %."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document to train on and when, in the order of first use."""
    return curriculum.plan_mix(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_SCHEDULES)


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, at every step of every order."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
