"""Cleaning a document collection for language-model training.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark items go, credentials are blacked out, and what is left is
packed into training sequences. Each stage is written before the next one reads
it, so a failed run leaves the finished stages behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import credential_scan, decontamination, jobs, near_duplicates, packing, toxicity
from ledgermatch.session import new_work_dir
from ledgermatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    models = jobs.toxicity_models(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, models, jobs.TOXIC_CATEGORIES)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each_group(docs, jobs.SHINGLE, jobs.RADIUS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    clean = credential_scan.redact_credentials(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, jobs.tokenizer_file(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("credentials", redact_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of the ``documents`` table, piece by piece."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
