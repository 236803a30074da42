"""An index for finding stored divergences by any part of their document or key.

Every run of three characters of a document or key is an entry, sorted so that
the entries of one run lie together. A search reads the entries of the rarest
run in its term and leaves it to the caller to look for the whole term, so it
finds what a scan of all divergences finds. Divergences that are newer than the
index are scanned.

The index grows by segments. A segment counts once its line in ``segments`` is
written, which happens last.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RUN = 3
ENTRY = ("run_id", "document", "match_key")


def character_runs(text: Column) -> Column:
    """The distinct runs of three characters, in lower case."""
    text = F.lower(text)
    starts = F.sequence(F.lit(1), F.length(text) - (RUN - 1))
    return F.when(F.length(text) >= RUN, F.array_distinct(F.transform(starts, lambda k: F.substr(text, k, F.lit(RUN))))
                  ).otherwise(F.array().cast("array<string>"))


def _segments(spark: SparkSession, index_dir: str) -> list:
    try:
        return spark.read.parquet(f"{index_dir}/segments").collect()           # one row per extension
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def extend_index(divergences: DataFrame, index_dir: str) -> DataFrame:
    """Add the divergences that are newer than the index, and return how many entries
    each run of characters has in this segment. Not to be called while a job is storing runs."""
    spark, index_dir = divergences.sparkSession, index_dir.rstrip("/")
    covered = max((s["last_id"] for s in _segments(spark, index_dir)), default=0)
    new = divergences.where(F.col("divergence_id") > covered)
    last_id = new.agg(F.max("divergence_id")).first()[0] or covered
    segment = f"{index_dir}/{uuid.uuid4().hex}"
    runs = F.explode(F.array_union(character_runs(F.col("document")), character_runs(F.col("match_key"))))
    entries = new.where(F.col("divergence_id") <= last_id).select(*ENTRY).distinct().select(runs.alias("characters"), *ENTRY)
    entries.repartitionByRange("characters", "run_id").sortWithinPartitions("characters", "run_id").write.parquet(f"{segment}/entries")
    spark.read.parquet(f"{segment}/entries").groupBy("characters").agg(F.count("*").alias("entries")).write.parquet(f"{segment}/counts")
    spark.createDataFrame([(segment, last_id)], "folder string, last_id long").write.mode("append").parquet(f"{index_dir}/segments")
    return spark.read.parquet(f"{segment}/counts")


def candidates(divergences: DataFrame, index_dir: str, term: str) -> DataFrame:
    """``run_id, document, match_key`` of all divergences that may hold ``term``. A term of fewer
    than three characters can be anywhere."""
    spark = divergences.sparkSession
    segments = _segments(spark, index_dir.rstrip("/"))
    wanted = spark.range(1).select(character_runs(F.lit(term)).alias("runs")).first()["runs"]
    if not segments or not wanted:
        return divergences.select(*ENTRY)
    found = divergences.where(F.col("divergence_id") > max(s["last_id"] for s in segments)).select(*ENTRY)
    for s in segments:
        counts = spark.read.parquet(f"{s['folder']}/counts").where(F.col("characters").isin(wanted)).collect()
        if len(counts) == len(wanted):                 # else no document of this segment holds the term
            rarest = min(counts, key=lambda c: c["entries"])["characters"]
            found = found.unionByName(spark.read.parquet(f"{s['folder']}/entries").where(F.col("characters") == rarest).select(*ENTRY))
    return found
