"""Archiving uploaded workbooks under their archive paths.

The archive is a Parquet table of objects (``archive_path`` plus the upload's
manifest fields and bytes). A job never overwrites an object: an upload whose
archive path is shared with another upload of the same job, or is already
archived, is a collision, and neither file of a colliding pair is stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgermatch.functions.locale_br import archive_path


def archived_objects(spark: SparkSession, archive_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{archive_dir.rstrip('/')}/objects")
    except AnalysisException:
        return None


def plan_archive(uploads: DataFrame, existing: DataFrame | None) -> DataFrame:
    """``path, archive_path, collision`` for every upload; paths compare exactly."""
    located = uploads.select(
        "path", archive_path("branch", "period", "side", "uploaded_at", "path")
        .alias("archive_path"))
    shared = located.groupBy("archive_path").agg((F.count(F.lit(1)) > 1).alias("_shared"))
    report = located.join(shared, "archive_path")
    if existing is not None:
        taken = existing.select("archive_path").distinct().withColumn("_taken", F.lit(True))
        report = report.join(taken, "archive_path", "left")
    else:
        report = report.withColumn("_taken", F.lit(False))
    return report.select("path", "archive_path",
                         (F.col("_shared") | F.coalesce(F.col("_taken"), F.lit(False)))
                         .alias("collision"))


def archive_uploads(spark: SparkSession, uploads: DataFrame, archive_dir: str) -> DataFrame:
    """Append the bytes of every non-colliding upload to the archive and
    return the collision report. ``uploads`` holds ``path, side, branch,
    period, uploaded_at, content``; one without content is not stored. The report is fixed (written) before
    the archive changes."""
    archive_dir = archive_dir.rstrip("/")
    report = plan_archive(uploads, archived_objects(spark, archive_dir))
    staged = f"{archive_dir}/_reports/{uuid.uuid4().hex}"
    report.write.parquet(staged)
    report = spark.read.parquet(staged)
    stored = (uploads.where("content is not null").join(report.where(~F.col("collision")).select("path", "archive_path"), "path")
              .select("archive_path", "path", "side", "branch", "period", "uploaded_at", "content"))
    stored.write.mode("append").parquet(f"{archive_dir}/objects")
    return report
