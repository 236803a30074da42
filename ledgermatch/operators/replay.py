"""Proving stored runs: reconcile each one again from its archived workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators import reconcile as rec
from ledgermatch.operators import workbook_layout as wb
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.workbooks import decode_workbooks


def _unequal_divergences(matched: DataFrame, divergences: DataFrame) -> DataFrame:
    """Ids of the runs whose stored divergences are not those of ``matched``."""
    key, amounts = ["run_id", "document", "series"], ("finance_amount", "receipt_amount")
    stored = divergences.join(matched.select("run_id").distinct(), "run_id", "left_semi").groupBy(*key).agg(
        F.count("*").alias("_n"), F.max("outcome").alias("_outcome"), *(F.max(a).alias(f"_{a}") for a in amounts))
    both = matched.where(F.col("outcome") != rec.OK).select(*key, "outcome", *amounts).join(stored, key, "full")
    equal = (F.col("_n") == 1) & (F.col("outcome") == F.col("_outcome"))
    for a in amounts:
        equal = equal & (F.abs(F.col(a) - F.col(f"_{a}")) <= 0.01)
    return both.where(~F.coalesce(equal, F.lit(False))).select("run_id").distinct()


def replay_runs(runs: DataFrame, divergences: DataFrame, sources: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per run: ``result`` and both totals as replayed (null when it cannot be).

    ``runs`` has ``run_id``, both totals and ``tolerance``; ``sources`` names each run's files
    (``run_id, side, archive_path``) and ``archive`` has their bytes. The result is the first
    that holds: SOURCE_MISSING (a side names no file, or one that is not archived),
    UNREADABLE (no workbook, or a required column is missing), DIFFERENT (a total or
    a divergence is not what was stored) or SAME. A file is read once, however many runs name it.
    """
    named = sources.join(archive.select("archive_path").withColumn("_archived", F.lit(True)), "archive_path", "left")
    complete = named.groupBy("run_id").agg(
        F.count_distinct("side").alias("_sides"), F.bool_and(F.coalesce("_archived", F.lit(False))).alias("_all")
    ).where("_sides = 2 and _all").select("run_id")
    used = materialize(named.join(complete, "run_id", "left_semi").select(
        "run_id", "side", "archive_path", F.concat_ws("/", "side", "archive_path").alias("path")))

    manifest = used.select("path", "side", "archive_path", F.lit("").alias("branch"), F.lit("").alias("period")).distinct()
    contents = archive.join(manifest.select("archive_path").distinct(), "archive_path", "left_semi")
    grids = decode_workbooks(contents.select(F.col("archive_path").alias("path"), "content")).withColumnRenamed("path", "archive_path")
    sheet_rows = materialize(grids.join(manifest.select("path", "archive_path"), "archive_path").drop("archive_path"))
    plan = wb.file_plan(manifest, sheet_rows)
    readable = (used.join(plan["report"].select("path", "accepted"), "path").groupBy("run_id").agg(F.bool_and("accepted").alias("_readable")))

    lines = (wb.ingest_ledgers(manifest, sheet_rows, plan).join(used.select("run_id", "path"), "path")
             .withColumn("is_finance", F.col("side") == "finance"))
    tolerances = runs.select("run_id", F.coalesce("tolerance", rec.tolerance_literal(rec.DEFAULT_TOLERANCE)).alias("tolerance"))
    keys = rec.reconcile_tagged(lines, 0, ["run_id"]).join(tolerances, "run_id")
    within = (F.col("outcome") == rec.AMOUNT_MISMATCH) & (F.abs("difference") <= F.col("tolerance"))
    matched = materialize(keys.withColumn("outcome", F.when(within, rec.OK).otherwise(F.col("outcome"))))
    totals = rec.ledger_totals(matched, ["run_id"]).select("run_id", F.col("finance_total").alias("_finance"), F.col("receipt_total").alias("_receipt"))
    # Runs without any line have no keys to compare, but may have stored divergences.
    silent = readable.where("_readable").join(matched, "run_id", "left_anti").join(divergences, "run_id", "left_semi").select("run_id")
    unequal = _unequal_divergences(matched, divergences).unionByName(silent).withColumn("_unequal", F.lit(True))

    replayed = (runs.select("run_id", "finance_total", "receipt_total").join(readable, "run_id", "left")
                .join(totals, "run_id", "left").fillna(0, ["_finance", "_receipt"]).join(unequal, "run_id", "left"))
    same_totals = F.col("finance_total").eqNullSafe(F.col("_finance")) & F.col("receipt_total").eqNullSafe(F.col("_receipt"))
    result = (F.when(F.col("_readable").isNull(), "SOURCE_MISSING").when(~F.col("_readable"), "UNREADABLE")
              .when(F.col("_unequal") | ~same_totals, "DIFFERENT").otherwise("SAME"))
    return replayed.select("run_id", result.alias("result"), *(
        F.when(F.col("_readable"), F.col(f"_{side}")).cast(rec.TOTAL_TYPE).alias(f"{side}_total") for side in ("finance", "receipt")))
