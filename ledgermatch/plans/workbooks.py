"""Workbook jobs over a folder holding ``ledger_files`` (the upload manifest),
``workbook_files`` (the uploads' bytes) and ``sheet_rows`` (their decoded grids)."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import history as hist
from ledgermatch.operators import overlaps, replay
from ledgermatch.operators import reconcile as rec
from ledgermatch.operators import workbook_layout as wb
from ledgermatch.session import new_work_dir
from ledgermatch.sources import workbooks as files
from ledgermatch.sources.archive import archive_uploads, plan_archive
from ledgermatch.sources.history_store import HistoryStore
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "ledger_files"),
            read_table(spark, tables_dir, "sheet_rows"))


def select_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data sheet chosen for each uploaded workbook."""
    return wb.select_sheet(*_inputs(spark, tables_dir))


def detect_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header row of each workbook's chosen sheet."""
    return wb.detect_header(*_inputs(spark, tables_dir))


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns holding a value below the header, with their header cells."""
    return wb.file_plan(*_inputs(spark, tables_dir))["kept"]


def _roles_of(spark, tables_dir, side: str) -> DataFrame:
    roles = wb.file_plan(*_inputs(spark, tables_dir))["roles"]
    return roles.where(F.col("side") == side).select(
        "path", "document_pos", "amount_pos", "date_pos", "series_pos")


def map_finance_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document, amount, date and series positions of each finance workbook."""
    return _roles_of(spark, tables_dir, "finance")


def map_receipt_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document, amount, date and series positions of each receipts workbook."""
    return _roles_of(spark, tables_dir, "receipt")


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance of each workbook with its missing roles and available headers."""
    return wb.file_plan(*_inputs(spark, tables_dir))["report"]


def ingest_ledgers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepared ledger lines of every accepted workbook, written to ``out_dir`` as
    ``lines`` beside the ``acceptance_report`` of all workbooks. Without a folder they
    go below the shared one."""
    manifest, rows = _inputs(spark, tables_dir)
    out = (out_dir or new_work_dir(spark, "ledger-lines")).rstrip("/")
    plan = wb.file_plan(manifest, rows)
    plan["report"].write.parquet(f"{out}/acceptance_report")
    wb.ingest_ledgers(manifest, rows, plan).write.parquet(f"{out}/lines")
    return spark.read.parquet(f"{out}/lines")


def missing_side_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scopes held back for a missing side or a rejected file."""
    manifest, rows = _inputs(spark, tables_dir)
    return wb.missing_side_scopes(manifest, wb.file_plan(manifest, rows)["report"])


def _matched_scopes(manifest: DataFrame, sheet_rows: DataFrame, plan: dict, scopes: DataFrame, tolerance) -> DataFrame:
    """The classified keys of the given scopes, from all of their workbooks."""
    lines = wb.ingest_ledgers(manifest, sheet_rows, plan).join(scopes, ["branch", "period"], "left_semi")
    return materialize(rec.reconcile_tagged(lines.withColumn("is_finance", F.col("side") == "finance"), tolerance))


def _upload_scopes(manifest: DataFrame, plan: dict, archive: DataFrame, hold_collisions: bool) -> DataFrame:
    """Every scope of the manifest: why it is held back, if it is, and the archive
    paths of its files that can be archived, in order."""
    held = wb.missing_side_scopes(manifest, plan["report"]).select("branch", "period", "reason")

    def paths(side: str) -> F.Column:
        return F.array_sort(F.collect_list(F.when((F.col("side") == side) & ~F.col("collision"), F.col("archive_path"))))

    located = manifest.select("path", "side", "branch", "period").join(archive, "path")
    scopes = located.groupBy("branch", "period").agg(
        paths("finance").alias("finance_files"), paths("receipt").alias("receipt_files"),
        F.bool_or("collision").alias("_collides")).join(held, ["branch", "period"], "left")
    collides = F.when(F.col("_collides") & F.lit(hold_collisions), F.lit("ARCHIVE_COLLISION"))
    scopes = scopes.withColumn("held_back", F.coalesce("reason", collides))
    return materialize(scopes.select("branch", "period", "held_back", *(
        F.when(F.col("held_back").isNull(), F.col(c)).alias(c) for c in ("finance_files", "receipt_files"))))


def _store_uploads(store: HistoryStore, tables_dir: str, job_id: str, executed_at: datetime, tolerance, note: str,
                   plan: dict, archive: DataFrame, scopes: DataFrame, matched: DataFrame) -> None:
    """Write everything that an upload job leaves behind; the runs come last and make it visible."""
    attempt = uuid.uuid4().hex
    written = {"attempt": F.lit(attempt), "job_id": F.lit(job_id)}
    store.append("rejected_files", plan["report"].where(~F.col("accepted")).drop("accepted").withColumns(written))
    store.append("held_back_scopes", scopes.where("held_back is not null").select(
        "branch", "period", F.col("held_back").alias("reason")).withColumns(written))
    manifest, contents = (read_table(store.spark, tables_dir, name) for name in ("ledger_files", "workbook_files"))
    taken = archive.where(~F.col("collision")).select("path", "archive_path")
    stored = scopes.where("held_back is null").select("branch", "period")
    uploads = manifest.join(stored, ["branch", "period"], "left_semi").join(taken, "path").join(contents, "path")
    store.append("archived_files", uploads.select("archive_path", "path", "side", "branch", "period", "uploaded_at",
                                                  "content", F.lit(attempt).alias("attempt")))
    store.append_reconciliation(matched, read_table(store.spark, tables_dir, "branches"), tolerance, executed_at,
                                job_id, note, scopes, attempt)


def _manifest_digest(manifest: DataFrame) -> str:
    """Tells one set of uploads from another, whatever the order of the rows."""
    row = manifest.agg(F.count("*"), F.bit_xor(F.xxhash64(*sorted(manifest.columns)))).first()
    return f"uploads {row[0]} {row[1]}"


def run_workbook_job(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE,
                     executed_at: datetime | None = None, note: str = "", job_name: str | None = None,
                     store_dir: str | None = None, role_overrides: DataFrame | None = None) -> DataFrame:
    """The whole upload job: check every workbook, reconcile every complete branch
    and period, archive their files and store their runs with ``note``.

    One row per branch and period of the manifest. ``held_back`` says why nothing was
    stored for it: a side is missing, a file was rejected, or a file's archive
    path is taken. All other rows are the runs that were stored.

    Everything goes to ``store_dir`` (a fresh store without it), including reports of
    rejected files and held-back scopes. A job that is called again under its
    name, after a stop or not, gives the same rows and stores nothing twice.
    Unknown branch codes fail the job before it stores anything.

    ``role_overrides`` (``path, role, position``) pins the column roles of files whose
    headers mislead the keyword rules.
    """
    rec.check_tolerance(tolerance)
    manifest, sheet_rows = _inputs(spark, tables_dir)
    store = HistoryStore(spark, store_dir or new_work_dir(spark, "history"), base_dir=tables_dir)
    materialize(hist.resolve_branch(manifest.select(F.col("branch").alias("code")), read_table(spark, tables_dir, "branches")))
    job_id, executed_at = store.begin_job(tolerance, f"{_manifest_digest(manifest)}|{note}", executed_at, job_name)
    if store.job_rows(job_id) is None:
        plan = wb.file_plan(manifest, sheet_rows, role_overrides)
        archive = materialize(plan_archive(manifest, store.archived_files()))
        scopes = _upload_scopes(manifest, plan, archive, hold_collisions=True)
        matched = _matched_scopes(manifest, sheet_rows, plan, scopes.where("held_back is null"), tolerance)
        _store_uploads(store, tables_dir, job_id, executed_at, tolerance, note, plan, archive, scopes, matched)
    rows = store.job_rows(job_id).select(*WORKBOOK_JOB_COLUMNS)
    store.finish_job(job_id)
    return rows


WORKBOOK_JOB_COLUMNS = (
    "branch", "period", "held_back", "run_id", "branch_id", "executed_at", "tolerance", "finance_total", "receipt_total",
    "difference", "finance_keys", "receipt_keys", "n_divergences", "n_finance_only", "n_receipt_only",
    "n_amount_mismatch", "status", "note", "finance_files", "receipt_files")


def reconcile_workbooks(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE,
                        executed_at: datetime | None = None, store_dir: str | None = None) -> DataFrame:
    """Every key of the branches and periods whose workbooks are complete, classified
    with the same rules as the tabular ledgers.

    The uploads are archived, and runs, divergences and reports are stored, as by
    ``run_workbook_job``. A file whose archive path is taken does not hold its scope
    back here; the run just does not name it.
    """
    manifest, sheet_rows = _inputs(spark, tables_dir)
    store = HistoryStore(spark, store_dir or new_work_dir(spark, "history"), base_dir=tables_dir)
    job_id, executed_at = store.begin_job(tolerance, f"keys of {_manifest_digest(manifest)}", executed_at)
    plan = wb.file_plan(manifest, sheet_rows)
    matched = _matched_scopes(manifest, sheet_rows, plan, wb.reconcilable_scopes(manifest, plan["report"]), tolerance)
    if store.job_rows(job_id) is None:
        archive = materialize(plan_archive(manifest, store.archived_files()))
        scopes = _upload_scopes(manifest, plan, archive, hold_collisions=False)
        _store_uploads(store, tables_dir, job_id, executed_at, tolerance, "", plan, archive, scopes, matched)
    store.finish_job(job_id)
    return matched


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows of every uploaded workbook in ``workbook_files``. Files that are
    not readable workbooks give none; ``unreadable_uploads`` lists them."""
    return files.decode_workbooks(read_table(spark, tables_dir, "workbook_files"))


def unreadable_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uploaded files that cannot be read as workbooks, and why."""
    return files.unreadable_workbooks(read_table(spark, tables_dir, "workbook_files"))


def archive_sources(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Store each upload under its archive path and report the paths that collide.
    Without ``archive_dir`` a new archive is started below the shared folder. An
    upload without bytes is not stored, so that its path stays free for them."""
    uploads = read_table(spark, tables_dir, "ledger_files").join(
        read_table(spark, tables_dir, "workbook_files"), "path", "left")
    return archive_uploads(spark, uploads, archive_dir or new_work_dir(spark, "archive"))


def replay_runs(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whether each stored run can be reproduced from its archived workbooks. Without a
    store, the upload job first runs over the given uploads in a fresh one."""
    if store_dir is None:
        store_dir = new_work_dir(spark, "history")
        run_workbook_job(spark, tables_dir, store_dir=store_dir)
    store = HistoryStore(spark, store_dir, base_dir=tables_dir)
    archive = store.archived_files()
    if archive is None:
        archive = spark.createDataFrame([], "archive_path string, content binary")
    return replay.replay_runs(store.runs_with_tolerance(), store.divergences(), store.run_sources(), archive)


def overlapping_uploads(spark: SparkSession, tables_dir: str, share="0.5") -> DataFrame:
    """Uploaded workbooks that repeat at least ``share`` of each other's postings."""
    return overlaps.overlapping_files(wb.ingest_ledgers(*_inputs(spark, tables_dir)), share)
