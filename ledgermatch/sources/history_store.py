"""The stored run history: a read-only base plus an append area.

A deployment's history is the base tables (``runs`` and ``divergences`` of a
folder) plus what jobs append under a store folder, as plain Parquet written
through Spark's output committer.

Write order makes every job one step for its readers, without transactions:

1. the ids that the attempt will use are marked as taken;
2. the uploads, the reports and the divergences of the new runs are appended;
3. the runs are appended last, in a single file, so all of them appear at once.

Readers see everything else only through the runs: divergences by their run id,
archived files and reports by the attempt that wrote them. What a stopped
attempt left behind therefore stays invisible, and its ids are never used again.
A job that is called again under its name finds its runs and returns them.
Deleting runs hides them, and with them the archived files that no other run names.

One job at a time may write to a store.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from ledgermatch.operators import history as hist
from ledgermatch.operators import reconcile as rec
from ledgermatch.operators.ranking import with_position
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_table

SCOPE = ("branch", "period")

APPENDED_DIVERGENCE_COLUMNS = (
    "divergence_id", "run_id", "document", "series", "match_key", "finance_date", "receipt_date",
    "finance_amount", "receipt_amount", "difference", "outcome")

#: What the store folder holds. ``runs`` also has a row for each scope that a job held back.
APPENDED = {
    "runs": "run_id long, branch string, branch_id long, period string, executed_at timestamp, "
            "tolerance decimal(24,6), finance_total decimal(38,2), receipt_total decimal(38,2), "
            "difference decimal(38,2), finance_keys long, receipt_keys long, n_divergences long, "
            "n_finance_only long, n_receipt_only long, n_amount_mismatch long, status string, "
            "finance_file string, receipt_file string, note string, held_back string, "
            "finance_files array<string>, receipt_files array<string>, attempt string, job_id string",
    "divergences": "branch string, period string, divergence_id long, run_id long, document string, "
                   "series string, match_key string, finance_date date, receipt_date date, "
                   "finance_amount decimal(34,6), receipt_amount decimal(34,6), difference decimal(35,6), "
                   "outcome string, job_id string",
    "archived_files": "archive_path string, path string, side string, branch string, period string, "
                      "uploaded_at timestamp, content binary, attempt string",
    "removed_files": "archive_path string, attempt string",
    "rejected_files": "path string, side string, missing array<string>, available array<string>, "
                      "attempt string, job_id string",
    "held_back_scopes": "branch string, period string, reason string, attempt string, job_id string",
    "deleted_runs": "run_id long",
    "id_marks": "job_id string, attempt string, max_run_id long, max_divergence_id long",
    "jobs": "job_id string, inputs string, executed_at string, finished boolean",
}


def job_id_for(executed_at: datetime, tolerance, inputs: str = "") -> str:
    """Deterministic id of a store job: a restart over the same ``inputs`` with
    the same execution time and tolerance is the same job."""
    text = f"{rec.utc_instant(executed_at).isoformat()}|{rec.check_tolerance(tolerance)}|{inputs}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


class HistoryStore:
    """Base history tables plus an append area under ``store_dir``; either may be
    missing, and without a store folder the history can only be read."""

    def __init__(self, spark: SparkSession, store_dir: str | None, base_dir: str | None = None):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/") if store_dir else None
        self.base_dir = base_dir

    # ------------------------------------------------------------ tables
    def _path(self, name: str) -> str:
        return f"{self.store_dir}/{name}"

    def _read_appended(self, name: str) -> DataFrame | None:
        """An appended table as written, or None when nothing was appended yet."""
        if not self.store_dir:
            return None
        try:
            return self.spark.read.schema(APPENDED[name]).parquet(self._path(name))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def append(self, name: str, rows: DataFrame) -> None:
        """The only way anything gets into the store."""
        writer = rows.write.mode("append")
        if name in ("runs", "divergences"):
            writer = writer.partitionBy("job_id")
        writer.parquet(self._path(name))

    def _base(self, name: str) -> DataFrame | None:
        return read_table(self.spark, self.base_dir, name) if self.base_dir else None

    # ------------------------------------------------------------ readers
    def appended_runs(self) -> DataFrame | None:
        """The runs that jobs appended, deleted ones included."""
        appended = self._read_appended("runs")
        return None if appended is None else appended.where("run_id is not null")

    def without_deleted(self, df: DataFrame) -> DataFrame:
        """``df`` without the rows of deleted runs."""
        dead = self._read_appended("deleted_runs")
        return df if dead is None else df.join(dead, "run_id", "left_anti")

    def _visible(self, base: DataFrame | None, appended: DataFrame | None, columns, money) -> DataFrame:
        parts = [] if base is None else [base.select(*columns)]
        if appended is not None:
            parts.append(appended.select(*[F.col(c).cast("decimal(18,2)").alias(c) if c in money else F.col(c)
                                           for c in columns]))
        if not parts:
            raise ValueError("the history store is empty")
        return self.without_deleted(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))

    def runs(self) -> DataFrame:
        """All visible runs in the stored-runs layout."""
        return self._visible(self._base("runs"), self.appended_runs(), hist.RUN_COLUMNS,
                             ("finance_total", "receipt_total", "difference"))

    def divergences(self) -> DataFrame:
        """All visible divergences; appended ones only through their runs."""
        appended, runs = self._read_appended("divergences"), self.appended_runs()
        if appended is not None:
            appended = None if runs is None else appended.join(runs.select("run_id"), "run_id", "left_semi")
        return self._visible(self._base("divergences"), appended, APPENDED_DIVERGENCE_COLUMNS,
                             ("finance_amount", "receipt_amount", "difference"))

    def runs_with_tolerance(self) -> DataFrame:
        """``runs`` with the tolerance each was stored with; null for those of the base tables."""
        runs, appended = self.runs(), self.appended_runs()
        if appended is None:
            return runs.withColumn("tolerance", F.lit(None).cast("decimal(24,6)"))
        return runs.join(appended.select("run_id", "tolerance"), "run_id", "left")

    def run_sources(self) -> DataFrame:
        """``run_id, side, archive_path``: every file that a visible run names."""
        parts = []
        for side in ("finance", "receipt"):
            for runs, paths in ((self._base("runs"), F.array(f"{side}_file")), (self.appended_runs(), F.col(f"{side}_files"))):
                if runs is not None:
                    parts.append(runs.select("run_id", F.lit(side).alias("side"), F.explode(paths).alias("archive_path")))
        named = parts[0]
        for part in parts[1:]:
            named = named.unionByName(part)
        return self.without_deleted(named.where(F.col("archive_path") != ""))

    def _of_finished_attempts(self, name: str) -> DataFrame | None:
        written, runs = self._read_appended(name), self._read_appended("runs")
        if written is None or runs is None:
            return None
        return written.join(runs.select("attempt").distinct(), "attempt", "left_semi")

    def archived_files(self) -> DataFrame | None:
        """The archived uploads with their bytes, one row per archive path."""
        files, removed = self._of_finished_attempts("archived_files"), self._read_appended("removed_files")
        if files is None or removed is None:
            return files
        return files.join(removed, ["archive_path", "attempt"], "left_anti")

    def report(self, name: str, job_id: str) -> DataFrame:
        """A job's ``rejected_files`` or ``held_back_scopes``."""
        rows = self._of_finished_attempts(name)
        if rows is None:
            rows = self.spark.createDataFrame([], APPENDED[name])
        return rows.where(F.col("job_id") == job_id).drop("attempt", "job_id")

    def id_floors(self) -> tuple[int, int]:
        """Largest run id and divergence id ever used, orphans and deleted runs included, by
        this store or by the base tables, which may have grown since the last job (two numbers)."""
        none = F.lit(0).cast("long")
        used = [(df, run, divergence) for name, run, divergence in (
            ("runs", F.max("run_id"), none), ("divergences", F.max("run_id"), F.max("divergence_id")),
            ("id_marks", F.max("max_run_id"), F.max("max_divergence_id")))
            for df in (self._base(name) if name != "id_marks" else None, self._read_appended(name)) if df is not None]
        highest = self.spark.createDataFrame([(0, 0)], "run long, divergence long")
        for df, run, divergence in used:
            highest = highest.unionByName(df.agg(run.alias("run"), divergence.alias("divergence")))
        return tuple(highest.agg(F.max("run"), F.max("divergence")).first())

    # ------------------------------------------------------------ jobs
    def begin_job(self, tolerance, inputs: str, executed_at: datetime | None = None,
                  job_id: str | None = None) -> tuple[str, datetime]:
        """The id and execution time of a job.

        A job that was begun before keeps its time, whatever is passed now.
        Without an id, the same time, tolerance and inputs are the same job; with
        neither id nor time, a job on these inputs that never finished is taken
        up again, and otherwise a new one begins now.
        """
        inputs = f"{rec.check_tolerance(tolerance)}|{inputs}"
        if job_id == "":
            raise ValueError("a job name must not be empty")
        if job_id is None and executed_at is not None:
            job_id = job_id_for(executed_at, tolerance, inputs)
        jobs = self._read_appended("jobs")
        if jobs is not None:
            states = jobs.groupBy("job_id").agg(F.max("inputs").alias("inputs"), F.max("executed_at").alias("at"),
                                                F.bool_or("finished").alias("done"))
            same = (F.col("job_id") == job_id) if job_id else (F.col("inputs") == inputs) & ~F.col("done")
            known = states.where(same).orderBy(F.desc("at"), "job_id").first()
            if known:
                return known["job_id"], datetime.fromisoformat(known["at"])
        executed_at = rec.utc_instant(executed_at or datetime.now(timezone.utc).replace(microsecond=0))
        job_id = job_id or uuid.uuid4().hex[:16]
        self.append("jobs", self.spark.createDataFrame([(job_id, inputs, executed_at.isoformat(), False)], APPENDED["jobs"]))
        return job_id, executed_at

    def finish_job(self, job_id: str) -> None:
        """Say that the caller has what the job stored: the same inputs make a new job from now on."""
        self.append("jobs", self.spark.createDataFrame([(job_id, None, None, True)], APPENDED["jobs"]))

    def job_rows(self, job_id: str) -> DataFrame | None:
        """What a job stored, one row per scope (held-back scopes included), or None if it did not get that far."""
        runs = self._read_appended("runs")
        if runs is None or runs.where(F.col("job_id") == job_id).isEmpty():
            return None
        return runs.where(F.col("job_id") == job_id)

    def job_divergences(self, job_id: str) -> DataFrame:
        runs = self._read_appended("runs").where(F.col("job_id") == job_id).select("run_id")
        written = self._read_appended("divergences")
        if written is None:
            written = self.spark.createDataFrame([], APPENDED["divergences"])
        return written.where(F.col("job_id") == job_id).join(runs, "run_id", "left_semi")

    def _mark(self, job_id: str, max_run_id: int, max_divergence_id: int) -> None:
        self.append("id_marks", self.spark.createDataFrame(
            [(job_id, uuid.uuid4().hex, max_run_id, max_divergence_id)], APPENDED["id_marks"]))

    def append_reconciliation(self, matched: DataFrame, branches: DataFrame, tolerance, executed_at: datetime,
                              job_id: str, note: str = "", scopes: DataFrame | None = None,
                              attempt: str | None = None) -> None:
        """Store one run per scope of ``matched`` (already written, so that it is not
        computed again for each table) and its divergences.

        ``scopes`` (``branch, period, held_back, finance_files, receipt_files``) names all
        scopes of the job with the archive paths of their files: those without
        any matched key get a run too, those held back for a reason get a row but no run.
        """
        records = rec.run_record(matched, tolerance, executed_at)
        if scopes is None:
            none = F.array().cast("array<string>")
            scopes = records.select(*SCOPE, F.lit(None).cast("string").alias("held_back"),
                                    none.alias("finance_files"), none.alias("receipt_files"))
        counts = [c for c, kind in records.dtypes if kind == "bigint" or c.endswith("_total") or c == "difference"]
        stored = scopes.where("held_back is null")
        resolved = hist.resolve_branch(stored.select(F.col("branch").alias("code")), branches)
        records = (stored.join(records.drop("executed_at", "tolerance"), list(SCOPE), "left")
                   .fillna(0, counts).fillna(rec.STATUS_OK, ["status"])
                   .join(resolved.withColumnRenamed("code", "branch"), "branch"))

        run_floor, divergence_floor = self.id_floors()
        place = F.row_number().over(Window.orderBy(*SCOPE))          # one row per scope
        rows = records.withColumn("run_id", place + F.lit(run_floor)).unionByName(
            scopes.where("held_back is not null"), allowMissingColumns=True)
        is_run = F.col("run_id").isNotNull()

        def of_runs(value: Column) -> Column:
            return F.when(is_run, value)

        rows = rows.withColumns({
            "executed_at": of_runs(F.lit(rec.utc_instant(executed_at)).cast("timestamp")),
            "tolerance": of_runs(rec.tolerance_literal(tolerance)), "note": of_runs(F.lit(note)),
            "finance_file": of_runs(F.array_join("finance_files", ";")),
            "receipt_file": of_runs(F.array_join("receipt_files", ";")),
            "attempt": F.lit(attempt or uuid.uuid4().hex), "job_id": F.lit(job_id)})
        rows = materialize(rows.select(*StructType.fromDDL(APPENDED["runs"]).names), "history")

        divergent = rec.list_divergences(matched).join(
            rows.where(is_run).select("branch", "period", "run_id"), list(SCOPE))
        numbered = with_position(divergent, [], [F.col("run_id").asc(), F.col("document").asc(),
                                                 F.col("series").asc()],
                                 name="_n", sort_result=False)
        new_divergences = numbered.select(
            "branch", "period",
            (F.col("_n") + F.lit(divergence_floor)).alias("divergence_id"), "run_id",
            "document", "series", "match_key",
            F.to_date("finance_date").alias("finance_date"),
            F.to_date("receipt_date").alias("receipt_date"),
            "finance_amount", "receipt_amount", "difference", "outcome",
            F.lit(job_id).alias("job_id"))
        # The mark goes first: whatever this attempt writes stays below it.
        new = rows.agg(F.count("run_id"), F.coalesce(F.sum("n_divergences"), F.lit(0))).first()
        self._mark(job_id, run_floor + new[0], divergence_floor + new[1])
        self.append("divergences", new_divergences)
        self.append("runs", rows.coalesce(1))         # one row per scope; one file appears as a whole

    def delete_runs(self, run_ids: DataFrame) -> DataFrame:
        """Hide runs, their divergences and the archived files that no other visible run names.

        Returns ``run_id, found``: whether each requested id was a visible run.
        Nothing stored is rewritten, and deleted ids are never reused because
        new ids are taken above every id ever written. A hidden file's archive
        path is free again.
        """
        requested = run_ids.select(F.col("run_id").cast("long")).distinct()
        visible = self.runs().select("run_id")
        report = (requested.join(visible.withColumn("found", F.lit(True)), "run_id", "left")
                  .select("run_id", F.coalesce("found", F.lit(False)).alias("found")))
        # The report is fixed before the deletion changes what is visible.
        report = materialize(report, "history")
        self.append("deleted_runs", report.where("found").select("run_id"))
        # Files are judged by the runs that are left, so a stop before this line is made good by the next deletion.
        files = self.archived_files()
        if files is not None:
            named = self.run_sources().select("archive_path").distinct()
            unused = files.select("archive_path", "attempt").join(named, "archive_path", "left_anti")
            self.append("removed_files", materialize(unused, "history"))
        return report
