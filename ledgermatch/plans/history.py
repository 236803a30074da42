"""History, dashboard and report jobs over the stored tables ``runs``,
``divergences``, ``branches`` and ``ledger_files`` of one folder.

With ``store_dir``, the history also has the runs that jobs saved in that store,
and lacks those deleted there. With ``index_dir``, a search for documents reads the
index that ``index_documents`` keeps there instead of all divergences.

Parameters mirror the history screens: an optional branch code and status
(off when empty or ``Todos``), an optional inclusive range of UTC days and an
optional search term. Run-id parameters default to the newest run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators import history as hist
from ledgermatch.session import new_work_dir
from ledgermatch.sources import document_index
from ledgermatch.sources.history_store import HistoryStore
from ledgermatch.sources.tables import read_table


def _runs(spark, tables_dir, store_dir=None):
    return HistoryStore(spark, store_dir, base_dir=tables_dir).runs()


def _branches(spark, tables_dir):
    return read_table(spark, tables_dir, "branches")


def _divergences(spark, tables_dir, store_dir=None):
    return HistoryStore(spark, store_dir, base_dir=tables_dir).divergences()


def _divergences_with(spark, tables_dir, store_dir, index_dir, term, mode="literal"):
    """The divergences to search for a term: all, or those that an index offers."""
    stored = HistoryStore(spark, store_dir, base_dir=tables_dir)
    term = hist.clean_term(term)
    if not index_dir or not term or mode != "literal":
        return stored.divergences()
    return stored.without_deleted(document_index.candidates(stored.divergences(), index_dir, term))


def _newest_run_id(runs: DataFrame) -> DataFrame:
    return runs.orderBy(*hist.newest_first()).limit(1).select("run_id")


def active_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active branches numbered by code."""
    return hist.active_branches(_branches(spark, tables_dir))


def attach_branch(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Every run with the code of its active branch ('' otherwise)."""
    return hist.attach_branch(_runs(spark, tables_dir, store_dir).select("run_id", "branch_id"),
                              _branches(spark, tables_dir)).select("run_id", "branch_id", "branch")


def resolve_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch ids of the codes of all uploaded workbooks."""
    codes = read_table(spark, tables_dir, "ledger_files").select(F.col("branch").alias("code"))
    return hist.resolve_branch(codes, _branches(spark, tables_dir))


def filter_runs(spark: SparkSession, tables_dir: str, branch: str | None = None,
                status: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Runs of one branch code and one status, either filter optional."""
    return hist.filter_runs(_runs(spark, tables_dir, store_dir), _branches(spark, tables_dir), branch,
                            status).select(*hist.RUN_COLUMNS)


def runs_between(spark: SparkSession, tables_dir: str, start=None, end=None, store_dir: str | None = None) -> DataFrame:
    """Runs executed on an inclusive range of UTC days, either end optional."""
    return hist.runs_between(_runs(spark, tables_dir, store_dir), start, end).select("run_id", "executed_at")


def match_run_text(spark: SparkSession, tables_dir: str, term: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Runs whose id, branch code, period or note contains the term."""
    return hist.match_run_text(_runs(spark, tables_dir, store_dir), _branches(spark, tables_dir), term)


def runs_with_document(spark: SparkSession, tables_dir: str, term: str | None = None, store_dir: str | None = None,
                       index_dir: str | None = None) -> DataFrame:
    """Stored runs with a divergence whose document or key contains the term."""
    return hist.runs_with_document(_runs(spark, tables_dir, store_dir), _divergences_with(spark, tables_dir, store_dir, index_dir, term),
                                   term)


def matching_run_ids(spark: SparkSession, tables_dir: str, term: str | None = None, store_dir: str | None = None,
                     index_dir: str | None = None) -> DataFrame:
    """Distinct run ids of divergences hit by the term, stored or not."""
    return hist.matching_run_ids(_divergences_with(spark, tables_dir, store_dir, index_dir, term), term)


def search_history(spark: SparkSession, tables_dir: str, branch: str | None = None,
                   status: str | None = None, start=None, end=None, term: str | None = None,
                   mode: str = "literal", store_dir: str | None = None,
                   index_dir: str | None = None) -> DataFrame:
    """Runs passing every given filter, newest first."""
    return hist.search_history(_runs(spark, tables_dir, store_dir), _branches(spark, tables_dir),
                               _divergences_with(spark, tables_dir, store_dir, index_dir, term, mode), branch, status, start, end, term,
                               mode)


def index_documents(spark: SparkSession, tables_dir: str, store_dir: str | None = None, index_dir: str | None = None
                    ) -> DataFrame:
    """Bring the document index at ``index_dir`` up to date with the stored divergences
    (or start one below the shared folder), and count what was added for each run of
    three characters."""
    return document_index.extend_index(_divergences(spark, tables_dir, store_dir), index_dir or new_work_dir(spark, "document-index"))


def history_summary(spark: SparkSession, tables_dir: str, branch: str | None = None,
                    status: str | None = None, start=None, end=None, term: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Runs, divergent runs, divergences and difference of a search result."""
    return hist.history_summary(
        search_history(spark, tables_dir, branch, status, start, end, term, store_dir=store_dir))


def clean_run_metrics(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run metrics with missing counts and differences as zero."""
    return hist.clean_run_metrics(_runs(spark, tables_dir, store_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str, branch: str | None = None,
                   status: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Management indicators over the runs passing the filters."""
    return hist.dashboard_kpis(_runs(spark, tables_dir, store_dir), _branches(spark, tables_dir), branch,
                               status)


def runs_by_branch(spark: SparkSession, tables_dir: str, branch: str | None = None,
                   status: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Run count per branch code, largest first."""
    return hist.runs_by_branch(_runs(spark, tables_dir, store_dir), _branches(spark, tables_dir), branch,
                               status)


def runs_by_month(spark: SparkSession, tables_dir: str, branch: str | None = None,
                  status: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Run count per UTC execution month."""
    return hist.runs_by_month(_runs(spark, tables_dir, store_dir), _branches(spark, tables_dir), branch,
                              status)


def latest_runs(spark: SparkSession, tables_dir: str, branch: str | None = None,
                status: str | None = None, store_dir: str | None = None) -> DataFrame:
    """The ten most recently executed runs."""
    return hist.latest_runs(_runs(spark, tables_dir, store_dir), _branches(spark, tables_dir), branch, status)


def run_history(spark: SparkSession, tables_dir: str, branch: str | None = None, store_dir: str | None = None) -> DataFrame:
    """All runs newest first with totals, status and note."""
    return hist.run_history(_runs(spark, tables_dir, store_dir), _branches(spark, tables_dir), branch)


def run_detail(spark: SparkSession, tables_dir: str, run_id: int | None = None, store_dir: str | None = None) -> DataFrame:
    """One run's detail; without an id, the newest run."""
    runs = _runs(spark, tables_dir, store_dir)
    if run_id is not None:
        return hist.run_detail(runs, _branches(spark, tables_dir), run_id)
    chosen = runs.join(_newest_run_id(runs), "run_id", "left_semi")
    return hist.run_detail_rows(chosen, _branches(spark, tables_dir))


def stored_divergences(spark: SparkSession, tables_dir: str, run_id: int | None = None, store_dir: str | None = None) -> DataFrame:
    """One run's stored divergences; without an id, those of the newest run."""
    divergences = _divergences(spark, tables_dir, store_dir)
    if run_id is not None:
        return hist.stored_divergences(divergences, run_id)
    chosen = divergences.join(_newest_run_id(_runs(spark, tables_dir, store_dir)), "run_id", "left_semi")
    return hist.ranked_divergences(chosen)


def latest_run_per_scope(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The newest run of each branch and period, with the run count."""
    return hist.latest_run_per_scope(_runs(spark, tables_dir, store_dir))


def rerun_changes(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Divergent keys resolved or new between consecutive runs of a scope."""
    return hist.rerun_changes(_runs(spark, tables_dir, store_dir), _divergences(spark, tables_dir, store_dir))


def open_divergences(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """What is unresolved in each scope's current run, and since when."""
    return hist.open_divergences(_runs(spark, tables_dir, store_dir), _divergences(spark, tables_dir, store_dir))


def audit_history(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored runs and divergences that contradict each other."""
    return hist.audit_history(_runs(spark, tables_dir, store_dir), _divergences(spark, tables_dir, store_dir),
                              _branches(spark, tables_dir))


def branch_divergence_totals(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored divergences per branch code and outcome."""
    return hist.branch_divergence_totals(_divergences(spark, tables_dir, store_dir), _runs(spark, tables_dir, store_dir),
                                         _branches(spark, tables_dir))


def format_br_amounts(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run totals and differences as Brazilian currency text."""
    return hist.format_br_amounts(_runs(spark, tables_dir, store_dir))


def format_br_rates(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The OK-run rate of each branch as Brazilian percentage text."""
    return hist.format_br_rates(_runs(spark, tables_dir, store_dir))


def format_report_dates(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Execution times as ISO and day-first report text (UTC)."""
    return hist.format_report_dates(_runs(spark, tables_dir, store_dir))


def build_archive_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive path of every uploaded workbook."""
    return hist.build_archive_paths(read_table(spark, tables_dir, "ledger_files"))
