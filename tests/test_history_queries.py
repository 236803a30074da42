"""History, dashboard and report queries compared with their reference SQL."""

import pytest

from ledgermatch.operators import history_sql as sql
from ledgermatch.plans import history
from tests.compare import assert_same_rows

CASES = [
    ("active_branches", history.active_branches, sql.ACTIVE_BRANCHES_SQL),
    ("attach_branch", history.attach_branch, sql.ATTACH_BRANCH_SQL),
    ("resolve_branch", history.resolve_branch, sql.RESOLVE_BRANCH_SQL),
    ("filter_runs", history.filter_runs, sql.FILTER_RUNS_SQL),
    ("runs_between", history.runs_between, sql.RUNS_BETWEEN_SQL),
    ("match_run_text", history.match_run_text, sql.MATCH_RUN_TEXT_SQL),
    ("runs_with_document", history.runs_with_document, sql.RUNS_WITH_DOCUMENT_SQL),
    ("matching_run_ids", history.matching_run_ids, sql.MATCHING_RUN_IDS_SQL),
    ("search_history", history.search_history, sql.SEARCH_HISTORY_SQL),
    ("history_summary", history.history_summary, sql.HISTORY_SUMMARY_SQL),
    ("clean_run_metrics", history.clean_run_metrics, sql.CLEAN_RUN_METRICS_SQL),
    ("dashboard_kpis", history.dashboard_kpis, sql.DASHBOARD_KPIS_SQL),
    ("runs_by_branch", history.runs_by_branch, sql.RUNS_BY_BRANCH_SQL),
    ("runs_by_month", history.runs_by_month, sql.RUNS_BY_MONTH_SQL),
    ("latest_runs", history.latest_runs, sql.LATEST_RUNS_SQL),
    ("run_history", history.run_history, sql.RUN_HISTORY_SQL),
    ("run_detail", history.run_detail, sql.RUN_DETAIL_SQL),
    ("stored_divergences", history.stored_divergences, sql.STORED_DIVERGENCES_SQL),
    ("latest_run_per_scope", history.latest_run_per_scope, sql.LATEST_RUN_PER_SCOPE_SQL),
    ("rerun_changes", history.rerun_changes, sql.RERUN_CHANGES_SQL),
    ("branch_divergence_totals", history.branch_divergence_totals,
     sql.BRANCH_DIVERGENCE_TOTALS_SQL),
    ("format_br_amounts", history.format_br_amounts, sql.FORMAT_BR_AMOUNTS_SQL),
    ("format_br_rates", history.format_br_rates, sql.FORMAT_BR_RATES_SQL),
    ("format_report_dates", history.format_report_dates, sql.FORMAT_REPORT_DATES_SQL),
    ("build_archive_paths", history.build_archive_paths, sql.BUILD_ARCHIVE_PATHS_SQL),
]

ORDERED = {"search_history", "runs_by_month"}


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, sf_small, odd_dir, which, name, job, reference):
    tables_dir = sf_small if which == "small" else odd_dir
    assert_same_rows(job(spark, tables_dir), reference, tables_dir, ordered=name in ORDERED)
