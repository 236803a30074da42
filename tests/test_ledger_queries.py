"""Ledger queries compared with their reference SQL on the small and odd tables."""

import pytest

from ledgermatch.operators import reconcile_sql as sql
from ledgermatch.plans import ledgers
from tests.compare import assert_same_rows

CASES = [
    ("normalize_documents", ledgers.normalize_documents, sql.NORMALIZE_DOCUMENTS_SQL),
    ("normalize_series", ledgers.normalize_series, sql.NORMALIZE_SERIES_SQL),
    ("coerce_amounts", ledgers.coerce_amounts, sql.COERCE_AMOUNTS_SQL),
    ("parse_br_amounts", ledgers.parse_br_amounts, sql.PARSE_BR_AMOUNTS_SQL),
    ("coerce_dates", ledgers.coerce_dates, sql.COERCE_DATES_SQL),
    ("prepare_finance", ledgers.prepare_finance, sql.PREPARE_FINANCE_SQL),
    ("prepare_receipt", ledgers.prepare_receipt, sql.PREPARE_RECEIPT_SQL),
    ("build_match_keys", ledgers.build_match_keys, sql.BUILD_MATCH_KEYS_SQL),
    ("input_quality", ledgers.input_quality, sql.INPUT_QUALITY_SQL),
    ("totals_by_key", ledgers.totals_by_key, sql.TOTALS_BY_KEY_SQL),
    ("match_ledgers", ledgers.match_ledgers, sql.MATCH_LEDGERS_SQL),
    ("reconcile_ledgers", ledgers.reconcile_ledgers, sql.RECONCILE_LEDGERS_SQL),
    ("reconcile_with_br_amounts", ledgers.reconcile_with_br_amounts,
     sql.RECONCILE_WITH_BR_AMOUNTS_SQL),
    ("key_difference", ledgers.key_difference, sql.KEY_DIFFERENCE_SQL),
    ("classify", ledgers.classify, sql.CLASSIFY_SQL),
    ("flag_date_drift", ledgers.flag_date_drift, sql.FLAG_DATE_DRIFT_SQL),
    ("list_divergences", ledgers.list_divergences, sql.LIST_DIVERGENCES_SQL),
    ("rank_divergences", ledgers.rank_divergences, sql.RANK_DIVERGENCES_SQL),
    ("date_drift_report", ledgers.date_drift_report, sql.DATE_DRIFT_REPORT_SQL),
    ("ledger_totals", ledgers.ledger_totals, sql.LEDGER_TOTALS_SQL),
    ("outcome_counts", ledgers.outcome_counts, sql.OUTCOME_COUNTS_SQL),
    ("tolerance_sensitivity", ledgers.tolerance_sensitivity, sql.TOLERANCE_SENSITIVITY_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, sf_small, odd_dir, which, name, job, reference):
    tables_dir = sf_small if which == "small" else odd_dir
    assert_same_rows(job(spark, tables_dir), reference, tables_dir)
