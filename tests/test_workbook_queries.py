"""Workbook layout and ingestion queries compared with their reference SQL."""

import pytest

from ledgermatch.operators import workbook_sql as sql
from ledgermatch.operators.history_sql import ARCHIVE_SOURCES_SQL
from ledgermatch.plans import workbooks
from tests.compare import assert_same_rows

CASES = [
    ("select_sheet", workbooks.select_sheet, sql.SELECT_SHEET_SQL),
    ("detect_header", workbooks.detect_header, sql.DETECT_HEADER_SQL),
    ("drop_empty_columns", workbooks.drop_empty_columns, sql.DROP_EMPTY_COLUMNS_SQL),
    ("map_finance_columns", workbooks.map_finance_columns, sql.MAP_FINANCE_COLUMNS_SQL),
    ("map_receipt_columns", workbooks.map_receipt_columns, sql.MAP_RECEIPT_COLUMNS_SQL),
    ("check_required_columns", workbooks.check_required_columns, sql.CHECK_REQUIRED_COLUMNS_SQL),
    ("ingest_ledgers", workbooks.ingest_ledgers, sql.INGEST_LEDGERS_SQL),
    ("ingest_workbooks", workbooks.ingest_workbooks, sql.INGEST_WORKBOOKS_SQL),
    ("archive_sources", workbooks.archive_sources, ARCHIVE_SOURCES_SQL),
    ("missing_side_scopes", workbooks.missing_side_scopes, sql.MISSING_SIDE_SCOPES_SQL),
    ("reconcile_workbooks", workbooks.reconcile_workbooks, sql.RECONCILE_WORKBOOKS_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_matches_reference_sql(spark, sf_small, sf_medium, odd_dir, which, name, job, reference):
    tables_dir = {"small": sf_small, "medium": sf_medium, "odd": odd_dir}[which]
    assert_same_rows(job(spark, tables_dir), reference, tables_dir)
