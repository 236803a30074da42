"""A small reconciliation worked out by hand: lines are summed, series
spellings merge, the tolerance edge is exact, presence outranks amounts."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgermatch.operators import prepare, reconcile as rec

# Made-up ledger lines for the test.
FINANCE = [
    ("000100", "700", "60.00", "2026-07-02"),
    ("100", "700", "40.00", "2026-07-01"),
    ("200", "9", "1.02", "2026-07-03"),
    ("300", "1", "50.03", "2026-07-05"),
    ("400", "1", "75.00", "2026-07-07"),
    ("500", None, "abc", "2026-07-08"),
    ("600", "a 1", "-10.00", "bad"),
    (None, "1", "999.00", "2026-07-10"),
]
RECEIPTS = [
    ("100", "70000", "100.00", "2026-07-01 15:30:00"),
    ("200", "900", "1.00", "2026-07-04"),
    ("300", "1", "50.00", "2026-07-06"),
    ("400", "2", "80.00", "2026-07-07"),
    ("600", "A1", "-10.00", "2026-07-09"),
]


@pytest.fixture(scope="module")
def ledgers(spark):
    fin = spark.createDataFrame([("101", "07/2026", *r) for r in FINANCE],
                                "branch string, period string, titulo string, serie string, "
                                "valor_movto string, dat_transac string")
    recs = spark.createDataFrame([("101", "07/2026", *r) for r in RECEIPTS],
                                 "branch string, period string, documento string, serie string, "
                                 "credito string, data_trans string")
    return prepare.prepare_finance(fin), prepare.prepare_receipt(recs)


def test_keys(ledgers):
    matched = {(r.document, r.series): r for r in rec.reconcile(*ledgers).collect()}
    expected = {
        ("100", "7"): ("100", "100", "0", "OK", False),
        ("200", "9"): ("1.02", "1.00", "0.02", "OK", True),
        ("300", "1"): ("50.03", "50.00", "0.03", "AMOUNT_MISMATCH", True),
        ("400", "1"): ("75", "0", "75", "FINANCE_ONLY", False),
        ("400", "2"): ("0", "80", "-80", "RECEIPT_ONLY", False),
        ("500", ""): ("0", "0", "0", "FINANCE_ONLY", False),
        ("600", "A1"): ("-10", "-10", "0", "OK", False),
    }
    assert set(matched) == set(expected)
    for key, (f, r, d, outcome, drift) in expected.items():
        row = matched[key]
        assert (row.finance_amount, row.receipt_amount, row.difference) == (
            Decimal(f), Decimal(r), Decimal(d)), key
        assert (row.outcome, row.date_drift) == (outcome, drift), key
    assert matched[("100", "7")].finance_line_count == 2
    assert matched[("100", "7")].finance_date == dt.datetime(2026, 7, 1)
    assert matched[("400", "2")].finance_line_count is None


def test_run_record_and_orders(ledgers):
    matched = rec.reconcile(*ledgers)
    run = rec.run_record(matched, "0.02", dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)).first()
    assert (run.finance_total, run.receipt_total, run.difference) == (
        Decimal("216.05"), Decimal("221.00"), Decimal("-4.95"))
    assert (run.finance_keys, run.receipt_keys) == (6, 5)
    assert (run.n_divergences, run.n_finance_only, run.n_receipt_only, run.n_amount_mismatch) == (
        4, 2, 1, 1)
    assert run.status == "HAS_DIVERGENCES"
    quality = {r.side: (r.lines, r.keys, r.bad_dates)
               for r in rec.input_quality(*ledgers).collect()}
    assert quality == {"finance": (7, 6, 1), "receipt": (5, 5, 0)}
    ranked = [(r.document, r.series) for r in rec.rank_divergences(matched).collect()]
    assert ranked == [("400", "2"), ("400", "1"), ("300", "1"), ("500", "")]
    drift = [r.document for r in rec.date_drift_report(matched).collect()]
    assert drift == ["300", "200"]
    counts = rec.outcome_counts(matched).first()
    assert (counts.n_ok, counts.n_date_drift) == (3, 2)


def test_tolerance_is_checked(ledgers):
    with pytest.raises(ValueError):
        rec.reconcile(*ledgers, tolerance="-0.01")
    loose = {(r.document, r.series): r.outcome
             for r in rec.reconcile(*ledgers, tolerance="0.03").collect()}
    assert loose[("300", "1")] == "OK"
