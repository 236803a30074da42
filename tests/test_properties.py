"""Laws of the reconciliation checked on generated ledgers."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermatch.functions.normalize import match_key, normalize_document, normalize_series
from ledgermatch.operators import prepare, reconcile as rec

# Made-up ledger values for the generated tests.
DOCS = st.sampled_from(["1", "01", " 001 ", "2", "0002", "3", "\t3"])
SERIES = st.sampled_from(["1", "10", "100", "7", "700", "A1", " a 1", None, "0"])
AMOUNTS = st.sampled_from(["1.00", "2.5", "0.01", "0.02", "0.03", "-4", "abc", None, "1e1"])
DATES = st.sampled_from(["2026-07-01", "02/07/2026", "2026-07-03 10:00:00", "bad", None])
SCOPES = st.sampled_from([("101", "07/2026"), ("103", "07/2026"), ("101", "08/2026")])
LINE = st.tuples(SCOPES, DOCS, SERIES, AMOUNTS, DATES)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def ledger(spark, lines, finance: bool):
    rows = [(s[0], s[1], d, sr, a, t) for s, d, sr, a, t in lines]
    names = ("titulo", "valor_movto", "dat_transac") if finance else ("documento", "credito",
                                                                      "data_trans")
    df = spark.createDataFrame(rows, f"branch string, period string, {names[0]} string, "
                                     f"serie string, {names[1]} string, {names[2]} string")
    return prepare.prepare_finance(df) if finance else prepare.prepare_receipt(df)


def rows_by_key(df):
    return {(r.branch, r.period, r.document, r.series): r for r in df.collect()}


@SETTINGS
@given(st.lists(LINE, max_size=12), st.lists(LINE, max_size=12))
def test_swapping_sides_negates_and_swaps(spark, fin_lines, rec_lines):
    fin, recs = ledger(spark, fin_lines, True), ledger(spark, rec_lines, True)
    forward = rows_by_key(rec.reconcile(fin, recs))
    backward = rows_by_key(rec.reconcile(recs, fin))
    assert forward.keys() == backward.keys()
    swap = {"FINANCE_ONLY": "RECEIPT_ONLY", "RECEIPT_ONLY": "FINANCE_ONLY",
            "AMOUNT_MISMATCH": "AMOUNT_MISMATCH", "OK": "OK"}
    for key, row in forward.items():
        other = backward[key]
        assert row.difference == -other.difference
        assert swap[row.outcome] == other.outcome
        assert row.date_drift == other.date_drift


@SETTINGS
@given(st.lists(LINE, max_size=12), st.lists(LINE, max_size=12))
def test_differences_add_up_and_tolerance_is_monotone(spark, fin_lines, rec_lines):
    fin, recs = ledger(spark, fin_lines, True), ledger(spark, rec_lines, False)
    tight = rec.reconcile(fin, recs, "0.01")
    loose = rows_by_key(rec.reconcile(fin, recs, "0.03"))
    totals = {(r.branch, r.period): r for r in rec.ledger_totals(tight).collect()}
    sums = {}
    for key, row in rows_by_key(tight).items():
        sums[key[:2]] = sums.get(key[:2], Decimal(0)) + row.difference
        if row.outcome == "OK":
            assert loose[key].outcome == "OK"
        assert row.outcome in ("OK", "FINANCE_ONLY", "RECEIPT_ONLY", "AMOUNT_MISMATCH")
    for scope, total in sums.items():
        assert totals[scope].difference == total.quantize(Decimal("0.01"))


@SETTINGS
@given(st.lists(LINE, max_size=12), st.lists(LINE, max_size=12))
def test_many_scopes_equal_single_scopes(spark, fin_lines, rec_lines):
    fin, recs = ledger(spark, fin_lines, True), ledger(spark, rec_lines, False)
    together = rec.reconcile(fin, recs)
    for branch, period in {(s[0], s[1]) for s, *_ in fin_lines + rec_lines}:
        one = (F.col("branch") == branch) & (F.col("period") == period)
        alone = rec.reconcile(fin.where(one), recs.where(one))
        assert together.where(one).exceptAll(alone).count() == 0
        assert alone.exceptAll(together.where(one)).count() == 0


def test_padding_never_changes_keys(spark):
    df = spark.createDataFrame([(d, s) for d in ["7", "07", " 007 ", " 7"]
                                for s in ["9", "900", "09", "9.0"]], "d string, s string")
    keys = df.select(match_key(normalize_document("d"), normalize_series("s")).alias("k")) \
        .distinct().collect()
    assert [k.k for k in keys] == ["7|9"]
