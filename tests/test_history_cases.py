"""Search, range and indicator cases on a three-run history built here."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgermatch.operators import history as hist

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up branches, runs and divergences for the test.
    branches = spark.createDataFrame(
        [(1, "101", "Matriz", True), (2, "103", "Filial 103", True), (3, "104", "Filial 104", True),
         (4, "106", "Filial 106", False)],
        "branch_id long, code string, name string, active boolean")
    runs = spark.createDataFrame(
        [(1, 1, "06/2026", dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=UTC), Decimal("0.02"), 2, 2, 0,
          "OK", "Fechamento"),
         (2, 2, "06/2026", dt.datetime(2026, 7, 31, 23, 59, 59, tzinfo=UTC), Decimal("-30.00"), 3, 4,
          1, "HAS_DIVERGENCES", None),
         (3, 4, "07/2026", dt.datetime(2026, 8, 1, 0, 0, 0, tzinfo=UTC), Decimal("14.98"), 5, 5, 1,
          "HAS_DIVERGENCES", "ver 123456")],
        "run_id long, branch_id long, period string, executed_at timestamp, "
        "difference decimal(18,2), finance_keys long, receipt_keys long, n_divergences long, "
        "status string, note string")
    runs = runs.selectExpr("*", "CAST(0 AS DECIMAL(18,2)) AS finance_total",
                           "CAST(0 AS DECIMAL(18,2)) AS receipt_total")
    divergences = spark.createDataFrame(
        [(10, 2, "123456", "1", "123456|1", Decimal("-30.00"), "RECEIPT_ONLY"),
         (11, 3, "777", "A1", "777|A1", Decimal("14.98"), "AMOUNT_MISMATCH")],
        "divergence_id long, run_id long, document string, series string, match_key string, "
        "difference decimal(18,2), outcome string")
    return runs, branches, divergences


def ids(df):
    return [r.run_id for r in df.collect()]


@pytest.mark.parametrize("term,expected", [
    ("123456", [3, 2]), ("123456|1", [2]), ("FECHA", [1]), ("a1", [3]), ("none", []),
    ("106", []), ("  ", [3, 2, 1]), (None, [3, 2, 1])])
def test_search_by_term(tables, term, expected):
    runs, branches, divergences = tables
    assert ids(hist.search_history(runs, branches, divergences, term=term)) == expected


def test_search_filters_and_days(tables):
    runs, branches, divergences = tables
    assert ids(hist.search_history(runs, branches, divergences, start="2026-07-01",
                                   end="2026-07-31")) == [2, 1]
    assert ids(hist.search_history(runs, branches, divergences, branch="103")) == [2]
    assert ids(hist.search_history(runs, branches, divergences, status="OK")) == [1]
    assert ids(hist.search_history(runs, branches, divergences, branch="Todos", status="")) == [3, 2, 1]
    with pytest.raises(ValueError):
        hist.search_history(runs, branches, divergences, start="2026-08-01", end="2026-07-01")
    with pytest.raises(ValueError):
        hist.search_history(runs, branches, divergences, branch="999")


def test_semi_join_and_id_collection(tables):
    runs, branches, divergences = tables
    assert ids(hist.runs_with_document(runs, divergences, "123")) == [2]
    assert ids(hist.runs_with_document(runs, divergences, " ")) == []
    assert sorted(ids(hist.matching_run_ids(divergences, "|"))) == [2, 3]


def test_dashboard_indicators(tables):
    runs, branches, _ = tables
    row = hist.dashboard_kpis(runs, branches).collect()[0]
    assert (row.runs, row.ok_runs, row.divergent_runs, row.divergences) == (3, 1, 2, 2)
    assert row.documents == 21
    assert row.difference_sum == Decimal("-15.00")
    assert row.difference_mean_abs == pytest.approx(15.0)
    assert row.difference_max_abs == Decimal("30.00")
    assert round(row.ok_rate, 1) == 33.3
    assert hist.dashboard_kpis(runs, branches, status="nothing").count() == 0
    by_branch = {r.branch: r.runs for r in hist.runs_by_branch(runs, branches).collect()}
    assert by_branch == {"": 1, "101": 1, "103": 1}
    by_month = [(r.month, r.runs) for r in hist.runs_by_month(runs, branches).collect()]
    assert by_month == [("2026-07", 2), ("2026-08", 1)]
    rate = hist.format_br_rates(runs).where("branch_id = 1").collect()[0].ok_rate_br
    assert rate == "100,0%"


def test_run_detail_label(tables):
    runs, branches, _ = tables
    row = hist.run_detail(runs, branches, 2).collect()[0]
    assert row.label == "#2 — 103 — 06/2026 — \U0001F534 HAS_DIVERGENCES"
    assert row.note_shown == "-"
    assert hist.run_detail(runs, branches, 99).count() == 0


def test_pattern_mode(tables):
    runs, branches, divergences = tables
    assert ids(hist.search_history(runs, branches, divergences, term="^fecha", mode="pattern")) == [1]
    # As a regular expression the term is an alternation: any run field holding "1" matches.
    assert ids(hist.search_history(runs, branches, divergences, term="1234%|1",
                                   mode="pattern")) == [3, 2, 1]
    assert ids(hist.runs_with_document(runs, divergences, "1234%|1")) == []
    assert ids(hist.search_history(runs, branches, divergences, term="7_7", mode="pattern")) == [3]
    with pytest.raises(ValueError):
        hist.search_history(runs, branches, divergences, term="x", mode="fuzzy")


def test_brazilian_amounts_in_reconciliation(spark):
    from ledgermatch.operators import prepare, reconcile as rec
    # Made-up ledger lines for the test.
    fin = spark.createDataFrame([("101", "07/2026", "1", "1", "R$ 1.234,56", "2026-07-01")],
                                "branch string, period string, titulo string, serie string, "
                                "valor_movto string, dat_transac string")
    recs = spark.createDataFrame([("101", "07/2026", "1", "1", "1234.56", "2026-07-01")],
                                 "branch string, period string, documento string, serie string, "
                                 "credito string, data_trans string")
    default = rec.reconcile(prepare.prepare_finance(fin), prepare.prepare_receipt(recs)).first()
    assert default.outcome == "AMOUNT_MISMATCH"
    brazilian = rec.reconcile(prepare.prepare_finance(fin, amount_locale="pt_BR"),
                              prepare.prepare_receipt(recs, amount_locale="pt_BR")).first()
    assert brazilian.outcome == "OK"


@pytest.fixture(scope="module")
def reruns(spark):
    # A made-up history: three runs of one scope, one undated; a tie; a run of an inactive branch.
    def day(n):
        return dt.datetime(2026, 7, n, tzinfo=UTC)

    branches = spark.createDataFrame([(1, "101", True), (4, "106", False)], "branch_id long, code string, active boolean")
    runs = spark.createDataFrame(
        [(1, 1, "06/2026", day(1), "OK", 0, Decimal(1)), (2, 1, "06/2026", day(3), "HAS_DIVERGENCES", 3, Decimal(2)),
         (3, 1, "06/2026", None, "OK", 0, Decimal(3)), (4, 1, "07/2026", day(2), "OK", None, Decimal(4)),
         (5, 1, "07/2026", day(2), "HAS_DIVERGENCES", 2, None), (6, 4, "06/2026", day(9), "HAS_DIVERGENCES", 1, Decimal(6))],
        "run_id long, branch_id long, period string, executed_at timestamp, status string, n_divergences long, difference decimal(18,2)"
    ).selectExpr("*", "cast(run_id * 10 as decimal(18,2)) finance_total", "cast(0 as decimal(18,2)) receipt_total", "'n' note")
    keys = {1: [("a", 1)], 2: [("b", -2), ("b", 5), ("c", 1)], 4: [("a", 3)], 5: [("a", 3), ("d", 1)], 6: [("a", -9)], 99: [("z", 7)]}
    rows = [(run, document, "1", Decimal(d), "FINANCE_ONLY" if d > 0 else "RECEIPT_ONLY") for run, found in keys.items() for document, d in found]
    return runs, branches, spark.createDataFrame(rows, "run_id long, document string, series string, difference decimal(18,2), outcome string")


def test_newest_run_of_each_scope(reruns):
    found = {(r.branch_id, r.period): (r.runs, r.run_id, r.status, r.n_divergences, r.difference) for r in hist.latest_run_per_scope(reruns[0]).collect()}
    assert found == {(1, "06/2026"): (3, 2, "HAS_DIVERGENCES", 3, 2), (1, "07/2026"): (2, 5, "HAS_DIVERGENCES", 2, None),
                     (4, "06/2026"): (1, 6, "HAS_DIVERGENCES", 1, 6)}


def test_keys_resolved_and_new_between_runs(reruns):
    changes = hist.rerun_changes(reruns[0], reruns[2]).collect()
    assert sorted((r.run_id, r.previous_run_id, r.document, r.change, r.outcome) for r in changes) == [
        (2, 1, "a", "RESOLVED", "FINANCE_ONLY"), (2, 1, "b", "NEW", "FINANCE_ONLY"), (2, 1, "c", "NEW", "FINANCE_ONLY"), (5, 4, "d", "NEW", "FINANCE_ONLY")]


def test_run_changes_with_repeated_keys_nulls_and_repeated_runs(spark):
    at = [dt.datetime(2026, 7, n, tzinfo=UTC) for n in (1, 2, 3)]
    runs = spark.createDataFrame([(1, 1, "p", at[0]), (2, 1, "p", at[1]), (2, 1, "p", at[1]), (3, 1, "p", at[2]), (4, 2, None, at[0]), (5, 2, None, at[1])],
                                 "run_id long, branch_id long, period string, executed_at timestamp")
    rows = [(1, "a", "x"), (1, "a", "b"), (1, None, "x"), (2, "c", None), (2, None, "x"), (2, None, "y"), (3, "c", "x"), (3, "d", "z"), (3, "d", "y"),
            (4, "e", "x"), (None, "f", "x")]
    divergences = spark.createDataFrame([(r, d, "1", o) for r, d, o in rows], "run_id long, document string, series string, outcome string")
    found = [(r.run_id, r.previous_run_id, r.document, r.change, r.outcome) for r in hist.rerun_changes(runs, divergences).collect()]
    assert sorted(found, key=str) == [(2, 1, "a", "RESOLVED", "b"), (2, 1, "c", "NEW", None), (3, 2, "d", "NEW", "y"), (3, 2, None, "RESOLVED", "x")]


def test_run_changes_shuffle_divergent_keys_once(reruns):
    plan = hist.rerun_changes(reruns[0], reruns[2])._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "series" in line for line in plan.splitlines()) == 1


def test_divergence_totals_of_branches(reruns):
    runs, branches, divergences = reruns
    found = {tuple(r) for r in hist.branch_divergence_totals(divergences, runs, branches).collect()}
    assert found == {("101", "FINANCE_ONLY", 6, 4, Decimal(14), Decimal(14)), ("101", "RECEIPT_ONLY", 1, 1, Decimal(2), Decimal(-2)),
                     ("", "RECEIPT_ONLY", 1, 1, Decimal(9), Decimal(-9))}


def test_runs_are_listed_newest_first(reruns):
    runs, branches, _ = reruns
    listed = hist.run_history(runs, branches).collect()
    assert [(r.position, r.run_id, r.branch) for r in listed] == [(1, 6, ""), (2, 2, "101"), (3, 5, "101"), (4, 4, "101"), (5, 1, "101"), (6, 3, "101")]
    assert [r.run_id for r in hist.run_history(runs, branches, "101").collect()] == [2, 5, 4, 1, 3]
    latest = hist.latest_runs(runs, branches, status="HAS_DIVERGENCES", count=2).collect()
    assert [(r.position, r.run_id, r.n_divergences) for r in latest] == [(1, 6, 1), (2, 2, 3)]
