"""Jobs that follow up divergences: suggested pairs, causes, open keys and the history audit,
against plain versions on small made-up rows and on the given tables."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from ledgermatch.operators.counterparts import suggest_counterparts
from ledgermatch.operators.history import audit_history, open_divergences
from ledgermatch.operators.mismatches import _distinct_lines, explain_mismatches
from ledgermatch.operators.prepare import FINANCE_LAYOUT
from ledgermatch.plans import history, ledgers
from ledgermatch.sources.tables import read_table


def plain_pairs(rows, tolerance, days):
    sides = {side: [r for r in rows if r["outcome"] == f"{side.upper()}_ONLY" and r[f"{side}_amount"] and r[f"{side}_date"]]
             for side in ("finance", "receipt")}

    def best(one, side, other):
        fits = [k for k, r in enumerate(sides[other]) if r["branch"] == one["branch"]
                and abs(r[f"{other}_amount"] - one[f"{side}_amount"]) <= tolerance
                and abs((r[f"{other}_date"].date() - one[f"{side}_date"].date()).days) <= days]
        own = [k for k in fits if sides[other][k]["document"] == one["document"]]
        return own or fits

    receipts = [best(r, "receipt", "finance") for r in sides["receipt"]]
    return {(f["branch"], f["period"], f["document"], f["series"], *(sides["receipt"][r[0]][c] for c in ("period", "document", "series")))
            for k, f in enumerate(sides["finance"]) if len(r := best(f, "finance", "receipt")) == 1 and receipts[r[0]] == [k]}


def found_pairs(frame):
    rows = frame.collect()
    assert all(r.same_document == (r.finance_document == r.receipt_document) for r in rows)
    return {tuple(r[:7]) for r in rows}, len(rows)


@pytest.mark.parametrize("tolerance, days", [("0.02", 30), ("0", 0), ("7.5", 3)])
def test_suggested_pairs_equal_a_comparison_of_all_pairs(spark, tolerance, days):
    r = random.Random(int(days))
    rows = []
    for k in range(700):
        side = r.choice(("finance", "receipt"))
        amount = Decimal(r.choice((10000, 10000, r.randrange(-3000, 3000), r.randrange(0, 10**6)))) / 100
        date = r.choice((None, *[dt.datetime(2026, 1, 1, r.randrange(24)) + dt.timedelta(r.randrange(400))] * 9))
        rows.append(dict.fromkeys(("finance_amount", "receipt_amount"), Decimal(0)) | dict.fromkeys(("finance_date", "receipt_date")) | {
            "branch": r.choice("AB"), "period": str(k), "document": str(r.randrange(300)), "series": r.choice(("", "1")),
            "outcome": r.choice((f"{side.upper()}_ONLY",) * 9 + ("OK",)), f"{side}_amount": amount, f"{side}_date": date})
    matched = spark.createDataFrame(rows, "branch string, period string, document string, series string, outcome string, "
                                    "finance_amount decimal(34,6), receipt_amount decimal(34,6), finance_date timestamp_ntz, receipt_date timestamp_ntz")
    expected = plain_pairs(rows, Decimal(tolerance), days)
    assert expected and found_pairs(suggest_counterparts(matched, tolerance, days)) == (expected, len(expected))


def test_suggested_pairs_of_the_given_ledgers(spark, sf_small):
    rows = [r.asDict() for r in ledgers.list_divergences(spark, sf_small).collect()]
    expected = plain_pairs(rows, Decimal("0.02"), 30)
    assert found_pairs(ledgers.suggest_counterparts(spark, sf_small)) == (expected, len(expected))
    with pytest.raises(ValueError):
        ledgers.suggest_counterparts(spark, sf_small, days=-1)


def test_each_cause_of_a_mismatch(spark):
    finance = "branch string, period string, line_no long, titulo string, serie string, valor_movto string, dat_transac string"
    receipt = "branch string, period string, line_no long, documento string, serie string, credito string, data_trans string"
    sent = [("1", "R$ 1.000,50"), ("2", "10"), ("2", "10"), ("3", "n/d"), ("3", "5"), ("4", "8"), ("5", "7"), ("6", "7"),
            ("7", "10"), ("7", " 10"), ("8", "x"), ("8", "x"), (None, "9")]
    received = [("01", "1000.5"), ("2", "10"), ("3", "6"), ("4", "3"), ("5", "7.02"), ("9", "1"), ("7", "10"), ("8", None), ("8", "1")]
    # Line 9 of document 2 comes twice; document 7's lines differ in a blank.
    rows = [[("b", "p", 9, d, "1", a, None) for d, a in side] for side in (sent, received)]
    found = explain_mismatches(spark.createDataFrame(rows[0], finance), spark.createDataFrame(rows[1], receipt))
    assert {r.document: (float(r.difference), float(r.notation_difference), float(r.single_difference), r.unread_lines, r.cause)
            for r in found.collect()} == {
        "1": (-1000.5, 0, -1000.5, 0, "NOTATION"), "2": (10, 10, 0, 0, "REPEATED_LINES"), "3": (-1, -1, -1, 1, "UNREAD_AMOUNT"),
        "4": (5, 5, 5, 0, "UNEXPLAINED"), "7": (10, 10, 10, 0, "UNEXPLAINED"), "8": (-1, -1, -1, 3, "UNREAD_AMOUNT")}


def test_only_lines_equal_in_every_column_are_brought_together(spark):
    columns = "branch string, period string, line_no long, titulo string, serie string, valor_movto string, fornecedor string, historico string"
    lines = [("b", "p", 1, "1", None, "5", "x", None)] * 3 + [
        ("b", "p", 1, "1", None, "5", None, "x"), ("b", "p", 1, "1", None, "5", "x", ""), ("b", "p", 1, "1", "", "5", "x", None),
        ("b", "p", 1, "1", None, None, "x", None), ("b", "p", 1, None, None, "5", "x", None)]
    found = _distinct_lines(spark.createDataFrame(lines, columns), FINANCE_LAYOUT, True).collect()
    assert sorted((r.n, r.amount) for r in found) == [(1, 0), (1, 5), (1, 5), (1, 5), (3, 5)]


def test_lines_are_told_apart_by_a_short_digest(spark):
    lines = spark.createDataFrame([("b", "p", "1", "1", "5")], "branch string, period string, titulo string, serie string, valor_movto string")
    assert [len(r.line) for r in _distinct_lines(lines, FINANCE_LAYOUT, True).collect()] == [16]


def test_every_mismatch_is_explained_once(spark, sf_small):
    key = ["branch", "period", "document", "series", "difference"]
    expected = ledgers.reconcile_ledgers(spark, sf_small).where("outcome = 'AMOUNT_MISMATCH'").select(*key)
    found = ledgers.explain_mismatches(spark, sf_small)
    assert sorted(found.select(*key).collect()) == sorted(expected.collect())
    read = {tuple(r[:4]): r.difference for r in ledgers.reconcile_with_br_amounts(spark, sf_small).collect()}
    assert all(read[tuple(r[:4])] == r.notation_difference for r in found.collect())


def plain_open(runs, divergences):
    keys, scopes = {}, {}
    for d in divergences:
        keys.setdefault(d.run_id, Counter())[d.document, d.series] += d.difference
    for r in runs:
        if r.executed_at:
            scopes.setdefault((r.branch_id, r.period), []).append((r.executed_at, r.run_id))
    expected = set()
    for scope, ran in scopes.items():
        ran.sort(reverse=True)
        for key, difference in keys.get(ran[0][1], {}).items():
            length = next((k for k, (_, run) in enumerate(ran) if key not in keys.get(run, {})), len(ran))
            expected.add((*scope, ran[0][1], *key, difference, length, ran[length - 1][0]))
    return expected


def test_open_keys_with_gaps_ties_and_repeats(spark):
    at = [dt.datetime(2026, 1, day) for day in range(1, 9)]
    runs = [(k, 1, "p", at[k]) for k in range(5)] + [(9, 1, "p", at[4]), (10, 1, "P", at[0]), (11, 2, "p", None), (12, 2, "p", at[1]), (13, 3, None, at[1])]
    keys = {9: "abbc", 4: "abd", 3: "ad", 2: "bcd", 1: "abc", 0: "abc", 11: "a", 12: "", 13: "z", 77: "a"}
    rows = [(run, d, "1", Decimal(run + 1)) for run, documents in keys.items() for d in documents]
    runs = spark.createDataFrame(runs, "run_id long, branch_id long, period string, executed_at timestamp")
    divergences = spark.createDataFrame(rows, "run_id long, document string, series string, difference decimal(18,2)")
    found = open_divergences(runs, divergences).collect()
    assert {tuple(r) for r in found} == plain_open(runs.collect(), divergences.collect()) and len(found) == 4
    assert {r.document: (r.runs_open, r.difference) for r in found} == {"a": (3, 10), "b": (2, 20), "c": (1, 10), "z": (1, 14)}


def test_open_keys_of_the_given_history(spark, sf_small):
    runs, divergences = read_table(spark, sf_small, "runs"), read_table(spark, sf_small, "divergences")
    found = history.open_divergences(spark, sf_small).collect()
    assert {tuple(r) for r in found} == plain_open(runs.collect(), divergences.collect()) and found


def test_each_problem_of_the_history_is_found(spark):
    good = {"branch_id": 1, "n_divergences": 1, "n_finance_only": 1, "n_receipt_only": 0, "n_amount_mismatch": 0, "status": "HAS_DIVERGENCES",
            "difference": Decimal("5.01"), "finance_total": Decimal(9), "receipt_total": Decimal(4), "executed_at": dt.datetime(2026, 1, 1)}
    changes = {1: {}, 2: {"n_divergences": None}, 3: {"n_finance_only": 0, "n_receipt_only": 1}, 4: {"n_amount_mismatch": None},
               5: {"status": "OK"}, 6: {"difference": Decimal("5.02")}, 7: {"difference": None}, 8: {"branch_id": 5}, 9: {"executed_at": None},
               10: {"n_divergences": 2, "n_finance_only": 2}, 11: {"n_divergences": 0, "n_finance_only": 0, "status": "OK"}}
    runs = spark.createDataFrame([good | change | {"run_id": k} for k, change in changes.items()],
                                 "run_id long, branch_id long, n_divergences long, n_finance_only long, n_receipt_only long, n_amount_mismatch long, "
                                 "status string, difference decimal(18,2), finance_total decimal(18,2), receipt_total decimal(18,2), executed_at timestamp")
    rows = [(k, "d", "s", "FINANCE_ONLY") for k in [*range(1, 11), 10, 99]]
    found = audit_history(runs, spark.createDataFrame(rows, "run_id long, document string, series string, outcome string"),
                          spark.createDataFrame([(1,), (2,)], "branch_id long"))
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, "COUNT", 1), (3, "OUTCOMES", 1), (4, "OUTCOMES", 1), (5, "STATUS", 1), (6, "DIFFERENCE", 1), (7, "DIFFERENCE", 1),
        (8, "BRANCH", 1), (9, "TIME", 1), (10, "REPEATED_KEY", 2), (99, "NO_RUN", 1)]
