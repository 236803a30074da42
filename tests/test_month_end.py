"""Month-end jobs against plain versions: closing status, roll-forward, overlapping uploads and replayed runs."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgermatch.operators.closing import account_rollforward, closing_status, period_month
from ledgermatch.operators.overlaps import overlapping_files
from ledgermatch.operators.replay import replay_runs
from ledgermatch.plans import ledgers, workbooks
from ledgermatch.sources.history_store import HistoryStore


def test_each_closing_state(spark):
    at = dt.datetime(2026, 5, 1)
    branches = spark.createDataFrame([(1, "A", False), (2, "A", True), (3, "B", True), (4, "C", False)], "branch_id long, code string, active boolean")
    record = (Decimal(5), Decimal(4), 2, 3)
    records = [("A", p, *record) for p in "12345678"] + [("B", "1", Decimal(5), Decimal(0), 1, 0), ("B", "2", Decimal(0), Decimal(1), 0, 1)]
    runs = [(1, 1, "1", at, "OK", *record), (2, 2, "1", None, "HAS_DIVERGENCES", *record),               # the dated run is the current one
            (3, 1, "2", at, "OK", *record), (4, 2, "2", at, "HAS_DIVERGENCES", *record),                  # a tie goes to the larger id
            (5, 2, "4", at, "OK", Decimal(5), Decimal(1), 2, 3), (6, 2, "5", at, "OK", Decimal(5), Decimal(4), None, 3),
            (7, 3, "6", at, "OK", *record), (8, 4, "7", at, "OK", *record)]
    money = "finance_total decimal(18,2), receipt_total decimal(18,2), finance_keys long, receipt_keys long"
    found = closing_status(branches, spark.createDataFrame([(p,) for p in "11234567"], "period string"),
                           spark.createDataFrame(records, "branch string, period string, " + money),
                           spark.createDataFrame(runs, "run_id long, branch_id long, period string, executed_at timestamp, status string, " + money))
    rows = {(r.branch, r.period): (r.state, r.run_id, r.receipt_change) for r in found.collect()}
    assert len(rows) == found.count() == 14
    assert [rows["A", p] for p in "1234567"] == [
        ("CLOSED", 1, 0), ("DIVERGENT", 4, 0), ("NOT_RUN", None, None), ("OUTDATED", 5, 3), ("OUTDATED", 6, 0), ("NOT_RUN", None, None), ("NOT_RUN", None, None)]
    assert [rows["B", p] for p in "1236"] == [("NO_RECEIPT", None, None), ("NO_FINANCE", None, None), ("NO_FINANCE", None, None), ("NO_FINANCE", 7, -4)]


def test_rollforward_equals_a_walk_over_the_months(spark):
    r = random.Random(9)
    months = ["2025-%02d" % m for m in range(1, 13)]
    rows = [(r.choice("ABBB"), r.choice(months), str(r.randrange(25)), "1", Decimal(r.choice((100, 100, 100, 2, 50))) / 100, r.random() < .5)
            for _ in range(500)] + [("C", "2024-12", "1", "", Decimal("0.02"), True), ("C", "2025-02", "1", "", Decimal("0.01"), True)]
    expected = []
    for branch in "ABC":
        balances, open_since, closing = Counter(), {}, Decimal(0)
        for month in sorted({x[1] for x in rows if x[0] == branch}):
            totals = [Decimal(0), Decimal(0)]
            for b, m, document, series, amount, is_finance in rows:
                if (b, m) == (branch, month):
                    totals[not is_finance] += amount
                    balances[document, series] += amount if is_finance else -amount
            now = {k for k, v in balances.items() if abs(v) > Decimal("0.02")}
            opened, cleared = now - set(open_since), set(open_since) - now
            open_since = {k: open_since.get(k, month) for k in now}
            opening, closing = closing, closing + totals[0] - totals[1]
            expected.append((branch, month, opening, *totals, closing, len(now), len(opened), len(cleared), min(open_since.values(), default=None)))
    lines = spark.createDataFrame(rows, "branch string, month string, document string, series string, amount decimal(24,6), is_finance boolean")
    assert sorted(map(tuple, account_rollforward(lines).collect())) == expected


def test_periods_that_are_no_month(spark, sf_small, tmp_path):
    cases = {"1/2026": "2026-01", " 12/2025\t": "2025-12", "01/2026": "2026-01", "13/2026": None, "0/2026": None, "1/26": None, "": None, "a": None,
             "2026-01": None, "001/2026": None}
    table = spark.createDataFrame([(p,) for p in cases], "period string")
    assert {r[0]: r[1] for r in table.select("period", period_month("period")).collect()} == cases
    rows = ledgers.account_rollforward(spark, sf_small, out_dir=str(tmp_path)).collect()
    other = spark.read.parquet(f"{tmp_path}/other_periods").agg(F.coalesce(F.sum(F.when(F.col("is_finance"), F.col("amount"))), F.lit(0))).first()[0]
    prepared = ledgers.prepare_finance(spark, sf_small).agg(F.sum("amount")).first()[0]
    assert sum(r.finance_total for r in rows) + other == prepared


@pytest.mark.parametrize("share", ["0.5", "0.01", "1"])
def test_overlaps_equal_a_comparison_of_all_files(spark, share):
    r = random.Random(7)
    files = {}
    for k in range(40):
        lines = [(r.choice("common"), "1", Decimal(r.randrange(40)), None) for _ in range(r.choice((1, 5, 30)))]
        if k % 4 == 3:                                 # a corrected version of the file before
            lines = files[f"f{k - 1}"][3][r.randrange(3):] + lines[:r.randrange(20)]
        files[f"f{k}"] = (r.choice(("finance", "finance", "receipt")), r.choice("AB"), r.choice("12"), lines)
    rows = [(path, side, b, p, *line) for path, (side, b, p, lines) in files.items() for line in lines]
    expected = set()
    for a, b in combinations(sorted(files), 2):
        both = (Counter(files[a][3]) & Counter(files[b][3])).total()
        sizes = len(files[a][3]), len(files[b][3])
        if files[a][0] == files[b][0] and both and both >= Decimal(share) * min(sizes):
            expected.add((a, b, *sizes, both, files[a][1:3] == files[b][1:3]))
    lines = spark.createDataFrame(rows, "path string, side string, branch string, period string, document string, series string, "
                                  "amount decimal(24,6), posted_at timestamp_ntz")
    found = overlapping_files(lines, share).collect()
    assert {tuple(f) for f in found} == expected and len(found) == len(expected) > 3


def test_saved_uploads_replay_the_same_and_faults_are_told(spark, sf_small, tmp_path):
    ran = [r for r in workbooks.run_workbook_job(spark, sf_small, tolerance="0.5", store_dir=str(tmp_path)).collect() if r.run_id]
    results = defaultdict(set)
    for r in workbooks.replay_runs(spark, sf_small, store_dir=str(tmp_path)).collect():
        results[r.result].add(r.run_id)
    assert results["SAME"] == {r.run_id for r in ran} and set(results) == {"SAME", "SOURCE_MISSING"}

    saved = HistoryStore(spark, str(tmp_path), sf_small)
    runs = saved.runs_with_tolerance().where(F.col("run_id") == ran[0].run_id).cache()
    divergences, sources, archive = saved.divergences(), saved.run_sources(), saved.archived_files()
    first = divergences.where(F.col("run_id") == ran[0].run_id).agg(F.min("document")).first()[0]
    broken = archive.withColumn("content", F.when(F.col("side") == "finance", F.lit(b"no workbook")).otherwise(F.col("content")))
    for changed, result in (
            ((runs.withColumn("receipt_total", F.col("receipt_total") + 1), divergences, sources, archive), "DIFFERENT"),
            ((runs, divergences.where(F.col("document") != first), sources, archive), "DIFFERENT"),
            ((runs, divergences, sources.where("side = 'finance'"), archive), "SOURCE_MISSING"),
            ((runs, divergences, sources, broken), "UNREADABLE")):
        assert [r.result for r in replay_runs(*changed).collect()] == [result]
