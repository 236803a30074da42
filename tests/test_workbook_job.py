"""The upload job: what it stores, stops between any two writes, and the way from upload to history and out again."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ledgermatch.plans import history, workbooks
from ledgermatch.sources.archive import plan_archive
from ledgermatch.sources.history_store import HistoryStore
from ledgermatch.sources.tables import read_table

EXECUTED = dt.datetime(2028, 1, 2, 9, 0, 0, tzinfo=dt.timezone.utc)


def fresh_dir():
    return tempfile.mkdtemp(prefix="upload-job-")


def rows_of(frame):
    return sorted((r.asDict() for r in frame.collect()), key=lambda r: (r["branch"], r["period"]))


@pytest.fixture(scope="module")
def done(spark, sf_small):
    folder = fresh_dir()
    rows = rows_of(workbooks.run_workbook_job(spark, sf_small, executed_at=EXECUTED, note="Year end", job_name="007/a", store_dir=folder))
    return folder, rows


def test_every_scope_is_stored_or_held_back(spark, sf_small, done):
    folder, rows = done
    manifest = read_table(spark, sf_small, "ledger_files")
    assert [(r["branch"], r["period"]) for r in rows] == sorted({(r.branch, r.period) for r in manifest.collect()})
    reasons = {(r.branch, r.period): r.reason for r in workbooks.missing_side_scopes(spark, sf_small).collect()}
    archive = {r.path: r for r in plan_archive(manifest, None).collect()}
    files = {}
    for r in manifest.collect():
        files.setdefault((r.branch, r.period), []).append((r.side, archive[r.path]))
    matched = {}
    for r in workbooks.reconcile_workbooks(spark, sf_small).collect():
        matched.setdefault((r.branch, r.period), []).append(r)
    for r in rows:
        scope = r["branch"], r["period"]
        reason = reasons.get(scope) or ("ARCHIVE_COLLISION" if any(a.collision for _, a in files[scope]) else None)
        assert r["held_back"] == reason
        if reason:
            assert set(r.values()) == {*scope, reason, None}
            continue
        keys = matched.get(scope, [])
        assert r["n_divergences"] == sum(k.outcome != "OK" for k in keys)
        assert r["finance_keys"] == sum(k.finance_line_count is not None for k in keys)
        assert r["finance_total"] == round(sum((k.finance_amount for k in keys), Decimal(0)), 2)
        assert r["status"] == ("HAS_DIVERGENCES" if r["n_divergences"] else "OK")
        assert r["finance_files"] == sorted(a.archive_path for side, a in files[scope] if side == "finance")
        assert r["receipt_files"] == sorted(a.archive_path for side, a in files[scope] if side == "receipt")
        assert r["note"] == "Year end"
    assert any(r["held_back"] is None for r in rows)
    history_store = HistoryStore(spark, folder, base_dir=sf_small)
    named = {p for r in rows for p in (r["finance_files"] or []) + (r["receipt_files"] or [])}
    contents = {r.path: r.content for r in read_table(spark, sf_small, "workbook_files").collect()}
    archived = {r.archive_path: r for r in history_store.archived_files().collect()}
    assert set(archived) == named and all(r.content == contents[r.path] for r in archived.values())
    rejected = workbooks.check_required_columns(spark, sf_small).where("not accepted").drop("accepted")
    assert sorted(history_store.report("rejected_files", "007/a").collect()) == sorted(rejected.collect())
    assert history_store.report("held_back_scopes", "007/a").count() == sum(r["held_back"] is not None for r in rows)


def test_calling_again_changes_nothing(spark, sf_small, done):
    folder, rows = done
    again = workbooks.run_workbook_job(spark, sf_small, tolerance="5", note="other", job_name="007/a", store_dir=folder)
    assert rows_of(again) == rows
    other = rows_of(workbooks.run_workbook_job(spark, sf_small, executed_at=EXECUTED, job_name="next", store_dir=folder))
    assert {r["held_back"] for r in other} >= {"ARCHIVE_COLLISION"} and all(r["held_back"] for r in other)


def test_a_stop_between_any_two_writes_leaves_nothing_half_done(spark, sf_small, done, monkeypatch):
    _, expected = done
    folder, write = fresh_dir(), HistoryStore.append
    before = history.run_history(spark, sf_small).count()
    # How the uploads are read does not depend on what was written before, so it is done once.
    plan, matched = workbooks.wb.file_plan(*workbooks._inputs(spark, sf_small)), []
    match = workbooks._matched_scopes
    monkeypatch.setattr(workbooks.wb, "file_plan", lambda *_: plan)
    monkeypatch.setattr(workbooks, "_matched_scopes", lambda *a: matched[0] if matched else matched.append(match(*a)) or matched[0])
    stop_after, stopped = 0, True
    while stopped:
        written = []

        def append(self, name, rows):
            if len(written) == stop_after:
                raise InterruptedError(name)
            write(self, name, rows)
            written.append(name)

        monkeypatch.setattr(HistoryStore, "append", append)
        try:
            found = rows_of(workbooks.run_workbook_job(spark, sf_small, note="Year end", store_dir=folder))
            stopped = False
        except InterruptedError:
            visible = history.run_history(spark, sf_small, store_dir=folder).count()
            archived = HistoryStore(spark, folder, sf_small).archived_files()
            assert visible == before + ("runs" in written) * sum(r["held_back"] is None for r in expected)
            assert ("runs" in written) == (archived is not None and not archived.isEmpty())
        stop_after += 1
    assert stop_after > 7
    ignored = {"run_id", "executed_at"}
    assert [{k: v for k, v in r.items() if k not in ignored} for r in found] == \
        [{k: v for k, v in r.items() if k not in ignored} for r in expected]
    assert history.run_history(spark, sf_small, store_dir=folder).count() == before + sum(r["held_back"] is None for r in expected)
    assert len({r["executed_at"] for r in found if r["run_id"]}) == 1


def test_unknown_branches_and_bad_tolerances_store_nothing(spark, sf_small):
    tables, folder = fresh_dir(), fresh_dir()
    for name in ("ledger_files", "sheet_rows", "workbook_files", "runs", "divergences"):
        read_table(spark, sf_small, name).write.parquet(f"{tables}/{name}.parquet")
    read_table(spark, sf_small, "branches").limit(1).write.parquet(f"{tables}/branches.parquet")
    with pytest.raises(Exception, match="unknown branch code"):
        workbooks.run_workbook_job(spark, tables, store_dir=folder)
    with pytest.raises(ValueError):
        workbooks.run_workbook_job(spark, sf_small, tolerance=-1, store_dir=folder)
    assert os.listdir(folder) == []


def test_ingested_lines_and_report_are_written(spark, odd_dir):
    out = f"{fresh_dir()}/out"
    lines = workbooks.ingest_ledgers(spark, odd_dir, out_dir=out)
    assert lines.count() == spark.read.parquet(f"{out}/lines").count() > 0
    assert spark.read.parquet(f"{out}/acceptance_report").count() == read_table(spark, odd_dir, "ledger_files").count()
