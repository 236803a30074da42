"""Streaming reconciliation and indicators: final state equals the batch result,
also across a restart with more input arriving in between."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgermatch.operators import history_sql, reconcile_sql
from ledgermatch.plans import ledgers, streams
from ledgermatch.sources.tables import read_table
from ledgermatch.streaming import reconcile_stream
from ledgermatch.streaming.reconcile_stream import FileStream
from tests.compare import assert_same_rows


def test_stream_reconcile_equals_batch(spark, sf_small):
    result = streams.stream_reconcile(spark, sf_small, work_dir=tempfile.mkdtemp(prefix="stream-"))
    assert_same_rows(result, reconcile_sql.RECONCILE_LEDGERS_SQL, sf_small)


def test_stream_kpis_equal_batch(spark, odd_dir):
    result = streams.stream_dashboard_kpis(spark, odd_dir, work_dir=tempfile.mkdtemp(prefix="kpi-"))
    assert_same_rows(result, history_sql.DASHBOARD_KPIS_SQL, odd_dir)


def test_restart_consumes_new_files_once(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-restart-")
    fin_dir, rec_dir = os.path.join(work, "fin"), os.path.join(work, "rec")
    finance = read_table(spark, odd_dir, "finance_lines")
    receipt = read_table(spark, odd_dir, "receipt_lines")
    # Receipts of the first wave arrive before any of their finance lines.
    finance.where(F.col("line_no") % 3 == 0).write.mode("append").parquet(fin_dir)
    receipt.where(F.col("line_no") % 3 != 2).write.mode("append").parquet(rec_dir)

    def run():
        q = reconcile_stream.start_reconcile_stream(
            spark, FileStream(fin_dir, max_files_per_trigger=1),
            FileStream(rec_dir, max_files_per_trigger=1), finance.schema, receipt.schema,
            os.path.join(work, "out"), os.path.join(work, "checkpoint"), snapshot_every=2)
        q.awaitTermination()

    run()
    finance.where(F.col("line_no") % 3 != 0).repartition(4).write.mode("append").parquet(fin_dir)
    receipt.where(F.col("line_no") % 3 == 2).write.mode("append").parquet(rec_dir)
    run()
    run()
    result = reconcile_stream.current_reconciliation(spark, os.path.join(work, "out"))
    expected = ledgers.reconcile_ledgers(spark, odd_dir)
    assert result.exceptAll(expected).count() == 0
    assert expected.exceptAll(result).count() == 0
    # However many batches ran, a snapshot and the batches after it are read.
    assert os.listdir(os.path.join(work, "out", "snapshots"))
    read = {os.path.dirname(f) for f in result.inputFiles()}
    assert len(read) <= 3 < len(os.listdir(os.path.join(work, "out", "changes")))


def test_kpi_restart_counts_each_run_once(spark, odd_dir):
    from ledgermatch.streaming import kpi_stream
    work = tempfile.mkdtemp(prefix="kpi-restart-")
    runs_dir = os.path.join(work, "runs")
    runs = read_table(spark, odd_dir, "runs")
    runs.where(F.col("run_id") % 2 == 0).write.mode("append").parquet(runs_dir)

    def run():
        q = kpi_stream.start_kpi_stream(spark, FileStream(runs_dir, max_files_per_trigger=1),
                                        runs.schema, os.path.join(work, "out"),
                                        os.path.join(work, "checkpoint"))
        q.awaitTermination()

    run()
    runs.where(F.col("run_id") % 2 == 1).write.mode("append").parquet(runs_dir)
    run()
    run()
    assert_same_rows(kpi_stream.current_kpis(spark, os.path.join(work, "out")),
                     history_sql.DASHBOARD_KPIS_SQL, odd_dir)


def test_streams_read_tables_written_as_folders(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("finance_lines", "receipt_lines", "runs"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    streamed, batch = streams.stream_reconcile(spark, folder), ledgers.reconcile_ledgers(spark, sf_small)
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0 and streamed.count() == batch.count()
