"""Streaming jobs run to completion over the tables of a folder: the ledger
and run tables are consumed as file streams (everything available now), and
the current result is returned. Progress and output go to a fresh folder
under the session's shared folder unless one is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import reconcile as rec
from ledgermatch.session import new_work_dir
from ledgermatch.sources.tables import read_table, table_path
from ledgermatch.streaming import kpi_stream, reconcile_stream
from ledgermatch.streaming.reconcile_stream import FileStream


def _table_stream(tables_dir: str, name: str) -> FileStream:
    """A table's files, whether it is one file or a folder of them: a pattern that
    only its path matches stands for both."""
    path = table_path(tables_dir, name)
    return FileStream(f"{path[:-1]}[{path[-1]}]")


def stream_reconcile(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE,
                     work_dir: str | None = None) -> DataFrame:
    """The reconciliation kept by a streaming job over both ledgers, once all input is consumed."""
    work = work_dir or new_work_dir(spark, "stream-reconcile")
    query = reconcile_stream.start_reconcile_stream(
        spark,
        _table_stream(tables_dir, "finance_lines"),
        _table_stream(tables_dir, "receipt_lines"),
        read_table(spark, tables_dir, "finance_lines").schema,
        read_table(spark, tables_dir, "receipt_lines").schema,
        f"{work}/output", f"{work}/checkpoint")
    query.awaitTermination()
    return reconcile_stream.current_reconciliation(spark, f"{work}/output", tolerance)


def stream_dashboard_kpis(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                          ) -> DataFrame:
    """The indicators kept by a streaming job over the runs, once all input is consumed."""
    work = work_dir or new_work_dir(spark, "stream-kpis")
    query = kpi_stream.start_kpi_stream(
        spark, _table_stream(tables_dir, "runs"), read_table(spark, tables_dir, "runs").schema,
        f"{work}/output", f"{work}/checkpoint")
    query.awaitTermination()
    return kpi_stream.current_kpis(spark, f"{work}/output")
