"""Report exports over the tables of a folder. Workbooks come back as rows
``(group..., file_name, rows, content)``; delimited text is written to a
folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.operators import export
from ledgermatch.operators import reconcile as rec
from ledgermatch.plans import ledgers
from ledgermatch.session import new_work_dir
from ledgermatch.sources.history_store import HistoryStore


def export_divergences(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE
                       ) -> DataFrame:
    """One workbook of divergences per branch and period that has any."""
    return export.divergence_workbooks(ledgers.rank_divergences(spark, tables_dir, tolerance))


def export_stored_divergences(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """One workbook per stored run with its divergences as report text, saved runs
    of the store at ``store_dir`` included."""
    stored = HistoryStore(spark, store_dir, base_dir=tables_dir)
    return export.stored_divergence_workbooks(stored.divergences(), stored.runs())


def export_divergences_csv(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE,
                           out_dir: str | None = None) -> DataFrame:
    """Divergences written as delimited text, one folder per scope, read back."""
    out = out_dir or new_work_dir(spark, "divergences-csv")
    return export.write_divergences_csv(spark, ledgers.rank_divergences(spark, tables_dir, tolerance),
                                        out)
