"""Divergence reports as files: one workbook per branch and period, one
workbook per stored run (several where there are very many rows), or delimited text.

Report values are prepared with Spark expressions (ordering positions,
Brazilian text formats) before any Python runs; Python only serialises each
group's rows into a workbook.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermatch.functions import locale_br as br
from ledgermatch.operators.reconcile import DIVERGENCE_COLUMNS
from ledgermatch.operators.ranking import with_position
from ledgermatch.sources.workbooks import PART_ROWS, workbooks_by_group

SCOPE = ("branch", "period")
DIVERGENCE_SHEET = "Divergencias"
# Column titles of the divergence report, in report order.
DIVERGENCE_HEADERS = ("Documento", "Série", "Chave", "Data Financeiro", "Data Recebimento",
                      "Valor Financeiro", "Valor Recebimento", "Diferença", "Tipo")
STORED_DIVERGENCE_HEADERS = ("ID", "Execução") + DIVERGENCE_HEADERS


def _period_folder(period: str | None) -> str:
    folder = (period or "").strip().replace("/", "-").replace("\\", "-")
    return folder or "sem-periodo"


def divergence_workbooks(ranked: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Workbooks per (branch, period) with divergences: sheet ``Divergencias``,
    the nine report columns as typed values (dates as dates, money as numbers),
    largest absolute gap first. Scopes with more than ``part_rows`` divergences
    get several; scopes without divergences get none."""
    return workbooks_by_group(
        ranked, SCOPE, DIVERGENCE_COLUMNS, DIVERGENCE_HEADERS, DIVERGENCE_SHEET,
        lambda key: f"divergencias_{key['branch']}_{_period_folder(key['period'])}.xlsx", part_rows)


def stored_divergence_workbooks(divergences: DataFrame, runs: DataFrame,
                                part_rows: int = PART_ROWS) -> DataFrame:
    """Workbooks per stored run with divergences, by signed difference (largest
    first, then document, series and id), ids kept, dates and money already
    rendered as Brazilian text. Runs with more than ``part_rows`` divergences
    get several."""
    owned = divergences.join(runs.select("run_id"), "run_id", "left_semi")
    text = owned.select(
        "run_id", "divergence_id", "document", "series", "match_key",
        F.coalesce(F.date_format("finance_date", "dd/MM/yyyy"), F.lit("")).alias("finance_date"),
        F.coalesce(F.date_format("receipt_date", "dd/MM/yyyy"), F.lit("")).alias("receipt_date"),
        br.format_br_money("finance_amount").alias("finance_amount"),
        br.format_br_money("receipt_amount").alias("receipt_amount"),
        br.format_br_money("difference").alias("difference_text"),
        F.col("difference").alias("_difference"), "outcome")
    columns = ["divergence_id", "run_id", "document", "series", "match_key", "finance_date",
               "receipt_date", "finance_amount", "receipt_amount", "difference_text", "outcome"]
    ordered = with_position(text, ["run_id"], [F.col("_difference").desc(), F.col("document"),
                                               F.col("series"), F.col("divergence_id")], sort_result=False)
    return workbooks_by_group(ordered, ["run_id"], columns, STORED_DIVERGENCE_HEADERS, DIVERGENCE_SHEET,
                              lambda key: f"divergencias_execucao_{key['run_id']}.xlsx", part_rows)


#: Every value is quoted and quotes are doubled, so blanks, line breaks and
#: backslashes come back unchanged. Missing dates are written as empty text.
CSV_FORMAT = {"emptyValue": "", "quoteAll": "true", "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_DATES = ("finance_date", "receipt_date")
CSV_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_COLUMNS = ("branch", "period", "position", *DIVERGENCE_COLUMNS)


def _folder_name(scope: Column) -> Column:
    """A scope value as it names its folder: an empty name would be read back as missing."""
    return F.when((scope == "") | scope.startswith("%"), F.concat(F.lit("%"), scope)).otherwise(scope)


def _scope_value(folder: Column) -> Column:
    return F.when(folder.startswith("%"), F.substr(folder, F.lit(2))).otherwise(folder)


def write_divergences_csv(spark: SparkSession, ranked: DataFrame, out_dir: str) -> DataFrame:
    """Write one folder per (branch, period) with divergences, rows in
    position order and a header line, and return what reading the folders
    back gives.

    Rows are range-partitioned on (branch, period, position) and sorted
    within each task, so a large scope is split over several ordered files
    instead of one task. Scope values live in the folder names, an empty one or
    one that begins with ``%`` behind a further ``%``.
    """
    rows = ranked.select(*CSV_COLUMNS).withColumns(
        {c: F.coalesce(F.date_format(c, CSV_DATE_FORMAT), F.lit("")) for c in CSV_DATES} | {c: _folder_name(F.col(c)) for c in SCOPE})
    # One range per core at least keeps the folder writes parallel even when the rows
    # are few (an unnumbered repartition may be coalesced into one task).
    ranges = spark.sparkContext.defaultParallelism + ranked.count() // CSV_FILE_ROWS
    ordered = (rows.repartitionByRange(ranges, F.col("branch"), F.col("period"), F.col("position"))
               .sortWithinPartitions("branch", "period", "position"))
    ordered.write.partitionBy(*SCOPE).option("header", "true").options(**CSV_FORMAT).csv(out_dir)
    return read_divergences_csv(spark, out_dir, ranked.schema)


CSV_FILE_ROWS = 1_000_000


def read_divergences_csv(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The written rows, in the types of ``schema``."""
    written = T.StructType([T.StructField(c, T.StringType() if c in CSV_DATES else schema[c].dataType)
                            for c in (*(c for c in CSV_COLUMNS if c not in SCOPE), *SCOPE)])
    # Nothing was written as missing, so no text may be taken for it: the marker is one that no file holds.
    back = (spark.read.schema(written).option("header", "true").option("nullValue", uuid.uuid4().hex)
            .options(**CSV_FORMAT).option("multiLine", "true").option("basePath", out_dir).csv(out_dir))
    return back.withColumns(
        {c: F.to_timestamp_ntz(F.nullif(c, F.lit("")), F.lit(CSV_DATE_FORMAT)) for c in CSV_DATES}
        | {c: _scope_value(F.col(c)) for c in SCOPE}).select(*CSV_COLUMNS)
