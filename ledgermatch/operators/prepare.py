"""From raw ledger lines to the canonical ledger.

A canonical ledger has the scope columns (``branch``, ``period``) and five
columns: ``document``, ``series``, ``match_key``, ``amount`` (exact decimal)
and ``posted_at`` (timestamp without zone, null when unreadable). Lines with a
null raw document are dropped; repeated lines are kept, because an invoice
may legitimately be split into identical lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.normalize import (
    DEFAULT_DATE_FORMATS, amount_reader, coerce_date, match_key, normalize_document,
    normalize_series)

SCOPE = ("branch", "period")

@dataclass(frozen=True)
class RawLayout:
    """Names of the raw columns that carry each role in a ledger export."""
    document: str
    series: str | None
    amount: str
    posted_at: str


# The finance export's columns (título, série, valor do movimento, data da transação).
FINANCE_LAYOUT = RawLayout(document="titulo", series="serie", amount="valor_movto",
                           posted_at="dat_transac")
# The receipts export's columns; only credits count, debits are never netted.
RECEIPT_LAYOUT = RawLayout(document="documento", series="serie", amount="credito",
                           posted_at="data_trans")


def spread_for_cleaning(lines: DataFrame) -> DataFrame:
    """Cleaning is CPU-bound per line. When the scan yields fewer splits than
    the cluster has cores (a few large row groups), spread the lines over all
    cores first; with many splits, as on large inputs, nothing is shuffled."""
    if lines.isStreaming:
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    # Hashing every column is deterministic without the local sort a
    # round-robin spread needs, and lines of one hot document still scatter.
    return lines.repartition(cores, *lines.columns)


def prepare_ledger(lines: DataFrame, layout: RawLayout, scope=SCOPE,
                   amount_locale: str | None = None,
                   date_formats: tuple[str, ...] = DEFAULT_DATE_FORMATS) -> DataFrame:
    """Canonical ledger from raw lines; selects only the columns it needs so
    the scan reads nothing else. ``amount_locale="pt_BR"`` also reads
    Brazilian amounts; ``date_formats`` lists the accepted posting-date
    layouts in order of preference."""
    read_amount = amount_reader(amount_locale)
    series = normalize_series(layout.series) if layout.series else F.lit("")
    needed = [*scope, layout.document, layout.amount, layout.posted_at,
              *([layout.series] if layout.series else [])]
    present = lines.where(F.col(layout.document).isNotNull()).select(*needed)
    prepared = (spread_for_cleaning(present)
                .select(*scope,
                        normalize_document(layout.document).alias("document"),
                        series.alias("series"),
                        read_amount(layout.amount).alias("amount"),
                        coerce_date(layout.posted_at, tuple(date_formats)).alias("posted_at")))
    return prepared.select(*scope, "document", "series",
                           match_key("document", "series").alias("match_key"),
                           "amount", "posted_at")


def prepare_finance(lines: DataFrame, scope=SCOPE, amount_locale: str | None = None,
                    date_formats: tuple[str, ...] = DEFAULT_DATE_FORMATS) -> DataFrame:
    return prepare_ledger(lines, FINANCE_LAYOUT, scope, amount_locale, date_formats)


def prepare_receipt(lines: DataFrame, scope=SCOPE, amount_locale: str | None = None,
                    date_formats: tuple[str, ...] = DEFAULT_DATE_FORMATS) -> DataFrame:
    return prepare_ledger(lines, RECEIPT_LAYOUT, scope, amount_locale, date_formats)


def distinct_raw_values(finance_lines: DataFrame, receipt_lines: DataFrame,
                        finance_column: str, receipt_column: str) -> DataFrame:
    """Distinct raw values of one role over both ledgers (null included), as
    column ``raw``; used to audit how each spelling is read."""
    return (finance_lines.select(F.col(finance_column).alias("raw"))
            .unionByName(receipt_lines.select(F.col(receipt_column).alias("raw")))
            .distinct())


def build_match_keys(finance: DataFrame, receipt: DataFrame) -> DataFrame:
    """One row per distinct (document, series) of both prepared ledgers with
    its display key; pairs stay distinct even when their keys coincide."""
    return (finance.select("document", "series")
            .unionByName(receipt.select("document", "series"))
            .distinct()
            .withColumn("match_key", match_key("document", "series")))
