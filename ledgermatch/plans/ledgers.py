"""Ledger jobs over a folder of stored tables.

Each function takes a session and the folder holding ``finance_lines`` and
``receipt_lines`` (one Parquet table each) and returns a lazy DataFrame.
Scope is (branch, period): one call reconciles every branch and period found.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.functions import normalize as fn
from ledgermatch.operators import closing, counterparts, mismatches
from ledgermatch.operators import prepare as prep
from ledgermatch.operators import reconcile as rec
from ledgermatch.operators.reconcile_sql import SENSITIVITY_TOLERANCES
from ledgermatch.session import new_work_dir
from ledgermatch.sources.history_store import HistoryStore
from ledgermatch.sources.tables import read_table


def finance_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw finance ledger export."""
    return read_table(spark, tables_dir, "finance_lines")


def receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw receipts ledger export."""
    return read_table(spark, tables_dir, "receipt_lines")


def prepared_ledgers(spark: SparkSession, tables_dir: str, amount_locale: str | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Both ledgers in canonical form (finance, receipts)."""
    return (prep.prepare_finance(finance_lines(spark, tables_dir), amount_locale=amount_locale),
            prep.prepare_receipt(receipt_lines(spark, tables_dir), amount_locale=amount_locale))


def matched_keys(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE,
                 amount_locale: str | None = None) -> DataFrame:
    """Every key of both ledgers, paired and classified."""
    finance, receipt = prepared_ledgers(spark, tables_dir, amount_locale)
    return rec.reconcile(finance, receipt, tolerance)


def _job_start() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


# ---------------------------------------------------------------- cleaning rules

def _raw_values(spark, tables_dir, finance_column, receipt_column) -> DataFrame:
    return prep.distinct_raw_values(finance_lines(spark, tables_dir), receipt_lines(spark, tables_dir),
                                    finance_column, receipt_column)


def normalize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every raw document spelling of both ledgers is normalised."""
    return _raw_values(spark, tables_dir, "titulo", "documento").select(
        "raw", fn.normalize_document("raw").alias("document"))


def normalize_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every raw series spelling of both ledgers is normalised."""
    return _raw_values(spark, tables_dir, "serie", "serie").select(
        "raw", fn.normalize_series("raw").alias("series"))


def coerce_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every raw amount is read by default (unreadable gives 0)."""
    return _raw_values(spark, tables_dir, "valor_movto", "credito").select(
        "raw", fn.coerce_amount("raw").alias("amount"))


def parse_br_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every raw amount reads in Brazilian notation (unreadable gives null)."""
    return _raw_values(spark, tables_dir, "valor_movto", "credito").select(
        "raw", fn.parse_br_amount("raw").alias("amount"))


def coerce_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every raw posting date is read (unreadable gives null)."""
    return _raw_values(spark, tables_dir, "dat_transac", "data_trans").select(
        "raw", fn.coerce_date("raw").alias("posted_at"))


def prepare_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical finance ledger; lines without a document are dropped."""
    return prep.prepare_finance(finance_lines(spark, tables_dir))


def prepare_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical receipts ledger (credits only); lines without a document are dropped."""
    return prep.prepare_receipt(receipt_lines(spark, tables_dir))


def build_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct normalised (document, series) pair with its display key."""
    return prep.build_match_keys(*prepared_ledgers(spark, tables_dir))


# ---------------------------------------------------------------- reconciliation

def input_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct keys and undated lines per branch, period and side."""
    return rec.input_quality(*prepared_ledgers(spark, tables_dir))


def approx_input_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The input profile with a sketched distinct-key count, in one pass."""
    return rec.approx_input_quality(*prepared_ledgers(spark, tables_dir))


def totals_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount sum, earliest date, line count and undated lines per side and key."""
    return rec.totals_by_key(*prepared_ledgers(spark, tables_dir))


def match_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides' totals per key with presence flags (null for an absent side)."""
    return rec.match_ledgers(*prepared_ledgers(spark, tables_dir))


def reconcile_ledgers(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE,
                      amount_locale: str | None = None) -> DataFrame:
    """Every (branch, period, document, series) key classified as OK,
    one-sided or differing in amount beyond the tolerance. Amounts are plain
    numbers by default (anything else counts as 0); ``amount_locale="pt_BR"``
    also reads Brazilian notation such as ``R$ 1.234,56``."""
    return matched_keys(spark, tables_dir, tolerance, amount_locale)


def key_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finance minus receipt per key, an absent side counting as zero."""
    return rec.key_difference(matched_keys(spark, tables_dir))


def classify(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE) -> DataFrame:
    """The outcome of every key."""
    return rec.classify(matched_keys(spark, tables_dir, tolerance))


def flag_date_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the earliest dates of both sides fall on different days, per key."""
    return rec.flag_date_drift(matched_keys(spark, tables_dir))


def list_divergences(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE
                     ) -> DataFrame:
    """The keys that are not OK, with dates, amounts, difference and outcome."""
    return rec.list_divergences(matched_keys(spark, tables_dir, tolerance))


def rank_divergences(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE
                     ) -> DataFrame:
    """Divergences numbered per scope by absolute difference, largest first."""
    return rec.rank_divergences(matched_keys(spark, tables_dir, tolerance))


def date_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose dates differ, numbered per scope by latest finance date."""
    return rec.date_drift_report(matched_keys(spark, tables_dir))


def ledger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finance and receipt totals and their difference per scope, in cents."""
    return rec.ledger_totals(matched_keys(spark, tables_dir))


def outcome_counts(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE
                   ) -> DataFrame:
    """Divergences per outcome, OK keys and date drifts per scope."""
    return rec.outcome_counts(matched_keys(spark, tables_dir, tolerance))


def run_record(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE,
               executed_at: datetime | None = None) -> DataFrame:
    """Run rows of every scope; the execution time defaults to the job start."""
    return rec.run_record(matched_keys(spark, tables_dir, tolerance), tolerance,
                          executed_at or _job_start())


def tolerance_sensitivity(spark: SparkSession, tables_dir: str,
                          tolerances: Sequence = SENSITIVITY_TOLERANCES) -> DataFrame:
    """Divergence counts per scope for each candidate tolerance."""
    return rec.tolerance_sensitivity(matched_keys(spark, tables_dir), tolerances)



def reconcile_with_br_amounts(spark: SparkSession, tables_dir: str,
                              tolerance=rec.DEFAULT_TOLERANCE) -> DataFrame:
    """The reconciliation with amounts also read in Brazilian notation
    (``R$ 1.234,56``), so such lines count with their value instead of 0;
    unreadable amounts still count as 0."""
    return matched_keys(spark, tables_dir, tolerance, amount_locale="pt_BR")


def suggest_counterparts(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE, days: int = 30
                         ) -> DataFrame:
    """Leftover keys of both ledgers that are probably one payment."""
    return counterparts.suggest_counterparts(matched_keys(spark, tables_dir, tolerance), tolerance, days)


def explain_mismatches(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE) -> DataFrame:
    """Every amount mismatch with the input fault that explains it, if any."""
    return mismatches.explain_mismatches(finance_lines(spark, tables_dir), receipt_lines(spark, tables_dir), tolerance)


def closing_status(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Whether each active branch and period is closed, and if not, why. With ``store_dir``,
    runs saved there count and runs deleted there do not."""
    periods = finance_lines(spark, tables_dir).select("period").unionByName(receipt_lines(spark, tables_dir).select("period"))
    return closing.closing_status(read_table(spark, tables_dir, "branches"), periods, run_record(spark, tables_dir),
                                  HistoryStore(spark, store_dir, base_dir=tables_dir).runs())


def account_rollforward(spark: SparkSession, tables_dir: str, tolerance=rec.DEFAULT_TOLERANCE,
                        out_dir: str | None = None) -> DataFrame:
    """The clearing account of each branch carried forward month by month. Lines whose
    period is no month are left out and written to ``out_dir`` as ``other_periods``
    (below the shared folder without it)."""
    rec.check_tolerance(tolerance)
    lines = rec.side_tagged(*prepared_ledgers(spark, tables_dir)).withColumn("month", closing.period_month("period"))
    out = (out_dir or new_work_dir(spark, "rollforward")).rstrip("/")
    lines.where("month is null").drop("month").write.parquet(f"{out}/other_periods")
    return closing.account_rollforward(lines.where("month is not null"), tolerance)
