"""The reconciliation: sum each ledger by key, pair the two, classify each key.

Design: instead of aggregating each side and full-outer-joining the results
(two aggregations, two exchanges and a sort-merge join), both prepared ledgers
are tagged with their side, unioned and aggregated once with per-side
conditional aggregates. The plan has a single exchange on the key, and
partial (map-side) aggregation collapses a hot key to one row per map task
before anything is shuffled, so a document holding a large share of all lines
does not become a straggler.

Amounts are exact decimals end to end; the tolerance comparison is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.normalize import MONEY_TYPE, match_key
from ledgermatch.operators.prepare import SCOPE
from ledgermatch.operators.ranking import with_position

FINANCE_ONLY = "FINANCE_ONLY"
RECEIPT_ONLY = "RECEIPT_ONLY"
AMOUNT_MISMATCH = "AMOUNT_MISMATCH"
OK = "OK"
STATUS_OK = "OK"
STATUS_DIVERGENT = "HAS_DIVERGENCES"

DEFAULT_TOLERANCE = Decimal("0.02")
TOTAL_TYPE = "decimal(38,2)"

MATCHED_COLUMNS = (
    "document", "series", "match_key", "finance_amount", "receipt_amount", "difference",
    "finance_date", "receipt_date", "finance_line_count", "receipt_line_count",
    "outcome", "date_drift")
DIVERGENCE_COLUMNS = (
    "document", "series", "match_key", "finance_date", "receipt_date",
    "finance_amount", "receipt_amount", "difference", "outcome")


def check_tolerance(tolerance) -> Decimal:
    """The tolerance as an exact decimal; negative values are rejected."""
    value = Decimal(str(tolerance))
    if value < 0:
        raise ValueError(f"tolerance must not be negative, got {tolerance}")
    return value


def tolerance_literal(tolerance) -> Column:
    return F.lit(check_tolerance(tolerance)).cast(MONEY_TYPE)


def utc_instant(executed_at: datetime) -> datetime:
    """An execution time as an aware instant; a naive value is read as UTC."""
    if executed_at.tzinfo is None:
        return executed_at.replace(tzinfo=timezone.utc)
    return executed_at


def side_tagged(finance: DataFrame, receipt: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Both prepared ledgers in one table, flagged by ``is_finance``."""
    cols = [*scope, "document", "series", "amount", "posted_at"]
    return (finance.select(*cols, F.lit(True).alias("is_finance"))
            .unionByName(receipt.select(*cols, F.lit(False).alias("is_finance"))))


def totals_by_key(finance: DataFrame, receipt: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Per side and key: amount sum (repeated lines all count), earliest
    non-null posting time, line count and lines without a valid date."""
    lines = side_tagged(finance, receipt, scope)
    side = F.when(F.col("is_finance"), F.lit("finance")).otherwise(F.lit("receipt"))
    return (lines.groupBy(side.alias("side"), *scope, "document", "series")
            .agg(F.sum("amount").alias("amount"),
                 F.min("posted_at").alias("first_date"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.count_if(F.col("posted_at").isNull()).alias("bad_dates")))


def match_tagged(lines: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """``match_ledgers`` over one table of lines flagged by ``is_finance``."""
    fin = F.col("is_finance")
    rec = ~F.col("is_finance")
    zero = F.lit(0).cast("long")
    paired = (lines.groupBy(*scope, "document", "series")
              .agg(F.sum(F.when(fin, F.col("amount"))).alias("finance_amount"),
                   F.sum(F.when(rec, F.col("amount"))).alias("receipt_amount"),
                   F.min(F.when(fin, F.col("posted_at"))).alias("finance_date"),
                   F.min(F.when(rec, F.col("posted_at"))).alias("receipt_date"),
                   F.nullif(F.count_if(fin), zero).alias("finance_line_count"),
                   F.nullif(F.count_if(rec), zero).alias("receipt_line_count")))
    return paired.select(
        *scope, "document", "series",
        F.col("finance_line_count").isNotNull().alias("in_finance"),
        F.col("receipt_line_count").isNotNull().alias("in_receipt"),
        "finance_amount", "receipt_amount", "finance_date", "receipt_date",
        "finance_line_count", "receipt_line_count")


def match_ledgers(finance: DataFrame, receipt: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """One row per key present on either side, with each side's totals (null
    when that side is absent) and presence flags. Presence comes from line
    counts, never from amounts."""
    return match_tagged(side_tagged(finance, receipt, scope), scope)


def outcome_expr(tolerance) -> Column:
    """First rule that holds: one-sided keys, then |difference| > tolerance."""
    t = tolerance_literal(tolerance)
    return (F.when(F.col("receipt_line_count").isNull(), F.lit(FINANCE_ONLY))
            .when(F.col("finance_line_count").isNull(), F.lit(RECEIPT_ONLY))
            .when(F.abs(F.col("difference")) > t, F.lit(AMOUNT_MISMATCH))
            .otherwise(F.lit(OK)))


def date_drift_expr() -> Column:
    """Both earliest dates known and on different calendar days."""
    return F.coalesce(F.to_date("finance_date") != F.to_date("receipt_date"), F.lit(False))


def reconcile(finance: DataFrame, receipt: DataFrame, tolerance=DEFAULT_TOLERANCE,
              scope: Sequence[str] = SCOPE) -> DataFrame:
    """Classify every (scope, document, series) key of two prepared ledgers.

    Absent sides count as amount 0 for the difference; their dates and line
    counts stay null. Returns the scope columns followed by
    ``MATCHED_COLUMNS``.
    """
    return reconcile_tagged(side_tagged(finance, receipt, scope), tolerance, scope)


def reconcile_tagged(lines: DataFrame, tolerance=DEFAULT_TOLERANCE,
                     scope: Sequence[str] = SCOPE) -> DataFrame:
    """``reconcile`` over one table of prepared lines flagged by ``is_finance``."""
    check_tolerance(tolerance)
    return finish_matched(match_tagged(lines, scope), tolerance, scope)


def finish_matched(paired: DataFrame, tolerance=DEFAULT_TOLERANCE,
                   scope: Sequence[str] = SCOPE) -> DataFrame:
    """From per-key side totals (amounts, dates and line counts null for an
    absent side) to the classified keys."""
    zero = F.lit(Decimal(0)).cast("decimal(34,6)")
    with_difference = paired.select(
        *scope, "document", "series",
        F.coalesce("finance_amount", zero).alias("finance_amount"),
        F.coalesce("receipt_amount", zero).alias("receipt_amount"),
        "finance_date", "receipt_date", "finance_line_count", "receipt_line_count")
    with_difference = with_difference.withColumn(
        "difference", F.col("finance_amount") - F.col("receipt_amount"))
    return with_difference.select(
        *scope, "document", "series", match_key("document", "series").alias("match_key"),
        "finance_amount", "receipt_amount", "difference", "finance_date", "receipt_date",
        "finance_line_count", "receipt_line_count",
        outcome_expr(tolerance).alias("outcome"), date_drift_expr().alias("date_drift"))


def key_difference(matched: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Amounts and difference per key."""
    return matched.select(*scope, "document", "series", "finance_amount", "receipt_amount",
                          "difference")


def classify(matched: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """The outcome per key."""
    return matched.select(*scope, "document", "series", "outcome")


def flag_date_drift(matched: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """The date-drift flag per key."""
    return matched.select(*scope, "document", "series", "date_drift")


def list_divergences(matched: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Keys that are not OK, with both dates, both amounts and the difference."""
    return matched.where(F.col("outcome") != OK).select(*scope, *DIVERGENCE_COLUMNS)


def rank_divergences(matched: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Divergences numbered within each scope by |difference| descending,
    then document and series ascending (code-point order)."""
    ranked = with_position(list_divergences(matched, scope), scope,
                           [F.abs(F.col("difference")).desc(), F.col("document").asc(),
                            F.col("series").asc()])
    return ranked.select(*scope, "position", *DIVERGENCE_COLUMNS)


def date_drift_report(matched: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Keys whose dates fall on different days, OK or not; latest finance date first."""
    drift = matched.where(F.col("date_drift")).select(
        *scope, "document", "series", "match_key", "finance_date", "receipt_date",
        "finance_amount", "receipt_amount", "difference")
    ranked = with_position(drift, scope, [F.col("finance_date").desc(), F.col("document").asc(),
                                          F.col("series").asc()])
    return ranked.select(*scope, "position", "document", "series", "match_key", "finance_date",
                         "receipt_date", "finance_amount", "receipt_amount", "difference")


def _cents(c: Column) -> Column:
    return F.bround(c, 2).cast(TOTAL_TYPE)


def _scope_money_aggregates() -> list[Column]:
    finance_sum = F.sum("finance_amount")
    receipt_sum = F.sum("receipt_amount")
    return [_cents(finance_sum).alias("finance_total"),
            _cents(receipt_sum).alias("receipt_total"),
            _cents(finance_sum - receipt_sum).alias("difference")]


def ledger_totals(matched: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Both totals and their difference per scope, each rounded half-even to
    cents; the difference is taken before rounding."""
    return matched.groupBy(*scope).agg(*_scope_money_aggregates())


def _outcome_count(outcome: str) -> Column:
    return F.count_if(F.col("outcome") == outcome)


def outcome_counts(matched: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Divergences per outcome, OK keys and date drifts per scope."""
    return matched.groupBy(*scope).agg(
        F.count_if(F.col("outcome") != OK).alias("n_divergences"),
        _outcome_count(FINANCE_ONLY).alias("n_finance_only"),
        _outcome_count(RECEIPT_ONLY).alias("n_receipt_only"),
        _outcome_count(AMOUNT_MISMATCH).alias("n_amount_mismatch"),
        _outcome_count(OK).alias("n_ok"),
        F.count_if(F.col("date_drift")).alias("n_date_drift"))


def run_record(matched: DataFrame, tolerance, executed_at: datetime,
               scope: Sequence[str] = SCOPE) -> DataFrame:
    """The run row of each scope: totals, key counts, outcome counts, status
    (OK exactly when nothing diverges), tolerance and execution time. One
    aggregation over the matched keys."""
    summary = matched.groupBy(*scope).agg(
        *_scope_money_aggregates(),
        F.count_if(F.col("finance_line_count").isNotNull()).alias("finance_keys"),
        F.count_if(F.col("receipt_line_count").isNotNull()).alias("receipt_keys"),
        F.count_if(F.col("outcome") != OK).alias("n_divergences"),
        _outcome_count(FINANCE_ONLY).alias("n_finance_only"),
        _outcome_count(RECEIPT_ONLY).alias("n_receipt_only"),
        _outcome_count(AMOUNT_MISMATCH).alias("n_amount_mismatch"))
    return summary.select(
        *scope,
        F.lit(utc_instant(executed_at)).cast("timestamp").alias("executed_at"),
        tolerance_literal(tolerance).alias("tolerance"),
        "finance_total", "receipt_total", "difference", "finance_keys", "receipt_keys",
        "n_divergences", "n_finance_only", "n_receipt_only", "n_amount_mismatch",
        F.when(F.col("n_divergences") == 0, F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_DIVERGENT)).alias("status"))


def input_quality(finance: DataFrame, receipt: DataFrame, scope: Sequence[str] = SCOPE) -> DataFrame:
    """Lines, distinct keys and undated lines per scope and side. Built on the
    per-key totals (one row per key), so no separate distinct count is needed."""
    keys = totals_by_key(finance, receipt, scope)
    return (keys.groupBy(*scope, "side")
            .agg(F.sum("line_count").cast("long").alias("lines"),
                 F.count(F.lit(1)).alias("keys"),
                 F.sum("bad_dates").cast("long").alias("bad_dates")))


# log2 of the theta sketch's nominal entries: exact up to 16384 distinct keys
# per group, about 0.8% relative standard error beyond.
THETA_LG_ENTRIES = 14


def approx_input_quality(finance: DataFrame, receipt: DataFrame,
                         scope: Sequence[str] = SCOPE) -> DataFrame:
    """Input profile in a single pass without shuffling keys: exact line and
    undated counts, and a theta-sketch estimate of distinct keys per scope and
    side (mergeable, so partial aggregation keeps hot scopes cheap)."""
    lines = side_tagged(finance, receipt, scope)
    side = F.when(F.col("is_finance"), F.lit("finance")).otherwise(F.lit("receipt"))
    # Length-prefixing the document makes the pair encoding injective.
    key = F.concat(F.length("document").cast("string"), F.lit(":"), F.col("document"),
                   F.lit("|"), F.col("series"))
    return (lines.groupBy(*scope, side.alias("side"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.theta_sketch_estimate(F.theta_sketch_agg(key, THETA_LG_ENTRIES))
                 .cast("double").alias("keys_estimate"),
                 F.count_if(F.col("posted_at").isNull()).alias("bad_dates")))


def tolerance_sensitivity(matched: DataFrame, tolerances: Sequence, scope: Sequence[str] = SCOPE
                          ) -> DataFrame:
    """Divergence counts per scope for each candidate tolerance.

    One aggregation computes a count per tolerance side by side; the counts
    are then unpivoted into one row per tolerance. No join with the tolerance
    list is needed.
    """
    values = [check_tolerance(t) for t in tolerances]
    if not values:
        raise ValueError("at least one tolerance is required")
    if len(set(values)) != len(values):
        raise ValueError("tolerances must be distinct")
    both = F.col("finance_line_count").isNotNull() & F.col("receipt_line_count").isNotNull()
    gap = F.abs(F.col("difference"))
    aggregates = [F.count_if(~both).alias("n_one_sided")]
    for i, t in enumerate(values):
        aggregates.append(
            F.count_if(both & (gap > F.lit(t).cast(MONEY_TYPE))).alias(f"mismatch_{i}"))
        aggregates.append(
            F.count_if(both & (gap <= F.lit(t).cast(MONEY_TYPE))).alias(f"ok_{i}"))
    counts = matched.groupBy(*scope).agg(*aggregates)
    per_tolerance = F.array(*[
        F.struct(F.lit(t).cast(MONEY_TYPE).alias("tolerance"),
                 F.col(f"mismatch_{i}").alias("n_amount_mismatch"),
                 F.col(f"ok_{i}").alias("n_ok"))
        for i, t in enumerate(values)])
    exploded = counts.select(*scope, "n_one_sided", F.inline(per_tolerance))
    return exploded.select(
        *scope, "tolerance",
        (F.col("n_amount_mismatch") + F.col("n_one_sided")).alias("n_divergences"),
        "n_amount_mismatch", "n_one_sided", "n_ok")
