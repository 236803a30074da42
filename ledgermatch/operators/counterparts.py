"""Pairing leftover keys that are probably one payment.

A finance-only and a receipt-only key of one branch fit when their amounts and
days are close. Fits are counted, not listed: keys with the same branch, amount
and day are one point with a number of keys, so a very common amount costs as
much as its distinct days. Points meet through bands of amounts and days.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.normalize import MONEY_TYPE
from ledgermatch.operators import reconcile as rec
from ledgermatch.sources.scratch import materialize


def _leftovers(matched: DataFrame, outcome: str, side: str) -> DataFrame:
    rows = matched.where((F.col("outcome") == outcome) & (F.col(f"{side}_amount") != 0) & F.col(f"{side}_date").isNotNull())
    return materialize(rows.select(
        F.monotonically_increasing_id().alias("id"), "branch", "period", "document", "series",
        F.col(f"{side}_amount").alias("amount"), F.col(f"{side}_date").alias("posted_at"),
        F.to_date(f"{side}_date").alias("day")))


def _fits(keys: DataFrame, others: DataFrame, same: list[str], tolerance: Decimal, days: int) -> DataFrame:
    """For each point of ``keys``: how many of ``others`` with equal ``same`` fit, and one of them."""
    width = F.lit(max(2 * tolerance, Decimal("0.02"))).cast(MONEY_TYPE)
    money_band, day_band = F.floor(F.col("amount") / width), F.floor(F.unix_date("day") / F.lit(days + 1))
    point = [*same, "amount", "day"]
    near = [F.explode(F.array(*(band + k for k in (-1, 0, 1)))) for band in (money_band, day_band)]
    asked = (keys.select(*point).distinct().withColumn("_money", near[0]).withColumn("_days", near[1]))
    offered = others.groupBy(*point).agg(F.count("*").alias("_n"), F.min("id").alias("_one")).withColumns(
        {"_money": money_band, "_days": day_band}).withColumnsRenamed({"amount": "_amount", "day": "_day"})
    close = ((F.abs(F.col("amount") - F.col("_amount")) <= F.lit(tolerance).cast(MONEY_TYPE))
             & (F.abs(F.date_diff("day", "_day")) <= days))
    return (asked.join(offered, [*same, "_money", "_days"]).where(close)
            .groupBy(*point).agg(F.sum("_n").alias("fits"), F.min("_one").alias("fit")))


def _only_best_fit(keys: DataFrame, others: DataFrame, tolerance: Decimal, days: int) -> DataFrame:
    """``id`` and ``partner`` of the keys that have exactly one best fit: those with
    the key's own document come before all others."""
    own = _fits(keys, others, ["branch", "document"], tolerance, days).withColumnsRenamed({"fits": "own_fits", "fit": "own_fit"})
    any_document = _fits(keys, others, ["branch"], tolerance, days)
    judged = (keys.join(any_document, ["branch", "amount", "day"])
              .join(own, ["branch", "document", "amount", "day"], "left"))
    partner = F.when(F.col("own_fits") == 1, F.col("own_fit")).when(
        F.col("own_fits").isNull() & (F.col("fits") == 1), F.col("fit"))
    return judged.select("id", partner.alias("partner")).where("partner is not null")


def suggest_counterparts(matched: DataFrame, tolerance=rec.DEFAULT_TOLERANCE, days: int = 30) -> DataFrame:
    """Pairs of a finance-only and a receipt-only key of one branch that are each
    other's only best fit: amounts at most ``tolerance`` and calendar days at most
    ``days`` apart, over all periods. Keys with several equally good fits are left out,
    and so are keys with amount 0 or without a date."""
    tolerance = rec.check_tolerance(tolerance)
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")
    finance = _leftovers(matched, rec.FINANCE_ONLY, "finance")
    receipt = _leftovers(matched, rec.RECEIPT_ONLY, "receipt")
    chosen = _only_best_fit(finance, receipt, tolerance, days).withColumnsRenamed({"id": "finance_id", "partner": "receipt_id"})
    returned = _only_best_fit(receipt, finance, tolerance, days).withColumnsRenamed({"id": "receipt_id", "partner": "finance_id"})

    def named(keys: DataFrame, side: str) -> DataFrame:
        return keys.select(F.col("id").alias(f"{side}_id"), *(F.col(c).alias(f"{side}_{c}") for c in ("period", "document", "series", "amount")),
                           F.col("posted_at").alias(f"{side}_date"), *(["branch"] if side == "finance" else []))

    pairs = chosen.join(returned, ["finance_id", "receipt_id"])
    return (pairs.join(named(finance, "finance"), "finance_id").join(named(receipt, "receipt"), "receipt_id")
            .select("branch", "finance_period", "finance_document", "finance_series", "receipt_period", "receipt_document",
                    "receipt_series", "finance_amount", "receipt_amount", "finance_date", "receipt_date",
                    (F.col("finance_document") == F.col("receipt_document")).alias("same_document")))
