"""Month-end views of the clearing account: which branches and periods are
closed, and how the account's balance and open documents move month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.normalize import strip_blanks
from ledgermatch.operators import reconcile as rec

COMPARED = ("finance_total", "receipt_total", "finance_keys", "receipt_keys")


def closing_status(branches: DataFrame, periods: DataFrame, records: DataFrame, runs: DataFrame) -> DataFrame:
    """For every active branch code and every period: its newest run, how both ledgers
    have changed since, and the first state that holds: NO_FINANCE, NO_RECEIPT (a
    ledger has no lines), NOT_RUN, OUTDATED (the run's totals or keys are no longer
    those of the ledgers), DIVERGENT or CLOSED.

    ``records`` is today's reconciliation of each branch and period (``run_record``).
    """
    # Every branch answers for every period, also for those it has no line in.
    asked = periods.select("period").distinct().crossJoin(
        branches.where("active").select(F.col("code").alias("branch")).distinct())
    codes = branches.select("branch_id", F.col("code").alias("branch"))
    newest = F.max(F.struct(F.col("executed_at").isNotNull().alias("dated"), "executed_at", "run_id", "status", *COMPARED))
    current = runs.join(codes, "branch_id").groupBy("branch", "period").agg(newest.alias("run"))
    today = records.select("branch", "period", *COMPARED)
    found = (asked.join(today, ["branch", "period"], "left").fillna(0, list(COMPARED))
             .join(current, ["branch", "period"], "left"))
    unchanged = F.lit(True)
    for c in COMPARED:
        unchanged = unchanged & F.col(f"run.{c}").eqNullSafe(F.col(c))
    state = (F.when(F.col("finance_keys") == 0, "NO_FINANCE").when(F.col("receipt_keys") == 0, "NO_RECEIPT")
             .when(F.col("run").isNull(), "NOT_RUN").when(~unchanged, "OUTDATED")
             .when(~F.col("run.status").eqNullSafe(F.lit(rec.STATUS_OK)), "DIVERGENT").otherwise("CLOSED"))
    return found.select("branch", "period", F.col("run.run_id").alias("run_id"), state.alias("state"), *(
        (F.col(f"{side}_total") - F.col(f"run.{side}_total")).cast(rec.TOTAL_TYPE).alias(f"{side}_change") for side in ("finance", "receipt")))


def period_month(period: Column | str) -> Column:
    """``yyyy-MM`` of a period written M/YYYY or MM/YYYY, else null."""
    parts = F.regexp_extract(strip_blanks(period), r"^(0?[1-9]|1[0-2])/([0-9]{4})$", 0)
    return F.when(parts != "", F.concat_ws("-", F.substring_index(parts, "/", -1), F.lpad(F.substring_index(parts, "/", 1), 2, "0")))


def account_rollforward(lines: DataFrame, tolerance=rec.DEFAULT_TOLERANCE) -> DataFrame:
    """The account of each branch, month by month: ``opening`` and ``closing`` balance, both
    sides' totals, and the keys whose balance is more than ``tolerance`` away from 0:
    ``open_keys`` now, ``opened_keys`` and ``cleared_keys`` since the month before, and the
    month since which the ``oldest_open`` one is open.

    ``lines`` has ``branch, month, document, series, amount`` and ``is_finance``. A key
    changes its state only in months in which it has lines, so each of its open
    times is one interval, and the intervals of a branch are counted by their
    months; no key is looked at again in the months between.
    """
    side = {"finance_total": F.col("is_finance"), "receipt_total": ~F.col("is_finance")}
    key = ["branch", "document", "series"]
    moved = lines.groupBy(*key, "month").agg(*(
        F.coalesce(F.sum(F.when(of, F.col("amount"))), F.lit(0)).cast("decimal(34,6)").alias(name) for name, of in side.items()))
    by_month = Window.partitionBy(*key).orderBy("month")
    balance = F.sum(F.col("finance_total") - F.col("receipt_total")).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    states = moved.withColumn("open", F.abs(balance) > rec.tolerance_literal(tolerance))
    states = states.withColumn("was_open", F.coalesce(F.lag("open").over(by_month), F.lit(False)))
    months = states.groupBy("branch", "month").agg(
        *(F.sum(c).cast("decimal(38,6)").alias(c) for c in side),
        F.count_if(F.col("open") & ~F.col("was_open")).alias("opened_keys"),
        F.count_if(~F.col("open") & F.col("was_open")).alias("cleared_keys"))

    turns = states.where(F.col("open") != F.col("was_open")).withColumn("until", F.lead("month").over(by_month))
    spans = turns.where("open").select("branch", F.col("month").alias("since"), "until").distinct()
    oldest = (months.select("branch", "month").join(spans, "branch")
              .where((F.col("since") <= F.col("month")) & (F.col("until").isNull() | (F.col("month") < F.col("until"))))
              .groupBy("branch", "month").agg(F.min("since").alias("oldest_open")))

    so_far = Window.partitionBy("branch").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("finance_total") - F.col("receipt_total")
    rows = months.withColumns({"closing": F.sum(change).over(so_far).cast("decimal(38,6)"),
                               "open_keys": F.sum(F.col("opened_keys") - F.col("cleared_keys")).over(so_far)})
    return rows.join(oldest, ["branch", "month"], "left").select(
        "branch", "month", (F.col("closing") - change).cast("decimal(38,6)").alias("opening"), "finance_total", "receipt_total",
        "closing", "open_keys", "opened_keys", "cleared_keys", "oldest_open")
