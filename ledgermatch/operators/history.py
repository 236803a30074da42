"""Searching and summarising the stored run history.

Inputs are the stored tables ``runs``, ``divergences`` and ``branches``.
Filters are plain predicates on the scans (execution-time bounds reach the
Parquet reader as pushed filters); the document search is a semi-join, and the
combination "text hit OR document hit" is a left join with the distinct hit
run ids, so a run matched only by its own fields is never lost.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import locale_br as br
from ledgermatch.operators.ranking import with_position
from ledgermatch.operators.reconcile import (
    AMOUNT_MISMATCH, FINANCE_ONLY, RECEIPT_ONLY, STATUS_DIVERGENT, STATUS_OK, TOTAL_TYPE)
from ledgermatch.sources.scratch import materialize

# Filter value that switches a branch or status filter off, as history screens offer it.
ALL = "Todos"

RUN_COLUMNS = (
    "run_id", "branch_id", "period", "executed_at", "finance_total", "receipt_total", "difference",
    "finance_keys", "receipt_keys", "n_divergences", "n_finance_only", "n_receipt_only",
    "n_amount_mismatch", "status", "finance_file", "receipt_file", "note")


def filter_is_off(value: str | None) -> bool:
    return value is None or value == "" or value == ALL


def clean_term(term: str | None) -> str:
    """The search term without outer white space ('' when blank)."""
    return term.strip() if term else ""


def resolve_branch_id(branches: DataFrame, code: str) -> int:
    """Smallest branch id with exactly this code, active or not.

    This resolves one filter parameter to one number, so the single value is
    fetched to the driver; an unknown code is an error.
    """
    found = branches.where(F.col("code") == F.lit(code)).agg(F.min("branch_id")).first()[0]
    if found is None:
        raise ValueError(f"unknown branch code: {code!r}")
    return int(found)


def resolve_branch(codes: DataFrame, branches: DataFrame) -> DataFrame:
    """Each distinct ``code`` of ``codes`` with the smallest matching branch id;
    evaluating the result fails with an error naming any unknown code."""
    first_ids = branches.groupBy("code").agg(F.min("branch_id").alias("branch_id"))
    resolved = codes.select("code").distinct().join(first_ids, "code", "left")
    return resolved.select(
        "code",
        F.when(F.col("branch_id").isNull(),
               F.raise_error(F.concat(F.lit("unknown branch code: "), F.col("code"))))
        .otherwise(F.col("branch_id")).cast("long").alias("branch_id"))


def active_branches(branches: DataFrame) -> DataFrame:
    """Active branches numbered by code, then id."""
    active = branches.where(F.col("active")).select("branch_id", "code", "name")
    ranked = with_position(active, [], [F.col("code").asc(), F.col("branch_id").asc()])
    return ranked.select("position", "branch_id", "code", "name")


def attach_branch(runs: DataFrame, branches: DataFrame) -> DataFrame:
    """Runs with ``branch`` = code of their *active* branch, '' otherwise.
    Branch ids are unique, so the left join never repeats a run."""
    active = branches.where(F.col("active")).select("branch_id", F.col("code").alias("_code"))
    return (runs.join(active, "branch_id", "left")
            .withColumn("branch", F.coalesce(F.col("_code"), F.lit("")))
            .drop("_code"))


def filter_runs(runs: DataFrame, branches: DataFrame, branch: str | None = None,
                status: str | None = None) -> DataFrame:
    """Runs of one branch code and one status; either filter may be off."""
    if not filter_is_off(branch):
        runs = runs.where(F.col("branch_id") == F.lit(resolve_branch_id(branches, branch)))
    if not filter_is_off(status):
        runs = runs.where(F.col("status") == F.lit(status))
    return runs


def _day(value) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _utc_midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def runs_between(runs: DataFrame, start=None, end=None) -> DataFrame:
    """Runs executed on the UTC days from ``start`` to ``end`` inclusive,
    either bound optional; a bound set means a null time fails."""
    first, last = _day(start), _day(end)
    if first and last and first > last:
        raise ValueError(f"start day {first} is after end day {last}")
    if first:
        runs = runs.where(F.col("executed_at") >= _utc_midnight(first))
    if last:
        runs = runs.where(F.col("executed_at") < _utc_midnight(last + dt.timedelta(days=1)))
    return runs


SEARCH_MODES = ("literal", "pattern")


def _contains_ignoring_case(c: Column, term: str, mode: str = "literal") -> Column:
    """Literal substring test, or in pattern mode a case-insensitive regular
    expression; nulls never match."""
    if mode == "pattern":
        hit = c.rlike(f"(?i){term}")
    elif mode == "literal":
        hit = F.lower(c).contains(F.lower(F.lit(term)))
    else:
        raise ValueError(f"search mode must be one of {SEARCH_MODES}, got {mode!r}")
    return F.coalesce(hit, F.lit(False))


def text_hit(term: str, mode: str = "literal") -> Column:
    """Case-insensitive hit in run id, branch code, period or note; nulls
    never match. Expects the ``branch`` column of ``attach_branch``."""
    return (_contains_ignoring_case(F.col("run_id").cast("string"), term, mode)
            | _contains_ignoring_case(F.col("branch"), term, mode)
            | _contains_ignoring_case(F.col("period"), term, mode)
            | _contains_ignoring_case(F.col("note"), term, mode))


def match_run_text(runs: DataFrame, branches: DataFrame, term: str | None) -> DataFrame:
    """Ids of runs whose own fields contain the term (all runs for a blank term)."""
    q = clean_term(term)
    with_branch = attach_branch(runs, branches)
    if q:
        with_branch = with_branch.where(text_hit(q))
    return with_branch.select("run_id")


def divergence_hits(divergences: DataFrame, term: str, mode: str = "literal") -> DataFrame:
    """Stored divergences whose document or key contains the term (case
    ignored); in pattern mode the term is a LIKE pattern (``%``, ``_``)."""
    if mode == "pattern":
        def hit(c):
            return F.coalesce(F.col(c).ilike(term), F.lit(False))
        return divergences.where(hit("document") | hit("match_key"))
    return divergences.where(_contains_ignoring_case(F.col("document"), term, mode)
                             | _contains_ignoring_case(F.col("match_key"), term, mode))


def matching_run_ids(divergences: DataFrame, term: str | None) -> DataFrame:
    """Distinct run ids of divergences hit by the term, by document or key,
    whether or not the run is still stored. One scan with an OR filter."""
    q = clean_term(term)
    if not q:
        return divergences.select("run_id").limit(0)
    return divergence_hits(divergences, q).select("run_id").distinct()


def runs_with_document(runs: DataFrame, divergences: DataFrame, term: str | None) -> DataFrame:
    """Stored runs having a divergence hit by the term (a semi-join)."""
    q = clean_term(term)
    if not q:
        return runs.select("run_id").limit(0)
    return runs.select("run_id").join(divergence_hits(divergences, q), "run_id", "left_semi")


def newest_first() -> list[Column]:
    return [F.col("executed_at").desc_nulls_last(), F.col("run_id").desc()]


SEARCH_COLUMNS = ("run_id", "branch", "period", "executed_at", "difference", "n_divergences",
                  "status", "note", "finance_total", "receipt_total")


def search_history(runs: DataFrame, branches: DataFrame, divergences: DataFrame,
                   branch: str | None = None, status: str | None = None, start=None, end=None,
                   term: str | None = None, mode: str = "literal") -> DataFrame:
    """Runs passing the branch, status and day filters and, when a term is
    given, hit either in their own fields or through a stored divergence.
    Newest first. The term is literal by default; ``mode="pattern"`` reads it
    as a regular expression on run fields and a LIKE pattern on divergences."""
    selected = runs_between(filter_runs(runs, branches, branch, status), start, end)
    selected = attach_branch(selected, branches)
    q = clean_term(term)
    if q:
        hit_ids = (divergence_hits(divergences, q, mode).select(F.col("run_id").alias("_hit"))
                   .distinct())
        selected = (selected.join(hit_ids, selected["run_id"] == hit_ids["_hit"], "left")
                    .where(text_hit(q, mode) | F.col("_hit").isNotNull())
                    .drop("_hit"))
    return selected.select(*SEARCH_COLUMNS).orderBy(*newest_first())


def history_summary(found: DataFrame) -> DataFrame:
    """Runs, divergent runs, divergences and signed difference of a search
    result; no row when nothing was found."""
    summary = found.agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == STATUS_DIVERGENT).alias("divergent_runs"),
        F.coalesce(F.sum(F.coalesce("n_divergences", F.lit(0))), F.lit(0)).cast("long")
        .alias("divergences"),
        F.coalesce(F.sum(F.coalesce("difference", F.lit(0))), F.lit(0)).cast(TOTAL_TYPE)
        .alias("difference_sum"))
    return summary.where(F.col("runs") > 0)


def clean_run_metrics(runs: DataFrame) -> DataFrame:
    """Counts and difference with nulls as 0, ready to aggregate."""
    zero = F.lit(0)
    return runs.select(
        "run_id", "branch_id", "status", "executed_at",
        F.coalesce("n_divergences", zero).cast("long").alias("n_divergences"),
        F.coalesce("finance_keys", zero).cast("long").alias("finance_keys"),
        F.coalesce("receipt_keys", zero).cast("long").alias("receipt_keys"),
        F.coalesce("difference", zero.cast("decimal(18,2)")).cast("decimal(18,2)")
        .alias("difference"))


def kpi_aggregates() -> list[Column]:
    """Indicator aggregates over cleaned runs; shared by batch and streaming."""
    gap = F.abs(F.col("difference"))
    return [
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == STATUS_OK).alias("ok_runs"),
        F.count_if(F.col("status") == STATUS_DIVERGENT).alias("divergent_runs"),
        F.sum("n_divergences").cast("long").alias("divergences"),
        (F.sum("finance_keys") + F.sum("receipt_keys")).cast("long").alias("documents"),
        F.sum("difference").cast(TOTAL_TYPE).alias("difference_sum"),
        F.sum(gap).cast(TOTAL_TYPE).alias("_abs_sum"),
        F.max(gap).cast("decimal(18,2)").alias("difference_max_abs"),
        F.max("executed_at").alias("latest_executed_at"),
    ]


def finish_kpis(aggregated: DataFrame) -> DataFrame:
    """Rates and means from the additive aggregates; no row for no runs."""
    return aggregated.where(F.col("runs") > 0).select(
        "runs", "ok_runs", "divergent_runs", "divergences",
        (F.lit(100.0) * F.col("ok_runs").cast("double") / F.col("runs").cast("double"))
        .alias("ok_rate"),
        "documents", "difference_sum",
        (F.col("_abs_sum").cast("double") / F.col("runs").cast("double"))
        .alias("difference_mean_abs"),
        "difference_max_abs", "latest_executed_at")


def dashboard_kpis(runs: DataFrame, branches: DataFrame, branch: str | None = None,
                   status: str | None = None) -> DataFrame:
    """Indicators over cleaned runs; no row when no run passes."""
    cleaned = clean_run_metrics(filter_runs(runs, branches, branch, status))
    return finish_kpis(cleaned.agg(*kpi_aggregates()))


def runs_by_branch(runs: DataFrame, branches: DataFrame, branch: str | None = None,
                   status: str | None = None) -> DataFrame:
    """Run count per branch code, numbered largest first."""
    counted = (attach_branch(filter_runs(runs, branches, branch, status), branches)
               .groupBy("branch").agg(F.count(F.lit(1)).alias("runs")))
    ranked = with_position(counted, [], [F.col("runs").desc(), F.col("branch").asc()])
    return ranked.select("branch", "runs", "position")


def runs_by_month(runs: DataFrame, branches: DataFrame, branch: str | None = None,
                  status: str | None = None) -> DataFrame:
    """Run count per UTC execution month, dated runs only."""
    month = F.substring(br.utc_text("executed_at"), 1, 7)
    return (filter_runs(runs, branches, branch, status)
            .where(F.col("executed_at").isNotNull())
            .groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("runs"))
            .orderBy("month"))


def latest_runs(runs: DataFrame, branches: DataFrame, branch: str | None = None,
                status: str | None = None, count: int = 10) -> DataFrame:
    """The ``count`` newest runs (a distributed top-k: sort plus limit plans
    as TakeOrderedAndProject), numbered from 1."""
    top = (attach_branch(filter_runs(runs, branches, branch, status), branches)
           .orderBy(*newest_first()).limit(count))
    # At most ``count`` rows reach this window.
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*newest_first()))
                              .cast("long"))
    return numbered.select("position", "run_id", "branch", "period", "executed_at", "difference",
                           "n_divergences", "status")


def run_history(runs: DataFrame, branches: DataFrame, branch: str | None = None) -> DataFrame:
    """Passing runs numbered newest first."""
    listed = attach_branch(filter_runs(runs, branches, branch), branches).select(
        "run_id", "branch", "period", "executed_at", "finance_total", "receipt_total",
        "difference", "n_divergences", "status", "note")
    ranked = with_position(listed, [], newest_first())
    return ranked.select("position", "run_id", "branch", "period", "executed_at",
                         "finance_total", "receipt_total", "difference", "n_divergences",
                         "status", "note")


def run_detail(runs: DataFrame, branches: DataFrame, run_id: int) -> DataFrame:
    """One stored run by id with a readable label; no row for an unknown id."""
    return run_detail_rows(runs.where(F.col("run_id") == F.lit(int(run_id))), branches)


def run_detail_rows(runs: DataFrame, branches: DataFrame) -> DataFrame:
    one = attach_branch(runs, branches)
    dash = F.lit(" — ")
    marker = F.when(F.col("status") == STATUS_OK, F.lit("\U0001F7E2 ")).otherwise(
        F.lit("\U0001F534 "))
    label = F.concat(F.lit("#"), F.col("run_id").cast("string"), dash, F.col("branch"), dash,
                     F.col("period"), dash, marker, F.col("status"))
    note = F.coalesce(F.nullif(F.col("note"), F.lit("")), F.lit("-"))
    return one.select("run_id", label.alias("label"), "executed_at", "finance_total",
                      "receipt_total", "difference", "n_divergences", "status",
                      note.alias("note_shown"))


STORED_DIVERGENCE_COLUMNS = (
    "divergence_id", "run_id", "document", "series", "match_key", "finance_date", "receipt_date",
    "finance_amount", "receipt_amount", "difference", "outcome")


def stored_divergences(divergences: DataFrame, run_id: int) -> DataFrame:
    """One run's stored divergences by signed difference, largest first."""
    return ranked_divergences(divergences.where(F.col("run_id") == F.lit(int(run_id))))


def ranked_divergences(divergences: DataFrame) -> DataFrame:
    """Stored divergences numbered by signed difference, largest first."""
    one = divergences.select(*STORED_DIVERGENCE_COLUMNS)
    ranked = with_position(one, [], [F.col("difference").desc(), F.col("document").asc(),
                                     F.col("series").asc(), F.col("divergence_id").asc()])
    return ranked.select("position", *STORED_DIVERGENCE_COLUMNS)


def latest_run_per_scope(runs: DataFrame) -> DataFrame:
    """Per (branch_id, period): number of runs and the newest one (null
    execution times rank last, ties go to the larger id). A single
    aggregation of ``max(struct)``, which combines partially map-side."""
    latest = F.max(F.struct(
        F.col("executed_at").isNotNull().alias("dated"), F.col("executed_at").alias("at"),
        F.col("run_id").alias("id"), F.col("status").alias("st"),
        F.col("n_divergences").alias("nd"), F.col("difference").alias("diff")))
    grouped = runs.groupBy("branch_id", "period").agg(F.count(F.lit(1)).alias("runs"),
                                                      latest.alias("_latest"))
    return grouped.select("branch_id", "period", "runs",
                          F.col("_latest.id").alias("run_id"),
                          F.col("_latest.at").alias("executed_at"),
                          F.col("_latest.st").alias("status"),
                          F.col("_latest.nd").alias("n_divergences"),
                          F.col("_latest.diff").alias("difference"))


def rerun_changes(runs: DataFrame, divergences: DataFrame) -> DataFrame:
    """Divergent keys resolved or new between each run and the previous run
    of its branch and period.

    Runs are numbered within their scope (distributed positions) and each run is
    paired with its predecessor by an equi-join on (scope, position - 1). The pairs
    are written, so that the joins with the divergences are planned by their true
    size. One aggregation over the keys of both runs compares them and counts
    repeated keys once, so no group of divergences is ever collected.
    """
    dated = runs.where(F.col("executed_at").isNotNull()).select(
        "run_id", "branch_id", "period", "executed_at")
    scope = ["branch_id", "period"]
    numbered = with_position(dated, scope, [F.col("executed_at").asc(), F.col("run_id").asc()],
                             name="seq", sort_result=False)
    previous = numbered.select(*scope, (F.col("seq") + 1).alias("seq"),
                               F.col("run_id").alias("previous_run_id"))
    pairs = materialize(numbered.join(previous, [*scope, "seq"]).select("run_id", "previous_run_id"), "run_pairs")
    keys = divergences.select(F.col("run_id").alias("_run"), "document", "series", "outcome")

    def keys_of(run: str) -> DataFrame:
        return keys.join(pairs.withColumn("_run", F.col(run)), "_run").select(
            "run_id", "previous_run_id", "document", "series", "outcome",
            F.lit(run == "run_id").alias("is_current"))

    compared = (keys_of("run_id").unionByName(keys_of("previous_run_id"))
                .groupBy("run_id", "previous_run_id", "document", "series")
                .agg(F.bool_or("is_current").alias("_now"), F.bool_or(~F.col("is_current")).alias("_before"),
                     F.min("outcome").alias("outcome")))
    return compared.where(F.col("_now") != F.col("_before")).select(
        "run_id", "previous_run_id", "document", "series",
        F.when(F.col("_now"), F.lit("NEW")).otherwise(F.lit("RESOLVED")).alias("change"),
        "outcome")


def branch_divergence_totals(divergences: DataFrame, runs: DataFrame, branches: DataFrame
                             ) -> DataFrame:
    """Stored divergences per branch code and outcome. Divergences are first
    reduced to one row per (run, outcome), then joined to the stored runs
    (dropping rows of runs no longer stored) and totalled per branch."""
    per_run = divergences.groupBy("run_id", "outcome").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.abs("difference")).alias("_abs"),
        F.sum("difference").alias("_signed"))
    run_branch = attach_branch(runs.select("run_id", "branch_id"), branches).select(
        "run_id", "branch")
    joined = per_run.join(run_branch, "run_id")
    return joined.groupBy("branch", "outcome").agg(
        F.sum("_rows").cast("long").alias("divergences"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("_abs").cast(TOTAL_TYPE).alias("abs_difference_sum"),
        F.sum("_signed").cast(TOTAL_TYPE).alias("difference_sum"))


def format_br_amounts(runs: DataFrame) -> DataFrame:
    return runs.select("run_id",
                       br.format_br_money("finance_total").alias("finance_total_br"),
                       br.format_br_money("receipt_total").alias("receipt_total_br"),
                       br.format_br_money("difference").alias("difference_br"))


def format_br_rates(runs: DataFrame) -> DataFrame:
    counted = runs.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == STATUS_OK).alias("_ok"))
    return counted.select("branch_id", "runs",
                          br.format_br_rate("_ok", "runs").alias("ok_rate_br"))


def format_report_dates(runs: DataFrame) -> DataFrame:
    return runs.select("run_id",
                       br.format_iso_date("executed_at").alias("executed_iso"),
                       br.format_br_date("executed_at").alias("executed_day"),
                       br.format_br_minute("executed_at").alias("executed_minute"))


def build_archive_paths(ledger_files: DataFrame) -> DataFrame:
    return ledger_files.select(
        "path", br.archive_path("branch", "period", "side", "uploaded_at", "path")
        .alias("archive_path"))



def open_divergences(runs: DataFrame, divergences: DataFrame) -> DataFrame:
    """The divergent keys of each scope's current run, with the number of runs in an
    unbroken row up to it that have the key, and when the first of these ran.

    Runs are numbered backwards from the current one, and so are the runs that
    have a key; as long as both numbers agree, no run in between lacks it. Runs
    without an execution time and divergences without a run take no part.
    """
    dated = runs.where(F.col("executed_at").isNotNull()).select("run_id", "branch_id", "period", "executed_at")
    numbered = with_position(dated, ["branch_id", "period"], newest_first(), name="back", sort_result=False)
    keys = divergences.groupBy("run_id", "document", "series").agg(F.sum("difference").alias("difference"))
    seen = keys.join(numbered, "run_id")
    key = ["branch_id", "period", "document", "series"]
    current = seen.where(F.col("back") == 1).select(*(F.col(c).alias(f"_{c}") for c in key))
    still_open = seen.join(current, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left_semi")
    counted = with_position(still_open, key, ["back"], name="nth", sort_result=False)
    latest = F.col("back") == 1
    return counted.where(F.col("back") == F.col("nth")).groupBy(*key).agg(
        F.max(F.when(latest, F.col("run_id"))).alias("run_id"),
        F.max(F.when(latest, F.col("difference"))).cast(TOTAL_TYPE).alias("difference"),
        F.max("back").alias("runs_open"), F.min("executed_at").alias("open_since")
    ).select("branch_id", "period", "run_id", "document", "series", "difference", "runs_open", "open_since")


def audit_history(runs: DataFrame, divergences: DataFrame, branches: DataFrame) -> DataFrame:
    """Runs that contradict their own divergences, totals or branch, and
    divergences whose run is missing: one row per run id and ``problem``, with the
    number of its ``divergences``. Sound runs give none."""
    outcomes = {"n_finance_only": FINANCE_ONLY, "n_receipt_only": RECEIPT_ONLY, "n_amount_mismatch": AMOUNT_MISMATCH}
    keys = divergences.groupBy("run_id", "document", "series").agg(
        F.count("*").alias("_n"), *(F.count_if(F.col("outcome") == o).alias(f"_{c}") for c, o in outcomes.items()))
    found = keys.groupBy("run_id").agg(F.sum("_n").alias("divergences"), F.max("_n").alias("_most"),
                                       *(F.sum(f"_{c}").alias(f"_{c}") for c in outcomes))
    known = branches.select("branch_id").distinct().withColumn("_known", F.lit(True))
    stored = runs.withColumn("_stored", F.lit(True)).join(known, "branch_id", "left")
    both = stored.join(found, "run_id", "full").fillna(0, ["divergences", "_most", *(f"_{c}" for c in outcomes)])

    def unequal(column: str, value: Column) -> Column:
        return ~F.col(column).eqNullSafe(value)

    expected = F.when(F.col("divergences") == 0, STATUS_OK).otherwise(STATUS_DIVERGENT)
    gap = F.abs(F.col("difference") - (F.col("finance_total") - F.col("receipt_total")))
    wrong_outcomes = [unequal(c, F.col(f"_{c}")) for c in outcomes]
    problems = {"COUNT": unequal("n_divergences", F.col("divergences")),
                "OUTCOMES": wrong_outcomes[0] | wrong_outcomes[1] | wrong_outcomes[2],
                "STATUS": unequal("status", expected), "DIFFERENCE": F.coalesce(gap > Decimal("0.01"), F.lit(True)),
                "BRANCH": F.col("_known").isNull(), "TIME": F.col("executed_at").isNull(), "REPEATED_KEY": F.col("_most") > 1}
    of_run = F.array_compact(F.array(*(F.when(holds, name) for name, holds in problems.items())))
    listed = F.when(F.col("_stored"), of_run).otherwise(F.array(F.lit("NO_RUN")))
    return both.select("run_id", F.explode(listed).alias("problem"), "divergences")
