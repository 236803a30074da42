"""Reference SQL (DuckDB dialect) for the history, dashboard and report queries
with their default parameters (no branch, status, day or term filter; run-id
views on the newest run). Tests compare each with the Spark job."""

from __future__ import annotations

from ledgermatch.operators.reconcile_sql import strip_sql

_ATTACHED = """
attached AS (
  SELECT r.*, coalesce(b.code, '') AS branch
  FROM runs r LEFT JOIN (SELECT branch_id, code FROM branches WHERE active) b USING (branch_id))"""

_NEWEST = ("(SELECT run_id FROM runs ORDER BY executed_at DESC NULLS LAST, run_id DESC LIMIT 1)")

ACTIVE_BRANCHES_SQL = """
SELECT row_number() OVER (ORDER BY code, branch_id) AS position, branch_id, code, name
FROM branches WHERE active"""

ATTACH_BRANCH_SQL = f"WITH {_ATTACHED}\nSELECT run_id, branch_id, branch FROM attached"

RESOLVE_BRANCH_SQL = """
SELECT f.code, min(b.branch_id) AS branch_id
FROM (SELECT DISTINCT branch AS code FROM ledger_files) f JOIN branches b ON b.code = f.code
GROUP BY f.code"""

FILTER_RUNS_SQL = """
SELECT run_id, branch_id, period, executed_at, finance_total, receipt_total, difference,
       finance_keys, receipt_keys, n_divergences, n_finance_only, n_receipt_only,
       n_amount_mismatch, status, finance_file, receipt_file, note
FROM runs"""

RUNS_BETWEEN_SQL = "SELECT run_id, executed_at FROM runs"

MATCH_RUN_TEXT_SQL = "SELECT run_id FROM runs"

RUNS_WITH_DOCUMENT_SQL = "SELECT run_id FROM runs WHERE false"

MATCHING_RUN_IDS_SQL = "SELECT run_id FROM divergences WHERE false"

SEARCH_HISTORY_SQL = f"""
WITH {_ATTACHED}
SELECT run_id, branch, period, executed_at, difference, n_divergences, status, note,
       finance_total, receipt_total
FROM attached ORDER BY executed_at DESC NULLS LAST, run_id DESC"""

HISTORY_SUMMARY_SQL = """
SELECT count(*) AS runs, count(*) FILTER (WHERE status = 'HAS_DIVERGENCES') AS divergent_runs,
       CAST(coalesce(sum(coalesce(n_divergences, 0)), 0) AS BIGINT) AS divergences,
       CAST(coalesce(sum(coalesce(difference, 0)), 0) AS DECIMAL(38,2)) AS difference_sum
FROM runs HAVING count(*) > 0"""

CLEAN_RUN_METRICS_SQL = """
SELECT run_id, branch_id, status, executed_at, coalesce(n_divergences, 0) AS n_divergences,
       coalesce(finance_keys, 0) AS finance_keys, coalesce(receipt_keys, 0) AS receipt_keys,
       coalesce(difference, 0) AS difference
FROM runs"""

DASHBOARD_KPIS_SQL = """
WITH cleaned AS (
  SELECT status, executed_at, coalesce(n_divergences, 0) AS n_divergences,
         coalesce(finance_keys, 0) AS finance_keys, coalesce(receipt_keys, 0) AS receipt_keys,
         coalesce(difference, 0) AS difference
  FROM runs)
SELECT count(*) AS runs,
       count(*) FILTER (WHERE status = 'OK') AS ok_runs,
       count(*) FILTER (WHERE status = 'HAS_DIVERGENCES') AS divergent_runs,
       CAST(sum(n_divergences) AS BIGINT) AS divergences,
       100.0::DOUBLE * CAST(count(*) FILTER (WHERE status = 'OK') AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS ok_rate,
       CAST(sum(finance_keys) + sum(receipt_keys) AS BIGINT) AS documents,
       CAST(sum(difference) AS DECIMAL(38,2)) AS difference_sum,
       CAST(sum(abs(difference)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS difference_mean_abs,
       max(abs(difference)) AS difference_max_abs,
       max(executed_at) AS latest_executed_at
FROM cleaned HAVING count(*) > 0"""

RUNS_BY_BRANCH_SQL = f"""
WITH {_ATTACHED}
SELECT branch, count(*) AS runs, row_number() OVER (ORDER BY count(*) DESC, branch) AS position
FROM attached GROUP BY branch"""

RUNS_BY_MONTH_SQL = """
SELECT strftime(executed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS runs
FROM runs WHERE executed_at IS NOT NULL GROUP BY 1 ORDER BY 1"""

LATEST_RUNS_SQL = f"""
WITH {_ATTACHED}
SELECT row_number() OVER (ORDER BY executed_at DESC NULLS LAST, run_id DESC) AS position,
       run_id, branch, period, executed_at, difference, n_divergences, status
FROM attached ORDER BY executed_at DESC NULLS LAST, run_id DESC LIMIT 10"""

RUN_HISTORY_SQL = f"""
WITH {_ATTACHED}
SELECT row_number() OVER (ORDER BY executed_at DESC NULLS LAST, run_id DESC) AS position,
       run_id, branch, period, executed_at, finance_total, receipt_total, difference,
       n_divergences, status, note
FROM attached"""

RUN_DETAIL_SQL = f"""
WITH {_ATTACHED}
SELECT run_id,
       '#' || run_id || ' — ' || branch || ' — ' || period || ' — '
         || CASE WHEN status = 'OK' THEN '🟢 ' ELSE '🔴 ' END || status AS label,
       executed_at, finance_total, receipt_total, difference, n_divergences, status,
       coalesce(nullif(note, ''), '-') AS note_shown
FROM attached WHERE run_id IN {_NEWEST}"""

STORED_DIVERGENCES_SQL = f"""
SELECT row_number() OVER (ORDER BY difference DESC, document, series, divergence_id) AS position,
       divergence_id, run_id, document, series, match_key, finance_date, receipt_date,
       finance_amount, receipt_amount, difference, outcome
FROM divergences WHERE run_id IN {_NEWEST}"""

LATEST_RUN_PER_SCOPE_SQL = """
SELECT branch_id, period, runs, run_id, executed_at, status, n_divergences, difference FROM (
  SELECT *, count(*) OVER (PARTITION BY branch_id, period) AS runs,
         row_number() OVER (PARTITION BY branch_id, period
                            ORDER BY executed_at DESC NULLS LAST, run_id DESC) AS rn
  FROM runs) WHERE rn = 1"""

RERUN_CHANGES_SQL = """
WITH ordered AS (
  SELECT run_id, lag(run_id) OVER (PARTITION BY branch_id, period ORDER BY executed_at, run_id)
           AS previous_run_id
  FROM runs WHERE executed_at IS NOT NULL),
pairs AS (SELECT * FROM ordered WHERE previous_run_id IS NOT NULL),
keys AS (SELECT run_id, document, series, min(outcome) AS outcome FROM divergences GROUP BY ALL),
cur AS (SELECT p.run_id, p.previous_run_id, k.document, k.series, k.outcome
        FROM pairs p JOIN keys k ON k.run_id = p.run_id),
prev AS (SELECT p.run_id, p.previous_run_id, k.document, k.series, k.outcome
         FROM pairs p JOIN keys k ON k.run_id = p.previous_run_id)
SELECT c.run_id, c.previous_run_id, c.document, c.series, 'NEW' AS change, c.outcome
FROM cur c WHERE NOT EXISTS (SELECT 1 FROM prev p WHERE p.run_id = c.run_id
                             AND p.document = c.document AND p.series = c.series)
UNION ALL
SELECT p.run_id, p.previous_run_id, p.document, p.series, 'RESOLVED', p.outcome
FROM prev p WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.run_id = p.run_id
                              AND c.document = p.document AND c.series = p.series)"""

BRANCH_DIVERGENCE_TOTALS_SQL = f"""
WITH {_ATTACHED}
SELECT a.branch, d.outcome, count(*) AS divergences, count(DISTINCT d.run_id) AS runs,
       CAST(sum(abs(d.difference)) AS DECIMAL(38,2)) AS abs_difference_sum,
       CAST(sum(d.difference) AS DECIMAL(38,2)) AS difference_sum
FROM divergences d JOIN attached a USING (run_id) GROUP BY ALL"""


def _money_br(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN '' ELSE 'R$ ' || "
            f"translate(format('{{:,.2f}}', round_even({c}, 2)), ',.', '.,') END")


FORMAT_BR_AMOUNTS_SQL = f"""
SELECT run_id, {_money_br('finance_total')} AS finance_total_br,
       {_money_br('receipt_total')} AS receipt_total_br, {_money_br('difference')} AS difference_br
FROM runs"""

FORMAT_BR_RATES_SQL = """
WITH counted AS (
  SELECT branch_id, count(*) AS runs, count(*) FILTER (WHERE status = 'OK') * 1000 AS n
  FROM runs GROUP BY branch_id),
rounded AS (
  SELECT branch_id, runs,
         CASE WHEN 2 * (n % runs) > runs THEN n // runs + 1
              WHEN 2 * (n % runs) = runs AND (n // runs) % 2 = 1 THEN n // runs + 1
              ELSE n // runs END AS tenths
  FROM counted)
SELECT branch_id, runs, CAST(tenths // 10 AS VARCHAR) || ',' || CAST(tenths % 10 AS VARCHAR) || '%'
  AS ok_rate_br
FROM rounded"""

FORMAT_REPORT_DATES_SQL = """
SELECT run_id, strftime(executed_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS executed_iso,
       strftime(executed_at AT TIME ZONE 'UTC', '%d/%m/%Y') AS executed_day,
       strftime(executed_at AT TIME ZONE 'UTC', '%d/%m/%Y %H:%M') AS executed_minute
FROM runs"""

_FILE_NAME = ("coalesce(nullif(translate(regexp_extract(path, '[^/]*$'), '<>:\"/\\|?*', "
              "'_________'), ''), 'arquivo.xlsx')")
_PERIOD_FOLDER = f"coalesce(nullif(translate({strip_sql('period')}, '/\\', '--'), ''), 'sem-periodo')"

BUILD_ARCHIVE_PATHS_SQL = f"""
SELECT path,
       branch || '/' || {_PERIOD_FOLDER} || '/'
         || CASE side WHEN 'finance' THEN 'financeiro' WHEN 'receipt' THEN 'recebimento' END || '/'
         || strftime(uploaded_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') || '_' || {_FILE_NAME}
         AS archive_path
FROM ledger_files"""

# With an empty archive, a path collides exactly when another upload shares it.
ARCHIVE_SOURCES_SQL = f"""
WITH planned AS ({BUILD_ARCHIVE_PATHS_SQL})
SELECT path, archive_path, count(*) OVER (PARTITION BY archive_path) > 1 AS collision
FROM planned"""
