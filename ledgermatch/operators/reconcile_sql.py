"""Reference SQL (DuckDB dialect) for the ledger queries.

Each constant states, in plain SQL over the stored tables, what the matching
Spark job returns with its default parameters (tolerance 0.02). The tests run
both and compare them. The expressions mirror the rules in
``ledgermatch.functions.normalize``.
"""

from __future__ import annotations

WS = r"[\pZ\t-\r\x1c-\x1f\x85]"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def document_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN '' ELSE "
            f"coalesce(nullif(regexp_replace({strip_sql(c)}, '^0+', ''), ''), '0') END")


def series_sql(c: str) -> str:
    s = f"regexp_replace(upper({c}), '{WS}', '', 'g')"
    whole = f"regexp_extract({s}, '^([0-9]*)', 1)"
    fraction = f"regexp_extract({s}, '^[0-9]*\\.?([0-9]*)$', 1)"
    unpadded = f"regexp_replace({whole}, '^0+', '')"
    return (f"CASE WHEN {c} IS NULL THEN '' "
            f"WHEN regexp_full_match({s}, '[0-9]*\\.?[0-9]*') AND regexp_matches({s}, '[0-9]') THEN "
            f"CASE WHEN regexp_full_match({fraction}, '0*') "
            f"THEN coalesce(nullif(regexp_replace({unpadded}, '0+$', ''), ''), '0') "
            f"ELSE coalesce(nullif({unpadded}, ''), '0') || '.' || regexp_replace({fraction}, '0+$', '') END "
            f"ELSE {s} END")


def plain_number_sql(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN try_cast({t} AS DECIMAL(24,6)) END"


def amount_sql(c: str) -> str:
    return f"coalesce({plain_number_sql(strip_sql(c))}, CAST(0 AS DECIMAL(24,6)))"


def br_amount_sql(c: str) -> str:
    text = f"replace(replace({strip_sql(c)}, 'R$', ''), ' ', '')"
    comma = f"replace(replace({text}, '.', ''), ',', '.')"
    candidate = f"CASE WHEN contains({text}, ',') THEN {comma} ELSE {text} END"
    return plain_number_sql(candidate)


def date_sql(c: str) -> str:
    t = strip_sql(c)
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({t}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime({t}, '%d/%m/%Y') END")


PREPARED_FINANCE_SQL = f"""
SELECT branch, period, {document_sql('titulo')} AS document, {series_sql('serie')} AS series,
       {amount_sql('valor_movto')} AS amount, {date_sql('dat_transac')} AS posted_at
FROM finance_lines WHERE titulo IS NOT NULL"""

PREPARED_RECEIPT_SQL = f"""
SELECT branch, period, {document_sql('documento')} AS document, {series_sql('serie')} AS series,
       {amount_sql('credito')} AS amount, {date_sql('data_trans')} AS posted_at
FROM receipt_lines WHERE documento IS NOT NULL"""

# Aggregate-then-full-join form of the match: the textbook shape the Spark
# job replaces with one conditional aggregation.
def matched_cte(finance_sql: str, receipt_sql: str) -> str:
    """CTEs ending in ``matched`` for prepared finance and receipt line queries."""
    return f"""
fin AS ({finance_sql}),
rec AS ({receipt_sql}),
fin_keys AS (SELECT branch, period, document, series, sum(amount) AS amount,
                    min(posted_at) AS first_date, count(*) AS lines
             FROM fin GROUP BY ALL),
rec_keys AS (SELECT branch, period, document, series, sum(amount) AS amount,
                    min(posted_at) AS first_date, count(*) AS lines
             FROM rec GROUP BY ALL),
paired AS (
  SELECT coalesce(f.branch, r.branch) AS branch, coalesce(f.period, r.period) AS period,
         coalesce(f.document, r.document) AS document, coalesce(f.series, r.series) AS series,
         coalesce(f.amount, 0) AS finance_amount, coalesce(r.amount, 0) AS receipt_amount,
         coalesce(f.amount, 0) - coalesce(r.amount, 0) AS difference,
         f.first_date AS finance_date, r.first_date AS receipt_date,
         f.lines AS finance_line_count, r.lines AS receipt_line_count
  FROM fin_keys f FULL OUTER JOIN rec_keys r
    ON f.branch = r.branch AND f.period = r.period AND f.document = r.document AND f.series = r.series),
matched AS (
  SELECT branch, period, document, series, document || '|' || series AS match_key,
         finance_amount, receipt_amount, difference, finance_date, receipt_date,
         finance_line_count, receipt_line_count,
         CASE WHEN receipt_line_count IS NULL THEN 'FINANCE_ONLY'
              WHEN finance_line_count IS NULL THEN 'RECEIPT_ONLY'
              WHEN abs(difference) > 0.02 THEN 'AMOUNT_MISMATCH' ELSE 'OK' END AS outcome,
         coalesce(CAST(finance_date AS DATE) <> CAST(receipt_date AS DATE), false) AS date_drift
  FROM paired)"""


MATCHED_CTE = matched_cte(PREPARED_FINANCE_SQL, PREPARED_RECEIPT_SQL)

RECONCILE_LEDGERS_SQL = f"WITH {MATCHED_CTE}\nSELECT * FROM matched"

NORMALIZE_DOCUMENTS_SQL = f"""
SELECT raw, {document_sql('raw')} AS document FROM (
  SELECT titulo AS raw FROM finance_lines UNION SELECT documento FROM receipt_lines)"""

NORMALIZE_SERIES_SQL = f"""
SELECT raw, {series_sql('raw')} AS series FROM (
  SELECT serie AS raw FROM finance_lines UNION SELECT serie FROM receipt_lines)"""

COERCE_AMOUNTS_SQL = f"""
SELECT raw, {amount_sql('raw')} AS amount FROM (
  SELECT valor_movto AS raw FROM finance_lines UNION SELECT credito FROM receipt_lines)"""

PARSE_BR_AMOUNTS_SQL = f"""
SELECT raw, {br_amount_sql('raw')} AS amount FROM (
  SELECT valor_movto AS raw FROM finance_lines UNION SELECT credito FROM receipt_lines)"""

COERCE_DATES_SQL = f"""
SELECT raw, {date_sql('raw')} AS posted_at FROM (
  SELECT dat_transac AS raw FROM finance_lines UNION SELECT data_trans FROM receipt_lines)"""

PREPARE_FINANCE_SQL = f"""
SELECT branch, period, document, series, document || '|' || series AS match_key, amount, posted_at
FROM ({PREPARED_FINANCE_SQL})"""

PREPARE_RECEIPT_SQL = f"""
SELECT branch, period, document, series, document || '|' || series AS match_key, amount, posted_at
FROM ({PREPARED_RECEIPT_SQL})"""

BUILD_MATCH_KEYS_SQL = f"""
SELECT document, series, document || '|' || series AS match_key FROM (
  SELECT document, series FROM ({PREPARED_FINANCE_SQL})
  UNION SELECT document, series FROM ({PREPARED_RECEIPT_SQL}))"""

_SIDES_CTE = f"""
lines AS (SELECT 'finance' AS side, * FROM ({PREPARED_FINANCE_SQL})
          UNION ALL SELECT 'receipt' AS side, * FROM ({PREPARED_RECEIPT_SQL}))"""

INPUT_QUALITY_SQL = f"""
WITH {_SIDES_CTE}
SELECT branch, period, side, count(*) AS lines, count(DISTINCT (document, series)) AS keys,
       count(*) FILTER (WHERE posted_at IS NULL) AS bad_dates
FROM lines GROUP BY ALL"""

TOTALS_BY_KEY_SQL = f"""
WITH {_SIDES_CTE}
SELECT side, branch, period, document, series, sum(amount) AS amount, min(posted_at) AS first_date,
       count(*) AS line_count, count(*) FILTER (WHERE posted_at IS NULL) AS bad_dates
FROM lines GROUP BY ALL"""

MATCH_LEDGERS_SQL = f"""
WITH {MATCHED_CTE}
SELECT branch, period, document, series, finance_line_count IS NOT NULL AS in_finance,
       receipt_line_count IS NOT NULL AS in_receipt,
       CASE WHEN finance_line_count IS NOT NULL THEN finance_amount END AS finance_amount,
       CASE WHEN receipt_line_count IS NOT NULL THEN receipt_amount END AS receipt_amount,
       finance_date, receipt_date, finance_line_count, receipt_line_count
FROM matched"""

KEY_DIFFERENCE_SQL = f"""
WITH {MATCHED_CTE}
SELECT branch, period, document, series, finance_amount, receipt_amount, difference FROM matched"""

CLASSIFY_SQL = f"""
WITH {MATCHED_CTE}
SELECT branch, period, document, series, outcome FROM matched"""

FLAG_DATE_DRIFT_SQL = f"""
WITH {MATCHED_CTE}
SELECT branch, period, document, series, date_drift FROM matched"""

LIST_DIVERGENCES_SQL = f"""
WITH {MATCHED_CTE}
SELECT branch, period, document, series, match_key, finance_date, receipt_date,
       finance_amount, receipt_amount, difference, outcome
FROM matched WHERE outcome <> 'OK'"""

RANK_DIVERGENCES_SQL = f"""
WITH {MATCHED_CTE}
SELECT branch, period,
       row_number() OVER (PARTITION BY branch, period ORDER BY abs(difference) DESC, document, series)
         AS position,
       document, series, match_key, finance_date, receipt_date,
       finance_amount, receipt_amount, difference, outcome
FROM matched WHERE outcome <> 'OK'"""

DATE_DRIFT_REPORT_SQL = f"""
WITH {MATCHED_CTE}
SELECT branch, period,
       row_number() OVER (PARTITION BY branch, period ORDER BY finance_date DESC, document, series)
         AS position,
       document, series, match_key, finance_date, receipt_date,
       finance_amount, receipt_amount, difference
FROM matched WHERE date_drift"""

LEDGER_TOTALS_SQL = f"""
WITH {MATCHED_CTE}
SELECT branch, period, round_even(sum(finance_amount), 2) AS finance_total,
       round_even(sum(receipt_amount), 2) AS receipt_total,
       round_even(sum(finance_amount) - sum(receipt_amount), 2) AS difference
FROM matched GROUP BY ALL"""

OUTCOME_COUNTS_SQL = f"""
WITH {MATCHED_CTE}
SELECT branch, period,
       count(*) FILTER (WHERE outcome <> 'OK') AS n_divergences,
       count(*) FILTER (WHERE outcome = 'FINANCE_ONLY') AS n_finance_only,
       count(*) FILTER (WHERE outcome = 'RECEIPT_ONLY') AS n_receipt_only,
       count(*) FILTER (WHERE outcome = 'AMOUNT_MISMATCH') AS n_amount_mismatch,
       count(*) FILTER (WHERE outcome = 'OK') AS n_ok,
       count(*) FILTER (WHERE date_drift) AS n_date_drift
FROM matched GROUP BY ALL"""

# The execution time is a parameter of the run record; tests substitute it.
RUN_RECORD_SQL_TEMPLATE = f"""
WITH {MATCHED_CTE}
SELECT branch, period, TIMESTAMPTZ '{{executed_at}}' AS executed_at,
       CAST(0.02 AS DECIMAL(24,6)) AS tolerance,
       round_even(sum(finance_amount), 2) AS finance_total,
       round_even(sum(receipt_amount), 2) AS receipt_total,
       round_even(sum(finance_amount) - sum(receipt_amount), 2) AS difference,
       count(finance_line_count) AS finance_keys, count(receipt_line_count) AS receipt_keys,
       count(*) FILTER (WHERE outcome <> 'OK') AS n_divergences,
       count(*) FILTER (WHERE outcome = 'FINANCE_ONLY') AS n_finance_only,
       count(*) FILTER (WHERE outcome = 'RECEIPT_ONLY') AS n_receipt_only,
       count(*) FILTER (WHERE outcome = 'AMOUNT_MISMATCH') AS n_amount_mismatch,
       CASE WHEN count(*) FILTER (WHERE outcome <> 'OK') = 0 THEN 'OK' ELSE 'HAS_DIVERGENCES' END
         AS status
FROM matched GROUP BY ALL"""

# Candidate tolerances of the registered sensitivity query.
SENSITIVITY_TOLERANCES = ("0", "0.01", "0.02", "0.05", "1")

TOLERANCE_SENSITIVITY_SQL = f"""
WITH {MATCHED_CTE},
candidates AS (SELECT CAST(t AS DECIMAL(24,6)) AS tolerance
               FROM (VALUES {', '.join(f"('{t}')" for t in SENSITIVITY_TOLERANCES)}) v(t))
SELECT m.branch, m.period, c.tolerance,
       count(*) FILTER (WHERE m.finance_line_count IS NULL OR m.receipt_line_count IS NULL
                        OR abs(m.difference) > c.tolerance) AS n_divergences,
       count(*) FILTER (WHERE m.finance_line_count IS NOT NULL AND m.receipt_line_count IS NOT NULL
                        AND abs(m.difference) > c.tolerance) AS n_amount_mismatch,
       count(*) FILTER (WHERE m.finance_line_count IS NULL OR m.receipt_line_count IS NULL)
         AS n_one_sided,
       count(*) FILTER (WHERE m.finance_line_count IS NOT NULL AND m.receipt_line_count IS NOT NULL
                        AND abs(m.difference) <= c.tolerance) AS n_ok
FROM matched m, candidates c GROUP BY ALL"""


def br_or_zero_sql(c: str) -> str:
    return f"coalesce({br_amount_sql(c)}, CAST(0 AS DECIMAL(24,6)))"


RECONCILE_WITH_BR_AMOUNTS_SQL = "WITH " + matched_cte(
    f"""SELECT branch, period, {document_sql('titulo')} AS document, {series_sql('serie')} AS series,
       {br_or_zero_sql('valor_movto')} AS amount, {date_sql('dat_transac')} AS posted_at
FROM finance_lines WHERE titulo IS NOT NULL""",
    f"""SELECT branch, period, {document_sql('documento')} AS document, {series_sql('serie')} AS series,
       {br_or_zero_sql('credito')} AS amount, {date_sql('data_trans')} AS posted_at
FROM receipt_lines WHERE documento IS NOT NULL""") + "\nSELECT * FROM matched"
