"""Reference SQL (DuckDB dialect) for the workbook layout and ingestion
queries. Column roles are stated as a literal left-to-right walk (a recursive
CTE), independent of the aggregation shortcut the Spark job uses."""

from __future__ import annotations

from ledgermatch.operators.reconcile_sql import (
    amount_sql, date_sql, document_sql, matched_cte, series_sql, strip_sql)


def _any(text: str, words) -> str:
    return "(" + " OR ".join(f"contains({text}, '{w}')" for w in words) + ")"


def _count(text: str, words) -> str:
    return "(" + " + ".join(f"CAST(contains({text}, '{w}') AS INT)" for w in words) + ")"


_K1 = ("título", "titulo", "documento", "valor", "crédito", "credito")
_K2 = _K1 + ("data", "série", "serie")

CHOSEN_CTE = """
sheets AS (SELECT DISTINCT path, sheet_idx, sheet_name FROM sheet_rows),
per_path AS (
  SELECT path, min(sheet_idx) AS first_idx,
         min(sheet_idx) FILTER (WHERE contains(lower(sheet_name), 'ce0403')
                                   OR contains(lower(sheet_name), 'receb')) AS marked_idx
  FROM sheets GROUP BY path),
chosen AS (
  SELECT m.path, m.side,
         CASE WHEN m.side = 'receipt' THEN coalesce(p.marked_idx, p.first_idx) ELSE p.first_idx END
           AS sheet_idx
  FROM ledger_files m JOIN per_path p USING (path))"""

_TEXT = ("array_to_string(list_transform(list_filter(r.cells, lambda x: x IS NOT NULL), "
         f"lambda x: lower({strip_sql('x')})), ' | ')")

HEADER_CTE = CHOSEN_CTE + f""",
top AS (SELECT r.path, r.row_idx, {_TEXT} AS t
        FROM sheet_rows r JOIN chosen c USING (path, sheet_idx) WHERE r.row_idx < 30),
scored AS (SELECT path, row_idx, {_any('t', _K1)} AS k1, {_count('t', _K2)} AS k2 FROM top),
header AS (
  SELECT c.path,
         CAST(CASE WHEN coalesce(bool_or(s.k1) FILTER (WHERE s.row_idx = 0), false) THEN 0
                   ELSE coalesce(min(s.row_idx) FILTER (WHERE s.k2 >= 2), 0) END AS INT)
           AS header_row_idx
  FROM chosen c LEFT JOIN scored s USING (path) GROUP BY c.path)"""

KEPT_CTE = HEADER_CTE + """,
located AS (SELECT r.*, h.header_row_idx
            FROM sheet_rows r JOIN chosen c USING (path, sheet_idx) JOIN header h USING (path)),
exploded AS (SELECT path, unnest(cells) AS cell, generate_subscripts(cells, 1) - 1 AS position
             FROM located WHERE row_idx > header_row_idx),
filled AS (SELECT DISTINCT path, position FROM exploded WHERE cell IS NOT NULL),
header_cells AS (SELECT path, cells AS hc FROM located WHERE row_idx = header_row_idx),
kept AS (SELECT f.path, CAST(f.position AS INT) AS position, h.hc[f.position + 1] AS header
         FROM filled f LEFT JOIN header_cells h USING (path))"""

_H = f"lower({strip_sql('coalesce(k.header, {q}{q})'.format(q=chr(39)))})"

ROLES_CTE = KEPT_CTE + f""",
cols AS (
  SELECT k.path, c.side, k.position, {_H} AS h,
         row_number() OVER (PARTITION BY k.path ORDER BY k.position) AS n
  FROM kept k JOIN chosen c USING (path)),
flags AS (
  SELECT path, side, position, n,
         CASE WHEN side = 'finance' THEN {_any('h', ('título', 'titulo', 'title'))}
              ELSE contains(h, 'documento') END AS r1,
         CASE WHEN side = 'finance' THEN contains(h, 'valor') AND contains(h, 'movto')
              ELSE {_any('h', ('crédito', 'credito'))} END AS amount_words,
         contains(h, 'valor') AS valor,
         CASE WHEN side = 'finance' THEN {_any('h', ('dat transac', 'data transac', 'dat_transac'))}
              ELSE {_any('h', ('data trans', 'data_trans'))} END AS date_words,
         contains(h, 'data') AS data,
         {_any('h', ('série', 'serie', 'series'))} AS series_words
  FROM cols),
walk AS (
  WITH RECURSIVE w(path, n, document_pos, amount_pos, date_pos, series_pos) AS (
    SELECT DISTINCT path, 0, NULL::INT, NULL::INT, NULL::INT, NULL::INT FROM chosen
    UNION ALL
    SELECT w.path, w.n + 1,
      CASE WHEN f.r1 THEN f.position ELSE w.document_pos END,
      CASE WHEN f.r1 THEN w.amount_pos
           WHEN f.amount_words THEN f.position
           WHEN f.valor AND w.amount_pos IS NULL THEN f.position
           ELSE w.amount_pos END,
      CASE WHEN f.r1 OR f.amount_words OR (f.valor AND w.amount_pos IS NULL) THEN w.date_pos
           WHEN f.date_words THEN f.position
           WHEN f.data THEN coalesce(w.date_pos, f.position)
           ELSE w.date_pos END,
      CASE WHEN f.r1 OR f.amount_words OR (f.valor AND w.amount_pos IS NULL) OR f.date_words
                OR f.data THEN w.series_pos
           WHEN f.series_words THEN f.position
           ELSE w.series_pos END
    FROM w JOIN flags f ON f.path = w.path AND f.n = w.n + 1)
  SELECT * FROM w),
roles AS (
  SELECT c.path, c.side, w.document_pos, w.amount_pos, w.date_pos, w.series_pos
  FROM chosen c JOIN walk w USING (path)
  WHERE w.n = (SELECT max(n) FROM walk w2 WHERE w2.path = w.path))"""

REPORT_CTE = ROLES_CTE + """,
available AS (SELECT path, list(coalesce(header, '') ORDER BY position) AS available
              FROM kept GROUP BY path),
report AS (
  SELECT m.path, m.side,
         list_filter([CASE WHEN r.document_pos IS NULL THEN 'document' END,
                      CASE WHEN r.amount_pos IS NULL THEN 'amount' END,
                      CASE WHEN r.date_pos IS NULL THEN 'date' END], lambda x: x IS NOT NULL) AS missing,
         coalesce(a.available, []::VARCHAR[]) AS available
  FROM ledger_files m LEFT JOIN roles r USING (path) LEFT JOIN available a USING (path))"""

SELECT_SHEET_SQL = f"""
WITH {CHOSEN_CTE}
SELECT c.path, c.side, c.sheet_idx, s.sheet_name FROM chosen c JOIN sheets s USING (path, sheet_idx)"""

DETECT_HEADER_SQL = f"WITH {HEADER_CTE}\nSELECT path, header_row_idx FROM header"

DROP_EMPTY_COLUMNS_SQL = f"WITH {KEPT_CTE}\nSELECT path, position, header FROM kept"

MAP_FINANCE_COLUMNS_SQL = f"""
WITH {ROLES_CTE}
SELECT path, document_pos, amount_pos, date_pos, series_pos FROM roles WHERE side = 'finance'"""

MAP_RECEIPT_COLUMNS_SQL = f"""
WITH {ROLES_CTE}
SELECT path, document_pos, amount_pos, date_pos, series_pos FROM roles WHERE side = 'receipt'"""

CHECK_REQUIRED_COLUMNS_SQL = f"""
WITH {REPORT_CTE}
SELECT path, side, len(missing) = 0 AS accepted, missing, available FROM report"""

LINES_CTE = REPORT_CTE + f""",
plan AS (
  SELECT m.path, m.side, m.branch, m.period, c.sheet_idx, h.header_row_idx,
         r.document_pos, r.amount_pos, r.date_pos, r.series_pos
  FROM ledger_files m JOIN report p USING (path) JOIN chosen c USING (path)
       JOIN header h USING (path) JOIN roles r USING (path)
  WHERE len(p.missing) = 0),
cells AS (
  SELECT p.path, p.side, p.branch, p.period, s.row_idx,
         s.cells[p.document_pos + 1] AS d, s.cells[p.series_pos + 1] AS sr,
         s.cells[p.amount_pos + 1] AS a, s.cells[p.date_pos + 1] AS t
  FROM sheet_rows s JOIN plan p ON s.path = p.path AND s.sheet_idx = p.sheet_idx
  WHERE s.row_idx > p.header_row_idx),
lines AS (
  SELECT path, side, branch, period, row_idx, {document_sql('d')} AS document,
         {series_sql('sr')} AS series, {amount_sql('a')} AS amount, {date_sql('t')} AS posted_at
  FROM cells WHERE d IS NOT NULL),
scope_status AS (
  SELECT m.branch, m.period,
         count(*) FILTER (WHERE m.side = 'finance') AS finance_files,
         count(*) FILTER (WHERE m.side = 'receipt') AS receipt_files,
         count(*) FILTER (WHERE len(r.missing) > 0) AS rejected_files
  FROM ledger_files m JOIN report r USING (path) GROUP BY ALL)"""

INGEST_LEDGERS_SQL = f"WITH {LINES_CTE}\nSELECT * FROM lines"

MISSING_SIDE_SCOPES_SQL = f"""
WITH {LINES_CTE}
SELECT branch, period, finance_files, receipt_files, rejected_files,
       CASE WHEN finance_files = 0 THEN 'NO_FINANCE' WHEN receipt_files = 0 THEN 'NO_RECEIPT'
            ELSE 'REJECTED_FILE' END AS reason
FROM scope_status WHERE finance_files = 0 OR receipt_files = 0 OR rejected_files > 0"""

_ELIGIBLE = ("(SELECT branch, period FROM scope_status WHERE finance_files > 0 "
             "AND receipt_files > 0 AND rejected_files = 0)")

RECONCILE_WORKBOOKS_SQL = f"""
WITH {LINES_CTE},
{matched_cte(
    f"SELECT * FROM lines WHERE side = 'finance' AND (branch, period) IN {_ELIGIBLE}",
    f"SELECT * FROM lines WHERE side = 'receipt' AND (branch, period) IN {_ELIGIBLE}")}
SELECT * FROM matched"""

# Decoding the uploaded files must give the grids of the readable ones.
INGEST_WORKBOOKS_SQL = """
SELECT s.path, s.sheet_idx, s.sheet_name, s.row_idx, s.cells
FROM sheet_rows s JOIN workbook_files f USING (path)"""
