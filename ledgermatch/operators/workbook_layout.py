"""Reading loosely formatted ledger workbooks from their decoded grids.

Input is a manifest of uploaded workbooks (``path, side, branch, period``)
and the decoded sheet rows (``path, sheet_idx, sheet_name, row_idx, cells``).
Every step is a set-based job over all files at once: the per-file decisions
(which sheet, which header row, which columns carry which role) are small
per-file tables computed with aggregations, and the data rows are then read
with ``get(cells, position)`` in one pass. Nothing loops over files on the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.normalize import (
    coerce_amount, coerce_date, normalize_document, normalize_series, strip_blanks)
from ledgermatch.sources.scratch import materialize

# Sheet names that mark the receipts data sheet (lower-cased substrings).
RECEIPT_SHEET_MARKERS = ("ce0403", "receb")

# Header detection keywords: any one of the first list in row 0 makes it the
# header; otherwise the first of rows 0-29 with two different words of the
# second list is.
HEADER_WORDS = ("título", "titulo", "documento", "valor", "crédito", "credito")
HEADER_HINT_WORDS = HEADER_WORDS + ("data", "série", "serie")
HEADER_SEARCH_ROWS = 30

# Header keywords of each column role, per side.
FINANCE_DOCUMENT_WORDS = ("título", "titulo", "title")
RECEIPT_DOCUMENT_WORDS = ("documento",)
RECEIPT_AMOUNT_WORDS = ("crédito", "credito")
FINANCE_DATE_WORDS = ("dat transac", "data transac", "dat_transac")
RECEIPT_DATE_WORDS = ("data trans", "data_trans")
SERIES_WORDS = ("série", "serie", "series")

REQUIRED_ROLES = ("document", "amount", "date")


def _any_of(text: Column, words) -> Column:
    hit = F.lit(False)
    for w in words:
        hit = hit | text.contains(w)
    return hit


def _count_of(text: Column, words) -> Column:
    total = F.lit(0)
    for w in words:
        total = total + text.contains(w).cast("int")
    return total


def row_text(cells: Column | str = "cells") -> Column:
    """A row's non-null cells, each trimmed and lower-cased, joined by ' | '."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    kept = F.filter(cells, lambda x: x.isNotNull())
    return F.array_join(F.transform(kept, lambda x: F.lower(strip_blanks(x))), " | ")


def sheet_summary(sheet_rows: DataFrame) -> DataFrame:
    """One row per sheet with its header candidates, in a single aggregation
    (grouping keys only plus numeric aggregates, so it combines map-side). Cells
    are read of the first rows only; the others just say that their sheet exists."""
    sheet = ["path", "sheet_idx", "sheet_name"]
    row, text = F.col("row_idx"), F.col("_text")
    first = sheet_rows.where(row < HEADER_SEARCH_ROWS).select(*sheet, "row_idx", row_text("cells").alias("_text"))
    judged = first.select(
        *sheet, F.when(row == 0, _any_of(text, HEADER_WORDS)).alias("_row0"),
        F.when(_count_of(text, HEADER_HINT_WORDS) >= 2, row).alias("_hinted"))
    others = sheet_rows.where(row >= HEADER_SEARCH_ROWS).select(*sheet)
    return judged.unionByName(others, allowMissingColumns=True).groupBy(*sheet).agg(
        F.max("_row0").alias("_row0"), F.min("_hinted").alias("_hinted"))


def locate_sheets(manifest: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Per manifest file with decoded rows: the chosen sheet (the first sheet
    for finance; for receipts the first sheet whose lower-cased name holds a
    receipts marker, else the first sheet) and its header row (0 when row 0
    holds a header word; otherwise the first of rows 0-29 with two different
    hint words; otherwise 0)."""
    sheets = sheet_summary(sheet_rows)
    marked = _any_of(F.lower(F.col("sheet_name")), RECEIPT_SHEET_MARKERS)
    per_path = sheets.groupBy("path").agg(
        F.min("sheet_idx").alias("_first"),
        F.min(F.when(marked, F.col("sheet_idx"))).alias("_marked"))
    chosen = (manifest.select("path", "side").join(per_path, "path")
              .select("path", "side",
                      F.when(F.col("side") == "receipt", F.coalesce("_marked", "_first"))
                      .otherwise(F.col("_first")).alias("sheet_idx")))
    header = F.when(F.coalesce("_row0", F.lit(False)), F.lit(0)).otherwise(
        F.coalesce("_hinted", F.lit(0)))
    return chosen.join(sheets, ["path", "sheet_idx"]).select(
        "path", "side", "sheet_idx", "sheet_name", header.cast("int").alias("header_row_idx"))


def select_sheet(manifest: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The chosen sheet of each file."""
    return locate_sheets(manifest, sheet_rows).select("path", "side", "sheet_idx", "sheet_name")


def detect_header(manifest: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The header row of each file's chosen sheet."""
    return locate_sheets(manifest, sheet_rows).select("path", "header_row_idx")


def drop_empty_columns(located: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Column positions with at least one value below the header, with the
    header cell of each (null when absent)."""
    rows = sheet_rows.join(located.select("path", "sheet_idx", "header_row_idx"),
                           ["path", "sheet_idx"])
    # Filled positions are bits, 64 columns to a number, so that rows combine
    # before anything is shuffled and no cell becomes a row.
    blocks = F.sequence(F.lit(0), F.floor((F.size("cells") - 1) / 64).cast("int"))
    below = rows.where((F.col("row_idx") > F.col("header_row_idx")) & (F.size("cells") > 0)).select(
        "path", "cells", F.explode(blocks).alias("block"))
    bits = F.transform(F.slice("cells", F.col("block") * 64 + 1, F.lit(64)),
                       lambda cell, k: F.when(cell.isNotNull(), F.call_function("shiftleft", F.lit(1).cast("long"), k))
                       .otherwise(F.lit(0).cast("long")))
    filled = below.groupBy("path", "block").agg(
        F.bit_or(F.aggregate(bits, F.lit(0).cast("long"), lambda all_bits, bit: all_bits.bitwiseOR(bit))).alias("bits"))
    position = F.explode(F.filter(F.sequence(F.lit(0), F.lit(63)), lambda k: F.call_function("getbit", F.col("bits"), k) == 1))
    filled = filled.select("path", "block", position.alias("k")).select("path", (F.col("block") * 64 + F.col("k")).alias("position"))
    header_cells = rows.where(F.col("row_idx") == F.col("header_row_idx")).select(
        "path", F.col("cells").alias("_header_cells"))
    return (filled.join(header_cells, "path", "left")
            .select("path", F.col("position").cast("int").alias("position"),
                    F.get(F.col("_header_cells"), F.col("position")).alias("header")))


def map_columns(kept: DataFrame, chosen: DataFrame) -> DataFrame:
    """Role positions per file from its kept headers, walking columns left to
    right with each side's keyword rules:

    1. document words: document (a later column replaces it);
    2. amount words: amount (replaces);
    3. 'valor' while amount is unset: amount; otherwise the column goes on;
    4. transaction-date words: date (replaces);
    5. 'data': date if unset, and nothing else;
    6. series words: series (replaces).

    Rule 3 fires for at most one column: the first one that could carry an
    amount, when that column has no amount words of its own. That makes the
    walk expressible as two aggregations per file.
    """
    h = F.lower(strip_blanks(F.coalesce(F.col("header"), F.lit(""))))
    finance = F.col("side") == "finance"
    r1 = F.when(finance, _any_of(h, FINANCE_DOCUMENT_WORDS)).otherwise(
        _any_of(h, RECEIPT_DOCUMENT_WORDS))
    r2 = ~r1 & F.when(finance, h.contains("valor") & h.contains("movto")).otherwise(
        _any_of(h, RECEIPT_AMOUNT_WORDS))
    valor = ~r1 & ~r2 & h.contains("valor")
    columns = kept.join(chosen.select("path", "side"), "path").select(
        "path", "side", "position", "header", h.alias("h"), r1.alias("r1"), r2.alias("r2"),
        valor.alias("valor"))
    per_file = Window.partitionBy("path")
    columns = columns.withColumn(
        "_first_amount",
        F.min(F.when(F.col("r2") | F.col("valor"), F.col("position"))).over(per_file))
    takes_amount = F.col("valor") & (F.col("position") == F.col("_first_amount"))
    reaches_date = ~F.col("r1") & ~F.col("r2") & ~F.coalesce(takes_amount, F.lit(False))
    hv = F.col("h")
    date_words = F.when(F.col("side") == "finance", _any_of(hv, FINANCE_DATE_WORDS)).otherwise(
        _any_of(hv, RECEIPT_DATE_WORDS))
    r4 = reaches_date & date_words
    r5 = reaches_date & ~date_words & hv.contains("data")
    r6 = reaches_date & ~date_words & ~hv.contains("data") & _any_of(hv, SERIES_WORDS)
    pos = F.col("position")
    roles = columns.groupBy("path").agg(
        F.max(F.when(F.col("r1"), pos)).alias("document_pos"),
        F.coalesce(F.max(F.when(F.col("r2"), pos)), F.min(F.when(takes_amount, pos)))
        .alias("amount_pos"),
        F.coalesce(F.max(F.when(r4, pos)), F.min(F.when(r5, pos))).alias("date_pos"),
        F.max(F.when(r6, pos)).alias("series_pos"),
        F.array_sort(F.collect_list(F.struct("position", "header"))).alias("_columns"))
    return (chosen.select("path", "side").join(roles, "path", "left")
            .select("path", "side",
                    *[F.col(c).cast("int").alias(c)
                      for c in ("document_pos", "amount_pos", "date_pos", "series_pos")],
                    F.coalesce(F.transform("_columns", lambda c: F.coalesce(c["header"], F.lit(""))),
                               F.array().cast("array<string>")).alias("available")))


def check_required_columns(manifest: DataFrame, roles: DataFrame) -> DataFrame:
    """Accept a file when document, amount and date columns were found; the
    report lists the missing roles and the available (kept) headers in
    column order. A file without decoded rows misses all three."""
    return _checked(manifest, roles).select("path", "side", "accepted", "missing", "available")


def _checked(manifest: DataFrame, roles: DataFrame) -> DataFrame:
    """The acceptance report with the role positions kept alongside."""
    checked = manifest.select("path", "side", "branch", "period").join(
        roles.drop("side"), "path", "left")
    missing = F.array_compact(F.array(
        *[F.when(F.col(f"{role}_pos").isNull(), F.lit(role)) for role in REQUIRED_ROLES]))
    available = F.coalesce(F.col("available"), F.array().cast("array<string>"))
    return checked.select("path", "side", "branch", "period", "document_pos", "amount_pos",
                          "date_pos", "series_pos", (F.size(missing) == 0).alias("accepted"),
                          missing.alias("missing"), available.alias("available"))


ROLES = ("document", "amount", "date", "series")


def apply_role_overrides(roles: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Replace detected role positions with explicit ones.

    ``overrides`` holds ``path, role, position`` (role one of document,
    amount, date, series; 0-based position), for files whose headers mislead
    the keyword rules. Other roles and files keep what was detected.
    """
    if overrides is None:
        return roles
    pinned = overrides.groupBy("path").agg(*[
        F.max(F.when(F.col("role") == role, F.col("position"))).cast("int").alias(f"_{role}")
        for role in ROLES])
    with_pins = roles.join(pinned, "path", "left")
    return with_pins.select(
        "path", "side",
        *[F.coalesce(f"_{role}", f"{role}_pos").alias(f"{role}_pos") for role in ROLES],
        "available")


def file_plan(manifest: DataFrame, sheet_rows: DataFrame,
              role_overrides: DataFrame | None = None) -> dict[str, DataFrame]:
    """All per-file decisions, each a small table keyed by path (per file, or
    per file and column). The decoded rows are read twice: once for sheets
    and headers, once for the non-empty columns. Tables used by several later
    steps are written once and read back."""
    located = materialize(locate_sheets(manifest, sheet_rows))
    kept = drop_empty_columns(located, sheet_rows)
    roles = apply_role_overrides(map_columns(kept, located), role_overrides)
    files = materialize(_checked(manifest, roles).join(located.drop("side"), "path", "left"))
    return {"located": located, "kept": kept,
            "roles": files.where(F.col("sheet_idx").isNotNull()).select(
                "path", "side", "document_pos", "amount_pos", "date_pos", "series_pos"),
            "report": files.select("path", "side", "accepted", "missing", "available"),
            "files": files}


def ingest_ledgers(manifest: DataFrame, sheet_rows: DataFrame, plan: dict | None = None
                   ) -> DataFrame:
    """Prepared ledger lines of every accepted file: rows below the header of
    its chosen sheet whose document cell is not null, read by role position
    and cleaned with the ledger rules."""
    plan = plan or file_plan(manifest, sheet_rows)
    per_file = plan["files"].where(F.col("accepted")).select(
        "path", "side", "branch", "period", "sheet_idx", "header_row_idx", "document_pos",
        "amount_pos", "date_pos", "series_pos")
    rows = sheet_rows.join(per_file, ["path", "sheet_idx"]).where(
        F.col("row_idx") > F.col("header_row_idx"))
    cells = F.col("cells")
    document = F.get(cells, F.col("document_pos"))
    return rows.where(document.isNotNull()).select(
        "path", "side", "branch", "period", "row_idx",
        normalize_document(document).alias("document"),
        normalize_series(F.get(cells, F.col("series_pos"))).alias("series"),
        coerce_amount(F.get(cells, F.col("amount_pos"))).alias("amount"),
        coerce_date(F.get(cells, F.col("date_pos"))).alias("posted_at"))


def scope_status(manifest: DataFrame, report: DataFrame) -> DataFrame:
    """Per (branch, period) of the manifest: files per side and rejected files."""
    files = manifest.select("path", "side", "branch", "period").join(
        report.select("path", "accepted"), "path", "left")
    return files.groupBy("branch", "period").agg(
        F.count_if(F.col("side") == "finance").alias("finance_files"),
        F.count_if(F.col("side") == "receipt").alias("receipt_files"),
        F.count_if(~F.coalesce(F.col("accepted"), F.lit(False))).alias("rejected_files"))


def missing_side_scopes(manifest: DataFrame, report: DataFrame) -> DataFrame:
    """Scopes held back: no finance file, no receipt file, or a rejected file."""
    status = scope_status(manifest, report)
    reason = (F.when(F.col("finance_files") == 0, F.lit("NO_FINANCE"))
              .when(F.col("receipt_files") == 0, F.lit("NO_RECEIPT"))
              .when(F.col("rejected_files") > 0, F.lit("REJECTED_FILE")))
    return status.where(reason.isNotNull()).select(
        "branch", "period", "finance_files", "receipt_files", "rejected_files",
        reason.alias("reason"))


def reconcilable_scopes(manifest: DataFrame, report: DataFrame) -> DataFrame:
    """Scopes with both sides and no rejected file."""
    status = scope_status(manifest, report)
    return status.where((F.col("finance_files") > 0) & (F.col("receipt_files") > 0)
                        & (F.col("rejected_files") == 0)).select("branch", "period")
