"""Layout rules on small grids built here: sheet choice, header row, roles, acceptance."""


from ledgermatch.operators import workbook_layout as wb

# Made-up spreadsheet grids for the test.
HEADER_F = ["Título", "Série", "Valor Movto", "Dat Transac"]
ROW_F = ["000123", "1", "10.00", "2026-07-01"]


def grids(spark, files):
    """files: {path: (side, [(sheet_name, [rows])])}"""
    manifest, rows = [], []
    for path, (side, sheets) in files.items():
        manifest.append((path, side, "101", "07/2026"))
        for si, (name, sheet) in enumerate(sheets):
            for ri, cells in enumerate(sheet):
                rows.append((path, si, name, ri, cells))
    m = spark.createDataFrame(manifest, "path string, side string, branch string, period string")
    r = spark.createDataFrame(rows, "path string, sheet_idx int, sheet_name string, row_idx int, "
                                    "cells array<string>")
    return m, r


def plan_of(spark, files):
    m, r = grids(spark, files)
    plan = wb.file_plan(m, r)
    return m, r, plan


def by_path(df, col):
    return {row.path: row[col] for row in df.collect()}


def test_sheet_choice(spark):
    files = {"r.xlsx": ("receipt", [("Capa", [["x"]]), ("Recebimentos", [["x"]]), ("CE0403", [["x"]])]),
             "f.xlsx": ("finance", [("Capa", [["x"]]), ("Recebimentos", [["x"]])]),
             "r2.xlsx": ("receipt", [("A", [["x"]]), ("B", [["x"]])])}
    m, r = grids(spark, files)
    names = by_path(wb.select_sheet(m, r), "sheet_name")
    assert names == {"r.xlsx": "Recebimentos", "f.xlsx": "Capa", "r2.xlsx": "A"}


def test_header_rows(spark):
    banner = [["Linha %d" % i] for i in range(29)]
    files = {
        "two.xlsx": ("finance", [("P", [["Empresa X"], ["Data base 31/07"], HEADER_F, ROW_F])]),
        "banner.xlsx": ("finance", [("P", [["Relatório de títulos"], HEADER_F, ROW_F])]),
        "at29.xlsx": ("finance", [("P", banner + [HEADER_F, ROW_F])]),
        "at30.xlsx": ("finance", [("P", banner + [["Linha 29"], HEADER_F, ROW_F])]),
    }
    m, r, plan = plan_of(spark, files)
    header = by_path(plan["located"], "header_row_idx")
    assert header == {"two.xlsx": 2, "banner.xlsx": 0, "at29.xlsx": 29, "at30.xlsx": 0}
    accepted = by_path(plan["report"], "accepted")
    assert accepted["two.xlsx"] and accepted["at29.xlsx"]
    assert not accepted["banner.xlsx"] and not accepted["at30.xlsx"]


def test_roles_and_acceptance(spark):
    files = {
        "f1.xlsx": ("finance", [("P", [["Título", "Valor Original", "Valor Movto", "Data Emissão",
                                        "Dat Transac"], ["1", "2", "3", "2026-07-01", "2026-07-02"]])]),
        "f2.xlsx": ("finance", [("P", [["Título", "Valor", "Data Valor"], ["1", "2", "2026-07-01"]])]),
        "r1.xlsx": ("receipt", [("Receb", [["Documento", "Tipo Documento", "Crédito", "Data Trans"],
                                           ["1", "NF", "3", "2026-07-01"]])]),
        "r2.xlsx": ("receipt", [("Receb", [["Documento", "Crédito", "Dat Transac"],
                                           ["1", "3", "2026-07-01"]])]),
        "noseries.xlsx": ("finance", [("P", [HEADER_F, ["1", None, "2", "2026-07-01"]])]),
        "nodate.xlsx": ("finance", [("P", [HEADER_F, ["1", "1", "2", None]])]),
    }
    m, r, plan = plan_of(spark, files)
    roles = {row.path: (row.document_pos, row.amount_pos, row.date_pos, row.series_pos)
             for row in plan["roles"].collect()}
    assert roles["f1.xlsx"] == (0, 2, 4, None)
    assert roles["f2.xlsx"] == (0, 1, 2, None)
    assert roles["r1.xlsx"][0] == 1
    report = {row.path: (row.accepted, list(row.missing), list(row.available))
              for row in plan["report"].collect()}
    assert report["r2.xlsx"] == (False, ["date"], ["Documento", "Crédito", "Dat Transac"])
    assert report["noseries.xlsx"][0] is True
    assert report["nodate.xlsx"] == (False, ["date"], ["Título", "Série", "Valor Movto"])
    lines = wb.ingest_ledgers(m, r, plan).where("path = 'noseries.xlsx'").collect()
    assert [(x.document, x.series) for x in lines] == [("1", "")]


def test_file_without_rows_is_rejected(spark):
    m, r = grids(spark, {"a.xlsx": ("finance", [("P", [HEADER_F, ROW_F])])})
    m = m.unionByName(spark.createDataFrame([("ghost.xlsx", "receipt", "101", "07/2026")], m.schema))
    report = {row.path: (row.accepted, list(row.missing), list(row.available))
              for row in wb.file_plan(m, r)["report"].collect()}
    assert report["ghost.xlsx"] == (False, ["document", "amount", "date"], [])
    held = wb.missing_side_scopes(m, wb.file_plan(m, r)["report"]).collect()
    assert [(h.reason, h.rejected_files) for h in held] == [("REJECTED_FILE", 1)]


def test_role_overrides(spark):
    files = {"r.xlsx": ("receipt", [("Receb", [["Documento", "Tipo Documento", "Crédito", "Data Trans"],
                                               ["0042", "NF", "3", "2026-07-01"]])])}
    m, r = grids(spark, files)
    detected = wb.file_plan(m, r)
    assert [x.document for x in wb.ingest_ledgers(m, r, detected).collect()] == ["NF"]
    pins = spark.createDataFrame([("r.xlsx", "document", 0)], "path string, role string, position int")
    pinned = wb.file_plan(m, r, pins)
    assert [x.document for x in wb.ingest_ledgers(m, r, pinned).collect()] == ["42"]


def test_kept_columns_of_wide_and_ragged_sheets(spark):
    wide = [["h%d" % k for k in range(130)], ["x" if k in (0, 63, 64, 129) else None for k in range(130)], [], ["", None, ""]]
    m, r, plan = plan_of(spark, {"w.xlsx": ("finance", [("P", [["Título"], *wide])])})
    kept = {row.position: row.header for row in plan["kept"].collect()}
    assert kept == {k: None for k in range(130)} | {0: "Título"}
    m, r, plan = plan_of(spark, {"w.xlsx": ("finance", [("P", [["Título", *wide[0][1:]], *wide[1:]])])})
    kept = {row.position: row.header for row in plan["kept"].collect()}
    assert kept == {0: "Título", 2: "h2", 63: "h63", 64: "h64", 129: "h129"}
