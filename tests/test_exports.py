"""Exports: workbooks decode back to the ranked report, delimited text reads
back to the same rows, and the archive never overwrites."""

import datetime as dt
import os
import tempfile
from decimal import Decimal


from ledgermatch.operators import export
from ledgermatch.plans import exports, ledgers
from ledgermatch.sources.archive import archive_uploads
from ledgermatch.sources.workbooks import decode_workbooks, read_workbook_files, unreadable_workbooks, workbooks_by_group
from ledgermatch.sources.xlsx import decode_workbook, encode_workbook


def test_divergence_workbooks_round_trip(spark, sf_small):
    books = exports.export_divergences(spark, sf_small).collect()
    ranked = ledgers.rank_divergences(spark, sf_small).collect()
    scopes = {(r.branch, r.period) for r in ranked}
    assert {(b.branch, b.period) for b in books} == scopes
    for book in books:
        rows = [cells for _, name, _, cells in decode_workbook(bytes(book.content))]
        assert rows[0] == list(export.DIVERGENCE_HEADERS)
        expected = [r for r in ranked if (r.branch, r.period) == (book.branch, book.period)]
        assert book.rows == len(expected) == len(rows) - 1
        for cells, r in zip(rows[1:], expected):
            assert cells[0] == r.document and cells[2] == r.match_key
            assert Decimal(cells[7]) == r.difference
            assert cells[8] == r.outcome
            if r.finance_date is not None:
                assert cells[3] == r.finance_date.strftime("%Y-%m-%d %H:%M:%S")


def test_stored_divergence_workbooks(spark, sf_small):
    books = exports.export_stored_divergences(spark, sf_small)
    first = books.orderBy("run_id").first()
    rows = [cells for _, _, _, cells in decode_workbook(bytes(first.content))]
    assert rows[0][0] == "ID" and len(rows) - 1 == first.rows
    assert all(c[7].startswith("R$ ") for c in rows[1:])


def test_csv_export_reads_back(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="csv-")
    back = exports.export_divergences_csv(spark, odd_dir, out_dir=os.path.join(out, "x"))
    ranked = ledgers.rank_divergences(spark, odd_dir).select(*back.columns)
    assert back.exceptAll(ranked).count() == 0 and ranked.exceptAll(back).count() == 0
    folders = [d for d in os.listdir(os.path.join(out, "x")) if d.startswith("branch=")]
    assert len(folders) == ranked.select("branch").distinct().count()


def test_workbook_folder_decodes(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    # Made-up workbook contents for the test.
    with open(os.path.join(folder, "a.xlsx"), "wb") as handle:
        handle.write(encode_workbook([("Capa", [["x"]]), ("Receb", [["Documento", None], ["1", "2"]])]))
    rows = decode_workbooks(read_workbook_files(spark, folder)).orderBy("sheet_idx", "row_idx")
    got = [(r.sheet_idx, r.sheet_name, r.row_idx, list(r.cells)) for r in rows.collect()]
    assert got == [(0, "Capa", 0, ["x"]), (1, "Receb", 0, ["Documento", None]),
                   (1, "Receb", 1, ["1", "2"])]


def test_archive_never_overwrites(spark):
    # Made-up uploads for the test.
    archive = tempfile.mkdtemp(prefix="archive-")
    at = dt.datetime(2026, 8, 1, 9, 0, tzinfo=dt.timezone.utc)
    schema = "path string, side string, branch string, period string, uploaded_at timestamp, content binary"
    first = spark.createDataFrame([("tmp/a:b?.xlsx", "finance", "101", "07/2026", at, b"1"),
                                   ("x/a_b_.xlsx", "finance", "101", "07/2026", at, b"2"),
                                   ("c.xlsx", "receipt", "101", " 07\\2026 ", at, b"3")], schema)
    report = {r.path: (r.archive_path, r.collision) for r in archive_uploads(spark, first, archive).collect()}
    assert report["tmp/a:b?.xlsx"] == ("101/07-2026/financeiro/20260801_090000_a_b_.xlsx", True)
    assert report["x/a_b_.xlsx"][1] is True
    assert report["c.xlsx"] == ("101/07-2026/recebimento/20260801_090000_c.xlsx", False)
    again = {r.path: r.collision for r in archive_uploads(spark, first, archive).collect()}
    assert again["c.xlsx"] is True
    stored = spark.read.parquet(os.path.join(archive, "objects"))
    assert [(r.archive_path, bytes(r.content)) for r in stored.collect()] == [
        ("101/07-2026/recebimento/20260801_090000_c.xlsx", b"3")]


def test_stored_workbook_order(spark, sf_small):
    from ledgermatch.plans import history
    first = exports.export_stored_divergences(spark, sf_small).orderBy("run_id").first()
    rows = [cells for _, _, _, cells in decode_workbook(bytes(first.content))][1:]
    expected = history.stored_divergences(spark, sf_small, first.run_id).collect()
    assert [int(c[0]) for c in rows] == [r.divergence_id for r in expected]


def test_large_groups_fill_several_workbooks(spark, sf_small):
    ranked = ledgers.rank_divergences(spark, sf_small).cache()
    books = export.divergence_workbooks(ranked, part_rows=3).orderBy("branch", "period", "part").collect()
    found = [(b.branch, b.period, cells[2]) for b in books
             for cells in [c for *_, c in decode_workbook(bytes(b.content))][1:]]
    rows = ranked.orderBy("branch", "period", "position").collect()
    assert found == [(r.branch, r.period, r.match_key) for r in rows]
    assert max(b.rows for b in books) == 3
    assert len({b.file_name for b in books}) == len(books)


def test_many_small_groups_are_written_without_a_call_for_each(spark, capsys):
    # Made-up rows: 2,000 groups of two, one group without a name, a number too long for a double beside a missing one.
    long_number = 2**53 + 1
    rows = spark.range(4_000).selectExpr("nullif(string(id div 2), '7') as name", "id % 2 + 1 as position",
                                         f"if(id % 2 = 0, {long_number} + id, null) as number", "if(id % 2 = 0, double('NaN'), 0.5D) as share")
    books = workbooks_by_group(rows, ["name"], ["name", "number", "share"], ("Name", "Number", "Share"), "S",
                               lambda key: f"{key['name']}.xlsx")
    found = {b.name: (b.part, b.file_name, b.rows, [cells for *_, cells in decode_workbook(bytes(b.content))]) for b in books.collect()}
    names = [None if k == 7 else str(k) for k in range(2_000)]
    assert found == {n: (1, f"{n}.xlsx", 2, [["Name", "Number", "Share"], [n, str(long_number + 2 * k), None], [n, None, "0.5"]])
                     for k, n in enumerate(names)}
    books.explain()
    assert "FlatMapGroups" not in capsys.readouterr().out


def test_csv_keeps_blanks_quotes_and_line_breaks(spark, sf_small):
    # Made-up documents with the characters that delimited text can break on.
    odd = [" 123", "a\nb", 'say "x"', "back\\slash", "a,b", "", "trailing ", "\\", '"', "\\N", "null"]
    ranked = ledgers.rank_divergences(spark, sf_small)
    rows = spark.createDataFrame([tuple({**r.asDict(), "document": d}.values()) for r, d in zip(ranked.take(len(odd)), odd)],
                                 ranked.schema)
    back = export.write_divergences_csv(spark, rows, os.path.join(tempfile.mkdtemp(prefix="csv-"), "x"))
    assert sorted(r.document for r in back.collect()) == sorted(odd)


def test_csv_keeps_empty_and_odd_scope_names(spark, sf_small):
    # Made-up branch and period names that folder names can break on.
    names = ["", "%", "%a", "a/b", "007", " x ", "__HIVE_DEFAULT_PARTITION__x"]
    ranked = ledgers.rank_divergences(spark, sf_small)
    rows = spark.createDataFrame([tuple({**r.asDict(), "branch": n, "period": m, "finance_date": None}.values())
                                  for r, n, m in zip(ranked.take(len(names)), names, reversed(names))], ranked.schema)
    back = export.write_divergences_csv(spark, rows, os.path.join(tempfile.mkdtemp(prefix="csv-"), "x"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.select(*back.columns).collect()), key=str)


def test_damaged_uploads_are_reported_and_skipped(spark):
    # Made-up uploads: one good workbook and four files that are none.
    good = encode_workbook([("S", [["Documento", 12], ["1", 2.5]])])
    files = spark.createDataFrame([("a", good), ("b", good[:200]), ("c", b""), ("d", b"x;y\n1;2"), ("e", b"\xd0\xcf\x11\xe0")],
                                  "path string, content binary")
    assert [list(r.cells) for r in decode_workbooks(files).orderBy("row_idx").collect()] == [["Documento", "12"], ["1", "2.5"]]
    assert {r.path for r in unreadable_workbooks(files).collect()} == {"b", "c", "d", "e"}
