"""Workbook files as Spark jobs.

Decoding: ``binaryFile`` lists and reads a folder of uploads (one row per
file; a workbook is not splittable, so files are the unit of parallelism) and
``mapInPandas`` turns each file into its sheet rows, emitted in bounded
batches. Encoding: report rows are brought together and sorted by the file they
belong to, and ``mapInArrow`` writes one workbook after another, as most are
small and a call for each would cost more than the workbook. Rows are
numbered across the cluster first, and a group with more rows than a part holds
is cut into several workbooks by those numbers, so no task gets a whole large
group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.session import ship_package
from ledgermatch.sources.xlsx import MAX_SHEET_ROWS, UNREADABLE, decode_workbook, encode_workbook

#: Rows of one workbook: below a sheet's limit, and little enough for one task.
PART_ROWS = 200_000
SHEET_ROW_SCHEMA = "path string, sheet_idx int, sheet_name string, row_idx int, cells array<string>"
OUTPUT_BATCH_ROWS = 10_000
OUTPUT_BATCH_BOOKS = 16


def read_workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """``path, content`` of every workbook below ``folder``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder).select("path", "content"))


def _readable_rows(path: str, content: bytes):
    """The rows of a workbook, or one row with the reason why it cannot be read.

    The file is read twice: first for the width of its sheets and for damage, as a
    file that turns out to be damaged halfway gives no rows, then row by row. So a
    task holds some rows of a workbook, never all.
    """
    width: dict[int, int] = {}
    try:
        for sheet, _, _, cells in decode_workbook(content):
            width[sheet] = max(width.get(sheet, 0), len(cells))
    except UNREADABLE as problem:
        yield path, None, None, None, None, f"{type(problem).__name__}: {problem}"
        return
    for sheet, name, row, cells in decode_workbook(content):
        yield path, sheet, name, row, cells + [None] * (width[sheet] - len(cells)), None


def _decode_batches(batches):
    columns = ["path", "sheet_idx", "sheet_name", "row_idx", "cells", "problem"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for rows in batched(_readable_rows(path, bytes(content)), OUTPUT_BATCH_ROWS):
                yield pd.DataFrame(rows, columns=columns).astype({"sheet_idx": "Int32", "row_idx": "Int32"})


def decode_with_problems(files: DataFrame) -> DataFrame:
    """Sheet rows of every workbook in ``files`` (``path, content``) and, for a
    file that is not a readable workbook, one row with only its ``problem``."""
    ship_package(files.sparkSession)
    return files.select("path", "content").where("content is not null").mapInPandas(
        _decode_batches, SHEET_ROW_SCHEMA + ", problem string")


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Sheet rows (``path, sheet_idx, sheet_name, row_idx, cells``) of every
    readable workbook; empty cells are null. ``unreadable_workbooks`` tells
    which files are left out."""
    return decode_with_problems(files).where("problem is null").drop("problem")


def unreadable_workbooks(files: DataFrame) -> DataFrame:
    """``path, problem`` of every file that is not a readable workbook."""
    return decode_with_problems(files).where("problem is not null").select("path", "problem")


def ingest_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Sheet rows of every workbook file below a folder."""
    return decode_workbooks(read_workbook_files(spark, folder, pattern))


def workbooks_by_group(rows: DataFrame, group: Sequence[str], columns: Sequence[str],
                       headers: Sequence[str], sheet_name: str, file_name,
                       part_rows: int = PART_ROWS) -> DataFrame:
    """The rows of each ``group`` as workbooks: one sheet each, with a header line
    and up to ``part_rows`` rows by ``position`` (1, 2, ... in the group).
    ``file_name`` maps the group's key values (a dict) to a name; further parts
    end in ``_part2`` and so on. Returns the group columns plus ``part``,
    ``file_name``, ``rows`` and ``content``."""
    if part_rows >= MAX_SHEET_ROWS:
        raise ValueError(f"a sheet holds {MAX_SHEET_ROWS - 1} rows below its header")
    group = list(group)
    key_size = len(group) + 1
    out_schema = (", ".join(f"`{g}` {dict(rows.dtypes)[g]}" for g in group)
                  + ", part int, file_name string, rows long, content binary")

    def write(key: tuple, members: Iterable[tuple]) -> tuple:
        body = [[v if v == v else None for v in row[key_size:]] for row in members]      # no number: an empty cell
        name = file_name(dict(zip(group, key)))
        if key[-1] > 1:
            name = name.replace(".xlsx", f"_part{key[-1]}.xlsx")
        return *key, name, len(body), encode_workbook([(sheet_name, [headers, *body])])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([*list(first.schema)[:key_size], ("file_name", pa.string()), ("rows", pa.int64()),
                                ("content", pa.binary())])
            cells = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
            books = (write(key, members) for key, members in groupby(cells, itemgetter(slice(key_size))))
            for some in batched(books, OUTPUT_BATCH_BOOKS):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    ship_package(rows.sparkSession)
    part = (F.floor((F.col("position") - 1) / part_rows) + 1).cast("int")
    # Columns are named by place, as one may be both a key and a cell.
    keys = [f"key_{k}" for k in range(key_size)]
    cells = rows.select(*(F.col(g).alias(k) for g, k in zip([*group], keys)), part.alias(keys[-1]), F.col("position"),
                        *(F.col(c).alias(f"cell_{k}") for k, c in enumerate(columns)))
    return (cells.repartition(*keys).sortWithinPartitions(*keys, "position").drop("position")
            .mapInArrow(build, out_schema))
