"""How filters work together: what each removes, alone and after the others.

The documents are counted once by the set of filters that they fail. All else
follows from these few cells: a walk through all sets of filters in Gray-code
order switches one filter on or off at a time, keeps for each cell the number of
active filters that it fails, and so always knows which documents survive. The
survivors of every set are kept, and a step of any filter order is the
difference between two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import ship_package
from ledgermatch.sources.scratch import materialize

#: A: few words, B: repeated words, C: capital letters, D: odd characters, E: copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 2
ODD_CHARACTERS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_INNER_BYTES = bytes(range(0x80, 0xC0))               # of characters that take several bytes
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits."""
    words = text.split()
    characters = len(text.translate(None, _INNER_BYTES))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_CAPITALS_PERCENT * characters) << 2
            | (len(text.translate(None, ODD_CHARACTERS)) < len(text)) << 3)


def survivors_of_every_set(cells: np.ndarray) -> np.ndarray:
    """``cells[m]`` counts the documents that fail exactly the filters in ``m``; row ``s`` of
    the result counts those that fail none of the filters in ``s``."""
    failing, active = np.zeros(len(cells), int), 0
    survivors = cells.sum(0)
    states = np.zeros_like(cells)
    states[0] = survivors
    for step in range(1, len(cells)):
        toggled = step & -step                         # the filter in which this set differs from the last
        active ^= toggled
        hit = (np.arange(len(cells)) & toggled) > 0
        if active & toggled:
            survivors = survivors - cells[hit & (failing == 0)].sum(0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            survivors = survivors + cells[hit & (failing == 0)].sum(0)
        states[active] = survivors
    return states


def steps_of_every_order(cells: np.ndarray, filters: str) -> list[tuple]:
    """Order, step and ``COUNTS`` for each step of each order; the columns of ``cells`` are
    all documents, the good ones and the toxic ones."""
    states = survivors_of_every_set(cells)
    sets = np.arange(len(cells))
    rows, shares = [], dict.fromkeys(filters, 0)
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << filters.index(name)
            after = before | own
            removed, good, toxic = (states[before] - states[after]).tolist()
            failing = int(cells[(sets & own) > 0, 0].sum())
            shares[name] += removed
            rows.append(("".join(order), step, int(states[after][0]), removed, failing - removed, int(cells[own, 0]), good, toxic))
            before = after
    return [(*row, shares[row[0][row[1] - 1]]) for row in rows]


def audit_failures(counted: DataFrame, filters: str) -> DataFrame:
    """The steps of every filter order for every ``part``.

    ``counted`` has ``part``, ``failed`` (a bit for each of ``filters``) and the number of such
    documents as ``docs``, ``good`` and ``toxic``, in one or several rows.
    """
    ship_package(counted.sparkSession)

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((1 << len(filters), 3), np.int64)
        np.add.at(cells, rows["failed"].to_numpy(), rows[["docs", "good", "toxic"]].to_numpy(np.int64))
        steps = pd.DataFrame(steps_of_every_order(cells, filters), columns=["filter_order", "step", *COUNTS])
        return steps.assign(part=rows["part"].iloc[0])[["part", "filter_order", "step", *COUNTS]]

    cells = counted.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic")))
    return cells.groupBy("part").applyInPandas(
        walk, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of ``FILTERS`` removes from each source, at every step of every order.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``; other columns are not read. One row for each ``part`` (a source; '' for
    null), ``filter_order`` and ``step`` with the documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing no
    other filter), ``good_lost`` and ``toxic_lost`` (removed with such a label) and ``shapley``
    (removed by the filter, summed over all orders).

    A null text is empty. A text is a copy when a smaller id has the same text, a null
    id being the largest; of rows that repeat id and text, one is no copy. Repeated
    labels of an id count as one, set if any is. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed = pa.array([text_failures(t.as_py()) for t in batch.column("text")], pa.int32())
            yield pa.record_batch([*batch.columns[:-1], failed], ["doc_id", "part", "digest", "failed"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    judged = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"),
                         F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")
                         ).mapInArrow(judge, "doc_id long, part string, digest binary, failed int")
    known = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = materialize(judged.join(known, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "part", "digest", "failed", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))), "filter-audit")

    # Every document counts as a copy, and the first of each text is taken back: so
    # no document has to be joined with its copies, however many there are.
    copied = 1 << FILTERS.index("E")
    counts = [F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    everyone = rows.groupBy("part", "failed").agg(*counts)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "failed", "good", "toxic")).alias("first")
    firsts = rows.groupBy("digest").agg(first).select("first.*").groupBy("part", "failed").agg(*counts)
    moved = everyone.select("part", (F.col("failed") + copied).alias("failed"), "docs", "good", "toxic").unionByName(
        firsts.select("part", (F.col("failed") + copied).alias("failed"), *((-F.col(c)).alias(c) for c in ("docs", "good", "toxic"))))
    return audit_failures(moved.unionByName(firsts), FILTERS)
