"""Mixing sources to target weights with a curriculum.

Each source gets a share of the words to train on, and a schedule that says how
much of that share falls at which time of the training. The documents of a
source are laid end to end in random order, as often as its share needs them.
The integral of the schedule is the number of words that the training has asked
of the source by then; inverted, it tells for every document the time at which
its turn comes. Sorted by that time, the documents are the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.sources.scratch import materialize

#: Rows of a source that one task lays end to end.
SLICE_ROWS = 200_000


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words to take from each source: ``share`` times all words, dealt by weight, but at
    most ``most`` times a source's size. What a source cannot take goes to the others."""
    targets, left, rest = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while left:
        unit = rest / sum(weights[k] for k in left)
        full = {k for k in left if unit * weights[k] > most * sizes[k]}
        for k in full or left:
            targets[k] = most * sizes[k] if full else unit * weights[k]
        rest -= sum(targets[k] for k in full)
        left = left - full if full else set()
    return targets


def demand_pieces(schedule: Sequence[float]) -> list[tuple]:
    """A schedule, given by its heights at evenly spaced times from 0 to 1 and straight in
    between, cut at these times: start, height, slope and the share asked for before."""
    steps = len(schedule) - 1
    area = sum(schedule[:-1]) / 2 + sum(schedule[1:]) / 2
    heights, asked, pieces = [h * steps / area for h in schedule], 0.0, []
    for k in range(steps):
        pieces.append((k / steps, heights[k], (heights[k + 1] - heights[k]) * steps, asked))
        asked += (heights[k] + heights[k + 1]) / 2 / steps
    return pieces


def time_of(share: Column, pieces: Column) -> Column:
    """When a source has been asked for this share of its words."""
    piece = F.element_at(F.filter(pieces, lambda p: p["asked"] <= share), -1)
    rest = share - piece["asked"]
    root = F.sqrt(F.greatest(piece["height"] * piece["height"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    return piece["start"] + F.when(rest > 0, 2 * rest / (piece["height"] + root)).otherwise(0.0)


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), schedules: Sequence[Sequence[float]] = ((1, 1),),
             share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """How much of each document to train on, and when.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are not read.
    ``weights`` and ``schedules`` belong to the sources in code-point order, null
    last, and repeat when there are more sources. A schedule's heights are not
    negative and not all zero.

    One row per row of ``docs``, in the order of first use: ``doc_id``, ``source``,
    ``size`` (its words; 0 for a null text), ``source_size``, ``target`` (words to take
    from its source), ``taken`` (words taken from it) and ``uses``, an array of
    ``position`` (0 at the start of the training, 1 at its end) and ``words``. A source's
    last document may be cut, so that the source meets its target to the word. Documents
    without words have no use and come last. Repeated rows are used like different
    documents. An empty table gives an empty result.

    The driver holds one row per source.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    sized = materialize(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("size"),
        key.alias("_key")), "mix")
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = source_targets([r["size"] for r in found], [weights[k % len(weights)] for k in range(len(found))], share, most)
    plans = [(r.source, r["size"], t, 1 + r.n // SLICE_ROWS, demand_pieces(schedules[k % len(schedules)]))
             for k, (r, t) in enumerate(zip(found, targets))]
    sources = spark.createDataFrame(plans, "_source string, source_size long, target double, _slices int, "
                                    "_pieces array<struct<start: double, height: double, slope: double, asked: double>>")

    # Slices follow the random order, so the words before a document are those of
    # the earlier slices and of the earlier documents in its own.
    place = F.col("_key") / float(1 << 64) + 0.5
    dealt = (sized.join(sources.select("_source", "_slices"), F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_slice", F.floor(place * F.col("_slices")).cast("int")).drop("_source", "_slices"))
    earlier = Window.partitionBy("_of").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(F.col("source").alias("_of"), F.col("_slice").alias("_at")).agg(F.sum("size").alias("_words"))
              .select("_of", "_at", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before")))
    own = Window.partitionBy("source", "_slice").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = (dealt.withColumn("_within", F.coalesce(F.sum("size").over(own), F.lit(0)))
            .join(before, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_at")))
            .join(sources, F.col("source").eqNullSafe(F.col("_source"))))

    def use(lap: Column) -> Column:
        start = lap * F.col("source_size") + F.col("_before") + F.col("_within")
        words = F.least(F.col("size"), F.round("target").cast("long") - start)
        return F.struct(time_of(F.least(F.try_divide(start, F.col("target")), F.lit(1.0)), F.col("_pieces")).alias("position"), words.alias("words"))

    laps = F.sequence(F.lit(0).cast("long"), F.ceil(F.try_divide("target", "source_size")) - 1)
    uses = F.when(F.col("size") > 0, F.filter(F.transform(laps, use), lambda u: u["words"] > 0))
    planned = laid.withColumn("uses", F.coalesce(uses, F.array().cast("array<struct<position: double, words: bigint>>")))
    return (planned.withColumn("taken", F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"]))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "uses")
            .orderBy(F.get("uses", F.lit(0))["position"].asc_nulls_last(), "doc_id"))


def training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs``, once per use, sorted by ``position``; of each the first ``words``
    words are meant. Rows with a null id are left out, and ids must not repeat."""
    uses = plan.select(F.col("doc_id").alias("_id"), F.inline("uses"))
    return docs.join(uses, F.col("doc_id") == F.col("_id")).drop("_id").orderBy("position", "doc_id")
