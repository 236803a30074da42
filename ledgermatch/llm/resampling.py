"""Choosing the documents that look most like a target collection.

Every document is a bag of word runs, hashed into buckets. A bucket's gain says
how much more often the target collection uses it than the documents do; the
gains lie in one array, and a document's weight is the sum over its runs. Adding
Gumbel noise to the weights and taking the highest scores draws documents
without replacement, with chances that follow their weights (Xie and others,
"Data Selection for Language Models via Importance Resampling", 2023).

The cutoff is found without sorting the documents: every partition reports the
median of the scores that are still possible, and the median of these medians,
weighted by how many scores each stands for, splits them. A quarter at least
falls away each time, until the cutoff itself is the splitting value. Only the
documents above it are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.ranking import with_position
from ledgermatch.session import ship_package
from ledgermatch.sources.scratch import materialize

BUCKETS = 10_000
LONGEST_RUN = 3
_LETTERS = bytes(range(ord("0"), ord("9") + 1)) + bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256))
#: Lower-cases ASCII letters and blanks every other ASCII character but digits.
_PLAIN = bytes(c if c in _LETTERS else c + 32 if 65 <= c <= 90 else 32 for c in range(256))

# A checksum is linear: the one of "ab" is that of "a" moved on by the length of
# "b", xor that of "b". MOVED[n, k, v] moves byte k with value v on by n bytes.
_MOST = 64
MOVED = np.array([[[crc32(bytes(n), v << 8 * k) ^ crc32(bytes(n)) for v in range(256)] for k in range(4)]
                  for n in range(_MOST)], np.uint32)


def moved_on(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums as they would be before ``lengths`` further zero bytes, without the zeros' own part."""
    step = np.minimum(lengths, _MOST - 1)
    moved = np.bitwise_xor.reduce([MOVED[step, k, sums >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)])
    longer = np.flatnonzero(lengths > step)
    if len(longer):
        todo, left = moved[longer], (lengths - step)[longer]
        while len(longer):
            step = np.minimum(left, _MOST - 1)
            todo = np.bitwise_xor.reduce([MOVED[step, k, todo >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)])
            left = left - step
            done = left == 0
            moved[longer[done]] = todo[done]
            longer, todo, left = longer[~done], todo[~done], left[~done]
    return moved


class WordSums(dict):
    """The checksums of a word and of the word after a blank, in one number."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:                       # a worker's memory does not grow with the vocabulary
            self.clear()
        value = self[word] = crc32(word) | crc32(b" " + word) << 32
        return value


def run_buckets(text: bytes | None, sums: WordSums, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of every run of one to three words."""
    words = text.translate(_PLAIN).split() if text else []
    if not words:
        return 0, np.zeros(0, np.uint32)
    known = np.fromiter(map(sums.__getitem__, words), np.uint64, len(words))
    after_blank = (known >> np.uint64(32)).astype(np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    runs = [known.astype(np.uint32)]
    for k in range(1, min(LONGEST_RUN, len(words))):
        runs.append(moved_on(runs[-1][:-1], lengths[k:]) ^ after_blank[k:])
    return len(words), np.concatenate(runs) % np.uint32(buckets)


def count_buckets(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts: one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, total, waiting, size = WordSums(), np.zeros(buckets, np.int64), [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(run_buckets(text.as_py(), sums, buckets)[1])
                size += len(waiting[-1])
                if size > 500_000:
                    total += np.bincount(np.concatenate(waiting), minlength=buckets)
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": found.astype(np.int32), "n": total[found]})

    counted = (texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket int, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():                      # one row per bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the documents."""
    size = len(documents)
    ratio = ((target + 1.0) * (documents.sum() + float(size))) / ((documents + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel(doc_id: Column, seed: int) -> Column:
    """Noise in thousandths, fixed by the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` for each row of ``docs`` (``doc_id long``, ``text``)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = WordSums()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n_words, found = run_buckets(text.as_py(), sums, len(gains))
                rows.append((n_words, len(found), int(gains[found].sum())))
            table = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.record_batch([batch.column(0), *map(pa.array, table.T)], ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))


def weighted_median(values: np.ndarray, weights: np.ndarray) -> int:
    """The value at which half of the weight is reached."""
    order = np.argsort(values, kind="stable")
    reached = np.cumsum(weights[order])
    return int(values[order[np.searchsorted(reached, reached[-1] / 2)]])


def kth_largest(values: DataFrame, k: int) -> tuple[int, int, int]:
    """The ``k``-th largest number (from 1) of the only column, which holds whole numbers
    and no nulls, with how many are larger and how many are equal.

    The driver sees two rows per partition and step: the medians of the numbers
    above and below the splitting value.
    """
    (name,) = values.columns

    def medians_around(pivot: int | None):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = np.concatenate([np.zeros(0, np.int64), *(b.column(0).to_numpy(zero_copy_only=False) for b in batches)])
            sides = [held] if pivot is None else [held[held > pivot], held[held < pivot]]
            rows = [(k, len(s), np.partition(s, len(s) // 2)[len(s) // 2]) for k, s in enumerate(sides) if len(s)]
            table = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.record_batch(list(map(pa.array, table.T)), ["side", "n", "median"])
        return find

    def medians(left: DataFrame, pivot: int | None) -> np.ndarray:
        rows = left.mapInArrow(medians_around(pivot), "side long, n long, median long").collect()
        return np.array(rows, np.int64).reshape(-1, 3)

    left, above = values, 0                            # ``above`` numbers are larger than all that are left
    found = medians(left, None)
    if not 1 <= k <= found[:, 1].sum():
        raise ValueError(f"no number {k} among {found[:, 1].sum()}")
    while True:
        remaining, pivot = int(found[:, 1].sum()), weighted_median(found[:, 2], found[:, 1])
        found = medians(left, pivot)
        upper, lower = found[found[:, 0] == 0], found[found[:, 0] == 1]
        larger, smaller = int(upper[:, 1].sum()), int(lower[:, 1].sum())
        if k <= above + larger:
            left, found = left.where(F.col(name) > pivot), upper
        elif k > above + remaining - smaller:
            left, found, above = left.where(F.col(name) < pivot), lower, above + remaining - smaller
        else:
            return pivot, above + larger, remaining - larger - smaller


def highest(rows: DataFrame, columns: list[str], k: int) -> Column:
    """A condition that holds for ``k`` rows: those with the largest ``columns``, compared one after the other."""
    if k < 1:
        return F.lit(False)
    cut, larger, equal = kth_largest(rows.select(columns[0]), k)
    if larger + equal == k or len(columns) == 1:
        return F.col(columns[0]) >= cut
    level = F.col(columns[0]) == cut
    return (F.col(columns[0]) > cut) | (level & highest(rows.where(level), columns[1:], k - larger))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, those like ``target`` with higher chances.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are not read.
    One row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (1 for the highest score; null when not drawn).

    Null and empty texts have no features and weight 0. Of equal scores the smaller
    id is drawn, ids before nulls, and of repeated ids the row that was read first.
    An empty target makes rare runs the likely ones; empty ``docs`` give an empty result.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    scored = materialize(weigh_documents(docs, gains)
                         .withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
                         .withColumn("_early", -F.monotonically_increasing_id())
                         .withColumn("_small", F.coalesce(F.bitwise_not("doc_id"), F.lit(-(1 << 63)))), "resampling")
    long_enough = F.col("n_words") >= least_words
    able = scored.where(long_enough)
    drawn = long_enough & highest(able, ["score", "_small", "_early"], able.count() * percent // 100)
    winners = with_position(scored.where(drawn), [], [F.desc("score"), F.desc("_small"), F.desc("_early")], "rank", sort_result=False)
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return winners.select(*columns).unionByName(
        scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")).select(*columns))
