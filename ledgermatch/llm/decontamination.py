"""Finding benchmark items inside documents.

Every document is read through windows as long as the benchmark items. A window
gets a SimHash fingerprint of its word shingles, weighted by their length, and an
index of bit blocks finds all items whose fingerprints lie within ``RADIUS``
bits. The weighted similarity of the shingles themselves then decides. Unchanged
items always match; texts just similar enough differ in 10 bits on average, so
one in some thousands lies beyond the radius.

A window can only reach the similarity asked for if that share of its own weight
lies in shingles of the items of its length, so all others are passed over before
any fingerprint is made. An item shorter than a shingle is found where its words
stand in a row.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.hashing import WordHashes, is_in, window_hashes
from ledgermatch.session import ship_package

SHINGLE = 5
#: Differing bits up to which fingerprints are compared further, and the blocks they are filed by.
RADIUS, BLOCKS = 20, 7
#: Windows that are looked up together.
_TOGETHER = 512
#: Items that are searched in one pass; a larger benchmark takes more passes.
ITEMS_PER_PASS = 20_000
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(),
                         string.ascii_lowercase.encode() + b" " * len(string.punctuation))
_AS_IT_IS = "surrogateescape"    # keeps bytes that are not UTF-8
_FILTER_BITS = 22


def plain_words(text: bytes | None) -> list[bytes]:
    """Words without ASCII punctuation and without differences of case, in any alphabet."""
    if text and not text.isascii():
        text = text.decode("utf-8", _AS_IT_IS).casefold().encode("utf-8", _AS_IT_IS)
    return text.translate(_PLAIN).split() if text else []


def _weights(words: list[bytes]) -> np.ndarray:
    """Letters in every run of ``SHINGLE`` words."""
    letters = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
    return letters[SHINGLE:] - letters[:-SHINGLE]


def _shingles(words: list[bytes], known: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and weight of every run of ``SHINGLE`` words."""
    return window_hashes(known.of(words), SHINGLE), _weights(words)


def weighted_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weight common to two bags of shingles over the weight of their union."""
    weight = dict(zip(np.concatenate([a[0], b[0]]).tolist(), np.concatenate([a[1], b[1]]).tolist()))
    counts = [dict(zip(*(x.tolist() for x in np.unique(bag[0], return_counts=True)))) for bag in (a, b)]
    common = sum(w * min(c.get(h, 0) for c in counts) for h, w in weight.items())
    union = sum(w * max(c.get(h, 0) for c in counts) for h, w in weight.items())
    return common / union if union else 0.0


def _votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.where(bits == 1, weights[:, None], -weights[:, None])


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1).view(">u8").astype(np.uint64).ravel()


class HammingIndex:
    """Fingerprints filed by blocks of their bits.

    Two fingerprints within ``RADIUS`` bits differ in at most ``RADIUS // BLOCKS``
    bits in one block at least. Each is filed under all block values that close, so
    looking up the blocks of another as they are finds it.
    """

    _EDGES = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    _STARTS = np.array(_EDGES[:-1], np.uint64)
    _MASKS = np.array([(1 << high - low) - 1 for low, high in zip(_EDGES, _EDGES[1:])], np.uint64)
    _TABLES = np.arange(BLOCKS) * (int(_MASKS.max()) + 1)

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        keys, filed = [], []
        for own, mask, table in zip(self._blocks(prints).T, self._MASKS.tolist(), self._TABLES.tolist()):
            values = np.arange(mask + 1)
            changes = values[np.bitwise_count(values) <= RADIUS // BLOCKS]
            keys.append(((own - table)[:, None] ^ changes).ravel() + table)
            filed.append(np.repeat(np.arange(len(prints), dtype=np.int32), len(changes)))
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        self.filed = np.concatenate(filed)[order]
        self.begins = np.searchsorted(keys[order], np.arange(self._TABLES[-1] + int(self._MASKS.max()) + 2))

    def _blocks(self, prints: np.ndarray) -> np.ndarray:
        return (prints[:, None] >> self._STARTS & self._MASKS).astype(np.int64) + self._TABLES

    def near(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``wanted`` and in the index of all pairs within the radius, by the latter."""
        keys = self._blocks(wanted).ravel()
        first = self.begins[keys]
        count = self.begins[keys + 1] - first
        filed = self.filed[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        at = np.repeat(np.arange(len(keys)) // BLOCKS, count)
        close = np.bitwise_count(wanted[at] ^ self.prints[filed]) <= RADIUS
        filed, at = np.divmod(np.unique(filed[close].astype(np.int64) * len(wanted) + at[close]), len(wanted))
        return at, filed


class ItemIndex:
    """Benchmark items by length and by their fingerprints."""

    def __init__(self, items: list[tuple[int, bytes]], similarity: float):
        self.similarity, self.known = similarity, WordHashes()
        self.least = similarity - 1e-9                     # for bounds, which rounding must not tighten
        self.items: dict[int, list[tuple]] = {}            # by number of words
        self.short: dict[int, dict[tuple[bytes, ...], list[int]]] = {}    # by number of words, then by words
        all_shingles = [np.zeros(0, np.uint64)]
        for item_id, text in items:
            words = plain_words(text)
            if len(words) < SHINGLE:
                if words:
                    self.short.setdefault(len(words), {}).setdefault(tuple(words), []).append(item_id)
                continue
            hashes, weights = _shingles(words, self.known)
            self.items.setdefault(len(words), []).append((item_id, (hashes, weights), np.unique(hashes)))
            all_shingles.append(hashes)
        self.shingles = np.unique(np.concatenate(all_shingles))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.shingles >> np.uint64(64 - _FILTER_BITS)] = True

        self.totals = {size: np.array([i[1][1].sum() for i in same]) for size, same in self.items.items()}
        #: By number of words: all shingles of the items, and the weight that a text must share with the lightest one.
        self.own = {size: np.unique(np.concatenate([i[2] for i in same])) for size, same in self.items.items()}
        self.needed = {size: self.least * totals.min() for size, totals in self.totals.items()}
        self.prints = {size: HammingIndex(np.concatenate([_fingerprints(_votes(*i[1]).sum(0)[None]) for i in same]))
                       for size, same in self.items.items()}

    def find(self, text: bytes | None) -> list[tuple[int, float, int, int, int]]:
        """Item id, similarity, first word and number of words of the best window
        for each item that the text holds, and the number of words of the text."""
        words = plain_words(text)
        return sorted((*found, len(words)) for found in [*self._find_short(words), *self._find_long(words)])

    def _find_short(self, words: list[bytes]) -> list[tuple[int, float, int, int]]:
        found = []
        for size, items in self.short.items():
            places: dict[tuple[bytes, ...], int] = {}
            for start, run in enumerate(zip(*(words[k:] for k in range(size)))):
                if run in items:
                    places.setdefault(run, start)
            found += [(item, 1.0, start, size) for run, start in places.items() for item in items[run]]
        return found

    def _find_long(self, words: list[bytes]) -> list[tuple[int, float, int, int]]:
        if len(words) < SHINGLE:
            return []
        hashes = window_hashes(self.known.of(words), SHINGLE)
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        maybe = maybe[is_in(hashes[maybe], self.shingles)]
        if not len(maybe):
            return []
        weights = _weights(words)
        common = weights[maybe].sum()
        total = np.concatenate([[0], np.cumsum(weights)])
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for size, needed in self.needed.items():
            if common < needed:
                continue
            own = maybe[is_in(hashes[maybe], self.own[size])]
            if weights[own].sum() < needed:
                continue
            shared = np.zeros(len(hashes), np.int64)
            shared[own] = weights[own]
            shared = np.concatenate([[0], np.cumsum(shared)])
            span = size - SHINGLE + 1
            rich = np.flatnonzero(shared[span:] - shared[:-span] >= self.least * (total[span:] - total[:-span]))
            # Votes are summed up over one stretch of text at a time.
            for starts in np.split(rich, np.flatnonzero((np.diff(rich) > size) | (np.diff(rich // _TOGETHER) > 0)) + 1):
                if not len(starts):
                    continue
                low, high = starts[0], starts[-1] + span
                part, heavy = hashes[low:high], weights[low:high]
                votes = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(_votes(part, heavy), axis=0)])
                at, near = self.prints[size].near(_fingerprints(votes[starts - low + span] - votes[starts - low]))
                likely, begins = np.unique(near, return_index=True)
                for item, places in zip(likely.tolist(), np.split(starts[at], begins[1:])):
                    _, shingles, distinct = self.items[size][item]
                    held = np.concatenate([[0], np.cumsum(np.where(is_in(part, distinct), heavy, 0))])
                    most = ((held[places - low + span] - held[places - low])
                            / np.maximum(total[places + span] - total[places], self.totals[size][item]))
                    # The likeliest window first, so that few are compared; of equal ones the first in the text counts.
                    for k in np.argsort(-most, kind="stable").tolist():
                        highest, first, _ = best.get((size, item), (0.0, -1, size))
                        if most[k] < max(highest, self.least):
                            break
                        start = int(places[k])
                        found = weighted_similarity((hashes[start:start + span], weights[start:start + span]), shingles)
                        if found >= self.similarity and (found > highest or found == highest and start < first):
                            best[size, item] = found, start, size
        return [(self.items[size][item][0], *found) for (size, item), found in best.items()]


_MATCHES = "array<struct<item_id:long,similarity:double,start:int,words:int,text_words:int>>"


def _search(items: Broadcast, similarity: float):
    @F.pandas_udf(_MATCHES)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items.value, similarity)
        for batch in batches:
            yield pd.Series([[dict(zip(("item_id", "similarity", "start", "words", "text_words"), m)) for m in index.find(t)]
                             for t in batch], dtype=object)

    return search


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                           text_col: str = "text", name: str = "benchmark_matches") -> DataFrame:
    """``docs`` with an array of the benchmark items found in each text: ``item_id``,
    ``similarity``, ``start`` (words before the passage), ``words`` and
    ``text_words`` (words of the whole text).

    Null and empty texts hold no items. Items without words, or with a null id or
    text, are not searched for; repeated items are reported as often as they are
    listed. An empty benchmark finds nothing. Repeated rows stay, and a
    column called ``name`` is replaced.
    """
    return docs.withColumn(name, benchmark_matches(F.col(text_col), benchmark, similarity))


def benchmark_matches(text: Column, benchmark: DataFrame, similarity: float = 0.8) -> Column:
    """The benchmark items found in a text column, as ``with_benchmark_matches`` gives them."""
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).dropna()
    passes = -(-items.count() // ITEMS_PER_PASS)
    found = [F.array().cast(_MATCHES)]
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        texts = spark.sparkContext.broadcast(sorted(map(tuple, part.collect())))
        found.append(_search(texts, similarity)(text.cast("binary")))
    return F.concat(*found)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` (with ``text``) that give no benchmark item away. An item
    of fewer than five words is everyday language within a longer text, so it only
    counts where it is the whole text."""
    leaked = F.exists(benchmark_matches(F.col("text"), benchmark, similarity),
                      lambda m: (m["words"] >= SHINGLE) | (m["words"] == m["text_words"]))
    return docs.where(~leaked)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it holds."""
    matched = with_benchmark_matches(docs.select("doc_id", "text"), benchmark, similarity)
    # inline() would search every text once more, in a filter that Spark adds for texts without items.
    return matched.select("doc_id", F.inline_outer("benchmark_matches")).where("item_id is not null")
