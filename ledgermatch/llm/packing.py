"""Packing tokenised documents into fixed-length training sequences.

Documents keep their order. Within each input partition the token stream is cut
into windows of at most ``size`` tokens by dynamic programming: cuts after a
document are free, cuts after a sentence cost little, and truncating a sentence
costs more; the cuts chosen minimise padding plus these penalties. The best
predecessor of a cut is the minimum over a sliding range of earlier cuts, which
a monotone queue keeps at constant cost per cut.
"""

from __future__ import annotations

import re
import zlib
from base64 import b64decode
from collections import deque
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from ledgermatch.session import ship_package

#: Costs of a cut, in padding tokens: after a document, after a sentence, within one.
DOCUMENT_CUT, SENTENCE_CUT, TRUNCATION = 0, 2, 12
#: Sentences may be cut every so many tokens.
STEP = 16
#: Tokens that are planned together; a longer document is planned as a whole.
PLANNED_TOKENS = 1 << 18
#: The split pattern and the end mark that belong to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_AMBIGUOUS = re.compile(r"\s (?:\s|\Z)")

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers.

    The tokenizer never joins text across a space, so words are encoded with the
    space before them and remembered, up to ``limit`` of them. ``ranks`` is the
    content of a ``.tiktoken`` file.
    """

    def __init__(self, ranks: bytes, limit: int = 400_000):
        ids = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.coding = Encoding("byte-level BPE", pat_str=PATTERN, mergeable_ranks=ids,
                               special_tokens={END_OF_TEXT: len(ids)})
        self.known: dict[str, bytes] = {}
        self.limit = limit
        self.starts_word, self.ends_sentence = np.zeros((2, len(ids) + 1), bool)
        for token, rank in ids.items():
            self.starts_word[rank] = token.startswith(b" ")
            self.ends_sentence[rank] = token.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n"))

    def _ids(self, text: str) -> np.ndarray:
        return self.coding.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def _learn(self, words: list[str]) -> None:
        """Encodes words in one go; each starts with the only token that has a space."""
        plain = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        ids = self._ids("".join([" " + w for w in plain]))
        stream, starts = ids.tobytes(), (4 * np.flatnonzero(self.starts_word[ids])).tolist()
        self.known.update(zip(plain, map(stream.__getitem__, map(slice, starts, [*starts[1:], None]))))
        for word in set(words).difference(plain):
            self.known[word] = self._ids(" " + word).tobytes()

    def encode(self, text: str) -> bytes:
        if _AMBIGUOUS.search(text):    # runs of white space are tokens of their own
            return self._ids(text).tobytes()
        first, *words = text.split(" ")
        known = self.known
        if new := [w for w in set(words) if w not in known]:
            if len(known) + len(new) > self.limit:
                known.clear()
                new = list(set(words))
            self._learn(new)
        return b"".join([self._ids(first).tobytes(), *map(known.__getitem__, words)])


def choose_cuts(places: list[int], costs: list[int], size: int) -> list[int]:
    """The cheapest cuts among ``places`` (ascending, first and last included, at
    most ``size`` apart) so that no window is longer than ``size``. The cost of a
    window is its padding plus the cost of the cut that ends it."""
    # With total cost f, a window from i to j costs size - (places[j] - places[i]),
    # so j wants the least f[i] + places[i] within reach.
    keys, back, queue = [places[0]], [0], deque([0])
    for j in range(1, len(places)):
        reach = places[j] - size
        while places[queue[0]] < reach:
            queue.popleft()
        i = queue[0]
        key = keys[i] + size + costs[j]
        keys.append(key)
        back.append(i)
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts, j = [places[-1]], len(places) - 1
    while j:
        j = back[j]
        cuts.append(places[j])
    return cuts[::-1]


def _candidates(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, size: int):
    """Places for cuts in a token stream and their costs."""
    cost = np.full(len(ids) + 1, -1, np.int32)
    cost[1:][ends_sentence[ids]] = SENTENCE_CUT
    cost[ends] = DOCUMENT_CUT
    cost[[0, -1]] = DOCUMENT_CUT
    free = np.arange(0, len(cost), STEP)
    cost[free[cost[free] < 0]] = TRUNCATION
    places = np.flatnonzero(cost >= 0)
    return places.tolist(), cost[places].tolist()


def _windows(cuts: list[int], size: int, last: bool) -> tuple[list[tuple[int, int]], int]:
    """Windows to write now, and where the next plan starts. Until the ``last``
    plan, the final two windows wait for the documents that follow. The very last
    window is cut into powers of two, which need no padding."""
    spans = list(zip(cuts, cuts[1:]))
    if not last:
        spans = spans[:-2]
        return spans, spans[-1][1] if spans else 0
    if spans:
        start, end = spans.pop()
        while start < end:
            step = 1 << ((end - start).bit_length() - 1)
            spans.append((start, start + step))
            start += step
    return spans, cuts[-1]


def pack_stream(docs: Iterator[tuple[int | None, str | None]], encoder: WordEncoder, size: int,
                end_id: int, first_sequence: int) -> Iterator[tuple]:
    """Pieces of the documents in order, as the columns of ``PIECES``."""
    sequence = first_sequence
    waiting: list[tuple[int | None, int, int, bytes]] = []    # id, tokens before, all tokens, ids left
    tokens = 0
    end = np.array([end_id], "<u4").tobytes()

    def plan(last: bool):
        nonlocal sequence, waiting, tokens
        stream = b"".join(w[3] for w in waiting)
        ids = np.frombuffer(stream, "<u4")
        ends = np.cumsum([len(w[3]) // 4 for w in waiting])
        cuts = choose_cuts(*_candidates(ids, ends, encoder.ends_sentence, size), size)
        spans, done = _windows(cuts, size, last)
        k, begins = 0, np.concatenate([[0], ends[:-1]]).tolist()
        ends = ends.tolist()
        for start, stop in spans:
            at = start
            while at < stop:
                while ends[k] <= at:
                    k += 1
                until = min(stop, ends[k])
                doc_id, before, total, _ = waiting[k]
                piece = stream[4 * at:4 * until]
                yield (doc_id, before + at - begins[k], until - at, zlib.crc32(piece), total,
                       sequence, at - start, piece)
                at = until
            sequence += 1
        rest = [(i, before + max(0, done - b), total, left[4 * max(0, done - b):])
                for (i, before, total, left), b, e in zip(waiting, begins, ends) if e > done]
        waiting, tokens = rest, sum(len(w[3]) // 4 for w in rest)

    for doc_id, text in docs:
        ids = encoder.encode(text or "") + end
        waiting.append((doc_id, 0, len(ids) // 4, ids))
        tokens += len(ids) // 4
        if tokens >= PLANNED_TOKENS:
            yield from plan(False)
    if waiting:
        yield from plan(True)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and the token ``ids`` (little-endian, 32 bits each).

    Each document is followed by ``end_id``, so null and empty texts give one
    token. Repeated rows and ids are packed each on their own; an empty table
    gives an empty result. Sequences never span input partitions: nothing is
    shuffled, a lost task is repeated alone, and memory is bounded by
    ``PLANNED_TOKENS`` and the longest text. Pass a table that reads back in the
    same order, such as a stored one.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches):
        encoder = WordEncoder(ranks.value)
        rows = (row for b in batches for row in zip(b["doc_id"].astype(object), b["text"]))
        rows = ((None if pd.isna(i) else int(i), text) for i, text in rows)
        names = [c.split()[0] for c in PIECES.split(", ")]
        found = pack_stream(rows, encoder, size, end_id, TaskContext.get().partitionId() << 32)
        while some := list(islice(found, 4_000)):
            yield pd.DataFrame(some, columns=names).astype({"doc_id": "Int64"})

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInPandas(pack, PIECES).withColumnRenamed("doc_id", id_col))
