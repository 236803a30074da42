"""Removing passages that already occur earlier in the corpus.

A passage is a run of ``length`` words. To find repeated ones without comparing
or even shuffling every position, short anchor windows are hashed only at the
positions of a difference cover: for any two positions there is a shift below
the period that takes both into the cover, so two equal passages, wherever they
start, share an anchor at the same place within them. Anchors that occur more
than once are extended to the full passages around them; those are compared by
hash, and each passage but the earliest is removed.
"""

from __future__ import annotations

import zlib
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm.hashing import WordHashes, is_in, window_hashes
from ledgermatch.session import ship_package

#: Positions modulo 13 whose differences give every residue.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Bytes of text, on average, whose passages are compared together.
BUCKET_BYTES = 1 << 24
#: Known repeats that travel together.
_REPEATS = 1 << 17
#: Rows without an id get one below this.
_FIRST_ID = -(1 << 62)


def anchor_positions(count: int) -> np.ndarray:
    """Positions below ``count`` that lie in the cover."""
    starts = np.arange(0, count, PERIOD)
    places = (starts[:, None] + np.array(COVER)).ravel()
    return places[places < count]


def removed_words(starts: np.ndarray, count: int, length: int) -> np.ndarray:
    """Which of ``count`` words lie in a passage of ``length`` words from ``starts``."""
    steps = np.zeros(count + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, count), -1)
    return np.cumsum(steps[:count]) > 0


def _first_of(keys: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """For each entry, the index of the entry with its key that is first in ``order``."""
    if not len(keys):
        return np.zeros(0, np.int64)
    by_key = np.lexsort((*reversed(order), keys))
    starts = np.concatenate([[True], keys[by_key][1:] != keys[by_key][:-1]])
    first = np.empty(len(keys), np.int64)
    first[by_key] = by_key[np.flatnonzero(starts)[np.cumsum(starts) - 1]]
    return first


def _anchor_rows(length: int):
    """Anchors with the documents that hold them. Within a batch, all but the first
    holder of an anchor get a ``spread`` of their own and are known to be shared, so
    a passage that very many documents hold does not meet in one task."""
    def rows(batches):
        known = WordHashes()
        for batch in batches:
            hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                windows = window_hashes(known.of(text.split() if text else []), length)
                hashes.append(windows[anchor_positions(len(windows))])
                owners.append(np.full(len(hashes[-1]), doc_id))
            hashes, owners = np.concatenate(hashes), np.concatenate(owners)
            own, first = np.arange(len(hashes)), _first_of(hashes)
            several = np.bincount(first, minlength=len(hashes)) > 1
            yield pd.DataFrame({"anchor": hashes.view(np.int64), "doc_id": owners,
                                "spread": np.where(first == own, 0, own).astype(np.int32),
                                "shared": several[first]})
    return rows


def pack_places(places: np.ndarray) -> bytes:
    """A table of 64-bit numbers, one column per place, small when neighbours are alike."""
    steps = np.ascontiguousarray(np.diff(places, axis=1, prepend=0))
    return zlib.compress(steps.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def unpack_places(packed: bytes, rows: int = 3) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8)
    planes = planes.reshape(8, len(planes) // 8)
    steps = np.ascontiguousarray(planes.T).view(np.int64)
    return np.cumsum(steps.reshape(rows, len(steps) // rows), axis=1)


def _passage_rows(anchor: int, length: int, buckets: int):
    """Passages around shared anchors, dealt into ``buckets`` by hash. Within a batch
    only the earliest of equal passages has to be compared further; the others are
    known repeats, which may go to any bucket."""
    def rows(batches):
        known = WordHashes()
        for batch in batches:
            found = [np.zeros((4, 0), np.int64)]
            for doc_id, version, text, anchors in zip(*(batch[c] for c in ("doc_id", "version", "text", "anchors"))):
                if anchors is None or not text:
                    continue
                values = known.of(text.split())
                passages = window_hashes(values, length).view(np.int64)
                places = anchor_positions(len(values) - anchor + 1)
                places = places[is_in(window_hashes(values, anchor)[places].view(np.int64), np.sort(anchors))]
                starts = np.unique(places[:, None] - np.arange(PERIOD))
                starts = starts[(starts >= 0) & (starts < len(passages))]
                found.append(np.stack([np.full(len(starts), doc_id), np.full(len(starts), version), starts,
                                       passages[starts]]))
            found = np.concatenate(found, axis=1)
            docs, _, starts, passages = found
            first = _first_of(passages, docs, starts)
            repeated = (docs != docs[first]) | (starts != starts[first])
            repeats, open_ = found[:3, repeated], found[:, ~repeated]
            bucket = (open_[3].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            open_, bucket = open_[:, order], bucket[order]
            used, begins = np.unique(bucket, return_index=True)
            ends = np.append(begins, len(bucket))[1:]
            dealt = [(k, open_[3, low:high].tobytes(), pack_places(open_[:3, low:high]), None)
                     for k, low, high in zip(used.tolist(), begins.tolist(), ends.tolist())]
            for low in range(0, repeats.shape[1], _REPEATS):
                part = np.ascontiguousarray(repeats[:, low:low + _REPEATS])
                dealt.append((zlib.crc32(part[:, :1].tobytes()) % buckets, None, None, pack_places(part)))
            yield pd.DataFrame(dealt, columns=["bucket", "passages", "places", "repeats"])
    return rows


def _repeats_in_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
    """Every passage of a bucket but the earliest of its kind, and the known repeats."""
    passages = np.frombuffer(b"".join(bucket["passages"].dropna()), np.int64)
    none = np.zeros((3, 0), np.int64)
    places = np.concatenate([none, *map(unpack_places, bucket["places"].dropna())], axis=1)
    docs, _, starts = places
    first = _first_of(passages, docs, starts)
    later = (docs != docs[first]) | (starts != starts[first])
    docs, versions, starts = np.concatenate([places[:, later], *map(unpack_places, bucket["repeats"].dropna())], axis=1)
    return pd.DataFrame({"doc_id": docs, "place": (starts << 32) + (versions & 0xFFFFFFFF)})


def without_repeated_passages(docs: DataFrame, length: int = 20, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by single spaces.

    "Earlier" means a smaller id, or an earlier start in the same document; all
    passages are judged on the input. Null texts have no words. Rows that share an
    id are versions of one document: a passage that starts at the same place in
    several of them is not earlier in any. Texts without an id are documents of
    their own, before all others and in the order of their hashes; ids must not be
    below -2**62. Repeated rows stay. Other columns are not read.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")
    ship_package(docs.sparkSession)
    anchor = length - PERIOD + 1
    text_id = F.shiftrightunsigned(F.xxhash64(text_col), 2) + F.lit(-(1 << 63))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), text_id).alias("doc_id"),
                       F.hash(F.col(text_col)).alias("version"), F.col(text_col).cast("binary").alias("text"))
    holders = Window.partitionBy("anchor", "spread")
    anchors = (rows.select("doc_id", "text")
               .mapInPandas(_anchor_rows(anchor), "anchor long, doc_id long, spread int, shared boolean")
               .withColumn("shared", F.col("shared") | (F.count("*").over(holders) > 1)).where("shared")
               .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")))
    buckets = 1 + (docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // BUCKET_BYTES
    repeats = (rows.join(anchors, "doc_id", "left")
               .mapInPandas(_passage_rows(anchor, length, buckets),
                            "bucket int, passages binary, places binary, repeats binary")
               .groupBy("bucket").applyInPandas(_repeats_in_bucket, "doc_id long, place long")
               .groupBy("doc_id").agg(F.collect_list("place").alias("places")))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, own: pd.Series, places: pd.Series) -> pd.DataFrame:
        kept = []
        for text, version, at in zip(texts, own, places):
            words = text.split() if text else []
            if at is None:
                kept.append((len(words), 0, b" ".join(words).decode()))
                continue
            gone = removed_words(at[at & 0xFFFFFFFF == version & 0xFFFFFFFF] >> 32, len(words), length)
            left = b" ".join(compress(words, ~gone))
            kept.append((len(words), int(gone.sum()), left.decode()))
        return pd.DataFrame(kept, columns=["n_words", "n_removed", "kept_text"])

    return (rows.join(repeats, "doc_id", "left")
            .select(F.when(F.col("doc_id") >= _FIRST_ID, F.col("doc_id")).alias(id_col), cut("text", "version", "places").alias("_cut"))
            .select(id_col, "_cut.*"))
