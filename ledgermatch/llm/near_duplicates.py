"""Near-duplicate documents by SimHash and pivot distance tables.

Each text gets a 64-bit fingerprint: every word shingle votes with the bits of
its hash, and a bit is set when more than half of the shingles set it. Texts
whose fingerprints differ in few bits are near copies.

Links are searched among distinct fingerprints only, so exact copies cost
nothing. Fingerprints within ``radius`` bits agree on at least
``blocks - radius`` of their bit blocks, which deals them out into small
buckets without losing a pair. Inside a bucket the Hamming distances to fixed
reference fingerprints (the pivots) are tabulated once; by the triangle
inequality two fingerprints can only be linked if no pivot's distances differ
by more than the radius. Survivors are verified bit by bit. A bucket with very
many fingerprints is cut into slices that are compared two at a time, so no
task holds a whole bucket.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgermatch.llm.components import components
from ledgermatch.session import ship_package
from ledgermatch.sources.scratch import materialize

PIVOTS = np.random.default_rng(7).integers(0, 1 << 64, 24, np.uint64)
SLICE = 2_000
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle: int) -> int:
    """Fingerprint of a UTF-8 text, as a signed 64-bit number. ASCII letters are
    lower-cased; a text with fewer words than a shingle is one shingle; a text
    without words (or null) has fingerprint 0."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        shingle = len(words)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle))))
    votes, total = np.zeros(64, np.int64), len(words) - shingle + 1
    for start in range(0, total, _CHUNK):
        n = min(_CHUNK, total - start)
        hashes = np.fromiter((xxh64_intdigest(s, 42) for s in islice(shingles, n)), ">u8", n)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total).view(">i8")[0])


def link_fingerprints(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within ``radius`` bits of each other,
    directly or through others: each one found is linked to the first of its
    group, not to every partner."""
    values = np.unique(np.asarray(values, np.int64)).view(np.uint64)
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    left = np.arange(len(values))
    links = []
    while len(left) > 1:
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            one = waiting.pop()
            near = left[(np.abs(table[left, :2] - table[one, :2]) <= radius).all(1)]
            near = near[(np.abs(table[near] - table[one]) <= radius).all(1)]
            near = near[np.bitwise_count(values[near] ^ values[one]) <= radius]
            if len(near):
                links += [(int(values[first].view(np.int64)), int(v)) for v in values[near].view(np.int64)]
                waiting += near.tolist()
                left = np.setdiff1d(left, near, assume_unique=True)
    return links


def fingerprint_links(fingerprints: DataFrame, radius: int = 3, slice_size: int = SLICE) -> DataFrame:
    """Links (``a``, ``b``) between the distinct values of the only column that
    connect all fingerprints within ``radius`` bits."""
    (name,) = fingerprints.columns
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in range(blocks)]
    keys = []
    for a, b in combinations(masks, 2):
        mask = (a | b) - (1 << 64) if (a | b) >> 63 else a | b
        keys.append(F.struct(F.lit(len(keys)).cast("byte").alias("band"),
                             F.col("fp").bitwiseAND(F.lit(mask)).alias("key")))
    dealt = (fingerprints.select(F.col(name).alias("fp")).distinct()
             .select("fp", F.inline(F.array(*keys))))
    shared = (dealt.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("slices", F.ceil(F.col("n") / slice_size).cast("int")))
    members = (dealt.join(shared, ["band", "key"])
               .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))))
    bundles = (members.groupBy("band", "key", F.least("own", "other").alias("low"),
                               F.greatest("own", "other").alias("high"))
               .agg(F.collect_list("fp").alias("fps")).select("fps"))

    def search(batches):
        for batch in batches:
            found = [link for fps in batch["fps"] for link in link_fingerprints(fps, radius)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return bundles.mapInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``docs``: the id, ``text_hash`` (tells rows of one id
    apart), ``fingerprint`` (signed 64-bit), ``group_fp`` (equal for all rows
    that are linked directly or through others) and ``component_id``, the
    smallest id of that group.

    Null and empty texts have fingerprint 0 and are linked like any other; rows
    with a null id take part, but a null is never the smallest id. Repeated rows
    stay. An empty table gives an empty result. Other columns are not read.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    marked = materialize(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
        fingerprint(F.col(text_col).cast("binary")).alias("fingerprint")), "fingerprints")
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(fingerprint_links(smallest.select("fingerprint"), radius))
    named = (smallest.join(roots, smallest["fingerprint"] == roots["node"], "left")
             .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group_fp")))
    groups = named.groupBy("group_fp").agg(F.min("first_id").alias("component_id"))
    members = named.drop("first_id").join(groups, "group_fp")
    return marked.join(members, "fingerprint").select(
        F.col("doc_id").alias(id_col), "text_hash", "fingerprint", "group_fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without near copies: the document
    with the smallest id of each group stays, once, with all of its columns. A
    group without any id keeps one row."""
    same_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    chosen = (near_duplicates(docs, shingle=shingle, radius=radius).where(same_id)
              .groupBy("group_fp").agg(F.min("doc_id").alias("_id"), F.min("text_hash").alias("_hash"))
              .select("_id", "_hash"))
    rows = docs.select(F.struct("*").alias("row"))             # keeps its columns apart from those found
    kept = rows.join(chosen, F.xxhash64("row.text").eqNullSafe(F.col("_hash"))
                     & F.col("row.doc_id").eqNullSafe(F.col("_id")))
    return kept.dropDuplicates(["_id", "_hash"]).select("row.*")
