"""Document fingerprints by SimHash, and the search for similar ones.

Every distinct word of a text votes with the bits of its hash, for a bit that is
set and against one that is not; longer words, which say more about a text, have
more weight. The 64 majorities are the fingerprint, so texts that share most of
their words get fingerprints that differ in few bits.

Everything runs as DataFrame expressions: votes for two bits are counted in the
halves of one 64-bit sum, which keeps the aggregation narrow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weight of the longest words; shorter ones weigh their number of characters.
HEAVIEST = 12
_HALVES = 0x0000000100000001
_LOW = 0xFFFFFFFF
_BLANKS = "\t\n\x0b\x0c\r"


def distinct_words(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.translate(F.lower(text), _BLANKS, " " * len(_BLANKS)), " ")), "")


def fingerprint_texts(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (64 bits, signed) for each key; 0 for null texts
    and texts without words. Rows with equal keys must have equal texts."""
    weight = F.when(F.col("_word").isNull(), 0).otherwise(F.least(F.length("_word"), F.lit(HEAVIEST)))
    votes = texts.select(*keys, F.explode_outer(distinct_words(F.col(text_col))).alias("_word")).select(
        *keys, F.xxhash64("_word").alias("_hash"), weight.cast("long").alias("_weight"))
    halves = [F.sum(F.shiftrightunsigned("_hash", k).bitwiseAND(F.lit(_HALVES)) * F.col("_weight")).alias(f"_{k}")
              for k in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *halves)
    bit = lambda votes, k: F.when(votes * 2 > F.col("_all"), F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0))
    bits = [bit(F.col(f"_{k}").bitwiseAND(F.lit(_LOW)), k) for k in range(32)]
    bits += [bit(F.shiftrightunsigned(f"_{k}", 32), k + 32) for k in range(32)]
    return counted.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def as_hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def find_similar(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of a fingerprint in ``queries`` and one in ``fingerprints`` that
    differ in at most ``radius`` bits: ``fingerprint``, ``similar`` and ``distance``.

    Both tables have a column ``fingerprint``; equal values count once, so that
    groups of copies are not multiplied with each other. Join the result with
    either table for the documents behind a fingerprint. Nulls match nothing.

    The bits are cut into ``radius + 2`` blocks. Two fingerprints within the radius
    agree on two blocks at least, so one table per pair of blocks, keyed by them,
    finds every match.
    """
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    pairs = [masks[a] | masks[b] for a in range(len(masks)) for b in range(a)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(k).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("key"))
                         for k, m in enumerate(signed)))
        return df.select(F.col("fingerprint").alias(name)).dropna().distinct().select(name, F.inline(keys))

    distance = F.bit_count(F.col("_query").bitwiseXOR(F.col("similar")))
    return (tables(queries, "_query").join(tables(fingerprints, "similar"), ["table", "key"])
            .where(distance <= radius)
            .select(F.col("_query").alias("fingerprint"), "similar", distance.alias("distance")).distinct())
