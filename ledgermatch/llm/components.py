"""Connected components of a link table, computed on the cluster.

Alternates the "large star" and "small star" steps of Kiveris et al.,
*Connected Components in MapReduce and Beyond* (2014): every step links each
node to the smallest node it knows of, so that each component shrinks to a star
around its smallest node in a logarithmic number of steps. Each step is written
to the shared folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.sources.scratch import materialize


def _stars(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    nearest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    large = (both.where("other > node").join(nearest, "node")
             .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())
    lowest = large.groupBy("high").agg(F.min("low").alias("root"))
    small = large.join(lowest, "high")
    return (small.where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
            .union(lowest.select("high", "root")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for each node
    with at least one link. ``links`` has two columns of one orderable type;
    their order, repeated links and links of a node to itself do not matter."""
    a, b = links.columns
    links = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")

    def state(table: DataFrame):
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")),
                               F.sum(F.xxhash64("low", "high") % 1_000_003)).first())

    known = state(links)
    while True:
        links = materialize(_stars(links), "links")
        now = state(links)
        if now == known:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        known = now
