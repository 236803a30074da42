"""Finding uploaded workbooks that repeat each other's postings.

Two files are compared only if they share one of the rarest lines of the smaller
one. That loses no pair: a file that has to share at least ``share`` of its lines
cannot have all shared ones among the rest.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.sources.scratch import materialize


def overlapping_files(lines: DataFrame, share=Decimal("0.5")) -> DataFrame:
    """Pairs of files of one side that have at least ``share`` of the smaller one's lines in
    common, with both line counts and the number of shared lines.

    ``lines`` has ``path, side, branch, period, document, series, amount, posted_at``. Lines are
    equal when the last four are; of a line that repeats, as many count as both files have.
    """
    share = Decimal(str(share))
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    line = F.sha2(F.to_json(F.struct("document", "series", "amount", "posted_at")).cast("binary"), 256)
    counted = materialize(lines.groupBy("path", "side", "branch", "period", line.alias("line")).agg(F.count("*").alias("n")))
    files = counted.groupBy("path", "side", "branch", "period").agg(F.sum("n").alias("lines"))

    spread = counted.groupBy("side", "line").agg(F.count("*").alias("files"))
    rarest_first = Window.partitionBy("path").orderBy("files", "line").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counted.select("path", "side", "line", "n").join(spread, ["side", "line"]).join(files.select("path", "lines"), "path")
              .withColumn("before", F.coalesce(F.sum("n").over(rarest_first), F.lit(0))))
    needed = F.ceil(F.col("lines") * F.lit(share))
    probes = ranked.where((F.col("files") > 1) & (F.col("before") <= F.col("lines") - needed)).select(
        F.col("path").alias("small"), F.col("lines").alias("small_lines"), "side", "line")
    large = counted.select(F.col("path").alias("large"), "side", "line").join(
        files.select(F.col("path").alias("large"), F.col("lines").alias("large_lines")), "large")
    smaller = (F.col("small_lines") < F.col("large_lines")) | ((F.col("small_lines") == F.col("large_lines")) & (F.col("small") < F.col("large")))
    pairs = probes.join(large, ["side", "line"]).where(smaller).select("small", "large", "small_lines", "large_lines").distinct()

    shared = (pairs.join(counted.select(F.col("path").alias("small"), "line", F.col("n").alias("n_small")), "small")
              .join(counted.select(F.col("path").alias("large"), "line", F.col("n").alias("n_large")), ["large", "line"])
              .groupBy("small", "large", "small_lines", "large_lines").agg(F.sum(F.least("n_small", "n_large")).alias("shared_lines"))
              .where(F.col("shared_lines") >= F.col("small_lines") * F.lit(share)))
    scopes = files.select("path", F.struct("branch", "period").alias("scope"))
    in_order = F.col("small") < F.col("large")
    return (shared.join(scopes.toDF("small", "_small_scope"), "small").join(scopes.toDF("large", "_large_scope"), "large")
            .select(F.least("small", "large").alias("path_a"), F.greatest("small", "large").alias("path_b"),
                    F.when(in_order, F.col("small_lines")).otherwise(F.col("large_lines")).alias("lines_a"),
                    F.when(in_order, F.col("large_lines")).otherwise(F.col("small_lines")).alias("lines_b"),
                    "shared_lines", (F.col("_small_scope") == F.col("_large_scope")).alias("same_scope")))
