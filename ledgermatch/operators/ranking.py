"""Positions within groups without sending a whole group to one task.

``row_number()`` over a window partitioned by a group sorts and numbers each
group inside a single task, so one very large group (a branch holding a third
of all rows) becomes one straggler. Here the rows are range-partitioned on the
group *and* the order keys, so a large group is split across many tasks; each
task numbers its own slice, and a small per-(task, group) count table supplies
the offset of each slice. The numbered rows are written once, so the count
table and the final rows come from the same computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.sources.scratch import materialize


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_position(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                  name: str = "position", sort_result: bool = True) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group`` in ``order``.

    ``order`` must break every tie inside a group so the numbering is
    deterministic. With ``sort_result`` the rows come back ordered by the
    group and the new position.
    """
    group = list(group)
    order_cols = [_as_column(c) for c in order]
    sort_keys = [F.col(g).asc_nulls_first() for g in group] + order_cols
    ordered = materialize(df.repartitionByRange(*sort_keys)
                          .sortWithinPartitions(*sort_keys)
                          .withColumn("_slice", F.spark_partition_id())
                          .withColumn("_row", F.monotonically_increasing_id()), "positions")
    slices = (ordered.groupBy("_slice", *group)
              .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    slices = slices.withColumn(
        "_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).cast("long"))
    slices = slices.drop("_rows").toDF(*("_of_" + c for c in ("_slice", *group)), "_first", "_before")
    same = [F.col(c).eqNullSafe(F.col("_of_" + c)) for c in ("_slice", *group)]
    numbered = ordered.join(slices, same).drop(*("_of_" + c for c in ("_slice", *group)))
    numbered = numbered.withColumn(
        name, (F.col("_row") - F.col("_first") + F.lit(1) + F.col("_before")).cast("long")
    ).drop("_slice", "_row", "_first", "_before")
    if sort_result:
        numbered = numbered.orderBy(*[F.col(g).asc_nulls_first() for g in group], F.col(name))
    return numbered
