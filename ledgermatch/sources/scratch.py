"""Intermediate tables written once and read back.

A DataFrame used by several branches of one plan is otherwise recomputed
from its sources in each branch. Writing it below the session's shared
folder computes it once, fixes any generated ids, and cuts the lineage so a
lost executor never forces a recomputation from the raw inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgermatch.session import new_work_dir


def materialize(df: DataFrame, purpose: str = "intermediate") -> DataFrame:
    spark = df.sparkSession
    target = new_work_dir(spark, purpose)
    df.write.parquet(target)
    return spark.read.parquet(target)
