"""Access to the tables a deployment keeps in one folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table. Callers select only the columns they use, so the
    Parquet scan reads just those (column pruning reaches ``ReadSchema``)."""
    return spark.read.parquet(table_path(tables_dir, name))
