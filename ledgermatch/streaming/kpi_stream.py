"""Keeping the management indicators current while runs are appended.

The indicators are additive (counts, sums, a maximum and a latest time), so a
global streaming aggregation keeps them in a single state row; late or
undated runs are simply added. Complete mode emits that one row per batch,
written idempotently per batch id; rates and means are derived on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermatch.operators import history as hist
from ledgermatch.streaming.reconcile_stream import FileStream


def start_kpi_stream(spark: SparkSession, runs: FileStream, runs_schema, output_dir: str,
                     checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    cleaned = hist.clean_run_metrics(runs.read(spark, runs_schema))
    totals = cleaned.agg(*hist.kpi_aggregates())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_kpis(spark: SparkSession, output_dir: str) -> DataFrame:
    """Indicators of every run consumed so far (the newest emitted batch)."""
    emitted = spark.read.parquet(output_dir)
    newest = emitted.agg(F.max("batch_id").alias("batch_id"))
    return hist.finish_kpis(emitted.join(newest, "batch_id").drop("batch_id"))
