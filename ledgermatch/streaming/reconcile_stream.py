"""Keeping the reconciliation current while ledger lines arrive as streams.

Both ledgers are read as file streams of appended lines and unioned; one
streaming aggregation keyed by (branch, period, document, series) keeps each
side's amount sum, earliest date and line count in the state store. There is
no watermark: a key may receive a line at any time (postings dated before
their period, lines uploaded weeks later), and every line must count, so the
state holds one row per key — the size of the result table itself.

Each micro-batch emits only the keys it changed (update mode). A
``foreachBatch`` sink writes them to ``<output>/changes/batch_id=<n>``, overwriting
that folder if the batch is replayed after a restart, so the sink is
idempotent and the checkpoint makes the source exactly-once. The current
result is the latest version of every key. Every few batches all of them are
written as a snapshot, so reading takes one snapshot and the few batches after
it, however long the stream has run; older folders may be deleted.
Classification (outcome, date drift) is applied when reading, so changing the
tolerance needs no replay.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgermatch.operators import prepare as prep
from ledgermatch.operators import reconcile as rec

KEY = ("branch", "period", "document", "series")


@dataclass(frozen=True)
class FileStream:
    """A folder of Parquet files with one table's rows; ``pattern`` selects
    the file names that belong to it."""
    directory: str
    pattern: str = "*.parquet"
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", self.pattern)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.directory)


def _key_state(lines: DataFrame) -> DataFrame:
    fin = F.col("is_finance")
    rec_side = ~F.col("is_finance")
    return lines.groupBy(*KEY).agg(
        F.sum(F.when(fin, F.col("amount"))).alias("finance_amount"),
        F.sum(F.when(rec_side, F.col("amount"))).alias("receipt_amount"),
        F.min(F.when(fin, F.col("posted_at"))).alias("finance_date"),
        F.min(F.when(rec_side, F.col("posted_at"))).alias("receipt_date"),
        F.count_if(fin).alias("finance_lines"),
        F.count_if(rec_side).alias("receipt_lines"))


def _batch_writer(output_dir: str, snapshot_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/changes/batch_id={batch_id}")
        if batch_id % snapshot_every == snapshot_every - 1:
            latest_versions(batch.sparkSession, output_dir).write.mode("overwrite").parquet(
                f"{output_dir}/snapshots/batch_id={batch_id}")
    return write


def start_reconcile_stream(spark: SparkSession, finance: FileStream, receipt: FileStream,
                           finance_schema, receipt_schema, output_dir: str, checkpoint_dir: str,
                           available_now: bool = True, processing_time: str | None = None,
                           snapshot_every: int = 20) -> StreamingQuery:
    """Start the keyed aggregation over both ledger streams. ``snapshot_every`` batches,
    the whole result is written anew."""
    finance_lines = prep.prepare_finance(finance.read(spark, finance_schema))
    receipt_lines = prep.prepare_receipt(receipt.read(spark, receipt_schema))
    lines = rec.side_tagged(finance_lines, receipt_lines)
    writer = (_key_state(lines).writeStream.outputMode("update")
              .foreachBatch(_batch_writer(output_dir, snapshot_every))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """The batches that a folder holds, from the names of its files."""
    try:
        files = spark.read.parquet(folder).inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return sorted({int(re.search(r"/batch_id=(\d+)/", file)[1]) for file in files})


def latest_versions(spark: SparkSession, output_dir: str, key=KEY) -> DataFrame:
    """The newest emitted version of every key: the largest batch id per key
    (a hash aggregation) joined back to the rows of the last snapshot and of
    the batches after it. A snapshot counts once its stream went on, as a
    stopped one may be incomplete."""
    changes = _batches(spark, f"{output_dir}/changes")
    whole = [n for n in _batches(spark, f"{output_dir}/snapshots") if n < changes[-1]]
    folders = [f"{output_dir}/changes/batch_id={n}" for n in changes if not whole or n > whole[-1]]
    emitted = spark.read.option("basePath", f"{output_dir}/changes").parquet(*folders)
    if whole:
        last = spark.read.parquet(f"{output_dir}/snapshots/batch_id={whole[-1]}")
        emitted = emitted.unionByName(last.withColumn("batch_id", F.lit(whole[-1])))
    newest = emitted.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return emitted.join(newest, [*key, "batch_id"]).drop("batch_id")


def current_reconciliation(spark: SparkSession, output_dir: str,
                           tolerance=rec.DEFAULT_TOLERANCE) -> DataFrame:
    """The reconciliation of everything consumed so far, in the same layout
    and with the same rules as the batch job."""
    state = latest_versions(spark, output_dir)
    zero = F.lit(0).cast("long")
    paired = state.select(
        *KEY, "finance_amount", "receipt_amount", "finance_date", "receipt_date",
        F.nullif(F.col("finance_lines"), zero).alias("finance_line_count"),
        F.nullif(F.col("receipt_lines"), zero).alias("receipt_line_count"))
    return rec.finish_matched(paired, tolerance)
