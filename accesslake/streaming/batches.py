"""How the incoming line stream is cut into micro-batches.

A micro-batch closes when the source limit is reached (``max_files`` new
files, the unit of arrival) or when the trigger interval passes (the stream
is idle). The report keeps one row per micro-batch: how many lines it took
and the span of their arrival times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_batch_report(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Record every micro-batch of ``lines``: batch_id, lines, first and last arrival."""

    def record(batch: DataFrame, epoch: int) -> None:
        summary = batch.agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        ).withColumn("batch_id", F.lit(epoch).cast("bigint"))
        summary.write.mode("overwrite").parquet(f"{table}/epoch={epoch}")

    writer = lines.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def batch_report(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(
        "batch_id", "lines", "first_line_no", "last_line_no", "first_received_at", "last_received_at")
