"""Requests per virtual host and hour, kept up to date while lines stream in.

A streaming aggregation over the stored lines: each micro-batch updates the
counts of the (virtual host, hour) keys it touches and only those changed rows
are appended to the result table with the micro-batch id. The current count
of a key is its row from the latest micro-batch. Without a watermark, a line
counts in its hour however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslake.operators.classify import classify, typed_rows
from accesslake.streaming.ingest import deduplicated


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Streaming counts of stored lines per virtual host text and hour of request."""
    stored = typed_rows(classify(deduplicated(lines)))
    return stored.groupBy("virtual_host", F.date_trunc("hour", "request_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"))


def start_hourly(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Run ``hourly_counts`` in update mode, appending changed keys to ``table``."""

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite").parquet(
            f"{table}/epoch={epoch}")

    writer = hourly_counts(lines).writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, table: str) -> DataFrame:
    """Latest count of every key in the result table."""
    df = spark.read.parquet(table)
    latest = F.max_by(F.col("requests"), F.col("epoch"))
    return df.groupBy("virtual_host", "hour_start").agg(latest.alias("requests"))
