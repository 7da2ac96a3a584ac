"""Continuous replay: spool files are ingested as they appear in the spool folder, each once.

The unit of the stream is a whole file, since a file is complete or short as a
whole. Every micro-batch goes through the batch ingest and commits together with
the record of its files, so a restart loses and repeats none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslake.operators.spool import complete_files, short_files, spool_lines
from accesslake.plans.ingest import ingest_batch, stored_lines
from accesslake.plans.store import Store

#: Replayed lines are numbered by file and, in the lowest bits, by place in the file.
FILE_BITS = 31


def replay_files(store: Store, files: DataFrame, host_reports: DataFrame | None, micro_batch: tuple[str, int]) -> dict:
    """Ingest the lines of the complete ones of ``files`` (spool_path, host, parked_at, body); set the short ones aside.

    Replayed lines get numbers below zero that lead back to their file and
    place, see ``replayed_lines``. Returns the counters.
    """
    # numbers go to names only, not to whole files
    known = store.consumed().agg(F.max("file_no")).first()[0] or 0
    names = files.select("spool_path").distinct().withColumn("file_no", known + F.row_number().over(Window.orderBy("spool_path")).cast("bigint"))
    numbered = files.join(names, "spool_path")
    line_no = -(F.shiftleft("file_no", FILE_BITS) + F.col("line_index"))
    feed = spool_lines(numbered).select(line_no.alias("line_no"), "host", F.col("parked_at").alias("received_at"), "line")

    def set_aside(batch: int) -> None:
        short_files(files).write.mode("overwrite").parquet(store.path("short_files", batch))

    return ingest_batch(store, feed, host_reports, skip_known=False, replay=True, consumed=complete_files(numbered),
                        micro_batch=micro_batch, before_commit=set_aside)


def start_replay(files: DataFrame, store: Store, checkpoint: str, host_reports: DataFrame | None = None, stream: str = "spool",
                 available_now: bool = True, processing_time: str = "10 seconds") -> StreamingQuery:
    """Start the continuous replay of a stream of spool files into ``store``; the other arguments are those of ``start_ingest``."""
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch: replay_files(store.refresh(), batch, host_reports, (stream, epoch)) and None)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def replayed_lines(store: Store) -> DataFrame:
    """Stored lines that streams of spool files brought: spool_path, line_index and the columns of ``stored_lines``."""
    lines = stored_lines(store, numbered=True).where("line_no < 0")
    before = -F.col("line_no") - 1
    lines = lines.withColumns({"file_no": F.shiftright(before, FILE_BITS), "line_index": (before.bitwiseAND((1 << FILE_BITS) - 1) + 1).cast("int")})
    files = store.consumed().where("file_no is not null").select("file_no", "spool_path")
    return lines.join(files, "file_no").select("spool_path", "line_index", *(c for c in lines.columns if c not in ("file_no", "line_index", "line_no")))
