"""Continuous ingest: the batch ingest run on every micro-batch of a line stream.

Lines with numbers first lose their repeated deliveries to Structured Streaming's
deduplication on ``line_no``; the seen keys live in the state store, spread
over tasks by key and saved with each checkpoint, so a line delivered again in
any later micro-batch is never taken twice, also across restarts. Lines without
numbers, from text files, are all separate requests; their source counts how far it came. Every
micro-batch then runs ``ingest_batch`` against the store as the earlier batches
left it, and is committed under the stream's name and epoch:

* a micro-batch that was committed to the store before a crash is read again
  but not stored again when the stream replays it;
* one that crashed half-way is run again from scratch: its partial folders are
  overwritten and, since ids depend only on the input and the committed
  dictionary, every value gets the id it would have had;
* other jobs may change the store between micro-batches.

There is no watermark: lines of any age are taken.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslake.operators.spool import parked_batches, write_spool_files
from accesslake.plans.ingest import STAT_KEYS, ingest_batch
from accesslake.plans.store import Store
from accesslake.sources.lines import has_text

LOG = logging.getLogger(__name__)


def deduplicated(lines: DataFrame) -> DataFrame:
    """Non-blank stream rows; where lines are numbered, each line_no once over the whole life of the stream."""
    lines = lines.where(has_text(F.col("line")))
    return lines.dropDuplicates(["line_no"]) if "line_no" in lines.columns else lines


def park_batch(lines: DataFrame, spool_dir: str, stream: str, epoch: int) -> int:
    """Write the lines of a micro-batch that could not be stored as spool files
    (one per source file, count line first) under ``spool_dir``; returns the
    number of lines parked. A stopped attempt is finished."""
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.col("position"))
    write_spool_files(lines, f"{spool_dir}/{stream}/epoch={epoch}", f"{spool_dir}/_parking/{stream}/epoch={epoch}", redo=True)
    return int(parked_batches(lines).agg(F.sum("declared_rows")).first()[0] or 0)


def start_ingest(lines: DataFrame, store: Store, checkpoint: str, host_reports: DataFrame | None = None,
                 stream: str = "lines", available_now: bool = True, processing_time: str | None = None,
                 before_commit: Callable[[int], None] | None = None,
                 park_to: str | None = None) -> StreamingQuery:
    """Start the continuous ingest of stream ``lines`` into ``store``.

    ``stream`` names the stream in the store; each stream with a checkpoint of
    its own needs its own name. ``available_now`` consumes what is there and
    stops (for catch-up runs); otherwise ``processing_time`` sets how long the
    stream waits for more lines before it flushes a micro-batch. With
    ``park_to`` a micro-batch whose ingest fails (the store is unreachable,
    say) is parked as spool files there instead of stopping the stream;
    replaying the spool later stores it. Parked lines are counted in the
    store's parked-lines counter, or only in the spool files' headers while the
    store takes no commit either. Lines that the store did take before the error
    are not parked.
    """

    def stored(epoch: int) -> bool:
        try:
            return store.refresh().taken(stream, epoch) is not None
        except Exception:
            LOG.exception("cannot tell whether the store has micro-batch %d", epoch)
            return False

    def run(batch: DataFrame, epoch: int) -> None:
        numbered = batch if "line_no" in batch.columns else batch.withColumn("line_no", F.lit(None).cast("bigint"))
        try:
            ingest_batch(store.refresh(), numbered, host_reports, skip_known=False, micro_batch=(stream, epoch),
                         before_commit=before_commit)
        except Exception:
            if park_to is None:
                raise
            if stored(epoch):
                LOG.exception("micro-batch %d is stored, in spite of an error after its commit", epoch)
                return
            parked = park_batch(batch, park_to, stream, epoch)
            try:
                store.refresh()
                store.commit(store.next_batch(), "parked", store.max_id(), {"lines_parked": parked}, micro_batch=(stream, epoch))
            except Exception:
                LOG.exception("micro-batch %d is parked, but the store could not record it", epoch)

    if park_to is None:  # only spool files need it, and repeats are dropped by moving whole lines
        lines = lines.drop("source_file")
    writer = deduplicated(lines).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "10 seconds")
    return writer.start()


def stream_stats(store: Store) -> dict:
    """Counters over all committed micro-batches of the store (they survive restarts)."""
    totals = {k: 0 for k in STAT_KEYS}
    for c in store.refresh().commits():
        if c.kind in ("ingest", "parked"):
            for k in STAT_KEYS:
                totals[k] += int(c.stats.get(k, 0))
    return totals
