"""Fill holes of the store from the web servers' own log files.

After an outage nobody knows which lines of a log file were stored: lines in files
carry no numbers. So requests are compared by content. For every content the
files' lines are counted against the stored facts, and as many are stored as are
missing. Requests that really happened twice thus stay two, and another run finds
nothing to add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.checks import micros
from accesslake.operators.classify import PARSED_FIELDS, classify
from accesslake.plans.ingest import ingest_batch, stored_lines
from accesslake.plans.store import Store
from accesslake.session import written
from accesslake.sources.logfiles import new_ranges, read_ranges

#: Equal requests that one task writes.
EQUAL_ROWS = 100_000


def _content() -> Column:
    """What tells requests apart, host and all parsed fields, as 128 bits of a secure hash; NULL differs from every text."""
    texts = [F.col(c).cast("string") for c in ("host", *PARSED_FIELDS)]
    # each text follows its length, so other texts cannot add up to the same
    parts = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def missing_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``requests`` that ``stored`` lacks, as host, received_at, line; one row for each missing one.

    Both hold content (equal for equal requests) and request_time_us; ``requests`` also has the
    columns returned. Of equal requests written differently the smallest line stands for all.
    Only the lines of days on which something is missing are moved.
    """
    requests, stored = (df.withColumn("day", F.expr("request_time_us div 86400000000")) for df in (requests, stored))
    both = requests.select("content", "day", F.lit(1).alias("_n")).unionByName(stored.select("content", "day", F.lit(-1).alias("_n")))
    counts = written(both.groupBy("content", "day").agg(F.sum("_n").alias("_missing")).where("_missing > 0"), "missing-requests")
    near = requests.join(F.broadcast(counts.select("day").distinct()), "day", "left_semi")
    lines = near.join(counts.drop("day"), "content").groupBy("content", "_missing").agg(
        F.min("host").alias("host"), F.min("received_at").alias("received_at"), F.min("line").alias("line"))
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("_missing") - 1, F.lit(EQUAL_ROWS).cast("bigint"))
    parts = lines.select("host", "received_at", "line", "_missing", F.explode(starts).alias("_from"))
    rows = F.least(F.lit(EQUAL_ROWS), F.col("_missing") - F.col("_from")).cast("int")
    return parts.repartition("host", "line", "_from").select(
        "host", "received_at", "line", F.explode(F.array_repeat(F.lit(True), rows)).alias("_row")).drop("_row")


def backfill_job(store: Store, folder: str, host_reports: DataFrame | None = None) -> DataFrame:
    """Store what the text log files of ``folder`` (one subfolder per host) hold and the store lacks; returns the added facts.

    Every complete line is looked at, also of files that were ingested before, and
    the files count as read up to there, so that continuous ingest goes on behind
    it. Rejected lines become entries of the dictionary where it has none. Run it
    when no other lines of these files are on their way into the store.
    """
    b = store.next_batch()
    with store.scratch() as scratch:
        new_ranges(store.spark, folder).write.parquet(f"{scratch}/ranges")
        ranges = store.spark.read.parquet(f"{scratch}/ranges")
        lines = read_ranges(ranges, folder).withColumn("line_no", F.lit(None).cast("bigint"))
        found = F.col("outcome") == M.OUT_STORED
        classify(lines).select(
            "host", "received_at", "line", found.alias("is_request"), F.when(found, _content()).alias("content"),
            F.when(found, F.col("request_time_us").cast("bigint")).alias("request_time_us")).write.parquet(f"{scratch}/lines")
        staged = store.spark.read.parquet(f"{scratch}/lines")
        requests = staged.where("is_request")
        first, last = requests.agg(F.min("request_time_us"), F.max("request_time_us")).first()
        stored = stored_lines(store, span_us=(first or 0, last or 0)).withColumn("request_time_us", micros(F.col("request_time")))
        stored = stored.select(_content().alias("content"), "request_time_us")
        rejected = staged.where("not is_request").select("host", "received_at", "line")
        feed = missing_requests(requests, stored).unionByName(rejected).withColumn("line_no", F.lit(None).cast("bigint"))
        ingest_batch(store, feed, host_reports, skip_known=False,
                     consumed=ranges.select(F.col("path").alias("spool_path"), F.col("end").alias("upto")))
    return stored_lines(store, [b]).drop("line_no")
