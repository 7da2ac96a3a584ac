"""What becomes of old facts before they are purged: masked clients and an archive of log lines.

Both jobs replace the facts before a cut-off. One commit hides the old rows
and shows the rows written with it, so a reader sees each fact once, before or
after the change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.checks import micros
from accesslake.functions.inet import is_inet, network_text
from accesslake.operators import retention
from accesslake.operators.classify import classify, typed_columns
from accesslake.operators.lookup import PART
from accesslake.operators.view import texts_by_part
from accesslake.plans.store import FACT_SCHEMA, Store
from accesslake.session import written

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields if f.name not in ("batch", "request_date")]


def mask_clients_job(store: Store, as_of: dt.date, days_to_keep: int) -> int:
    """Shorten client addresses to their network in facts older than ``days_to_keep`` days; returns how many changed.

    All facts before the cut-off are written again if any address among them
    is still whole, so purge first and run this at the pace that privacy rules
    ask for. Text that is no address stays. The replaced files are hidden from
    every reader; removing them is left to the storage's lifecycle rules.
    """
    old = retention.expired(store.facts(), as_of, days_to_keep).select(*FACT_COLUMNS)
    network = F.when(is_inet(F.col("remoteip")), network_text(F.col("remoteip"))).otherwise(F.col("remoteip"))
    changed = old.where(~F.col("remoteip").eqNullSafe(network)).count()
    if changed:
        b = store.next_batch()
        store.write_facts(old.withColumn("remoteip", network), b)
        store.commit(b, "mask", store.max_id(), purged_before=retention.cutoff(as_of, days_to_keep).date().isoformat())
    return changed


def _quoted(text: Column, none: str | None = None) -> Column:
    """``text`` as a quoted log field. ``none`` is what the log writes for no value, so the same text is escaped."""
    escaped = text
    for plain, written in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n")):
        escaped = F.replace(escaped, F.lit(plain), F.lit(written))
    if none:
        escaped = F.when(text.isNull(), F.lit(none)).when(text == none, F.lit(f"\\x{ord(none):02X}")).otherwise(escaped)
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def log_lines_of(facts: DataFrame, entities: DataFrame) -> DataFrame:
    """Every fact (see ``Store.fact_parts``) as the log line it came from: stored (the fact), host, log_date, line, restorable.

    A line is restorable if it has a host and parsing it gives the same values again.
    """
    named = texts_by_part(facts.select(PART, F.struct(*FACT_COLUMNS).alias("stored"), *FACT_COLUMNS), entities)
    query = F.coalesce(_quoted(F.concat(F.lit("?"), F.col("query_string"))), F.lit('""'))
    line = F.concat_ws(
        " ", "virtual_host", "remoteip", micros(F.col("request_time")), "method", _quoted(F.col("path")), query, "protocol",
        "status", "size", "duration_us", *(_quoted(F.col(c), "-") for c in ("referrer", "user_agent", "content_type")))
    values = ["virtual_host", "remoteip", "request_time", "method", "path", "query_string", "protocol", "status", "size",
              "duration_us", "referrer", "user_agent", "content_type"]
    parsed = classify(named.select("stored", F.col("hostname").alias("host"), F.struct(*values).alias("before"), line.alias("line")))
    same = (F.col("outcome") == M.OUT_STORED) & F.col("before").eqNullSafe(F.struct(*typed_columns()))
    # an empty host name cannot name a folder
    return parsed.select("stored", "host", F.to_date("before.request_time").alias("log_date"), "line",
                         (same & F.coalesce(F.col("host") != "", F.lit(False))).alias("restorable"))


def archive_job(store: Store, folder: str, as_of: dt.date, days_to_keep: int) -> tuple[DataFrame, DataFrame]:
    """Move facts older than ``days_to_keep`` days into text log files ``<folder>/<batch>/<host>/``.

    The files can be ingested again like any log file. They are complete before
    the commit that removes their facts from the store, and are moved to
    ``folder`` (on the store's file system) after it; the next run moves what a stopped one left. Returns
    the archived lines (host, log_date, line) and the facts that no line can
    restore, which stay in the store.
    """
    b = store.next_batch()
    old = retention.expired(store.fact_parts(), as_of, days_to_keep)
    lines = written(log_lines_of(old, store.entities()), "log-lines")
    archived, left = lines.where("restorable"), lines.where("not restorable").select("stored.*")
    # a host's lines of one day go to one file, unless adaptive execution splits a busy host
    archived.select("host", "log_date", "line").hint("rebalance", "host", "log_date").select("host", "line").write.mode(
        "overwrite").partitionBy("host").text(store.path("archived", b))
    if not archived.isEmpty():
        store.write_facts(left, b)
        store.commit(b, "archive", store.max_id(), purged_before=retention.cutoff(as_of, days_to_keep).date().isoformat())
    _publish(store, folder)
    return archived.select("host", "log_date", "line"), left


def _publish(store: Store, folder: str) -> None:
    """Move the finished files of committed archive batches to ``folder``, one folder for each host."""
    path_of = store.spark._jvm.org.apache.hadoop.fs.Path
    fs = path_of(store.root).getFileSystem(store.spark._jsc.hadoopConfiguration())
    for batch in (c.batch for c in store.commits() if c.kind == "archive"):
        for status in fs.globStatus(path_of(f"{store.path('archived', batch)}/host=*")) or []:
            source = status.getPath()
            final = path_of(f"{folder}/{batch}/{source.getName()[len('host='):]}")
            fs.mkdirs(final.getParent())
            if not fs.rename(source, final):
                raise RuntimeError(f"could not move archived lines to {final}")
