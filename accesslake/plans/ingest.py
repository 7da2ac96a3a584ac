"""The ingest job: delivered log lines into the store, as one atomic batch.

Steps of one batch:

1. classify every delivered line (parse, validate) and write the result once
   to a scratch folder, so the regular-expression work is done a
   single time however many outputs read it;
2. collect the dictionary candidates: text fields of storable lines, logging
   hosts (with their latest reported machine facts) and rejected texts;
3. keep only candidates the dictionary lacks and give them fresh ids;
4. write new entries (bad lines with hostnameId, error and time in detail),
   host detail versions, facts with resolved ids, and the delivery record;
5. commit the batch with its counters.

A batch that fails before its commit is invisible to readers; the next batch
gets its number and overwrites its partial output. Because ids depend only on
the input and the committed dictionary, a repeated batch hands out the same ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.checks import request_time
from accesslake.functions.jsonfields import iso_utc, json_string, json_text_object
from accesslake.operators.classify import classify, typed_columns
from accesslake.operators.entities import assign_ids, distinct_entities, distinct_hashes, entity_fanout, new_entities
from accesslake.operators.hosts import host_detail, latest_reports
from accesslake.operators.lookup import PART, file_part, look_up
from accesslake.operators.view import texts_by_part
from accesslake.plans.store import CODEC, Store
from accesslake.sources.lines import non_blank, single_deliveries

STAGED_COLUMNS = (
    "line_no", "host", "received_at", "line", "virtual_host", "remoteip", "request_time_us", "method", "path",
    "query_string", "protocol", "status", "size", "duration_us", "referrer", "user_agent", "content_type",
    "parse_ok", "error", "outcome",
)

STAT_KEYS = (
    "lines_read", "lines_parsed", "lines_parse_failed", "lines_inserted", "lines_uninsertable",
    "entities_inserted", "bad_lines_inserted", "lines_parked",
)


def _stage(store: Store, lines: DataFrame, path: str, extra: list[str]) -> DataFrame:
    """Classify ``lines`` once and write the result to ``path``; the raw text is only kept of rejected lines."""
    cols = list(STAGED_COLUMNS) + extra
    df = classify(lines)
    if "received_at" not in lines.columns:
        df = df.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    rejected = F.when(F.col("outcome") != M.OUT_STORED, F.col("line")).alias("line")
    df.select(*(rejected if c == "line" else c for c in cols)).write.option("compression", CODEC).parquet(path)
    return store.spark.read.parquet(path)


def _bad_line_candidates(staged: DataFrame) -> DataFrame:
    """Rejected texts, one per (kind, text): first sighting, first line number, error."""
    bad = staged.where(F.col("outcome") != M.OUT_STORED)
    kind = F.when(F.col("outcome") == M.OUT_UNPARSABLE, F.lit(M.UNPARSABLE_TYPE)).otherwise(F.lit(M.UNINSERTABLE_TYPE))
    first = F.min(F.struct("received_at", "line_no", "host"))
    return bad.groupBy(kind.alias("type"), F.col("line").alias("value")).agg(
        F.min("line_no").alias("first_line_no"),
        first["host"].alias("first_host"),
        first["received_at"].alias("first_received_at"),
        F.first("error", ignorenulls=True).alias("error"),
    )


def ingest_batch(store: Store, lines: DataFrame, host_reports: DataFrame | None = None,
                 skip_known: bool = True, hostname_column: str | None = None,
                 changes: DataFrame | None = None, replay: bool = False, consumed: DataFrame | None = None,
                 micro_batch: tuple[str, int] | None = None,
                 before_commit: Callable[[int], None] | None = None) -> dict:
    """Ingest already de-duplicated ``lines`` (line_no, host, received_at, line) as one batch.

    ``skip_known`` drops line numbers an earlier committed batch already took
    (a rerun of the same input then adds nothing). ``hostname_column`` names a
    column that already holds the host entity id (retried lines keep their
    original host). ``changes`` are further entry versions (id, type, value,
    detail, deleted) that commit together with the batch. ``replay`` counts the
    lines as replayed rather than read; ``consumed`` are the files they came
    from, as in ``Store.consumed``. ``micro_batch`` names the stream and
    epoch the lines belong to; if the store has it already, the lines are read
    but not stored again. ``before_commit`` is called with the batch id once all
    data is written, just before the commit. Returns the batch's counters.
    """
    if micro_batch and (done := store.taken(*micro_batch)):
        # a stream's state is only saved for micro-batches that are read to the end
        lines.write.format("noop").mode("overwrite").save()
        return done.stats
    with store.scratch() as scratch:
        return _ingest(store, lines, host_reports, scratch, skip_known, hostname_column, changes, replay, consumed,
                       micro_batch, before_commit)


def _ingest(store: Store, lines: DataFrame, host_reports: DataFrame | None, scratch: str, skip_known: bool,
            hostname_column: str | None, changes: DataFrame | None, replay: bool, consumed: DataFrame | None,
            micro_batch: tuple[str, int] | None, before_commit: Callable[[int], None] | None) -> dict:
    """The steps of ``ingest_batch``, with intermediate tables in the folder ``scratch``."""
    spark = store.spark
    b = store.next_batch()
    snapshot = store.entities()
    base_id = store.max_id()
    if skip_known:
        # only deliveries inside this batch's line-number range can match; the
        # range is a pushed filter, so Parquet statistics skip the rest
        span = lines.agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi")).first()
        if span is not None and span["lo"] is not None:
            known = store.deliveries().where(F.col("line_no").between(span["lo"], span["hi"])).select("line_no")
            if not known.isEmpty():  # or else the join would move every line
                lines = lines.join(known, "line_no", "left_anti")
    extra = [hostname_column] if hostname_column else []
    keep = [c for c in lines.columns if c in STAGED_COLUMNS or c in extra]
    staged = _stage(store, lines.select(*keep), f"{scratch}/lines", extra)
    typed = staged.where(F.col("outcome") == M.OUT_STORED).select("line_no", "host", *extra, file_part().alias(PART), *typed_columns())

    # dictionary candidates of this batch
    texts = distinct_entities(entity_fanout(typed)).select("type", "value", "first_line_no")
    reports = None
    host_rows = staged.select(F.col("host").alias("value"), "line_no")
    if host_reports is not None:
        reports = latest_reports(host_reports).select(
            F.col("host").alias("value"), host_detail(host_reports).alias("report_detail"))
        host_rows = host_rows.unionByName(reports.select("value", F.lit(None).cast("bigint").alias("line_no")))
    hosts = host_rows.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.min("line_no").alias("first_line_no")).withColumn("type", F.lit(M.HOST_TYPE))
    if hostname_column:
        hosts = hosts.where(F.lit(False))
    bad = _bad_line_candidates(staged)
    # the three groups are distinct on (type, value) and hold different kinds
    candidates = (
        texts.unionByName(hosts.select("type", "value", "first_line_no"))
        .unionByName(bad.select("type", "value", "first_line_no"))
    )
    # new values with their ids, written once: the details below and the
    # entity write both read them, and the ranking must not run twice
    assign_ids(new_entities(candidates, snapshot), base_id).write.parquet(f"{scratch}/ids")
    fresh = spark.read.parquet(f"{scratch}/ids")

    # detail of the new entries: host facts, or where and why a line was rejected
    host_ids = snapshot.where(F.col("type") == M.HOST_TYPE).select("value", "id").unionByName(
        fresh.where(F.col("type") == M.HOST_TYPE).select("value", "id"))
    bad_detail = bad.join(host_ids.select(F.col("value").alias("first_host"), F.col("id").alias("_host_id")),
                          "first_host", "left").select(
        "type", "value",
        F.when(F.col("type") == M.UNINSERTABLE_TYPE, json_text_object({
            "hostnameId": F.col("_host_id"), "error": F.col("error"), "timestamp": iso_utc(F.col("first_received_at")),
        })).otherwise(json_text_object({
            "hostnameId": F.col("_host_id"), "timestamp": iso_utc(F.col("first_received_at")),
        })).alias("_bad_detail"))
    new_rows = fresh.join(bad_detail, ["type", "value"], "left")
    detail = F.col("_bad_detail")
    if reports is not None:
        rep = reports.select("value", F.lit(M.HOST_TYPE).alias("type"), "report_detail")
        new_rows = new_rows.join(rep, ["type", "value"], "left")
        detail = F.coalesce(detail, F.col("report_detail"))
    store.write_entities(new_rows.select("id", "value", detail.alias("detail"), "type"), b)
    written = store.entity_rows([b])

    # machine facts of known hosts change by a new version of the entry
    versions = [changes] if changes is not None else []
    if reports is not None:
        current = snapshot.where(F.col("type") == M.HOST_TYPE)
        versions.append(current.join(reports, current["value"] == reports["value"]).where(
            ~F.col("detail").eqNullSafe(F.col("report_detail"))
        ).select("id", "type", current["value"], F.col("report_detail").alias("detail"),
                 F.lit(False).alias("deleted")))
    if versions:
        all_versions = versions[0]
        for v in versions[1:]:
            all_versions = all_versions.unionByName(v)
        store.write_changes(all_versions, b)

    # facts: every text replaced by its id
    dictionary = snapshot.select("id", "type", "value").unionByName(written.select("id", "type", "value"))
    kinds = {t: t for t in M.LINE_ENTITY_TYPES}
    typed = typed.withColumn("hostname", F.col(hostname_column).cast("bigint") if hostname_column else F.col("host")).drop("host", *extra)
    if not hostname_column:
        kinds["hostname"] = M.HOST_TYPE
    key = F.col("value")
    if distinct_hashes(dictionary):
        # the dictionary holds every text of the batch, so a hash tells them apart
        typed = typed.withColumns({c: F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in kinds})
        key = F.xxhash64("value")
    facts = look_up(typed, kinds, dictionary.select("type", key.alias("key"), F.col("id").alias("found")))
    store.write_facts(facts, b)
    store.write_deliveries(staged.select("line_no", "outcome"), b)
    if consumed is not None:
        store.write_consumed(consumed, b)

    counts = staged.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("parse_ok")).alias("lines_parsed"),
        F.count_if(~F.col("parse_ok")).alias("lines_parse_failed"),
        F.count_if(F.col("outcome") == M.OUT_STORED).alias("lines_inserted"),
        F.count_if(F.col("outcome") == M.OUT_UNINSERTABLE).alias("lines_uninsertable"),
    ).first().asDict()
    per_kind = written.groupBy("type").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top")).collect()
    kinds = {r["type"]: r["n"] for r in per_kind}
    top_id = max([base_id] + [int(r["top"]) for r in per_kind])
    stats = {k: int(v) for k, v in counts.items()}
    stats["entities_inserted"] = int(sum(kinds.get(t, 0) for t in M.LINE_ENTITY_TYPES))
    stats["bad_lines_inserted"] = int(sum(kinds.get(t, 0) for t in M.BAD_LINE_TYPES))
    stats["hosts_inserted"] = int(kinds.get(M.HOST_TYPE, 0))
    stats["lines_parked"] = 0
    if replay:
        stats["lines_replayed"] = stats["lines_read"]
        stats["lines_read"] = 0
    if before_commit is not None:
        before_commit(b)
    store.commit(b, "ingest", top_id, stats, micro_batch=micro_batch)
    return stats


def ingest_lines(store: Store, lines: DataFrame, host_reports: DataFrame | None = None) -> dict:
    """Ingest raw rows of a log-line table: blank lines dropped, repeated line_no once."""
    with store.scratch() as scratch:
        return ingest_batch(store, single_deliveries(non_blank(lines), scratch), host_reports)


def stored_lines(store: Store, batches: list[int] | None = None, numbered: bool = False,
                 span_us: tuple[int, int] | None = None) -> DataFrame:
    """Stored lines with their texts: line_no (null for replayed and retried lines), host, the six texts and the fact columns.

    With ``numbered``, lines replayed by a stream keep their numbers below zero.
    ``span_us`` asks for requests between two times, in microseconds since 1970, both included.
    """
    facts = store.fact_parts(batches)
    if span_us:
        first, last = (request_time(F.lit(us)) for us in span_us)
        facts = facts.where(F.col("request_date").between(F.to_date(first), F.to_date(last)) & F.col("request_time").between(first, last))
    named = texts_by_part(facts, store.entities())
    number = F.col("line_no") if numbered else F.when(F.col("line_no") >= 0, F.col("line_no")).alias("line_no")
    return named.select(
        number, F.col("hostname").alias("host"), "virtual_host", "remoteip", "request_time", "method", "path",
        "query_string", "protocol", "status", "size", "duration_us", "referrer", "user_agent", "content_type",
    )


def facts_with_agents(store: Store) -> DataFrame:
    """Every stored fact with its texts and the kind of its user agent, where enrichment found one."""
    agents = store.entities().where(F.col("type") == "user_agent").select("id", json_string(F.col("detail"), "agent_type").alias("found"))
    facts = store.fact_parts().withColumn("agent_type", F.col("user_agent"))
    return texts_by_part(facts, store.entities(), {"agent_type": agents}).select(
        "hostname", "virtual_host", "remoteip", "request_time", "method", "path", "query_string", "protocol", "status",
        "size", "duration_us", "referrer", "user_agent", "content_type", "agent_type")
