"""Ready-to-run jobs over a data folder holding the access-log tables.

Each function takes a Spark session and the folder with ``log_lines``,
``entities``, ``access_log``, ``spool_files``, ``host_reports`` and
``agent_lookups`` (one Parquet dataset each) and returns a DataFrame. Jobs
that change the store run on a new store under the session's checkpoint folder,
seeded with the folder's dictionary (and facts, where the job needs them), and
return what the job reports; the input tables are never modified. Lookups and
periods are keyword parameters with the usual report's values as defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.operators import audit, details, enrich, entities as ent, hosts, load, rejects, reports, retention, spool
from accesslake.operators.classify import classify, parse, typed_rows, where_once
from accesslake.operators.retry import retry_backlog as backlog_top
from accesslake.operators.view import access_log_view as star_view
from accesslake.operators.view import facts_with_text, texts_by_part
from accesslake.plans import ageing, jobs, statistics
from accesslake.plans.ingest import facts_with_agents, ingest_lines, stored_lines
from accesslake.plans.merge import merge_store_job
from accesslake.plans.store import Store
from accesslake.session import new_work_dir, written
from accesslake.sources.lines import deliveries, read_lines
from accesslake.sources.tables import read_table

# Parameters the fixed-parameter reports are run with.
VIEW_DAY = dt.date(2026, 3, 2)
VIEW_PATH = "/"
VIEW_QUERY_STRING = "page=2"
VIEW_START = dt.datetime(2026, 2, 1, 0, 0, 0)
VIEW_END = dt.datetime(2026, 2, 1, 6, 0, 0)
RETENTION_AS_OF = dt.date(2026, 4, 16)
RETENTION_DAYS = 61
MASKING_DAYS = 30
RETRY_BACKLOG_SIZE = 100
RETRY_AT = dt.datetime(2026, 5, 16, 0, 0, 0)
SEARCH_NEEDLE = "union"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return classify(deliveries(_t(spark, folder, "log_lines")))


def _outcomes(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``columns`` of every classified line, repeated deliveries once. The raw text stays where it is read."""
    return classify(read_lines(spark, folder)).select("line_no", *columns).dropDuplicates(["line_no"])


# ----- raw lines, parse, validate ------------------------------------------------

def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder).select("line_no", "host", "line")


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    p = where_once(parse(deliveries(_t(spark, folder, "log_lines"))), F.col("parse_ok"))
    return p.select("line_no", "virtual_host", "remoteip", "request_time_us", "method", "path", "query_string",
                    "protocol", "status", "size", "duration_us", "referrer", "user_agent", "content_type")


def decode_escapes(spark: SparkSession, folder: str) -> DataFrame:
    p = where_once(parse(deliveries(_t(spark, folder, "log_lines"))), F.col("parse_ok"))
    bodies = p.where(F.instr("path_raw", "\\") > 0).groupBy(F.col("path_raw").alias("raw")).agg(
        F.first("path").alias("decoded"))
    return bodies


def validate_lines(spark: SparkSession, folder: str) -> DataFrame:
    c = _outcomes(spark, folder, "parse_ok", "error").where("parse_ok")
    return c.select("line_no", F.col("error").isNull().alias("insertable"), "error")


def typed_access_rows(spark: SparkSession, folder: str) -> DataFrame:
    return typed_rows(_classified(spark, folder))


def unparsable_lines(spark: SparkSession, folder: str) -> DataFrame:
    return rejects.unparsable_lines(_classified(spark, folder))


def uninsertable_lines(spark: SparkSession, folder: str) -> DataFrame:
    return rejects.uninsertable_lines(_classified(spark, folder)).select(
        "line", "error", "occurrences", "first_host", "first_received_at")


def ingest_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    c = _outcomes(spark, folder, "source_file", "outcome")
    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("outcome") == M.OUT_STORED).alias("stored"),
        F.count_if(F.col("outcome") == M.OUT_UNPARSABLE).alias("unparsable"),
        F.count_if(F.col("outcome") == M.OUT_UNINSERTABLE).alias("uninsertable"),
    )


def reject_rates_by_host_day(spark: SparkSession, folder: str) -> DataFrame:
    c = _outcomes(spark, folder, "host", "received_at", "outcome")
    out = c.groupBy("host", F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == M.OUT_UNPARSABLE).alias("unparsable"),
        F.count_if(F.col("outcome") == M.OUT_UNINSERTABLE).alias("uninsertable"),
    )
    return out.withColumn("reject_share", (F.col("unparsable") + F.col("uninsertable")) / F.col("lines"))


def late_arrivals_by_host(spark: SparkSession, folder: str) -> DataFrame:
    typed = typed_rows(_classified(spark, folder), "host", "received_at")
    delay = F.timestamp_diff("MICROSECOND", F.col("request_time"), F.col("received_at"))
    return typed.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay > 3_600_000_000).alias("late_lines"),
        F.max(delay).alias("max_delay_us"),
    )


# ----- dictionary ------------------------------------------------------------------

def _fanout(spark: SparkSession, folder: str) -> DataFrame:
    return ent.entity_fanout(typed_rows(_classified(spark, folder)))


def entity_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return _fanout(spark, folder)


def distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    return ent.distinct_entities(_fanout(spark, folder))


def new_entities(spark: SparkSession, folder: str) -> DataFrame:
    cands = ent.distinct_entities(_fanout(spark, folder))
    return ent.new_entities(cands, _t(spark, folder, "entities")).select("type", "value", "first_line_no")


def assign_entity_ids(spark: SparkSession, folder: str) -> DataFrame:
    entities = _t(spark, folder, "entities")
    fresh = ent.new_entities(ent.distinct_entities(_fanout(spark, folder)), entities)
    return ent.assign_ids(fresh.select("type", "value", "first_line_no"), ent.max_id(entities)).select(
        "type", "value", "id")


def upsert_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Get-or-create of all candidates in a new store; the resulting dictionary."""
    return jobs.upsert_entities_job(_fresh_store(spark, folder, "upsert"), ent.distinct_entities(_fanout(spark, folder)))


def resolve_entity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The typed lines and the new ids are written once, so the lines are parsed a single time."""
    entities = _t(spark, folder, "entities")
    typed = written(typed_rows(_classified(spark, folder)), "typed-lines")
    fresh = ent.new_entities(ent.distinct_entities(ent.entity_fanout(typed)), entities)
    ids = written(ent.assign_ids(fresh.select("type", "value", "first_line_no"), ent.max_id(entities)), "new-ids")
    resolved = ent.resolve_ids(typed, ent.upsert_entities(ids, entities), frequent=ent.frequent_values(typed))
    return resolved.select("line_no", *[F.col(f"{t}_id").alias(t) for t in M.LINE_ENTITY_TYPES])


def find_entity(spark: SparkSession, folder: str, kind: str = "path", value: str = "/") -> DataFrame:
    return ent.find_entity(_t(spark, folder, "entities"), kind, value)


def find_entity_by_id(spark: SparkSession, folder: str, id_: int | None = None) -> DataFrame:
    """The entry with id ``id_`` (the smallest id when not given)."""
    entities = _t(spark, folder, "entities")
    if id_ is None:
        id_ = entities.agg(F.min("id")).first()[0]
    return ent.find_entity_by_id(entities, id_)


def dictionary_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return ent.dictionary_sizes(_t(spark, folder, "entities"))


def bad_line_details(spark: SparkSession, folder: str) -> DataFrame:
    return details.bad_line_details(_t(spark, folder, "entities"))


def host_details(spark: SparkSession, folder: str) -> DataFrame:
    return details.host_details(_t(spark, folder, "entities"))


def agent_detail_columns(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.agent_detail_columns(_t(spark, folder, "agent_lookups"))


def upsert_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.upsert_hosts_job(_fresh_store(spark, folder, "hosts"), _t(spark, folder, "host_reports"))


def enrich_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.enrich_job(_fresh_store(spark, folder, "enrich"), _t(spark, folder, "agent_lookups"))


# ----- the view and lookups through it -------------------------------------------

def _view(spark: SparkSession, folder: str) -> DataFrame:
    return star_view(_t(spark, folder, "access_log"), _t(spark, folder, "entities"))


def access_log_view(spark: SparkSession, folder: str) -> DataFrame:
    return _view(spark, folder)


def busiest_virtual_host(spark: SparkSession, folder: str) -> str | None:
    """Text of the virtual host with the most fact rows (ties: smallest text); a single value."""
    facts = _t(spark, folder, "access_log")
    counts = facts.where(F.col("virtual_host").isNotNull()).groupBy("virtual_host").agg(F.count(F.lit(1)).alias("n"))
    vh = _t(spark, folder, "entities").where(F.col("type") == "virtual_host").select(
        F.col("id").alias("virtual_host"), "value")
    top = counts.join(vh, "virtual_host").orderBy(F.col("n").desc(), F.col("value").asc()).limit(1).collect()
    return top[0]["value"] if top else None


def view_by_vhost_day(spark: SparkSession, folder: str) -> DataFrame:
    vhost = busiest_virtual_host(spark, folder)
    if vhost is None:
        return star_view(_t(spark, folder, "access_log").where(F.lit(False)), _t(spark, folder, "entities"))
    return view_for_vhost_day(spark, folder, vhost, VIEW_DAY)


def view_for_vhost_day(spark: SparkSession, folder: str, vhost: str, day: dt.date) -> DataFrame:
    """Rows of the view for virtual host text ``vhost`` on UTC day ``day``."""
    start = F.lit(day.isoformat()).cast("timestamp_ntz")
    end = F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    facts = _t(spark, folder, "access_log").where((F.col("request_time") >= start) & (F.col("request_time") < end))
    entities = _t(spark, folder, "entities")
    return star_view(facts_with_text(facts, entities, "virtual_host", vhost), entities)


def busiest_vhost_day_view(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the view for the busiest virtual host on its busiest UTC day
    (ties: smallest text, earliest day): the traffic worth looking at first."""
    vhost = busiest_virtual_host(spark, folder)
    facts = _t(spark, folder, "access_log")
    entities = _t(spark, folder, "entities")
    if vhost is None:
        return star_view(facts.where(F.lit(False)), entities)
    days = facts_with_text(facts, entities, "virtual_host", vhost).groupBy(
        F.to_date("request_time").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    top = days.where(F.col("d").isNotNull()).orderBy(F.col("n").desc(), F.col("d").asc()).limit(1).collect()
    if not top:
        return star_view(facts.where(F.lit(False)), entities)
    return view_for_vhost_day(spark, folder, vhost, top[0]["d"])


def view_by_path(spark: SparkSession, folder: str, path: str = VIEW_PATH) -> DataFrame:
    entities = _t(spark, folder, "entities")
    return star_view(facts_with_text(_t(spark, folder, "access_log"), entities, "path", path), entities)


def view_by_query_string(spark: SparkSession, folder: str, query_string: str = VIEW_QUERY_STRING) -> DataFrame:
    entities = _t(spark, folder, "entities")
    facts = facts_with_text(_t(spark, folder, "access_log"), entities, "query_string", query_string)
    return star_view(facts, entities)


def view_by_time_range(spark: SparkSession, folder: str, start: dt.datetime = VIEW_START,
                       end: dt.datetime = VIEW_END) -> DataFrame:
    low = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    high = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    facts = _t(spark, folder, "access_log").where((F.col("request_time") >= low) & (F.col("request_time") < high))
    return star_view(facts, _t(spark, folder, "entities"))


# ----- retention -------------------------------------------------------------------

def expired_facts(spark: SparkSession, folder: str, as_of: dt.date = RETENTION_AS_OF,
                  days_to_keep: int = RETENTION_DAYS) -> DataFrame:
    return retention.expired(_t(spark, folder, "access_log"), as_of, days_to_keep)


def purge_plan(spark: SparkSession, folder: str, as_of: dt.date = RETENTION_AS_OF,
               days_to_keep: int = RETENTION_DAYS) -> DataFrame:
    return retention.purge_plan(_t(spark, folder, "access_log"), as_of, days_to_keep)


def purge_old_logs(spark: SparkSession, folder: str, as_of: dt.date = RETENTION_AS_OF,
                   days_to_keep: int = RETENTION_DAYS) -> DataFrame:
    return jobs.purge_job(_fresh_store(spark, folder, "purge", facts=True), as_of, days_to_keep)


def prune_unused_entities(spark: SparkSession, folder: str, as_of: dt.date = RETENTION_AS_OF,
                          days_to_keep: int = RETENTION_DAYS) -> DataFrame:
    """The dictionary entries that go because no fact uses them after a purge."""
    store = _fresh_store(spark, folder, "prune", facts=True)
    jobs.purge_job(store, as_of, days_to_keep)
    return jobs.prune_entities_job(store)


# ----- audits ----------------------------------------------------------------------

def audit_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_not_null(_t(spark, folder, "access_log"))


def audit_references(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_references(_t(spark, folder, "access_log"), _t(spark, folder, "entities"))


def audit_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_bad_lines(_t(spark, folder, "entities"))


# ----- traffic reports -------------------------------------------------------------

def daily_requests_by_vhost(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_requests_by_vhost(_t(spark, folder, "access_log"), _t(spark, folder, "entities"))


def status_class_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_class_by_day(_t(spark, folder, "access_log"))


def top_paths_by_vhost(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_paths_by_vhost(_t(spark, folder, "access_log"), _t(spark, folder, "entities"))


def bytes_by_content_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bytes_by_content_type(_t(spark, folder, "access_log"), _t(spark, folder, "entities"))


def slow_requests(spark: SparkSession, folder: str) -> DataFrame:
    return reports.slow_requests(_t(spark, folder, "access_log"), _t(spark, folder, "entities"))


def error_paths(spark: SparkSession, folder: str) -> DataFrame:
    return reports.error_paths(_t(spark, folder, "access_log"), _t(spark, folder, "entities"))


def top_referrers_by_vhost(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_referrers_by_vhost(_t(spark, folder, "access_log"), _t(spark, folder, "entities"))


def query_string_search(spark: SparkSession, folder: str, needle: str = SEARCH_NEEDLE) -> DataFrame:
    return reports.query_string_search(_t(spark, folder, "access_log"), _t(spark, folder, "entities"),
                                       needle)


def client_activity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_activity_by_day(_t(spark, folder, "access_log"))


def client_visits(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    return reports.client_visits(_t(spark, folder, "access_log"), _t(spark, folder, "entities"), gap_minutes)


def hourly_requests_by_vhost(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_requests_by_vhost(_t(spark, folder, "access_log"), _t(spark, folder, "entities"))


def host_traffic_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.host_traffic_by_day(_t(spark, folder, "access_log"), _t(spark, folder, "entities"))


def requests_by_method_protocol(spark: SparkSession, folder: str) -> DataFrame:
    return reports.requests_by_method_protocol(_t(spark, folder, "access_log"))


def agent_type_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agent_type_traffic(_t(spark, folder, "access_log"), _t(spark, folder, "entities"))


def approx_distinct_clients_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_clients_by_day(_t(spark, folder, "access_log"))


def approx_duration_percentiles_by_vhost(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_duration_percentiles_by_vhost(_t(spark, folder, "access_log"),
                                                        _t(spark, folder, "entities"))


# ----- load and probes, from the lines themselves -----------------------------------

def _stored_requests(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``columns`` of every storable line, repeated deliveries once."""
    lines = classify(read_lines(spark, folder))
    return typed_rows(lines, "host").select("line_no", *columns).dropDuplicates(["line_no"])


def peak_load_by_host(spark: SparkSession, folder: str) -> DataFrame:
    requests = _stored_requests(spark, folder, "host", "request_time", "duration_us")
    return load.peak_load(written(load.request_changes(requests), "request-changes"))


def probing_clients(spark: SparkSession, folder: str, window: dt.timedelta = dt.timedelta(minutes=10),
                    min_paths: int = 20) -> DataFrame:
    """Clients whose failing requests named ``min_paths`` different targets within ``window``."""
    requests = _stored_requests(spark, folder, "remoteip", "virtual_host", "path", "status", "request_time")
    return load.probing_clients(written(load.probe_changes(requests, window), "probe-changes"), min_paths)


def slow_probing_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients that spread their probes over a day to stay below the usual limits."""
    return probing_clients(spark, folder, dt.timedelta(hours=24), 3)


# ----- spool -----------------------------------------------------------------------

def read_spool_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spool.spool_lines(_t(spark, folder, "spool_files"))


def spool_short_files(spark: SparkSession, folder: str) -> DataFrame:
    return spool.short_files(_t(spark, folder, "spool_files"))


def park_unstored_lines(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.park_job(spark, new_work_dir(spark, "spool"), read_lines(spark, folder))


def replay_spool_files(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.replay_job(_fresh_store(spark, folder, "replay"), _t(spark, folder, "spool_files"),
                           _t(spark, folder, "host_reports"))


# ----- retry -----------------------------------------------------------------------

def retry_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return backlog_top(_t(spark, folder, "entities"), RETRY_BACKLOG_SIZE)


def retry_uninsertable_lines(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.retry_job(_fresh_store(spark, folder, "retry"), RETRY_AT)


# ----- ingest ----------------------------------------------------------------------

def _fresh_store(spark: SparkSession, folder: str, name: str, facts: bool = False) -> Store:
    """A new store with the folder's dictionary and, if asked for, its facts."""
    return Store.create(spark, new_work_dir(spark, name), _t(spark, folder, "entities"),
                        _t(spark, folder, "access_log") if facts else None)


def ingest_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    store = _fresh_store(spark, folder, "ingest")
    ingest_lines(store, _t(spark, folder, "log_lines"), _t(spark, folder, "host_reports"))
    return stored_lines(store)


def ingest_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    store = _fresh_store(spark, folder, "ingest")
    stats = ingest_lines(store, _t(spark, folder, "log_lines"), _t(spark, folder, "host_reports"))
    return jobs.stats_frame(spark, stats)


def rerun_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    store = _fresh_store(spark, folder, "rerun")
    lines, reports_ = _t(spark, folder, "log_lines"), _t(spark, folder, "host_reports")
    ingest_lines(store, lines, reports_)
    return jobs.rerun_added(store, lambda: ingest_lines(store, lines, reports_))


def maintain_live_store(spark: SparkSession, folder: str) -> DataFrame:
    """The facts of one store after ingest, replay, retry, enrichment and purge in turn."""
    store = _fresh_store(spark, folder, "live", facts=True)
    reports_ = _t(spark, folder, "host_reports")
    ingest_lines(store, _t(spark, folder, "log_lines"), reports_)
    jobs.replay_job(store, _t(spark, folder, "spool_files"), reports_)
    jobs.retry_job(store, RETRY_AT)
    jobs.enrich_job(store, _t(spark, folder, "agent_lookups"))
    jobs.purge_job(store, RETENTION_AS_OF, RETENTION_DAYS)
    return facts_with_agents(store)


# ----- old facts and other stores ----------------------------------------------------

def mask_old_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The stored facts once clients of over 30 days ago are masked."""
    store = _fresh_store(spark, folder, "mask", facts=True)
    ageing.mask_clients_job(store, RETENTION_AS_OF, MASKING_DAYS)
    return store.facts().select(*_t(spark, folder, "access_log").columns)


def archive_expired_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The log lines into which expired facts were archived."""
    store = _fresh_store(spark, folder, "archive", facts=True)
    lines, _ = ageing.archive_job(store, f"{store.root}-files", RETENTION_AS_OF, RETENTION_DAYS)
    return lines


def long_term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statistics of a store that took in new lines and was purged since they were begun."""
    store = _fresh_store(spark, folder, "statistics", facts=True)
    statistics.update_statistics_job(store)
    ingest_lines(store, _t(spark, folder, "log_lines"), _t(spark, folder, "host_reports"))
    statistics.update_statistics_job(store)
    jobs.purge_job(store, RETENTION_AS_OF, RETENTION_DAYS)
    return statistics.long_term_statistics(store)


def merge_stores(spark: SparkSession, folder: str) -> DataFrame:
    """All facts with their texts once the store of a second collector, which took the log lines, is merged."""
    store = _fresh_store(spark, folder, "main", facts=True)
    other = Store.create(spark, new_work_dir(spark, "other"), _t(spark, folder, "entities").limit(0))
    ingest_lines(other, _t(spark, folder, "log_lines"), _t(spark, folder, "host_reports"))
    merge_store_job(store, other)
    return texts_by_part(store.fact_parts(), store.entities()).select(
        "hostname", "virtual_host", "remoteip", "request_time", "method", "path", "query_string", "protocol", "status",
        "size", "duration_us", "referrer", "user_agent", "content_type")
