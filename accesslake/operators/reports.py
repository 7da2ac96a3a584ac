"""Traffic reports over the stored facts.

Every report aggregates with partial (map-side) aggregation before its
shuffle, so hot keys such as the busiest virtual host or the path '/' are
combined per task first. Dimension texts are joined only for the kinds a
report shows, and where a report groups by one dimension the facts are
aggregated on the id first and the (much smaller) result is joined to the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslake.functions.jsonfields import json_string
from accesslake.operators.view import dimension, with_texts
from accesslake.functions.inet import with_inet_text

def _server_error():
    return F.col("status").between(500, 599)


def _text_of(agg: DataFrame, entities: DataFrame, column: str) -> DataFrame:
    """Replace id column ``column`` of an aggregate by its text.

    Several ids cannot share one text within a kind, so grouping on the id
    and then joining gives the same groups as grouping on the text, while the
    join only sees one row per group. Unknown ids all become NULL text and
    are merged afterwards.
    """
    d = dimension(entities, column)
    ids = agg.withColumnRenamed(column, f"_{column}_id")
    return ids.join(d, ids[f"_{column}_id"] == d[f"_{column}_key"], "left").drop(f"_{column}_id", f"_{column}_key")


def daily_requests_by_vhost(facts: DataFrame, entities: DataFrame) -> DataFrame:
    per_id = facts.groupBy(F.to_date("request_time").alias("request_date"), "virtual_host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("size").alias("bytes"),
        F.count_if(_server_error()).alias("server_errors"),
    )
    named = _text_of(per_id, entities, "virtual_host")
    return named.groupBy("request_date", "virtual_host").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"),
        F.sum("server_errors").alias("server_errors"),
    )


def status_class_by_day(facts: DataFrame) -> DataFrame:
    cls = F.when(F.col("status").between(100, 599),
                 F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx"))).otherwise("other")
    return facts.groupBy(F.to_date("request_time").alias("request_date"), cls.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def _top_n(counts: DataFrame, group: str, item: str, n: int) -> DataFrame:
    """First ``n`` items per group by requests descending, then item ascending (byte order).

    The window runs on the aggregated counts (one row per group and item), not
    on the facts."""
    w = Window.partitionBy(group).orderBy(F.col("requests").desc(), F.col(item).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(group, F.col("rank").cast("int"), item, "requests")
    )


def top_paths_by_vhost(facts: DataFrame, entities: DataFrame, n: int = 10) -> DataFrame:
    per_id = facts.groupBy("virtual_host", "path").agg(F.count(F.lit(1)).alias("requests"))
    named = _text_of(_text_of(per_id, entities, "virtual_host"), entities, "path")
    counts = named.where(F.col("virtual_host").isNotNull() & F.col("path").isNotNull()).groupBy(
        "virtual_host", "path").agg(F.sum("requests").alias("requests"))
    return _top_n(counts, "virtual_host", "path", n)


def top_referrers_by_vhost(facts: DataFrame, entities: DataFrame, n: int = 5) -> DataFrame:
    per_id = facts.groupBy("virtual_host", "referrer").agg(F.count(F.lit(1)).alias("requests"))
    named = _text_of(_text_of(per_id, entities, "virtual_host"), entities, "referrer")
    counts = named.where(
        F.col("virtual_host").isNotNull() & F.col("referrer").isNotNull()
        & (F.col("referrer") != F.col("virtual_host"))
    ).groupBy("virtual_host", "referrer").agg(F.sum("requests").alias("requests"))
    return _top_n(counts, "virtual_host", "referrer", n)


def bytes_by_content_type(facts: DataFrame, entities: DataFrame) -> DataFrame:
    per_id = facts.groupBy("content_type").agg(F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"))
    named = _text_of(per_id, entities, "content_type")
    out = named.groupBy("content_type").agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    return out.withColumn("avg_bytes", F.col("bytes") / F.col("requests"))


def slow_requests(facts: DataFrame, entities: DataFrame, min_duration_us: int = 10_000_000) -> DataFrame:
    slow = facts.where(F.col("duration_us") >= min_duration_us)
    out = with_inet_text(with_texts(slow, entities, ("hostname", "virtual_host", "path", "query_string")),
                         "remoteip", "_remoteip_text")
    return out.select(
        "hostname", "virtual_host", F.col("_remoteip_text").alias("remoteip"), "request_time",
        "method", "path", "query_string", "status", "duration_us",
    )


def error_paths(facts: DataFrame, entities: DataFrame) -> DataFrame:
    per_id = facts.groupBy("virtual_host", "path").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(_server_error()).alias("server_errors"))
    named = _text_of(_text_of(per_id, entities, "virtual_host"), entities, "path")
    out = named.groupBy("virtual_host", "path").agg(
        F.sum("requests").alias("requests"), F.sum("server_errors").alias("server_errors"))
    return out.where(F.col("server_errors") > 0).withColumn(
        "error_share", F.col("server_errors") / F.col("requests"))


def folded(text: Column) -> Column:
    """Lower case by Unicode's simple mapping: each character by itself. The
    general mapping makes two characters of İ and looks around Σ to choose its
    lower case."""
    return F.lower(F.translate(text, "İΣ", "iσ"))


def query_string_search(facts: DataFrame, entities: DataFrame, needle: str) -> DataFrame:
    """Requests whose query string contains ``needle``, both lower-cased.

    The needle is matched against the query-string dictionary first, so the
    facts only meet the matching ids, not every query string."""
    qs = dimension(entities, "query_string").where(
        F.contains(folded(F.col("query_string")), folded(F.lit(needle))))
    f = facts.withColumnRenamed("query_string", "query_string_id")
    hits = f.join(qs, f["query_string_id"] == qs["_query_string_key"], "inner").drop("_query_string_key")
    out = with_inet_text(with_texts(hits, entities, ("virtual_host", "path")), "remoteip", "_remoteip_text")
    return out.select(
        "request_time", "virtual_host", F.col("_remoteip_text").alias("remoteip"), "path",
        "query_string", "status",
    )


def client_activity_by_day(facts: DataFrame) -> DataFrame:
    return facts.groupBy(F.to_date("request_time").alias("request_date"), "remoteip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("path").alias("distinct_paths"),
        F.min("request_time").alias("first_request"),
        F.max("request_time").alias("last_request"),
    )


def hourly_requests_by_vhost(facts: DataFrame, entities: DataFrame) -> DataFrame:
    per_id = facts.groupBy("virtual_host", F.date_trunc("hour", "request_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"))
    named = _text_of(per_id, entities, "virtual_host")
    return named.groupBy("virtual_host", "hour_start").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))


def host_traffic_by_day(facts: DataFrame, entities: DataFrame) -> DataFrame:
    per_id = facts.groupBy("hostname", F.to_date("request_time").alias("request_date")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"))
    named = _text_of(per_id, entities, "hostname")
    return named.groupBy("hostname", "request_date").agg(
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))


def requests_by_method_protocol(facts: DataFrame) -> DataFrame:
    return facts.groupBy("method", "protocol").agg(F.count(F.lit(1)).alias("requests"))


def agent_type_traffic(facts: DataFrame, entities: DataFrame) -> DataFrame:
    """Traffic per agent_type found in the user-agent entry's detail."""
    per_id = facts.groupBy("user_agent").agg(F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"))
    agents = entities.where(F.col("type") == "user_agent").select(
        F.col("id").alias("_agent_key"), json_string(F.col("detail"), "agent_type").alias("agent_type"))
    named = per_id.join(agents, per_id["user_agent"] == agents["_agent_key"], "left")
    return named.groupBy("agent_type").agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))


def approx_distinct_clients_by_day(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per day (mergeable
    sketches, so the estimate aggregates map-side like a count)."""
    return facts.groupBy(F.to_date("request_time").alias("request_date")).agg(
        F.approx_count_distinct("remoteip", rsd).cast("double").alias("clients_estimate"))


def approx_duration_percentiles_by_vhost(facts: DataFrame, entities: DataFrame,
                                         accuracy: int = 10_000) -> DataFrame:
    """Per virtual host: exact request count and p50/p95/p99 duration from a
    Greenwald-Khanna sketch with rank error at most 1/accuracy of n."""
    named = with_texts(facts.select("virtual_host", "duration_us"), entities, ("virtual_host",))
    pct = F.percentile_approx("duration_us", [0.5, 0.95, 0.99], accuracy)
    out = named.groupBy("virtual_host").agg(F.count(F.lit(1)).alias("requests"), pct.alias("_p"))
    return out.select(
        "virtual_host", "requests",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"),
    )


def client_visits(facts: DataFrame, entities: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: a client's requests to a virtual host without a pause of more than ``gap_minutes``.

    A client is an address with a user agent; NULL is a value like any other.
    Requests are first joined to visits within each day, so a busy client is
    spread over its days, and visits that go on past midnight are joined after
    that. The path texts are only looked up for the first request of a visit.
    """
    keys = ["virtual_host", "remoteip", "user_agent"]
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    named = with_texts(facts, entities, ("virtual_host", "user_agent")).select(*keys, "request_time", "size", "path")

    def numbered(rows: DataFrame, partition: list, start: str, end: str) -> DataFrame:
        order = Window.partitionBy(*partition).orderBy(start, end)
        before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = before.isNull() | (F.col(start) > before + gap)
        return rows.withColumn("_begins", begins.cast("int")).withColumn(
            "_visit", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    day = F.to_date("request_time").alias("_day")
    daily = numbered(named.withColumn("_day", day), [*keys, "_day"], "request_time", "request_time")
    parts = daily.groupBy(*keys, "_day", "_visit").agg(
        F.min("request_time").alias("start"), F.max("request_time").alias("end"),
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"))
    visits = numbered(parts.drop("_visit"), keys, "start", "end").groupBy(*keys, "_visit").agg(
        F.min("start").alias("visit_start"), F.max("end").alias("visit_end"),
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")).drop("_visit")
    same = F.lit(True)
    first = visits.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("visit_start").alias("_start"))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    entries = named.join(first, same & (F.col("request_time") == F.col("_start")), "left_semi").select(
        *keys, "request_time", "path").distinct()
    paths = with_texts(entries, entities, ("path",)).groupBy(*keys, "request_time").agg(F.min("path").alias("entry_path"))
    paths = paths.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("request_time").alias("_start"), "entry_path")
    return visits.join(paths, same & (F.col("visit_start") == F.col("_start")), "left").select(
        *keys, "visit_start", "visit_end", "requests", "bytes", "entry_path")
