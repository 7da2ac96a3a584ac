"""Properties of the physical plans that matter at scale."""

import duckdb
import pytest
from pyspark.sql import functions as F

from accesslake import catalog
from accesslake.operators.classify import classify, typed_rows
from accesslake.operators.entities import frequent_values, resolve_ids
from accesslake.operators.view import facts_with_text
from accesslake.plans.store import FACT_SCHEMA, Store
from accesslake.sources.lines import deliveries
from accesslake.sources.tables import read_table
from helpers import duck

LAZY_QUERIES = [
    "read_log_lines", "parse_log_lines", "decode_escapes", "validate_lines", "typed_access_rows",
    "unparsable_lines", "uninsertable_lines", "ingest_counts_by_file", "reject_rates_by_host_day",
    "late_arrivals_by_host", "entity_fanout", "distinct_entities", "new_entities", "resolve_entity_ids",
    "find_entity", "dictionary_sizes", "bad_line_details", "host_details", "agent_detail_columns",
    "access_log_view", "view_by_vhost_day", "view_by_path", "view_by_query_string", "view_by_time_range",
    "expired_facts", "purge_plan", "audit_not_null", "audit_references", "audit_bad_lines",
    "daily_requests_by_vhost", "status_class_by_day", "top_paths_by_vhost", "bytes_by_content_type",
    "slow_requests", "error_paths", "top_referrers_by_vhost", "query_string_search", "client_activity_by_day",
    "hourly_requests_by_vhost", "host_traffic_by_day", "requests_by_method_protocol", "agent_type_traffic",
    "approx_distinct_clients_by_day", "approx_duration_percentiles_by_vhost", "read_spool_lines",
    "spool_short_files", "retry_backlog",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_cross_or_nested_loop_joins(spark, small, name):
    plan = plan_of(getattr(catalog, name)(spark, small))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


def test_line_pattern_runs_once_per_line(spark, small):
    typed = typed_rows(classify(deliveries(read_table(spark, small, "log_lines"))))
    optimized = typed._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("regexp_replace(line") == 1


def test_lookup_pushes_the_id_into_the_fact_scan(spark, small):
    (id_,), = duck(small).sql("SELECT id FROM entities WHERE type = 'path' AND value = '/'").fetchall()
    plan = formatted(spark, catalog.view_by_path(spark, small))
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters")]
    assert any(f"EqualTo(path,{id_})" in line for line in pushed)
    assert catalog.view_by_path(spark, small, "/no such path").count() == 0


def test_lookup_of_a_text_with_many_ids(spark):
    ents = spark.createDataFrame([(i, "path", "/a", None) for i in range(30)], "id bigint, type string, value string, detail string")
    facts = spark.range(40).select(F.col("id").alias("path"))
    assert sorted(r["path"] for r in facts_with_text(facts, ents, "path", "/a").collect()) == list(range(30))


def test_stored_ids_have_bloom_filters(spark, workdir):
    ids = F.xxhash64("id")
    facts = spark.range(60_000).select(*(
        (ids if f.name in ("path", "query_string") else F.lit("2026-03-01" if f.name == "request_time" else None)).cast(f.dataType).alias(f.name)
        for f in FACT_SCHEMA.fields if f.name not in ("batch", "request_date")))
    Store(spark, workdir).write_facts(facts, 0)
    files = workdir.removeprefix("file:") + "/facts/*/*/*.parquet"
    found = duckdb.sql(f"SELECT path_in_schema FROM parquet_metadata('{files}') WHERE bloom_filter_offset IS NOT NULL").fetchall()
    assert {"path", "query_string"} <= {name for name, in found}


def test_frequent_values_are_looked_up_apart(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        paths = F.when(F.col("id") % 3 > 0, F.concat(F.lit("/p"), F.col("id"))).otherwise(F.when(F.col("id") % 2 == 0, F.lit("/")))
        typed = spark.range(3000).select(F.col("id").alias("line_no"), paths.alias("path"))
        values = typed.select("path").where("path is not null and path <> '/p7'").distinct()
        ents = values.select(F.xxhash64("path").alias("id"), F.lit("path").alias("type"), F.col("path").alias("value"))
        frequent = frequent_values(typed, ("path",))
        assert frequent == {"path": ["/"]}
        out = resolve_ids(typed, ents, {"path": "path"}, frequent=frequent)
        # the frequent value is broadcast; its lines carry a number to spread by instead of a text
        assert "BroadcastHashJoin" in plan_of(out) and "SortMergeJoin" in plan_of(out)
        want = typed.withColumn("path_id", F.when(F.col("path") != "/p7", F.xxhash64("path")))
        assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_report_aggregates_before_joining_texts(spark, small):
    plan = plan_of(catalog.daily_requests_by_vhost(spark, small))
    assert "partial_count" in plan or "partial_sum" in plan
    assert plan.index("LeftOuter") < plan.rindex("HashAggregate")


def test_fact_scan_reads_only_needed_columns(spark, small):
    df = catalog.requests_by_method_protocol(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line or "Scan parquet" in line][0]
    assert "ReadSchema: struct<method:string,protocol:string>" in plan or "method" in scan
    assert "remoteip" not in scan


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_time_window_is_pushed_into_the_scan(spark, small):
    plan = formatted(spark, catalog.view_by_time_range(spark, small))
    pushed = [line for line in plan.split("\n") if line.startswith("PushedFilters") and "request_time" in line]
    assert pushed and "GreaterThanOrEqual(request_time" in pushed[0] and "LessThan(request_time" in pushed[0]
