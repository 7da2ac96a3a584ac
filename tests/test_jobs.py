"""Store-changing jobs on small made-up inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.jsonfields import json_bigint, json_string, with_keys
from accesslake.operators import enrich, hosts
from accesslake.operators.audit import audit_bad_lines
from accesslake.operators.details import bad_line_details
from accesslake.operators.retry import retry_backlog
from accesslake.plans.ingest import ingest_lines, stored_lines
from accesslake.plans.store import Store

ENTITY_SCHEMA = "id bigint, value string, type string, detail string"
GOOD = ('vh.example 10.0.0.1 1770000000000000 GET "/p" "" HTTP/1.1 200 10 99 "-" "UA/1" "text/html"')


def entities(spark, rows):
    return spark.createDataFrame(rows, ENTITY_SCHEMA)


def test_retry_backlog_is_oldest_first(spark):
    rows = [(i, f"line {i}", "uninsertable_line", '{"hostnameId": 3}') for i in (50, 7, 20, 9)]
    rows.append((8, "line 8", "uninsertable_line", '{"retriedAt": "2026-01-01T00:00:00"}'))
    rows.append((6, "line 6", "uninsertable_line", '{"retriedAt": null, "hostnameId": "x"}'))
    got = [(r["id"], r["hostname_id"]) for r in retry_backlog(entities(spark, rows), 3).collect()]
    assert got == [(6, None), (7, 3), (9, 3)]


def test_enrichment_takes_latest_usable_lookup(spark):
    ents = entities(spark, [(1, "A", "user_agent", None), (2, "B", "user_agent", None),
                            (3, "C", "user_agent", '{"agent_type": "Robot"}'), (4, "A", "path", None)])
    t = dt.datetime(2026, 1, 1)
    lookups = spark.createDataFrame([
        ("A", t, 200, '{"agent_type": "Browser", "agent_name": "old"}'),
        ("A", t + dt.timedelta(days=1), 200, '{"agent_type": "Browser", "agent_name": "new"}'),
        ("A", t + dt.timedelta(days=2), 503, None),
        ("A", t + dt.timedelta(days=3), 200, "[]"),
        ("A", t + dt.timedelta(days=4), 200, '{"agent_type": "Brow'),
        ("B", t, 503, None),
        ("C", t, 200, '{"agent_type": "Browser"}'),
    ], "user_agent string, fetched_at timestamp_ntz, http_status int, body string")
    got = [(r["id"], r["agent_name"], r["os_name"]) for r in enrich.enrich_user_agents(ents, lookups).collect()]
    assert got == [(1, "new", None)]


def test_host_upsert_keeps_ids_and_takes_latest_report(spark):
    ents = entities(spark, [(5, "web01", "host", '{"sysname": "Linux"}'), (9, "/", "path", None)])
    t = dt.datetime(2026, 1, 1)
    reports = spark.createDataFrame([
        ("web01", "Linux", "6.1", "#1", "x86_64", None, t),
        ("web01", "Linux", "6.2", "#2", "x86_64", "corp", t + dt.timedelta(days=1)),
        ("web01", "Linux", "6.0", "#2", "x86_64", "corp", t + dt.timedelta(days=1)),
        ("web02", "Linux", "6.3", "#3", "aarch64", None, t),
        ("web02", "Linux", "6.3", "#3", "aarch64", None, t),
    ], "host string, sysname string, release string, version string, machine string, domainname string, "
       "reported_at timestamp_ntz")
    got = {r["host"]: r for r in hosts.upsert_hosts(reports, ents, 9).collect()}
    assert (got["web01"]["id"], got["web01"]["release"], got["web01"]["is_new"]) == (5, "6.0", False)
    assert got["web02"]["id"] > 9
    assert (got["web02"]["is_new"], got["web02"]["domainname"]) == (True, None)
    assert json.loads(got["web02"]["detail"])["domainname"] is None


def test_json_helpers(spark):
    df = spark.createDataFrame([('{"a": 1, "b": "x", "c": [1]}',), ('{"a": "1", "b": 2}',), ("[]",), (None,),
                                ('{"a": 1.5}',), ("{bad",)], "d string")
    got = df.select(json_bigint(F.col("d"), "a").alias("a"), json_string(F.col("d"), "b").alias("b"),
                    with_keys(F.col("d"), {"b": F.lit("y")}).alias("m")).collect()
    assert [r["a"] for r in got] == [1, None, None, None, None, None]
    assert [r["b"] for r in got] == ["x", None, None, None, None, None]
    assert json.loads(got[0]["m"]) == {"a": 1, "b": "y", "c": [1]}
    assert json.loads(got[2]["m"]) == {"b": "y"}


def test_bad_line_detail_columns(spark):
    ents = entities(spark, [
        (1, "x", "unparsable_line", '{"hostnameId": 4, "timestamp": "2026-03-01T10:00:00.5+02:00"}'),
        (2, "y", "uninsertable_line", '{"hostnameId": "4", "error": "e", "retriedAt": "2026-03-02T00:00:00"}'),
        (3, "z", "uninsertable_line", None),
        (4, "w", "path", None),
    ])
    got = {r["id"]: r for r in bad_line_details(ents).collect()}
    assert got[1]["hostname_id"] == 4 and got[1]["logged_at"] == dt.datetime(2026, 3, 1, 8, 0, 0, 500000)
    assert got[2]["hostname_id"] is None and got[2]["retried_at"] == dt.datetime(2026, 3, 2)
    assert set(got) == {1, 2, 3}
    assert sorted(r["id"] for r in audit_bad_lines(ents).collect()) == [3]


def test_duration_interval(spark):
    from accesslake.functions.checks import duration

    df = spark.createDataFrame([(7361204168,), (1,), (10**18,)], "us bigint")
    got = [r["d"] for r in df.select(duration(F.col("us")).alias("d")).collect()]
    assert got[0] == dt.timedelta(microseconds=7361204168)
    assert got[1] == dt.timedelta(microseconds=1)
    assert got[2] == dt.timedelta(microseconds=10**18)
    text = df.select(duration(F.lit(2**63 - 1)).cast("string").alias("d")).first()["d"]
    assert text == "INTERVAL '106751991 04:00:54.775807' DAY TO SECOND"


def test_compaction_keeps_the_snapshot(spark, workdir):
    store = Store.create(spark, workdir, entities(spark, [(1, "a", "path", None), (2, "b", "path", None),
                                                          (3, "h", "host", None)]))
    versions = spark.createDataFrame([(1, "path", "a", '{"k": 1}', False), (2, "path", "b", None, True)],
                                     "id bigint, type string, value string, detail string, deleted boolean")
    store.write_changes(versions, 1)
    store.commit(1, "edit", store.max_id())
    before = sorted(map(tuple, store.entities().collect()), key=str)
    assert before == [(1, "path", "a", '{"k": 1}'), (3, "host", "h", None)]
    store.compact()
    assert store.data_batches() == [2]
    assert sorted(map(tuple, store.entities().collect()), key=str) == before


def test_condition_on_batches_does_not_grow(spark, workdir):
    store = Store.create(spark, workdir, entities(spark, [(1, "x", "path", None)]))
    few = None
    for i in range(1, 13):
        store.commit(i, "parked" if i == 2 else "edit", 1)
        few = few or (str(store.visible()) if i == 3 else None)
    assert len(str(store.visible())) <= len(few) + 2
