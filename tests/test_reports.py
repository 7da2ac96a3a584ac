"""Reports and lookups against plain versions of what they compute, on small made-up tables and the test data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslake import catalog
from accesslake.functions.jsonfields import utc_timestamp
from accesslake.operators import reports
from helpers import duck

FACTS = ("hostname bigint, virtual_host bigint, remoteip string, request_time timestamp_ntz, method string, protocol string, "
         "path bigint, query_string bigint, status smallint, size bigint, duration_us bigint, referrer bigint, "
         "user_agent bigint, content_type bigint")
T0 = dt.datetime(2026, 3, 1, 23, 50)


def fact(minute, path=10, ip="10.0.0.1", query=None, agent=None, vhost=1):
    return (5, vhost, ip, T0 + dt.timedelta(minutes=minute), "GET", "HTTP/1.1", path, query, 200, 100, 5, None, agent, None)


def entities(spark, rows):
    return spark.createDataFrame(rows, "id bigint, type string, value string, detail string")


def test_query_search_ignores_case_by_simple_mapping(spark):
    # made up for the test: characters whose general lower case differs from the simple one
    texts = ["id=1 UNİON select", "Union", "ΟΔΟΣ1", "οδοσ2", "no match"]
    ents = entities(spark, [(i, "query_string", t, None) for i, t in enumerate(texts)])
    facts = spark.createDataFrame([fact(0, query=i) for i in range(len(texts))] + [fact(0)], FACTS)
    found = lambda needle: {r["query_string"] for r in reports.query_string_search(facts, ents, needle).collect()}
    assert found("union") == found("UNION") == set(texts[:2])
    assert found("ΟΔΟΣ") == found("οδοσ") == set(texts[2:4])


def test_visits(spark):
    ents = entities(spark, [(1, "virtual_host", "a.example", None), (10, "path", "/", None), (11, "path", "/b", None), (7, "user_agent", "UA", None)])
    facts = spark.createDataFrame([
        fact(0, 11), fact(0, 10), fact(5), fact(35), fact(66), fact(66), fact(500, None),
        fact(1, 10, agent=7), fact(2, 10, ip="10.0.0.2", vhost=None),
    ], FACTS)
    got = {(r["remoteip"], r["user_agent"], r["visit_start"]): (r["visit_end"], r["requests"], r["bytes"], r["entry_path"])
           for r in reports.client_visits(facts, ents).collect()}
    at = lambda m: T0 + dt.timedelta(minutes=m)
    assert got == {
        ("10.0.0.1", None, at(0)): (at(35), 4, 400, "/"), ("10.0.0.1", None, at(66)): (at(66), 2, 200, "/"),
        ("10.0.0.1", None, at(500)): (at(500), 1, 100, None), ("10.0.0.1", "UA", at(1)): (at(1), 1, 100, "/"),
        ("10.0.0.2", None, at(2)): (at(2), 1, 100, "/"),
    }


@pytest.mark.parametrize("text, want", [("2026-03-01", dt.datetime(2026, 3, 1)), ("2026-03-01T10:00:00+02:00", dt.datetime(2026, 3, 1, 8)),
                                        ("2026-03-01T10:00:00-01", dt.datetime(2026, 3, 1, 11)), ("2026-03-01T10:00:00", dt.datetime(2026, 3, 1, 10))])
def test_times_in_detail(spark, text, want):
    assert spark.range(1).select(utc_timestamp(F.lit(text)).alias("t")).first()["t"] == want


def test_estimates_stay_within_their_bounds(spark, sf):
    con = duck(sf)
    exact = dict(con.sql("SELECT request_time::date, count(DISTINCT remoteip) FROM access_log GROUP BY 1").fetchall())
    rows = catalog.approx_distinct_clients_by_day(spark, sf).collect()
    assert len(rows) == len(exact)
    assert all(abs(r["clients_estimate"] - exact[r["request_date"]]) <= max(2, 0.05 * exact[r["request_date"]]) for r in rows)


def test_slow_requests_and_time_range(spark, sf):
    con = duck(sf)
    slow = con.sql("SELECT count(*) FROM access_log WHERE duration_us >= 10000000").fetchall()[0][0]
    assert catalog.slow_requests(spark, sf).count() == slow
    start, end = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    n = con.sql(f"SELECT count(*) FROM access_log WHERE request_time >= '{start}' AND request_time < '{end}'").fetchall()[0][0]
    assert catalog.view_by_time_range(spark, sf, start=start, end=end).count() == n > 0


def test_lookup_by_id(spark, small):
    (low,), = duck(small).sql("SELECT min(id) FROM entities").fetchall()
    assert [r["id"] for r in catalog.find_entity_by_id(spark, small).collect()] == [low]
    assert catalog.find_entity_by_id(spark, small, -1).count() == 0
