"""Facts that grow old or come from another store: statistics, masked clients, the archive and merging."""

import datetime as dt
import ipaddress
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from accesslake import catalog
from accesslake.functions.inet import network_text
from accesslake.operators.view import with_texts
from accesslake.plans.ingest import ingest_lines, stored_lines
from accesslake.plans.statistics import long_term_statistics, update_statistics_job
from accesslake.plans.store import Store
from helpers import duck

AS_OF = dt.date(2026, 4, 16)
FACTS = ("hostname bigint, virtual_host bigint, remoteip string, request_time timestamp_ntz, method string, protocol string, "
         "path bigint, query_string bigint, status smallint, size bigint, duration_us bigint, referrer bigint, user_agent bigint, "
         "content_type bigint")
OLD, NEW = dt.datetime(2026, 1, 31, 23, 59, 59, 999999), dt.datetime(2026, 4, 15)
TEXTS = ["hostname", "virtual_host", "remoteip", "request_time", "method", "path", "query_string", "protocol", "status", "size",
         "duration_us", "referrer", "user_agent", "content_type"]
# made up for the test: texts that a log line has to escape
ENTITIES = [(1, "web01", "host", None), (2, "vh.example", "virtual_host", None), (3, 'a"\\\n\tü', "path", None), (4, "", "query_string", None),
            (5, "-", "referrer", None), (6, "UA", "user_agent", None), (7, "two words", "virtual_host", None), (8, "x=\\x41", "query_string", None)]


def fact(time=OLD, host=1, vhost=2, ip="10.0.0.77", query=None, referrer=None, status=200, size=10):
    return (host, vhost, ip, time, "GET", "HTTP/1.1", 3, query, status, size, 99, referrer, 6, None)


def store_of(spark, root, facts, entities=ENTITIES):
    return Store.create(spark, root, spark.createDataFrame(entities, "id bigint, value string, type string, detail string"),
                        spark.createDataFrame(facts, FACTS))


def texts(store):
    return sorted(map(tuple, with_texts(store.facts(), store.entities()).select(*TEXTS).collect()), key=str)


def line(time, vhost="vh.example", ip="10.0.0.1", status=200):
    us = int((time - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    return f'{vhost} {ip} {us} GET "/p" "" HTTP/1.1 {status} 10 99 "-" "UA" "text/html"'


def test_network_of_an_address(spark):
    cases = {"203.0.113.77": "203.0.113.0", "10.1.2.3/8": "10.1.2.0", "2001:DB8:7:1::9": "2001:db8:7::", "2001:0db8:0000:1:2:3:4:5": "2001:db8::",
             "::1": "::", "::ffff:1.2.3.4": "::", "0:0:5:1:2:3:4:5/64": "0:0:5::", "1::2:3:4:5:6:7": "1:0:2::", "a0:10:100:1:2:3:1.2.3.4": "a0:10:100::",
             "2001:db8:7:1::": "2001:db8:7::"}
    frame = spark.createDataFrame([(a,) for a in cases], "a string")
    assert {r["a"]: r["n"] for r in frame.select("a", network_text(F.col("a")).alias("n")).collect()} == cases


def test_client_estimates_are_within_five_percent(spark, workdir):
    many = spark.range(200_000).select(F.lit(2).cast("bigint").alias("virtual_host"), F.col("id").cast("string").alias("remoteip"),
                                       F.lit(OLD).cast("timestamp_ntz").alias("request_time"), F.lit(1).alias("size"), F.lit(200).alias("status"))
    from accesslake.plans.statistics import partial_sums
    entities = spark.createDataFrame(ENTITIES, "id bigint, value string, type string, detail string")
    estimate = partial_sums(many, entities).select(F.hll_sketch_estimate("clients")).first()[0]
    assert abs(estimate - 200_000) < 10_000


def network(text):
    """The network of an address, by the standard library; other text unchanged."""
    try:
        address = ipaddress.ip_interface(text)
    except ValueError:
        return text
    return str(ipaddress.ip_network(f"{address.ip}/{24 if address.version == 4 else 48}", strict=False).network_address)


def test_masking_whole_tables(spark, small):
    rows = duck(small).sql("SELECT * FROM access_log").fetchall()
    want = Counter((*r[:2], network(r[2]) if r[3] < dt.datetime(2026, 3, 17) else r[2], *r[3:]) for r in rows)
    assert Counter(map(tuple, catalog.mask_old_clients(spark, small).collect())) == want


def test_archive_of_whole_tables(spark, small):
    expired = duck(small).sql("""
        SELECT h.value, f.request_time::DATE, count(*) FROM access_log f
        JOIN entities h ON h.id = f.hostname AND h.type = 'host'
        JOIN entities v ON v.id = f.virtual_host AND v.type = 'virtual_host'
        JOIN entities p ON p.id = f.path AND p.type = 'path'
        WHERE f.request_time < TIMESTAMP '2026-02-14' GROUP BY ALL""").fetchall()
    got = catalog.archive_expired_logs(spark, small).groupBy("host", "log_date").count().collect()
    assert Counter(map(tuple, got)) == Counter(expired)


def test_statistics_and_merge_of_whole_tables(spark, small):
    con = duck(small)
    con.register("stored", catalog.ingest_log_lines(spark, small).toPandas())
    con.sql("""CREATE TABLE requests AS
        SELECT v.value AS virtual_host, f.remoteip, f.request_time, f.status, f.size FROM access_log f
        LEFT JOIN entities v ON v.id = f.virtual_host AND v.type = 'virtual_host'
        UNION ALL SELECT virtual_host, remoteip, request_time, status, size FROM stored""")
    want = {r[:2]: r[2:] for r in con.sql("""
        SELECT virtual_host, date_trunc('month', request_time)::DATE, count(*), sum(size::HUGEINT)::HUGEINT,
               count(*) FILTER (status BETWEEN 500 AND 599), count(DISTINCT remoteip) FROM requests GROUP BY ALL""").fetchall()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in catalog.long_term_statistics(spark, small).collect()}
    assert {k: (v[0], int(v[1]), v[2]) for k, v in got.items()} == {k: v[:3] for k, v in want.items()}
    assert all(abs(got[k][3] - want[k][3]) <= 0.05 * want[k][3] for k in want)

    merged = catalog.merge_stores(spark, small).select("virtual_host", "remoteip", "request_time", "status", "size").collect()
    assert Counter(map(tuple, merged)) == Counter(con.sql("SELECT * FROM requests").fetchall())
