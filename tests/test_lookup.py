"""Looking up the ids and texts of many rows at once."""

import re

import pytest
from pyspark.sql import functions as F

from accesslake.operators.lookup import PART, file_part, look_up
from accesslake.plans import ingest
from accesslake.plans.ageing import log_lines_of
from accesslake.plans.merge import merge_store_job
from accesslake.plans.store import Store
from helpers import lines_frame
from test_plans import formatted

ENTITIES = "id bigint, type string, value string, detail string"
LINE = 'v.example 10.0.0.{} 1776686400000000 GET "/{}" "?q={}" HTTP/1.1 200 5 7 "-" "agent {}" "text/html"'


@pytest.fixture()
def unbroadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def moves(spark, df, column) -> int:
    """How many shuffles of ``df`` carry ``column``."""
    return len(re.findall(rf"\) Exchange\nInput \[\d+\]: \[[^\n]*\b{column}#", formatted(spark, df)))


def some_store(spark, root):
    store = Store.create(spark, root, spark.createDataFrame([(7, "path", "/1", None)], ENTITIES))
    ingest.ingest_lines(store, lines_frame(spark, [LINE.format(i, i % 3, i, i % 2) for i in range(6)]))
    return store


def texts(store):
    return sorted((r["line_no"], r["host"], r["remoteip"], r["path"], r["query_string"], r["referrer"], r["user_agent"])
                  for r in ingest.stored_lines(store).collect())


WANT = [(i + 1, "web01-test", f"10.0.0.{i}", f"/{i % 3}", f"q={i}", None, f"agent {i % 2}") for i in range(6)]


def test_look_up_is_a_left_join_for_each_column(spark, workdir):
    spark.createDataFrame([(1, "a", "a"), (2, "b", None), (3, None, "x"), (4, "none", "b")], "n int, one string, two string").write.parquet(workdir)
    dictionary = spark.createDataFrame([("k", "a", 10), ("k", "b", 20), ("k", "b", 21), ("l", "a", 30), ("l", "x", None)], "type string, key string, found long")
    got = look_up(spark.read.parquet(workdir).withColumn(PART, file_part()), {"one": "k", "two": "l"}, dictionary)
    assert sorted(map(tuple, got.collect()), key=str) == [(1, 10, 30), (2, 20, None), (2, 21, None), (3, None, None), (4, None, None)]


def test_reading_all_texts_moves_the_facts_once(spark, workdir, unbroadcast):
    store = some_store(spark, workdir)
    assert moves(spark, ingest.stored_lines(store), "remoteip") == 1
    assert moves(spark, ingest.facts_with_agents(store), "remoteip") == 1
    assert texts(store) == WANT


def test_archived_facts_move_once(spark, workdir, unbroadcast):
    store = some_store(spark, workdir)
    lines = log_lines_of(store.fact_parts(), store.entities())
    assert moves(spark, lines, "remoteip") == 1
    assert sorted(r["line"] for r in lines.where("restorable").collect()) == [LINE.format(i, i % 3, i, i % 2) for i in range(6)]


@pytest.mark.parametrize("distinct", [True, False])
def test_texts_are_told_apart_whether_or_not_hashes_clash(spark, workdir, monkeypatch, distinct):
    monkeypatch.setattr(ingest, "distinct_hashes", lambda entities: distinct)
    assert texts(some_store(spark, workdir)) == WANT


def written_facts(monkeypatch) -> list:
    """Collects what is written as facts from here on."""
    seen, write = [], Store.write_facts
    monkeypatch.setattr(Store, "write_facts", lambda store, rows, batch: (seen.append(rows), write(store, rows, batch))[1])
    return seen


def test_new_facts_move_once_to_get_their_ids(spark, workdir, monkeypatch, unbroadcast):
    seen = written_facts(monkeypatch)
    some_store(spark, workdir)
    assert moves(spark, seen[-1], "remoteip") == 1


def test_merged_facts_move_once(spark, workdir, monkeypatch, unbroadcast):
    other = some_store(spark, f"{workdir}/other")
    main = Store.create(spark, f"{workdir}/main", spark.createDataFrame([(3, "path", "/2", None)], ENTITIES))
    seen = written_facts(monkeypatch)
    assert merge_store_job(main, other) == 6
    assert moves(spark, seen[-1], "remoteip") == 1
    assert [r[1:] for r in sorted(texts(main), key=lambda r: r[2])] == [r[1:] for r in WANT]
    assert main.facts().where(F.col("path") == 3).count() == 2
