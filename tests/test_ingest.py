"""Ingest invariants over the smallest table set, plus crash-and-redo of a batch."""

import pytest
from pyspark.sql import functions as F

from accesslake import catalog
from accesslake import model as M
from accesslake.operators.audit import audit_bad_lines, audit_references
from accesslake.plans.ingest import ingest_batch, ingest_lines, stored_lines
from accesslake.plans.store import Store
from accesslake.sources.lines import deliveries, stream_lines
from accesslake.sources.tables import read_table
from accesslake.streaming import ingest
from accesslake.streaming.ingest import start_ingest
from helpers import lines_frame


@pytest.fixture(scope="module")
def ingested(spark, small):
    from accesslake.session import new_work_dir

    store = Store.create(spark, new_work_dir(spark, "ingest-test"), read_table(spark, small, "entities"))
    stats = ingest_lines(store, read_table(spark, small, "log_lines"), read_table(spark, small, "host_reports"))
    return store, stats


def test_counter_laws(ingested, spark, small):
    store, s = ingested
    assert s["lines_read"] == s["lines_parsed"] + s["lines_parse_failed"]
    assert s["lines_parsed"] == s["lines_inserted"] + s["lines_uninsertable"]
    distinct = read_table(spark, small, "log_lines").where(F.col("line").rlike(r"\S")).select("line_no").distinct()
    assert s["lines_read"] == distinct.count()
    assert s["lines_parked"] == 0


def test_stored_lines_are_the_typed_rows(ingested, spark, small):
    store, s = ingested
    got = stored_lines(store)
    typed = catalog.typed_access_rows(spark, small)
    host = deliveries(read_table(spark, small, "log_lines")).select("line_no", "host")
    want = typed.join(host, "line_no").select(*got.columns)
    g, w = sorted(map(tuple, got.collect())), sorted(map(tuple, want.collect()))
    assert len(g) == s["lines_inserted"]
    assert g == w


def test_no_orphans_and_every_bad_line_has_a_host(ingested):
    store, _ = ingested
    facts = store.facts().where(F.col("batch") > 0)
    refs = audit_references(facts, store.entities()).collect()
    assert all(r["orphan_rows"] == 0 for r in refs)
    assert audit_bad_lines(store.entities().where(F.col("id") > store.commits()[0].max_id)).count() == 0


def test_new_ids_are_fresh_and_unique(ingested, spark, small):
    store, s = ingested
    ents = store.entities()
    assert ents.select("id").distinct().count() == ents.count()
    assert ents.select("type", "value").distinct().count() == ents.count()
    base = read_table(spark, small, "entities").agg(F.max("id")).first()[0]
    fresh = ents.where(F.col("id") > base)
    assert fresh.where(F.col("type").isin(*M.LINE_ENTITY_TYPES)).count() == s["entities_inserted"]
    assert fresh.where(F.col("type").isin(*M.BAD_LINE_TYPES)).count() == s["bad_lines_inserted"]


def test_stream_goes_on_after_another_job_and_after_a_stop_past_the_commit(spark, workdir):
    good = 'vh.example 10.0.0.1 1770000000000000 GET "/p" "" HTTP/1.1 200 10 99 "-" "UA/1" "text/html"'
    store = Store.create(spark, f"{workdir}/store", spark.createDataFrame([(1, "x", "path", None)], "id long, value string, type string, detail string"))

    def arrive(number):
        frame = lines_frame(spark, [good]).withColumn("line_no", F.lit(number).cast("long"))
        frame.coalesce(1).write.mode("append").parquet(f"{workdir}/lines")
        return stream_lines(spark, f"{workdir}/lines", frame.schema)

    start_ingest(arrive(1), store, f"{workdir}/checkpoint").awaitTermination()
    store.refresh().compact()
    start_ingest(arrive(2), store, f"{workdir}/checkpoint").awaitTermination()
    assert stored_lines(store.refresh()).count() == 2

    # the stream stops after the store's commit, before its own
    real = store.commit

    def stop_after(*args, **kwargs):
        real(*args, **kwargs)
        raise RuntimeError("stopped after the commit")

    store.commit = stop_after
    with pytest.raises(Exception, match="stopped after the commit"):
        start_ingest(arrive(3), store, f"{workdir}/checkpoint").awaitTermination()
    store.commit = real
    start_ingest(arrive(4), store, f"{workdir}/checkpoint").awaitTermination()
    assert sorted(r["line_no"] for r in stored_lines(store.refresh()).collect()) == [1, 2, 3, 4]


def test_a_stream_moves_source_files_only_to_park_them(spark, workdir, monkeypatch):
    seen = []
    monkeypatch.setattr(ingest, "deduplicated", lambda lines, drop=ingest.deduplicated: seen.append(lines.columns) or drop(lines))
    frame = lines_frame(spark, ["not a log line"])
    frame.write.parquet(f"{workdir}/lines")
    store = Store.create(spark, f"{workdir}/store", spark.createDataFrame([], "id long, value string, type string, detail string"))
    for name, spool in (("plain", None), ("parking", f"{workdir}/spool")):
        ingest.start_ingest(stream_lines(spark, f"{workdir}/lines", frame.schema), store, f"{workdir}/{name}", stream=name, park_to=spool).awaitTermination()
    assert ["source_file" in columns for columns in seen] == [False, True]


def test_batch_interrupted_before_commit_is_redone_with_the_same_ids(spark, small):
    from accesslake.session import new_work_dir

    lines = deliveries(read_table(spark, small, "log_lines"))
    reports = read_table(spark, small, "host_reports")
    entities = read_table(spark, small, "entities")
    clean = Store.create(spark, new_work_dir(spark, "clean"), entities)
    ingest_batch(clean, lines, reports)

    broken = Store.create(spark, new_work_dir(spark, "broken"), entities)

    def stop(batch):
        raise RuntimeError("stopped before commit")

    with pytest.raises(RuntimeError):
        ingest_batch(broken, lines, reports, before_commit=stop)
    broken.refresh()
    assert broken.committed_batches() == [0]
    assert broken.facts().count() == 0
    ingest_batch(broken, lines, reports)
    a = sorted(map(tuple, clean.refresh().facts().drop("batch").collect()), key=str)
    b = sorted(map(tuple, broken.refresh().facts().drop("batch").collect()), key=str)
    assert a == b
    ea = sorted(map(tuple, clean.entities().collect()), key=str)
    eb = sorted(map(tuple, broken.entities().collect()), key=str)
    assert ea == eb
