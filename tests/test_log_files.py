"""Log files that grow, spool files that appear, and outages, on small made-up files."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from accesslake.plans.ingest import stored_lines
from accesslake.plans.store import Store
from accesslake.sources import logfiles
from accesslake.sources.spool import read_spool_folder, stream_spool_folder
from accesslake.streaming.ingest import start_ingest, stream_stats
from accesslake.streaming.replay import replayed_lines, start_replay
from helpers import lines_frame

GOOD = 'vh.example 10.0.0.1 1770000000000000 GET "/p" "" HTTP/1.1 200 10 99 "-" "UA/1" "text/html"'


@pytest.fixture()
def store(spark, workdir):
    return Store.create(spark, f"{workdir}/store", spark.createDataFrame([(1, "x", "path", None)], "id bigint, value string, type string, detail string"))


@pytest.fixture()
def append(workdir):
    folder = logfiles.located(f"{workdir}/logs")[1]

    def add(name, text):
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "ab") as file:
            file.write(text.encode() if isinstance(text, str) else text)
        return f"{workdir}/logs"

    return add


@pytest.mark.parametrize(("block", "part"), [(7, 10), (5, 64), (1 << 20, 3), (1 << 20, 1 << 20)])
def test_every_line_is_read_once_however_files_are_cut(spark, append, monkeypatch, block, part):
    lines = [b"a", b"", b"bcdefghijklmnopqrstuvwxyz", b"\xff\xfe", b"12\r", b" ", b"last one"]
    logs = append("h/a.log", b"\n".join(lines) + b"\nopen end")
    monkeypatch.setattr(logfiles, "BLOCK", block)
    monkeypatch.setattr(logfiles, "PART", part)
    ranges = logfiles.new_ranges(spark, logs, spark.createDataFrame([], "path string, upto long"))
    got = sorted((r["position"], bytes(r["line"])) for r in logfiles.read_ranges(ranges, logs).withColumn("line", F.col("line").cast("binary")).collect())
    starts = [sum(len(x) + 1 for x in lines[:i]) for i in range(len(lines))]
    assert got == [(s, x) for s, x in zip(starts, lines, strict=True) if x.strip()]


def test_stream_stores_each_line_once_over_restarts(spark, store, append, workdir):
    def run():
        lines = logfiles.stream_text_lines(spark, f"{workdir}/logs", f"{workdir}/checkpoint")
        start_ingest(lines, store, f"{workdir}/checkpoint").awaitTermination()
        return stored_lines(store.refresh()).count()

    append("web01/a.log", f"{GOOD}\n" * 3 + GOOD[:50])
    assert run() == 3
    assert run() == 3
    append("web01/a.log", GOOD[50:] + "\n")
    append("web02/b.log", f"{GOOD}\njunk\n")
    assert run() == 5
    assert stream_stats(store)["lines_read"] == 6


def test_micro_batches_hold_no_more_lines_than_allowed(spark, append, workdir):
    append("web01/a.log", "line\n" * 10)
    append("web02/b.log", "other\n" * 7)
    sizes = []

    def run():
        lines = logfiles.stream_text_lines(spark, f"{workdir}/logs", f"{workdir}/checkpoint", max_lines=4)
        query = lines.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count())).option("checkpointLocation", f"{workdir}/checkpoint").start()
        query.processAllAvailable()
        query.stop()

    run()
    append("web01/a.log", "line\n" * 5)
    run()
    assert max(sizes) == 4 and sum(sizes) == 22


def test_spool_files_are_replayed_as_they_appear(spark, store, append, workdir):
    def run():
        files = stream_spool_folder(spark, f"{workdir}/logs", max_files=1)
        start_replay(files, store, f"{workdir}/checkpoint").awaitTermination()
        return sorted((r["spool_path"], r["line_index"], r["host"]) for r in replayed_lines(store.refresh()).collect())

    append("web+01/parked-aa.log", f"3\n{GOOD}\njunk\n{GOOD}\nsurplus\n")
    append("web+01/parked-bb.log", f"5\n{GOOD}\n")
    first = [("web+01/parked-aa.log", 1, "web+01"), ("web+01/parked-aa.log", 3, "web+01")]
    assert run() == first
    append("web02/parked-cc.log", f"1\n{GOOD}\n")
    assert run() == [*first, ("web02/parked-cc.log", 1, "web02")]
    assert run() == [*first, ("web02/parked-cc.log", 1, "web02")]
    store.compact()
    assert run() == [*first, ("web02/parked-cc.log", 1, "web02")]
    assert store.consumed().count() == 2 and stored_lines(store).where("line_no is not null").count() == 0
    assert spark.read.option("basePath", store.path("short_files")).parquet(store.path("short_files")).count() == 1
    assert stream_stats(store)["lines_read"] == 0


def test_lines_stored_before_an_error_are_not_parked(spark, store, workdir, monkeypatch):
    lines_frame(spark, [GOOD, GOOD]).write.parquet(f"{workdir}/lines")
    arriving = spark.readStream.schema(lines_frame(spark, []).schema).parquet(f"{workdir}/lines")
    commit = Store.commit

    def commit_and_fail(self, *args, **more):
        commit(self, *args, **more)
        raise OSError("made up: the answer was lost")

    monkeypatch.setattr(Store, "commit", commit_and_fail)
    start_ingest(arriving, store, f"{workdir}/checkpoint", park_to=f"{workdir}/spool").awaitTermination()
    monkeypatch.undo()
    assert stored_lines(store.refresh()).count() == 2
    assert not os.path.exists(logfiles.located(f"{workdir}/spool")[1])


def test_a_parked_micro_batch_can_be_parked_again(spark, workdir):
    from accesslake.streaming.ingest import park_batch

    lines = lines_frame(spark, [GOOD, "junk"], host="web+01").withColumn("received_at", F.lit(dt.datetime(2026, 5, 1)))
    assert [park_batch(lines, f"{workdir}/spool", "s", 4) for _ in range(2)] == [2, 2]
    files = read_spool_folder(spark, f"{workdir}/spool").collect()
    assert [(r["host"], r["body"]) for r in files] == [("web+01", f"2\n{GOOD}\njunk")]
