"""The access-log store: dictionary and facts as batch-keyed Parquet tables.

Layout under one root folder (any Hadoop-compatible path)::

    entities/batch=B/type=T/    new dictionary entries of batch B
    changes/batch=B/            new versions of existing entries (detail, type, delete)
    facts/batch=B/request_date=D/
    deliveries/batch=B/         line_no and outcome of every line batch B took
    commits/batch=B/            one JSON row, written last: B is complete

Batches are numbered in the order of their commits, one writer at a time. Every
write of a batch goes to that batch's own folders in overwrite mode, so a batch
that starts after a crash replaces the partial output it finds there. Readers
only look at batches with a row under ``commits``; the commit row is the atomic
switch that makes a batch's facts, entries and rejects visible together. A
stream's micro-batch is known by the stream's name and its epoch, both kept in
the commit row, so other jobs may commit between micro-batches.

The dictionary is read as a snapshot: entries plus their newest committed
version from ``changes``. Entries never change in place, so the large kinds
(paths, query strings) are only appended to. ``compact`` folds all tables into
one new base batch; readers start there.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslake.operators.lookup import PART, file_part

ENTITY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("type", T.StringType()),
])

CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("batch", T.LongType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("hostname", T.LongType()),
    T.StructField("virtual_host", T.LongType()),
    T.StructField("remoteip", T.StringType()),
    T.StructField("request_time", T.TimestampNTZType()),
    T.StructField("method", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("path", T.LongType()),
    T.StructField("query_string", T.LongType()),
    T.StructField("status", T.ShortType()),
    T.StructField("size", T.LongType()),
    T.StructField("duration_us", T.LongType()),
    T.StructField("referrer", T.LongType()),
    T.StructField("user_agent", T.LongType()),
    T.StructField("content_type", T.LongType()),
    T.StructField("batch", T.LongType()),
    T.StructField("request_date", T.DateType()),
])

DELIVERY_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("batch", T.LongType()),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("max_id", T.LongType()),
    T.StructField("purged_before", T.StringType()),
    T.StructField("stats", T.StringType()),
    T.StructField("stream", T.StringType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("batch", T.LongType()),
])

CONSUMED_SCHEMA = T.StructType([
    T.StructField("spool_path", T.StringType()),
    T.StructField("parked_at", T.TimestampNTZType()),
    T.StructField("upto", T.LongType()),
    T.StructField("file_no", T.LongType()),
    T.StructField("batch", T.LongType()),
])


#: Compression of the large tables, which takes less room than Spark's default.
CODEC = "zstd"

#: Commits whose facts are new to the store, rather than earlier ones written again.
ADDING_KINDS = ("seed", "ingest", "merge")


@dataclass(frozen=True)
class Commit:
    batch: int
    kind: str
    max_id: int
    purged_before: str | None
    stats: dict
    stream: str | None = None
    epoch: int | None = None


class Store:
    """Handle on a store folder; all reads are lazy DataFrames over committed batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[Commit] | None = None
        self._written: set[tuple[str, int]] = set()

    # ----- paths
    def path(self, table: str, batch: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if batch is None else f"{base}/batch={batch}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return bool(fs.exists(p))

    def _tables(self) -> dict[str, tuple[Callable[[DataFrame, int], None], T.StructType]]:
        """Writer and columns of each table that holds data of batches."""
        return {
            "entities": (self.write_entities, ENTITY_SCHEMA), "changes": (self.write_changes, CHANGE_SCHEMA),
            "facts": (self.write_facts, FACT_SCHEMA), "deliveries": (self.write_deliveries, DELIVERY_SCHEMA),
            "consumed": (self.write_consumed, CONSUMED_SCHEMA),
        }

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """A new folder for a job's intermediate tables, removed when the job is done with it."""
        path = f"{self.root}/staging/{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(p, True)

    # ----- commit log
    def commits(self) -> list[Commit]:
        """Committed batches in order (one small row each)."""
        if self._commits is None:
            self._commits = self._load_commits()
        return self._commits

    def _load_commits(self) -> list[Commit]:
        if not self._exists(self.path("commits")):
            return []
        rows = self.spark.read.schema(COMMIT_SCHEMA).json(self.path("commits")).collect()
        out = [Commit(int(r["batch"]), r["kind"], int(r["max_id"] or 0), r["purged_before"],
                      json.loads(r["stats"] or "{}"), r["stream"], r["epoch"]) for r in rows]
        return sorted(out, key=lambda c: c.batch)

    def committed_batches(self) -> list[int]:
        return [c.batch for c in self.commits()]

    def data_commits(self) -> list[Commit]:
        """Commits whose data readers see: from the latest compaction on. A batch
        committed as parked only records that its lines went to the spool;
        whatever it wrote before failing stays hidden."""
        base = max((c.batch for c in self.commits() if c.kind == "compact"), default=0)
        return [c for c in self.commits() if c.batch >= base and c.kind != "parked"]

    def data_batches(self) -> list[int]:
        return [c.batch for c in self.data_commits()]

    def is_committed(self, batch: int) -> bool:
        return batch in self.committed_batches()

    def taken(self, stream: str, epoch: int) -> Commit | None:
        """The commit that holds this micro-batch of a stream, if there is one."""
        return next((c for c in self.commits() if (c.stream, c.epoch) == (stream, epoch)), None)

    def commit(self, batch: int, kind: str, max_id: int, stats: dict | None = None,
               purged_before: str | None = None, micro_batch: tuple[str, int] | None = None) -> None:
        """Mark ``batch`` complete. Written after all of the batch's data.

        Tables that this batch did not write, but a stopped attempt under the
        same number did, are emptied first.
        """
        for table, (write, schema) in self._tables().items():
            if (table, batch) not in self._written and self._exists(self.path(table, batch)):
                write(self.spark.createDataFrame([], schema), batch)
        stream, epoch = micro_batch or (None, None)
        row = [(kind, int(max_id), purged_before, json.dumps(stats or {}, sort_keys=True), stream, epoch)]
        schema = T.StructType([f for f in COMMIT_SCHEMA.fields if f.name != "batch"])
        self.spark.createDataFrame(row, schema).coalesce(1).write.mode("overwrite").json(
            self.path("commits", batch))
        self._commits = None

    def refresh(self) -> "Store":
        """Forget the cached commit log (another writer may have committed)."""
        self._commits = None
        return self

    def next_batch(self) -> int:
        b = self.committed_batches()
        return (max(b) + 1) if b else 0

    def max_id(self) -> int:
        """Largest id handed out by committed batches (kept in the commit log)."""
        return max([c.max_id for c in self.commits()] + [0])

    # ----- readers
    def visible(self, batches: list[int] | None = None) -> Column:
        """Condition on ``batch`` for the given batches, or for all whose data readers see.

        A range less the few batches in it that are hidden, so the condition
        does not grow with the number of batches.
        """
        shown = self.data_batches() if batches is None else sorted(batches)
        if not shown:
            return F.lit(False)
        hidden = sorted(set(range(shown[0], shown[-1] + 1)) - set(shown))
        condition = F.col("batch").between(shown[0], shown[-1])
        return condition & ~F.col("batch").isin(hidden) if hidden else condition

    def _read(self, table: str, schema: T.StructType, batches: list[int] | None = None) -> DataFrame:
        if not self._exists(self.path(table)):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(self.path(table))
        # a partition filter: only these batches' files are read
        return df.where(self.visible(batches))

    def entity_rows(self, batches: list[int] | None = None) -> DataFrame:
        return self._read("entities", ENTITY_SCHEMA, batches)

    def changes(self, batches: list[int] | None = None) -> DataFrame:
        return self._read("changes", CHANGE_SCHEMA, batches)

    def consumed(self) -> DataFrame:
        """Files that were taken: spool_path, and parked_at of spool files, upto (bytes taken) of log files.

        file_no tells which lines of the batch came from a spool file of a stream.
        """
        return self._read("consumed", CONSUMED_SCHEMA)

    def entities(self, batches: list[int] | None = None) -> DataFrame:
        """Dictionary snapshot: id, type, value, detail (deleted entries left out).

        Entries without versions pass straight through; only the ids that have
        versions are resolved (newest batch wins) and swapped in.
        """
        base = self.entity_rows(batches).select("id", "type", "value", "detail")
        ch = self.changes(batches)
        latest = ch.groupBy("id").agg(F.max_by(F.struct("type", "value", "detail", "deleted"), "batch").alias("v"))
        latest = latest.select("id", "v.type", "v.value", "v.detail", "v.deleted")
        unchanged = base.join(latest.select("id"), "id", "left_anti")
        return unchanged.unionByName(latest.where(~F.col("deleted")).drop("deleted"))

    def purges(self) -> list[Commit]:
        """Purges that still matter, newest first: a later one with the same or a later cut-off covers an earlier one."""
        kept: list[Commit] = []
        for c in reversed(self.commits()):
            if c.purged_before and (not kept or c.purged_before > kept[-1].purged_before):
                kept.append(c)
        return kept

    def facts(self, batches: list[int] | None = None) -> DataFrame:
        """Stored facts (with line_no and batch). A purge hides the rows before its
        cut-off that were stored before it; what is stored with it or later stays visible."""
        df = self._read("facts", FACT_SCHEMA, batches)
        for c in self.purges():
            df = df.where((F.col("batch") >= c.batch) | (F.col("request_date") >= F.lit(c.purged_before).cast("date")))
        return df

    def fact_parts(self, batches: list[int] | None = None) -> DataFrame:
        """``facts`` with the part of its file that each lies in, as ``look_up`` needs it."""
        return self.facts(batches).withColumn(PART, file_part() if self._exists(self.path("facts")) else F.lit(0).cast("bigint"))

    def deliveries(self, batches: list[int] | None = None) -> DataFrame:
        return self._read("deliveries", DELIVERY_SCHEMA, batches)

    # ----- writers (each batch owns its folders)
    def write_entities(self, rows: DataFrame, batch: int) -> None:
        self._written.add(("entities", batch))
        # rebalance: adaptive execution gathers each kind into few files and
        # splits a kind that is too large for one task
        out = rows.select("id", "value", "detail", "type").hint("rebalance", "type")
        out.write.mode("overwrite").option("compression", CODEC).partitionBy("type").parquet(self.path("entities", batch))

    def write_changes(self, rows: DataFrame, batch: int) -> None:
        self._written.add(("changes", batch))
        rows.select("id", "type", "value", "detail", "deleted").write.mode("overwrite").parquet(
            self.path("changes", batch))

    def write_facts(self, rows: DataFrame, batch: int) -> None:
        self._written.add(("facts", batch))
        cols = [f.name for f in FACT_SCHEMA.fields if f.name not in ("batch", "request_date")]
        out = rows.select(*cols, F.to_date("request_time").alias("request_date"))
        # rebalance on the date: few files per date, a busy date split over
        # several tasks; each file sorted so that rows of one virtual host and
        # path sit together and Parquet min/max statistics skip row groups
        out = out.hint("rebalance", "request_date").sortWithinPartitions("request_date", "virtual_host", "path")
        # Bloom filters, sized by what a row group holds, for lookups of one path, query string or referrer
        blooms = {f"parquet.bloom.filter.enabled#{c}": "true" for c in ("path", "query_string", "referrer")}
        out.write.mode("overwrite").options(**blooms, **{"parquet.bloom.filter.adaptive.enabled": "true"}).option("compression", CODEC).partitionBy(
            "request_date").parquet(self.path("facts", batch))

    def write_deliveries(self, rows: DataFrame, batch: int) -> None:
        self._written.add(("deliveries", batch))
        # sorted by line_no so that range lookups skip row groups by their statistics
        rows.select("line_no", "outcome").sortWithinPartitions("line_no").write.mode("overwrite").option("compression", CODEC).parquet(
            self.path("deliveries", batch))

    def write_consumed(self, files: DataFrame, batch: int) -> None:
        self._written.add(("consumed", batch))
        files.select(*(F.col(f.name) if f.name in files.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in CONSUMED_SCHEMA.fields if f.name != "batch")).write.mode("overwrite").parquet(self.path("consumed", batch))

    # ----- life cycle
    @classmethod
    def create(cls, spark: SparkSession, root: str, entities: DataFrame,
               facts: DataFrame | None = None) -> "Store":
        """New store at ``root`` seeded with an existing dictionary (and facts) as batch 0."""
        store = cls(spark, root)
        store.write_entities(entities.select("id", "value", "detail", "type"), 0)
        if facts is not None:
            f = facts if "line_no" in facts.columns else facts.withColumn("line_no", F.lit(None).cast("bigint"))
            store.write_facts(f, 0)
        top = entities.agg(F.max("id")).first()[0] or 0
        store.commit(0, "seed", int(top))
        return store

    def compact(self) -> "Store":
        """Fold everything that readers see into one new base batch.

        Facts without purged rows, the dictionary without replaced or deleted
        versions, and the records of taken lines and spool files are written
        once more; readers start at the new base as soon as it is committed.
        """
        b = self.next_batch()
        self.write_entities(self.entities(), b)
        self.write_facts(self.facts(), b)
        self.write_deliveries(self.deliveries(), b)
        self.write_consumed(self.consumed(), b)
        self.commit(b, "compact", self.max_id())
        return self
