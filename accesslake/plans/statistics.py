"""Monthly statistics per virtual host that outlive the facts behind them.

Each update adds up only the facts of batches that were not counted yet and writes
these partial sums to a folder of its own under ``statistics``. A commit row says up to which
batch they count, so a stopped update leaves nothing behind and a repeated
one adds nothing. Clients are kept as sketches, which merge over batches
without reading any fact again. Late lines for a purged month are simply
further partial sums of that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake.operators.view import with_texts
from accesslake.plans.store import ADDING_KINDS, Store

#: Size of a client sketch: 2^14 registers estimate within 5 % (six standard errors), small numbers exactly.
SKETCH_BITS = 14

PARTIAL_SUMS = ("virtual_host string, month_start date, requests bigint, bytes decimal(38,0), server_errors bigint, "
                "clients binary")


def partial_sums(facts: DataFrame, entities: DataFrame) -> DataFrame:
    """Requests, bytes, server errors and a sketch of the clients per virtual host and UTC month.

    Adds up by id first, so names are looked up once for each host and month.
    """
    # hashed, since a sketch would leave out an empty text
    client = F.when(F.col("remoteip").isNotNull(), F.xxhash64("remoteip"))
    sums = facts.groupBy("virtual_host", F.trunc("request_time", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("size").cast("decimal(38,0)")).alias("bytes"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.hll_sketch_agg(client, SKETCH_BITS).alias("clients"),
    )
    named = with_texts(sums, entities, ["virtual_host"])
    return named.select("virtual_host", "month_start", "requests", "bytes", "server_errors", "clients")


def update_statistics_job(store: Store) -> int:
    """Count the batches that came since the last update; returns how many.

    Run it before a purge and before unused entries are pruned: what a purge
    has hidden can no longer be counted.
    """
    counted = max((c.stats["counted_to"] for c in store.commits() if c.kind == "statistics"), default=-1)
    batches = [c.batch for c in store.commits() if c.batch > counted and c.kind in ADDING_KINDS]
    if batches:
        b = store.next_batch()
        partial_sums(store.facts(batches), store.entities()).write.mode("overwrite").parquet(store.path("statistics", b))
        store.commit(b, "statistics", store.max_id(), {"counted_to": batches[-1]})
    return len(batches)


def long_term_statistics(store: Store) -> DataFrame:
    """virtual_host (NULL where unknown), month_start, requests, bytes, server_errors, clients_estimate."""
    paths = [store.path("statistics", c.batch) for c in store.commits() if c.kind == "statistics"]
    spark = store.spark
    parts = spark.read.schema(PARTIAL_SUMS).parquet(*paths) if paths else spark.createDataFrame([], PARTIAL_SUMS)
    return parts.groupBy("virtual_host", "month_start").agg(
        F.sum("requests").alias("requests"),
        F.sum("bytes").cast("decimal(38,0)").alias("bytes"),
        F.sum("server_errors").alias("server_errors"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double").alias("clients_estimate"),
    )
