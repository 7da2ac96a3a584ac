"""Merging the store of another collector, which has entity ids of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake import model as M
from accesslake.functions.jsonfields import has_key, json_bigint, with_keys
from accesslake.operators.entities import assign_ids
from accesslake.operators.lookup import look_up
from accesslake.plans.store import ADDING_KINDS, Store


def _highest_id(store: Store) -> int:
    """The largest id that an entry or a fact of the store holds, known to the dictionary or not."""
    used = store.facts().agg(F.greatest(*(F.max(c) for c in M.FACT_ID_TYPES), F.lit(0))).first()[0]
    return max(store.max_id(), int(used))


def _matched(store: Store, other: Store) -> DataFrame:
    """Each entry of ``other`` with the id it has in ``store``: old_id, type, value, detail, id, is_new, own_detail."""
    own = store.entities().groupBy("type", "value").agg(F.min_by(F.struct("id", "detail"), "id").alias("own"))
    theirs = other.entities().withColumnRenamed("id", "old_id")
    found = theirs.join(own, ["type", "value"], "left")
    known = found.where("own is not null").select(
        "old_id", "type", "value", "detail", F.col("own.id").alias("id"), F.lit(False).alias("is_new"), F.col("own.detail").alias("own_detail"))
    values = found.where("own is null").select("old_id", "type", "value", "detail")
    fresh = assign_ids(values, _highest_id(store), order=("type", "value"))
    return known.unionByName(fresh.withColumns({"is_new": F.lit(True), "own_detail": F.lit(None).cast("string")}))


def merge_store_job(store: Store, other: Store) -> int:
    """Add the facts and entries of ``other`` to ``store``; returns the number of facts added.

    Entries equal in type and text become one, with the id and detail of
    ``store``; only a missing detail is filled from the other. The ids in facts and
    in the detail of rejected lines are changed to match; an id without an entry becomes
    NULL, since here it could belong to another text. The commit records how
    far ``other`` was merged: merging it again adds only its later batches.
    That needs those batches as they were added, so a store whose facts were
    purged, masked, archived or compacted since is refused.
    """
    name = f"merge {other.root}"
    merged_to = max((c.epoch for c in store.commits() if c.stream == name), default=-1)
    later = [c for c in other.commits() if c.batch > merged_to]
    if merged_to >= 0 and any(c.purged_before or c.kind == "compact" for c in later):
        raise ValueError(f"{other.root} was purged or rewritten after it was merged")
    if not later:
        return 0
    facts = other.fact_parts(None if merged_to < 0 else [c.batch for c in later if c.kind in ADDING_KINDS])
    b = store.next_batch()
    with store.scratch() as scratch:
        _matched(store, other).write.parquet(f"{scratch}/ids")
        ids = store.spark.read.parquet(f"{scratch}/ids")
        top = ids.agg(F.max("id")).first()[0] or 0

        hosts = ids.where(F.col("type") == M.HOST_TYPE).select(F.col("old_id").alias("_host"), F.col("id").alias("_host_id"))
        kept = ids.where("is_new or (own_detail is null and detail is not null)")
        bad = F.col("type").isin(*M.BAD_LINE_TYPES)
        renumbered = kept.where(bad).join(hosts, json_bigint(F.col("detail"), "hostnameId") == F.col("_host"), "left").withColumn(
            "detail", F.when(has_key(F.col("detail"), "hostnameId"), with_keys(F.col("detail"), {"hostnameId": F.col("_host_id")}))
            .otherwise(F.col("detail"))).drop("_host", "_host_id")
        entries = kept.where(~bad).unionByName(renumbered)
        store.write_entities(entries.where("is_new"), b)
        store.write_changes(entries.where("not is_new").withColumn("deleted", F.lit(False)), b)

        matched = ids.select("type", F.col("old_id").alias("key"), F.col("id").alias("found"))
        facts = look_up(facts.drop("line_no", "batch", "request_date"), M.FACT_ID_TYPES, matched)
        # line numbers of another collector mean nothing here
        store.write_facts(facts.withColumn("line_no", F.lit(None).cast("bigint")), b)
        added = store.facts([b]).count()
        store.commit(b, "merge", max(store.max_id(), int(top)), {"facts_added": added}, micro_batch=(name, later[-1].batch))
    return added
