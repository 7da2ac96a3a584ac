"""Reproducible shuffle into shards whose sizes differ by one row at most.

Every row gets a dense global number; a Feistel permutation of those numbers
then gives its place. Row ``p`` of the permuted order lies in shard
``p % shards`` at slot ``p // shards``, so where a row lies, and which row lies
at a place, can be computed without reading the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered in this many independent groups.
GROUPS = 4096
ROUNDS = 8
#: Steps outside the range before a place inside it is found. The permuted grid
#: exceeds the range by less than two square roots of its size, so a walk this
#: long is impossible for small tables and unheard of for large ones.
WALK = 64


def number_rows(docs: DataFrame, name: str = "row_number") -> DataFrame:
    """Adds ``name``, a dense number from 0, and ``<name>_total``, the number of rows.

    Rows are grouped by a hash of their content and ranked inside each group;
    a group starts where the groups before it end. The numbering depends only
    on the rows, not on files or partitions. Rows alike in every column are
    interchangeable.
    """
    digest = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), digest.alias("digest"))
    rows = rows.withColumn("group", F.pmod("digest", F.lit(GROUPS)))
    counts = rows.groupBy("group").agg(F.count("*").alias("rows"))
    before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = counts.select("group", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
                           F.sum("rows").over(everything).alias("total"))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy("digest", "row")))
    # one row for each group: at most GROUPS rows
    numbered = ranked.join(F.broadcast(starts), "group")
    taken = {name.lower(), f"{name}_total".lower()}
    return numbered.select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in taken),
                           (F.col("start") + F.col("rank") - 1).alias(name), F.col("total").alias(f"{name}_total"))


def permuted(number: str, total: str, seed: int) -> Column:
    """Place of row ``number`` in a pseudo-random order of ``total`` rows.

    The numbers fill a grid of ``a`` rows and ``b`` columns. Each Feistel round
    shifts one coordinate by a hash of the other, which can be undone, so the
    grid is permuted; places past the end are permuted again until one is inside.
    """
    a = f"cast(ceil(sqrt({total})) as bigint)"
    b = f"cast(ceil({total} / {a}) as bigint)"
    shuffle = (
        f"aggregate(sequence(1, {ROUNDS}), {{x}}, (p, i) -> if(i % 2 = 0,"
        f" pmod(p div {b} + pmod(xxhash64(p % {b}, i, {seed}L), {a}), {a}) * {b} + p % {b},"
        f" (p div {b}) * {b} + pmod(p % {b} + pmod(xxhash64(p div {b}, i, {seed}L), {b}), {b})))"
    )
    return F.expr(
        f"aggregate(sequence(1, {WALK}), {shuffle.format(x=number)},"
        f" (q, step) -> if(q < {total}, q, {shuffle.format(x='q')}),"
        f" q -> if(q < {total}, q, raise_error('no place found')))"
    )


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most. Nulls are ordinary values, repeated
    rows each get a place of their own, and an empty table gives an empty
    result. Columns already named shard or slot are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered = number_rows(docs, "row_number")
    placed = numbered.withColumn("place", permuted("row_number", "row_number_total", seed))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot", "row_number", "row_number_total", "place")]
    return placed.select(*kept, (F.col("place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).cast("long").alias("slot"))
