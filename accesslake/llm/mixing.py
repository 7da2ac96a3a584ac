"""Mixing sources to target weights without sorting.

Each source has a budget of words. A document is taken when a hash of its id is
below its source's threshold. The threshold comes from histograms: words are
summed by source and hash bucket, the bucket where the budget runs out is cut
into finer buckets, and so on; only that bucket's documents are counted again.
A larger budget always takes every document of a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslake.llm.tables import word_count
from accesslake.session import written

#: Bits of the hash that each histogram splits, and the number of histograms.
BITS, LEVELS = 12, 4
#: Sources are listed on the driver; more than this is an error, not a mix.
MAX_SOURCES = 100_000


def targets(sizes: dict[str | None, int], weights: Sequence[float], budget: float, most: float) -> dict[str | None, float]:
    """Words to take from each source: ``budget`` shared by weight, none above ``most`` times its size.

    Weights go to the sources in code point order, null last, and repeat. What
    a full source cannot take is shared again among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    result: dict[str | None, float] = {}
    free, left = set(names), float(min(budget, most * sum(sizes.values())))
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit >= most * sizes[s]}
        if not full:
            return result | {s: weight[s] * unit for s in free}
        result |= {s: float(most * sizes[s]) for s in full}
        left, free = max(0.0, left - sum(most * sizes[s] for s in full)), free - full
    return result


def _position(doc_id: Column) -> Column:
    """The document's place from 0 to 2^48 - 1 in its source's pseudo-random order."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - BITS * LEVELS)


def _thresholds(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` (source, rest) with ``below``: positions under it hold about ``rest`` words."""
    cut = plan.withColumn("below", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        rows = sized.join(F.broadcast(cut.select(F.col("source").alias("of"), "below")), F.col("source").eqNullSafe(F.col("of")))
        # the first histogram covers the whole source, later ones the boundary bucket
        inside = rows.where(F.shiftright("position", shift + BITS) == F.shiftright("below", shift + BITS))
        buckets = inside.groupBy("source", F.shiftright("position", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = Window.partitionBy("source").orderBy("bucket")
        summed = buckets.withColumn("upto", F.sum("words").over(upto)).withColumnRenamed("source", "of")
        joined = cut.join(summed, F.col("source").eqNullSafe(F.col("of")), "left")
        fits = F.col("upto") <= F.col("rest")
        # with a boundary bucket: go on inside it; without one: everything counted fits
        boundary = F.min(F.when(~fits, F.col("bucket")))
        cut = joined.groupBy("source", "rest", "below").agg(
            boundary.alias("boundary"), F.max(F.when(fits, F.col("upto"))).alias("before"),
        ).select(
            "source",
            F.when(F.col("boundary").isNull(), 0).otherwise(F.col("rest") - F.coalesce("before", F.lit(0))).alias("rest"),
            F.coalesce(F.shiftleft("boundary", shift),
                       F.shiftleft(F.shiftright("below", shift + BITS) + 1, shift + BITS)).alias("below"),
        )
        cut = written(cut, "mix-thresholds")
    return cut


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0, most: float = 3.0) -> DataFrame:
    """Adds to every document how often the mix takes it.

    ``docs`` needs doc_id, text and source. New columns: size (words of the
    text), source_size, target (words the mix wants from the source), taken
    (words the mix takes from the document, repeats counted) and copies (taken
    as whole documents, 0 to ``most``). All sizes together times ``share`` are
    given to the sources by weight. The taken words of a source make up its
    target, but for documents equal in id, which are taken alike. A null source
    is a source of its own, a null text has size 0. Reruns agree.
    """
    spark = docs.sparkSession
    sized = written(docs.select("source", word_count(F.col("text")).alias("size"), _position(F.col("doc_id")).alias("position")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sizes = {r["source"]: r["size"] for r in totals}
    wanted = targets(sizes, weights, share * sum(sizes.values()), most)
    rows = [(s, n, wanted[s], int(wanted[s] // n) if n else 0) for s, n in sizes.items()]
    plan = spark.createDataFrame([(*r, r[2] - r[3] * r[1]) for r in rows],
                                 "source string, source_size long, target double, whole int, rest double")
    below = _thresholds(sized, plan.select("source", "rest")).select(F.col("source").alias("of"), "below", F.col("rest").cast("long").alias("last"))
    # one row for each source, MAX_SOURCES at most
    plan = plan.join(F.broadcast(below), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rows = docs.select(F.struct("*").alias("row"))
    mixed = rows.join(F.broadcast(plan), F.col("row.source").eqNullSafe(F.col("source")), "left")
    mixed = mixed.withColumns({"size": word_count(F.col("row.text")), "position": _position(F.col("row.doc_id"))})
    # the document on the threshold gives only the words that are still missing
    part = F.when(F.col("position") < F.col("below"), F.col("size")).when(
        F.col("position") == F.col("below"), F.least("size", "last")).otherwise(0)
    more = (F.col("position") < F.col("below")) | ((F.col("position") == F.col("below")) & (part > 0) & (2 * part >= F.col("size")))
    new = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"),
           "taken": F.col("size") * F.col("whole") + part, "copies": F.col("whole") + more.cast("int")}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in new]
    return mixed.select(*kept, *(c.alias(n) for n, c in new.items()))


def take_mix(docs: DataFrame, **settings: float | Sequence[float]) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    mixed = mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"), **settings)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
