"""How quality filters interact: what each one removes alone, together and in every order.

The last filter, that of repeated texts, needs all documents at once. A counting
Bloom filter over the whole table comes first: every text adds to a few counters,
and a text with a counter of one is unique for certain. Only the texts left over
are shuffled and compared in full. Each document then is a mask of the filters
that it fails, and since the counts of masks add up, every order of the filters is
read off the same small table.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslake.session import written

#: The filters by letter; filter i is bit i of a mask.
FILTERS = "ABCDE"
#: Counters that a text adds to, counters for each document, and counters that share a bitmap.
PROBES, ROOM, BITMAP = 3, 16, 32_768
#: Bitmaps of 4 KB that are sent to all tasks at most. In larger tables more texts look repeated and are compared in full.
BITMAPS = 8_192


def content_failures(docs: DataFrame) -> DataFrame:
    """``docs`` with text replaced by mask: the filters A to D that it fails for few words, few distinct words, many capitals, symbols of markup or tables."""
    rest = [c for c in docs.columns if c != "text"]
    # a step of its own, so that texts are cut into words once
    cut = docs.select(*rest, "text", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    failures = [
        F.size("words") < 50,
        100 * F.size(F.array_distinct("words")) < 65 * F.size("words"),
        100 * capitals.cast("long") > 5 * F.length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    mask = functools.reduce(operator.add, (F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)))
    return cut.select(*rest, mask.alias("mask"))


def _probes(fingerprint: Column, bitmaps: int) -> tuple[Column, list[Column]]:
    """The bitmap of a fingerprint and its counters in there."""
    places = [F.pmod(F.xxhash64(fingerprint, F.lit(i)), F.lit(BITMAP)).cast("int") for i in range(PROBES)]
    return F.pmod(fingerprint, F.lit(bitmaps)).cast("int"), places


def maybe_repeated(docs: DataFrame) -> DataFrame:
    """``docs`` (with a column fingerprint) without the rows whose fingerprint is certainly unique."""
    bitmaps = min(BITMAPS, 1 << max(0, math.ceil(math.log2(max(1, docs.count()) * ROOM / BITMAP))))
    block, places = _probes(F.col("fingerprint"), bitmaps)
    counters = docs.select(block.alias("block"), F.explode(F.array_distinct(F.array(*places))).alias("place"))
    full = counters.groupBy("block", "place").agg(F.count("*").alias("n")).where("n > 1")
    full = written(full.groupBy("block").agg(F.bitmap_construct_agg(F.col("place").cast("long")).alias("full")), "full-counters")
    # bit p of a bitmap is bit p % 8 of byte p / 8
    byte = lambda p: F.conv(F.hex(F.substring("full", (p / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = [F.getbit(byte(p), p % 8) == 1 for p in places]
    joined = docs.join(F.broadcast(full), block == F.col("block"))
    return joined.where(functools.reduce(operator.and_, found)).select(docs.columns)


def repeats(docs: DataFrame) -> DataFrame:
    """The doc_id of every row of ``docs`` (doc_id, text) whose text a smaller doc_id has too, once."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("fingerprint"))
    possible = maybe_repeated(rows)
    first = possible.groupBy("text").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    first = written(first.select(F.sha2("text", 256).alias("digest"), "first"), "repeated-texts")
    digests = possible.select("doc_id", F.sha2("text", 256).alias("digest"))
    return digests.join(first, "digest").where("doc_id > first").select("doc_id").distinct()


def _steps() -> list[tuple[int, int, int, list[str]]]:
    """(filters before, filter, step, orders of all filters with that filter after those before)."""
    found: dict[tuple[int, int, int], list[str]] = {}
    for order in map("".join, itertools.permutations(FILTERS)):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            found.setdefault((before, bit, step), []).append(order)
            before |= bit
    return [(*key, orders) for key, orders in found.items()]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each place of every order, for each source of ``docs`` (doc_id, text, source).

    ``labels`` (doc_id, quality, toxic) marks some good and toxic documents; of
    repeated labels any mark counts. Returns for each part (source; null is empty), filter_order and step: documents
    kept after the step, removed by it, redundant (they fail its filter but were
    removed before), unique_fails (they fail no other filter), good_lost and toxic_lost among
    the removed, and shapley, the sum of removed over all orders. A null text is empty.
    The first document of each text passes the filter of repeated texts; so does a row without doc_id.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("part"))
    repeated = repeats(docs).select(F.col("doc_id").alias("repeated_id"))
    marks = labels.groupBy(F.col("doc_id").alias("marked_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marks = marks.where("good or toxic")
    masks = content_failures(docs).join(repeated, F.col("doc_id") == F.col("repeated_id"), "left").join(marks, F.col("doc_id") == F.col("marked_id"), "left")
    mask = F.col("mask") + F.when(F.col("repeated_id").isNotNull(), 1 << FILTERS.index("E")).otherwise(0)
    counts = masks.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    steps = F.array(*(F.struct(F.lit(before).alias("before"), F.lit(bit).alias("bit"), F.lit(step).alias("step"), F.array(*map(F.lit, orders)).alias("orders"))
                      for before, bit, step, orders in _steps()))
    earlier, fails = F.col("mask").bitwiseAND(F.col("before")) != 0, F.col("mask").bitwiseAND(F.col("bit")) != 0
    total = lambda condition, column="n": F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long")
    # of the orders, that share has the filter before all others that the document fails
    share = F.lit(math.factorial(len(FILTERS))) / F.bit_count("mask")
    done = counts.select("*", F.inline(steps)).groupBy("part", "before", "bit", "step", "orders").agg(
        total(~earlier & ~fails).alias("kept"), total(~earlier & fails).alias("removed"), total(earlier & fails).alias("redundant"),
        total(F.col("mask") == F.col("bit")).alias("unique_fails"), total(~earlier & fails, "good").alias("good_lost"),
        total(~earlier & fails, "toxic").alias("toxic_lost"), F.sum(F.when(fails, F.col("n") * share.cast("long")).otherwise(0)).cast("long").alias("shapley"))
    return done.select("part", F.explode("orders").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
