"""Exact de-duplication of texts.

Each task counts the fingerprints of its texts in counting quotient filters.
Filters of the same fingerprint range meet and merge, and only texts whose
fingerprint was counted more than once are compared byte by byte. Texts that
occur once never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslake.llm.quotient_filter import CountingQuotientFilter
from accesslake.session import written

#: Fingerprints are split by their leading bits into this many ranges, merged independently.
RANGE_BITS = 10
#: A task hands on its filters whenever they hold this many fingerprints.
CAPACITY = 1_000_000


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _filters(fingerprints: np.ndarray) -> pd.DataFrame:
    """One filter for each range; inside a range the leading bits are shifted out."""
    ranges = fingerprints >> np.uint64(64 - RANGE_BITS)
    order = np.argsort(ranges, kind="stable")
    found, starts = np.unique(ranges[order], return_index=True)
    inner = fingerprints[order] << np.uint64(RANGE_BITS)
    filters = [CountingQuotientFilter.of(part) for part in np.split(inner, starts[1:])] if len(found) else []
    return pd.DataFrame({
        "range": found.astype(np.int32),
        "bits": np.array([f.bits for f in filters], np.int32),
        "runs": [f.runs.tobytes() for f in filters],
        "remainders": [f.remainders.tobytes() for f in filters],
        "counts": [f.counts.tobytes() for f in filters],
    })


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
        if sum(map(len, held)) >= CAPACITY:
            yield _filters(np.concatenate(held))
            held = []
    if held:
        yield _filters(np.concatenate(held))


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    merged = CountingQuotientFilter.merged(
        CountingQuotientFilter(bits, np.frombuffer(runs, np.int32), np.frombuffer(remainders, np.uint64), np.frombuffer(counts, np.int64))
        for bits, runs, remainders, counts in zip(group["bits"], group["runs"], group["remainders"], group["counts"], strict=True)
    )
    lead = np.uint64(int(group["range"].iloc[0])) << np.uint64(64 - RANGE_BITS)
    return pd.DataFrame({"repeated": ((merged.repeated() >> np.uint64(RANGE_BITS)) | lead).view(np.int64)})


def repeated_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints (``repeated``) that more than one row of ``docs`` has."""
    fingerprints = docs.select((F.xxhash64(_text())).alias("fingerprint"))
    filters = fingerprints.mapInPandas(_build, "range int, bits int, runs binary, remainders binary, counts binary")
    return written(filters.groupBy("range").applyInPandas(_merge, "repeated long"), "repeated-texts")


def text_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the row that stays for its text.

    Returns doc_id, keep_id (the largest doc_id with the same text), group_size,
    kept and text_sha256. A null text counts as empty. Rows equal in doc_id and
    text are marked alike.
    """
    repeated = repeated_fingerprints(docs)
    suspects = docs.join(repeated, F.xxhash64(_text()) == F.col("repeated"), "left_semi")
    groups = suspects.groupBy(_text().alias("same")).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = written(groups.where("group_size > 1").select(F.sha2("same", 256).alias("digest"), "keep_id", "group_size"), "text-groups")
    rows = docs.select("doc_id", F.sha2(_text(), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return rows.join(groups, F.col("text_sha256") == F.col("digest"), "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, the one with the largest doc_id; null and empty texts are one text.

    Of rows equal in doc_id and text one stays.
    """
    repeated = repeated_fingerprints(docs)
    same = F.xxhash64(_text()) == F.col("repeated")
    others = [c for c in docs.columns if c.lower() != "text"]
    suspects = docs.join(repeated, same, "left_semi").select(
        _text().alias("same"), "doc_id", F.struct(F.col("text").isNull().alias("blank"), F.struct(*others).alias("rest")).alias("row"))
    best = suspects.groupBy("same").agg(F.max_by("row", F.coalesce("doc_id", F.lit(-(2**63)))).alias("row"))
    text = F.when(~F.col("row.blank"), F.col("same"))
    chosen = best.select(*(text.alias(c) if c.lower() == "text" else F.col("row.rest")[c].alias(c) for c in docs.columns))
    return docs.join(repeated, same, "left_anti").unionByName(chosen)
