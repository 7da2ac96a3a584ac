"""Removal of passages that occur more than once in a corpus, byte by byte.

A byte goes when a string of ``length`` bytes around it also starts anywhere
else. Comparing all suffixes of a corpus would move it many times over, so
suffixes are first dealt out by content: of the short strings inside a window
of ``length`` bytes, the one with the smallest hash is the window's key. Equal
windows have equal keys. Runs of windows whose key occurs in more than one place
are compared by a hash first. Only where different ones have the same key, one of
each kind travels, and each task finds repeated windows among those it gets by
deep-shallow suffix sorting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslake.llm.near_dedup import _groups
from accesslake.llm.shingles import mixed
from accesslake.llm.suffixes import repeated, words_of
from accesslake.session import written

#: Bytes of the short strings whose hashes choose a window's key.
GRAM = 24
#: Windows in a row with the same key travel together, at most so many.
RUN = 512
#: Bytes that a task sorts at a time.
BATCH = 4 << 20
#: Bits of the largest bitmap that is sent to all tasks (32 MB).
SIEVE = 1 << 28
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _hash(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position on."""
    count = len(words) - length + 1
    total = np.full(count, np.uint64(length))
    for offset in [*range(0, length - 7, 8)] + ([length - 8] if length % 8 else []):
        total = (total ^ words[offset:offset + count]) * _ODD
        total ^= total >> np.uint64(32)
    return mixed(total)


def _slide(values: np.ndarray, span: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``span`` values in a row."""
    width = 1
    while 2 * width <= span:
        values, width = choose(values[:-width], values[width:]), 2 * width
    return choose(values[:width - span], values[span - width:]) if width < span else values


def window_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same key: first window, number of windows, key, and whether the key's string recurs in the text."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    hashes, span = _hash(words_of(data), GRAM), length - GRAM + 1
    least = _slide(hashes, span, np.minimum)
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    counts = np.diff(np.r_[starts, len(least)])
    # a string gives some window its key if its hash is the greatest of the least hashes around it
    edge = np.zeros(span - 1, np.uint64)
    givers = np.sort(hashes[hashes == _slide(np.concatenate([edge, least, edge]), span, np.maximum)])
    recurs = np.isin(least[starts], givers[1:][givers[1:] == givers[:-1]])
    parts = -(-counts // RUN)
    inner = (np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)) * RUN
    begins = np.repeat(starts, parts) + inner
    return begins, np.minimum(RUN, np.repeat(counts, parts) - inner), least[begins], np.repeat(recurs, parts)


def _spans(marks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal ranges that the marked windows cover."""
    at = np.flatnonzero(marks)
    if not len(at):
        return at, at
    breaks = np.flatnonzero(np.diff(at) > length)
    return at[np.r_[0, breaks + 1]], at[np.r_[breaks, len(at) - 1]] + length


def _bytes(value: str | None) -> bytes:
    return (value or "").encode("utf-8", "replace")


def _sieve(hashes: DataFrame) -> np.ndarray:
    """A bitmap of the uniform numbers in ``hashes`` (hash). It holds at most ``SIEVE`` bits; the fuller it is, the more other numbers pass."""
    bits = min(SIEVE, 1 << max(15, (16 * hashes.count()).bit_length()))
    place = F.col("hash").bitwiseAND(F.lit(bits - 1))
    blocks = hashes.select(F.shiftright(place, 15).alias("block"), place.bitwiseAND(F.lit(32_767)).alias("bit")).repartition("block")
    sieve = np.zeros((bits >> 15, 4_096), np.uint8)
    for row in blocks.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")).collect():
        sieve[row["block"]] = np.frombuffer(row["bitmap"], np.uint8)
    return sieve.reshape(-1)


def _passing(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes.view(np.uint64) & np.uint64(8 * len(sieve) - 1)
    return (sieve[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _shared_keys(docs: DataFrame, length: int) -> DataFrame:
    """The keys (hash) of windows that may occur more than once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                runs = [window_runs(_bytes(x), length) for x in batch["text"].slice(low, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([r[2] for r in runs]).view(np.int64)), pa.array(np.concatenate([r[3] for r in runs]))],
                                                 ["hash", "recurs"])

    # a run repeats itself only where the string behind its key recurs
    keys = docs.select("text").mapInArrow(find, "hash long, recurs boolean").groupBy("hash").agg(F.count("*").alias("places"), F.max("recurs").alias("recurs"))
    return written(keys.where("places > 1 or recurs").select("hash"), "window-keys")


def shared_parts(docs: DataFrame, length: int) -> DataFrame:
    """The runs of windows whose key occurs elsewhere, and a few others: doc_id, start, windows, key, recurs, and part (their bytes) with its hash kind."""
    sieve = docs.sparkSession.sparkContext.broadcast(_sieve(_shared_keys(docs, length)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows, found, parts = batch.slice(low, 256), [], []
                for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"], strict=True):
                    data = _bytes(text.as_py())
                    runs = window_runs(data, length)
                    begins, windows, keys, recurs = (column[_passing(sieve.value, runs[2])] for column in runs)
                    found.append((np.full(len(begins), doc_id), begins, windows, keys.view(np.int64), recurs))
                    parts += [data[a:a + n + length - 1] for a, n in zip(begins.tolist(), windows.tolist(), strict=True)]
                kinds = np.frombuffer(b"".join(hashlib.blake2b(x, digest_size=8).digest() for x in parts), np.int64)
                yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(x)) for x in zip(*found, strict=True)), pa.array(kinds), pa.array(parts, pa.binary())],
                                                 ["doc_id", "start", "windows", "key", "recurs", "kind", "part"])

    parts = docs.mapInArrow(cut, "doc_id long, start long, windows long, key long, recurs boolean, kind long, part binary")
    return written(parts, "window-parts", compression="zstd")


def part_kinds(parts: DataFrame) -> DataFrame:
    """The different strings among ``parts``: key, kind, copies, first (doc_id and start of one of them), and whether it may share windows with others or itself."""
    kinds = parts.groupBy("key", "kind").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first"), F.max("recurs").alias("recurs"))
    same_key = Window.partitionBy("key")
    partly = (F.count("*").over(same_key) > 1) | (F.col("recurs") & (F.col("copies") == 1))
    return written(kinds.select("key", "kind", "copies", "first", partly.alias("partly")).where("partly or copies > 1"), "window-kinds")


def parts_to_sort(parts: DataFrame, kinds: DataFrame) -> DataFrame:
    """One of each kind (key, kind, part) that may share windows with others, and a few more. The rest of the bytes stay where they are."""
    place = lambda *at: F.xxhash64("key", "kind", *at).alias("hash")
    sieve = parts.sparkSession.sparkContext.broadcast(_sieve(kinds.where("partly").select(place("first.doc_id", "first.start"))))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["key", "kind", "part"]).filter(pa.array(_passing(sieve.value, batch["hash"].to_numpy())))

    return parts.select("key", "kind", "part", place("doc_id", "start")).mapInArrow(sift, "key long, kind long, part binary")


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Ranges (doc_id, start, end) of bytes covered by windows that occur more than once; they may overlap."""
    parts = shared_parts(docs.where(F.col("doc_id").isNotNull()), length)
    kinds = part_kinds(parts)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in _groups(batches, "key"):
            held.append(group)
            size += group["part"].nbytes
            if size >= BATCH:
                yield _ranges(pa.concat_tables(held), length)
                held, size = [], 0
        if held:
            yield _ranges(pa.concat_tables(held), length)

    found = parts_to_sort(parts, kinds).repartition("key").sortWithinPartitions("key").mapInArrow(sort, "key long, kind long, low long, high long")
    at = lambda column: (F.col("first.start") + F.col(column))
    some = found.join(kinds.where("copies = 1"), ["key", "kind"]).select("first.doc_id", at("low").alias("start"), at("high").alias("end"))
    # a string with several copies is repeated from end to end
    whole = parts.join(kinds.where("copies > 1").select("key", "kind"), ["key", "kind"]).select(
        "doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    return some.union(whole)


def _ranges(parts: pa.Table, length: int) -> pa.RecordBatch:
    """The ranges (low, high) of each string that it shares with others of its key or that it holds twice. ``parts`` has all strings of its keys."""
    once = np.unique(np.stack([parts["key"].to_numpy(), parts["kind"].to_numpy()]), axis=1, return_index=True)[1]
    parts = parts.take(pa.array(once))
    strings = parts["part"].to_pylist()
    sizes = np.array([len(x) for x in strings])
    begins = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    firsts = np.cumsum(windows) - windows
    starts = np.arange(int(windows.sum())) + np.repeat(begins - firsts, windows)
    marks = repeated(words_of(b"".join(strings)), starts, length)
    found = []
    for i in np.flatnonzero(np.add.reduceat(marks, firsts)).tolist():
        low, high = _spans(marks[firsts[i]:firsts[i] + windows[i]], length)
        found += [(i, a, b) for a, b in zip(low.tolist(), high.tolist(), strict=True)]
    rows, low, high = np.array(found, np.int64).reshape(-1, 3).T
    names = parts.select(["key", "kind"]).take(pa.array(rows)).combine_chunks()
    return pa.RecordBatch.from_arrays([names["key"].combine_chunks(), names["kind"].combine_chunks(), pa.array(low), pa.array(high)], ["key", "kind", "low", "high"])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """What is left of every document of ``docs`` (doc_id, text) without repeated passages.

    Texts are UTF-8 bytes, null is empty; doc_id identifies a document. Returns
    doc_id, n_bytes, kept (the remaining bytes) and removed (the maximal ranges
    that went, as start and end). Repeats are judged on the input, not on what
    is left, so every copy of a passage goes. Texts shorter than ``length`` stay.
    A repeated row counts as another place. The rows of a doc_id with different texts are
    treated as one text, so their result is not exact. Rows without doc_id stay whole and are no other place.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ranges = repeated_ranges(docs, length).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    joined = docs.join(ranges, F.col("doc_id") == F.col("of"), "left").select("doc_id", "text", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, removed = [], [], []
            for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
                data, merged, rest, at = _bytes(text.as_py()), [], [], 0
                for r in sorted(ranges.as_py() or [], key=lambda r: (r["start"], r["end"])):
                    if merged and r["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], r["end"])
                    else:
                        merged.append(dict(r))
                for r in merged:
                    rest.append(data[at:r["start"]])
                    at = r["end"]
                sizes.append(len(data))
                kept.append(b"".join([*rest, data[at:]]))
                removed.append(merged)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "n_bytes", "kept", "removed"])

    return joined.mapInArrow(cut, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
