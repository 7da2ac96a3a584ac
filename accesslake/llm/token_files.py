"""Token ids of a corpus as Parquet files that can be read selectively.

Files hold the documents in ascending doc_id order: doc_id, first (ids before
the document in its file), n_tokens and the ids as a list column. Ids are
dictionary-encoded, so a vocabulary below 65,536 costs 16 bits an id before
compression; counts are delta-encoded. Row groups and pages are small and carry
statistics and indexes, so a reader of some documents skips the others, and a
reader of counts never touches the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslake.llm.tokens import encoder

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Writes the ids of every whole text of ``docs`` (doc_id, text), followed by ``end_id``, to ``path``.

    A null text is empty. Rows equal in doc_id are all written, next to each
    other. An empty table gives files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(tokenizer), 0
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                rows = batch.slice(low, 256)
                ids = [np.append(x, x.dtype.type(end_id)) for x in encode.encode([x or "" for x in rows["text"].to_pylist()])]
                lengths = np.array([len(x) for x in ids], np.int64)
                ends = np.cumsum(lengths)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [rows["file"], rows["doc_id"], pa.array(first + ends - lengths), pa.array(lengths), lists],
                    ["file", "doc_id", "first", "n_tokens", "ids"])
                first += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered = ordered.select(F.spark_partition_id().alias("file"), "doc_id", "text")
    tokens = ordered.mapInArrow(encode, "file int, doc_id long, first long, n_tokens long, ids array<int>")
    tokens.write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents at ``path``: doc_id, start (ids of all documents before it), n_tokens and ids."""
    files = spark.read.parquet(path)
    # one row for each file, that is for each task of the write
    sizes = files.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start"))
    return files.join(F.broadcast(starts), "file").select("doc_id", (F.col("file_start") + F.col("first")).alias("start"), "n_tokens", "ids")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ids replaced by ids_crc32, their checksum as little-endian unsigned 32-bit integers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
