"""Plain-text access logs that web servers are still writing.

A folder holds one subfolder per host, named by the host (characters that a folder
name cannot hold are written as ``%XX``). Progress is kept as a number of bytes
for each file, always at the end of a line, so a file that grows is read on from
there and a line is taken once its line feed is there. Files are known by their
path: name them by date instead of renaming them when they are full.

Only names and sizes pass through the driver; tasks read the bytes. Folders may be
local or mounted on all machines, or lie in ``s3``, ``gs`` or ``hdfs`` storage.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from accesslake.sources.lines import has_text

#: Bytes read at a time, bytes of one file that a task reads, and files whose ends are looked up at once.
BLOCK, PART, THREADS = 4 << 20, 64 << 20, 16
RANGES = "path string, host string, changed_us long, begin long, end long"


def located(folder: str) -> tuple[pafs.FileSystem, str]:
    """File system and plain path of a folder given as a path or an address."""
    scheme, found, rest = folder.partition(":")
    if not found or "/" in scheme or scheme == "file":
        return pafs.LocalFileSystem(), "/" + (rest if scheme == "file" and found else folder).lstrip("/")
    return pafs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def list_files(folder: str) -> list[tuple[str, str, int, int]]:
    """(path, host, time of change in microseconds, size) of every log file below ``folder``, in order of their paths."""
    fs, root = located(folder)
    files = fs.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
    shown = (f for f in files if f.type == pafs.FileType.File and not f.base_name.startswith((".", "_")))
    return sorted((f.path, unquote(posixpath.basename(posixpath.dirname(f.path))), (f.mtime_ns or 0) // 1000, f.size) for f in shown)


def last_line_end(fs: pafs.FileSystem, path: str, begin: int, end: int) -> int:
    """Where the last complete line between two places of a file ends; ``begin`` if there is none."""
    with fs.open_input_file(path) as file:
        high = end
        while high > begin:
            low = max(begin, high - (64 << 10))
            found = file.read_at(high - low, low).rfind(b"\n")
            if found >= 0:
                return low + found + 1
            high = low
    return begin


def _lines_end(fs: pafs.FileSystem, path: str, begin: int, end: int, lines: int) -> tuple[int, int]:
    """Where the first ``lines`` lines after ``begin`` end, at ``end`` at the latest, and how many there are."""
    with fs.open_input_file(path) as file:
        count, at = 0, begin
        while at < end:
            block = file.read_at(min(BLOCK, end - at), at)
            here = block.count(b"\n")
            if count + here >= lines:
                place = -1
                for _ in range(lines - count):
                    place = block.find(b"\n", place + 1)
                return at + place + 1, lines
            count, at = count + here, at + len(block)
    return end, count


def _dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` over a fixed number of tasks: these few bytes stand for much work."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def read_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """The lines that start in ``ranges`` of files of ``folder``: source_file, host, received_at, position (first byte), line.

    Only a line feed ends a line; lines of white space are left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = located(folder)
        for batch in batches:
            for r in batch.to_pylist():
                end = min(r["end"], r["part"] + PART)
                with fs.open_input_file(r["path"]) as file:
                    # a line that began before this part belongs to the part before it
                    at, rest, skipped = r["part"] - (r["part"] > r["begin"]), b"", r["part"] == r["begin"]
                    while True:
                        block = file.read_at(BLOCK, at)
                        lines = (rest + block).split(b"\n")
                        places = np.cumsum([at - len(rest), *(len(x) + 1 for x in lines[:-1])])
                        rest, at = lines.pop(), at + len(block)
                        if lines and not skipped:
                            lines, places, skipped = lines[1:], places[1:], True
                        count = int(np.searchsorted(places[:-1], end))
                        same = lambda value, kind, n=count: pa.array([value] * n, kind)
                        yield pa.RecordBatch.from_arrays(
                            [same(r["path"], pa.string()), same(r["host"], pa.string()), same(r["changed_us"], pa.int64()),
                             pa.array(places[:count], pa.int64()), pa.array(lines[:count], pa.binary())],
                            ["source_file", "host", "changed_us", "position", "line"])
                        if not block or skipped and places[-1] >= end:
                            break

    parts = ranges.withColumn("part", F.explode(F.sequence("begin", F.col("end") - 1, F.lit(PART))))
    found = _dealt(parts, "path", "part").mapInArrow(read, "source_file string, host string, changed_us long, position long, line binary")
    received = F.timestamp_micros("changed_us").cast("timestamp_ntz")
    return found.select("source_file", "host", received.alias("received_at"), "position", F.col("line").cast("string").alias("line")).where(has_text(F.col("line")))


def new_ranges(spark: SparkSession, folder: str, taken: DataFrame | None = None) -> DataFrame:
    """The ranges of complete lines in files of ``folder`` beyond what was ``taken`` (path, upto)."""
    taken = spark.createDataFrame([], "path string, upto long") if taken is None else taken
    files = spark.createDataFrame(list_files(folder), "path string, host string, changed_us long, size long")
    begin = F.coalesce("upto", F.lit(0))
    grown = files.join(taken, "path", "left").where(F.col("size") > begin).select("path", "host", "changed_us", begin.alias("begin"), F.col("size").alias("end"))

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = located(folder)
        for batch in batches:
            ends = [last_line_end(fs, r["path"], r["begin"], r["end"]) for r in batch.to_pylist()]
            yield batch.set_column(4, "end", pa.array(ends, pa.int64()))

    return _dealt(grown, "path").mapInArrow(complete, RANGES).where("end > begin")


class _FilePart(InputPartition):
    def __init__(self, ranges: list[tuple]) -> None:
        self.ranges = ranges


class GrowingFiles(DataSource):
    """The ranges of complete lines that files of a folder have gained, as a stream.

    Options: ``folder``; ``checkpoint``, the query's checkpoint folder, from which a
    restarted query learns how far it came; ``max_lines`` for one micro-batch. With
    ``max_lines`` the planner counts the line feeds of a micro-batch before it starts.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_log_files"

    def schema(self) -> str:
        return RANGES

    def streamReader(self, schema) -> "GrowingFilesReader":
        return GrowingFilesReader(self.options["folder"], self.options["checkpoint"], int(self.options.get("max_lines", 0)))


class GrowingFilesReader(DataSourceStreamReader):
    """Offsets hold the bytes taken of every file."""

    def __init__(self, folder: str, checkpoint: str, max_lines: int) -> None:
        self.folder, self.checkpoint, self.max_lines = folder, checkpoint, max_lines
        self.taken: dict[str, int] | None = None

    def initialOffset(self) -> dict:
        return {"taken": {}}

    def _planned(self) -> dict[str, int]:
        """What the newest micro-batch in the query's offset log takes up to."""
        fs, root = located(self.checkpoint)
        logs = fs.get_file_info(pafs.FileSelector(f"{root}/offsets", allow_not_found=True))
        numbers = [int(f.base_name) for f in logs if f.base_name.isdigit()]
        if not numbers:
            return {}
        with fs.open_input_stream(f"{root}/offsets/{max(numbers)}") as file:
            return json.loads(file.read().decode().splitlines()[-1])["taken"]

    def latestOffset(self) -> dict:
        taken = self._planned() if self.taken is None else self.taken
        fs, _ = located(self.folder)
        grown = [(path, taken.get(path, 0), size) for path, _, _, size in list_files(self.folder) if size > taken.get(path, 0)]
        with ThreadPoolExecutor(THREADS) as pool:
            ends = list(pool.map(lambda f: last_line_end(fs, *f), grown))
        left, new = self.max_lines, dict(taken)
        for (path, begin, _), end in zip(grown, ends, strict=True):
            if end > begin and self.max_lines:
                end, count = _lines_end(fs, path, begin, end, left)
                left -= count
            if end > begin:
                new[path] = end
            if self.max_lines and not left:
                break
        self.taken = new
        return {"taken": new}

    def partitions(self, start: dict, end: dict) -> list[_FilePart]:
        self.taken = self.taken or end["taken"]
        about = {path: (host, changed) for path, host, changed, _ in list_files(self.folder)}
        ranges = [(path, *about[path], start["taken"].get(path, 0), upto) for path, upto in end["taken"].items() if upto > start["taken"].get(path, 0)]
        size = max(1, -(-len(ranges) // 64))
        return [_FilePart(ranges[i:i + size]) for i in range(0, len(ranges), size)]

    def read(self, partition: _FilePart) -> Iterator[tuple]:
        return iter(partition.ranges)


def stream_text_lines(spark: SparkSession, folder: str, checkpoint: str, max_lines: int | None = None) -> DataFrame:
    """The lines of ``folder``'s log files as they are written, for the query with that ``checkpoint``."""
    spark.dataSource.register(GrowingFiles)
    ranges = spark.readStream.format(GrowingFiles.name()).option("folder", folder).option("checkpoint", checkpoint)
    return read_ranges((ranges.option("max_lines", max_lines) if max_lines else ranges).load(), folder)
