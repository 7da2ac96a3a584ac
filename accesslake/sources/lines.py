"""Raw access-log lines, batch and stream.

A line is kept when it holds at least one character that is not white space;
blank lines carry nothing and vanish. Deliveries that repeat a ``line_no`` are
copies of one delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslake.sources.tables import read_table

LINE_COLUMNS = ("line_no", "host", "source_file", "received_at", "line")


def has_text(line: Column) -> Column:
    """True when ``line`` holds a character other than white space."""
    return F.coalesce(line.rlike(r"\S"), F.lit(False))


def non_blank(lines: DataFrame) -> DataFrame:
    """Rows whose line carries text; repeated rows stay repeated."""
    return lines.where(has_text(F.col("line")))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The non-blank rows of the ``log_lines`` table of ``folder``."""
    return non_blank(read_table(spark, folder, "log_lines"))


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per ``line_no``: repeated deliveries of a line collapse to one.

    Rows sharing a line_no are copies, so any of them stands for the delivery;
    the aggregate combines map-side before it shuffles on line_no.
    """
    return non_blank(lines).dropDuplicates(["line_no"])


def single_deliveries(lines: DataFrame, path: str) -> DataFrame:
    """``lines`` with one row per ``line_no``, as from ``dropDuplicates``, for tables too large to move whole.

    First only the numbers meet. Those that came more than once are written to ``path``;
    while they are few, Spark sends them to the lines, and just their lines are moved.
    """
    again = lines.groupBy("line_no").count().where("count > 1").select(F.col("line_no").alias("_again"))
    # this version of the format keeps sorted numbers as small differences
    again.sortWithinPartitions("_again").write.option("parquet.writer.version", "PARQUET_2_0").parquet(path)
    again = lines.sparkSession.read.schema(again.schema).parquet(path)
    same = F.col("line_no").eqNullSafe(F.col("_again"))
    return lines.join(again, same, "left_anti").union(lines.join(again, same, "left_semi").dropDuplicates(["line_no"]))


def stream_lines(spark: SparkSession, path: str, schema, max_files: int = 1) -> DataFrame:
    """Parquet files of log-line rows arriving under ``path``, as an unbounded stream.

    ``max_files`` bounds how many new files one micro-batch takes; with a
    processing-time trigger the stream also flushes when no new file arrives,
    so a micro-batch closes on size or on idle time. Blank lines are dropped.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
        .where(has_text(F.col("line")))
    )
