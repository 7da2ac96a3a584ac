"""Where jobs keep their working tables.

Jobs that must cut lineage or keep a store between steps write to the shared
folder named by the session's ``spark.checkpoint.dir``. A local session without
that setting gets a fresh temporary folder; a cluster session must name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set to a new local one only when unset on local mode)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="accesslake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own under the shared checkpoint folder, unique to this call."""
    return f"{work_root(spark)}/accesslake/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written as Parquet, with ``options``, to a folder of its own and read back.

    Later steps read the files instead of repeating the work, the planner knows
    their true size, and nothing is lost with an executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
