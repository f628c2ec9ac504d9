"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import atexit
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_run = uuid.uuid4().hex


def shared_folder(spark: SparkSession) -> str:
    """A folder of this run below ``spark.checkpoint.dir``.

    Without that setting only a local session can go on: it gets a temporary
    folder, which on a cluster other machines would not see.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
    return posixpath.join(base.rstrip("/"), f"estatelens-llm-{_run}")


def _remove(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table when the process ends, if Spark still runs."""
    try:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    except Exception:  # the session has ended before the process
        return


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    table, and row numbers given before the write stay as they are.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_folder(spark), uuid.uuid4().hex)
    df.write.parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)
