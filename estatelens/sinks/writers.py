"""Table writers.

All output goes under a folder the caller passes; ``work_folder`` derives a
default from the session's ``spark.checkpoint.dir``, the shared location a
cluster names for lineage cuts. Every write of a stage table is a new version,
so results that are still being read stay readable.
"""

from __future__ import annotations

import hashlib
import posixpath
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def work_folder(spark: SparkSession, name: str) -> str:
    """``<spark.checkpoint.dir>/estatelens/<name>``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("give an output folder, or set spark.checkpoint.dir to a folder that all executors share")
    return posixpath.join(base.rstrip("/"), "estatelens", name)


def source_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """A work folder of its own for each folder of landed tables."""
    return work_folder(spark, posixpath.join(hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16], name))


def new_version(path: str) -> str:
    """Folder of the next version of the table at ``path``; later ones sort last."""
    return posixpath.join(path, f"v{time.time_ns():020d}")


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version of the table at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "v*/_SUCCESS"))
    return max((f.getPath().getParent().toString() for f in done or []), default=None)


def expired_versions(spark: SparkSession, path: str, days: float) -> list[str]:
    """Folders of versions that a newer one replaced more than ``days`` days ago.

    Nothing reads them any more once jobs older than that have ended, so whoever
    owns the table may delete them. The newest finished version is never listed.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    made = sorted((f.getPath().getParent().toString(), f.getModificationTime())
                  for f in fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "v*/_SUCCESS")) or [])
    limit = (time.time() - days * 86400) * 1000
    return [old for (old, _), (_, replaced) in zip(made, made[1:]) if replaced < limit]


def write_version(df: DataFrame, path: str, observe: dict | None = None) -> tuple[DataFrame, dict]:
    """Write ``df`` as the new version of the table at ``path``.

    Returns the version read back, and the observed metrics of the write.

    ``observe`` maps metric names to aggregate columns, computed while the
    rows are written instead of in a second pass.
    """
    metrics = {"rows": F.count(F.lit(1))}
    metrics.update(observe or {})
    obs = Observation("write")
    version = new_version(path)
    df.observe(obs, *[c.alias(k) for k, c in metrics.items()]).write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version), dict(obs.get)


def replace_partition(df: DataFrame, path: str, **partition: str) -> int:
    """Make ``df`` the whole of one partition, also when it has no rows.

    Other partitions stay. Returns the rows written.
    """
    folder = posixpath.join(path, *[f"{k}={v}" for k, v in partition.items()])
    obs = Observation("partition")
    df.drop(*partition).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(folder)
    return obs.get["rows"]


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or None when the path does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
