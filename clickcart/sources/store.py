"""Write-once table versions in a folder, safe to resume after a stop.

A table lives in a folder of numbered versions, ``<root>/v000001``, ``v000002`` and so on.
Each write goes to a new version folder and never touches older ones; Spark's job commit marks
a finished version with a ``_SUCCESS`` file. Readers use the highest finished version, so a
write that stopped half way is simply ignored and the next attempt writes a fresh version.
Nothing is ever deleted. Paths may be on any Hadoop-compatible file system.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, root: str) -> list[str]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def versions(spark: SparkSession, root: str) -> list[int]:
    """All version numbers under ``root``, finished or not, ascending."""
    found = [int(m.group(1)) for name in _children(spark, root) if (m := _VERSION.match(name))]
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the highest finished version under ``root``, or None."""
    for v in reversed(versions(spark, root)):
        path = f"{root.rstrip('/')}/v{v:06d}"
        if is_complete(spark, path):
            return path
    return None


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version under ``root`` and return its path.

    The new folder must not exist yet, so a concurrent writer fails instead of mixing files.
    """
    existing = versions(df.sparkSession, root)
    path = f"{root.rstrip('/')}/v{(existing[-1] + 1 if existing else 1):06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The highest finished version under ``root``."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no finished version under {root}")
    return spark.read.parquet(path)


def read_newest(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The rows of each ``keys`` as the last finished version that has any of them wrote them."""
    folders = [f"{root.rstrip('/')}/v{n:06d}" for n in versions(spark, root)]
    stored = spark.read.parquet(*[f for f in folders if is_complete(spark, f)])
    written = F.regexp_extract("_metadata.file_path", r"/v(\d+)/[^/]*$", 1)
    newest = F.max("_version").over(Window.partitionBy(*keys))
    rows = stored.select("*", written.alias("_version")).withColumn("_newest", newest)
    return rows.where("_version = _newest").drop("_version", "_newest")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's ``spark.checkpoint.dir``.

    Without that setting it is a folder in the warehouse, which a cluster shares as well.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        found = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """A short name for the present state of the files under ``paths``: it changes when a file
    is added, removed or written anew."""
    state = []
    for path in paths:
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            state.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(state)).encode()).hexdigest()[:16]
