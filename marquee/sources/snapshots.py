"""Tables kept as committed snapshots in a folder, for jobs that merge into a table.

Plain parquet has no MERGE, so a merged table is written as a new snapshot folder
``<root>/v=<sequence>`` and the newest snapshot with Spark's ``_SUCCESS`` marker is the
table.  A merge that stops part-way leaves no committed snapshot, so readers keep seeing the
previous one and the merge can simply run again.  Where a table format with MERGE INTO
(Delta Lake, Iceberg) is available, the same merge expressions can feed it instead.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from marquee.session import scratch_path


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system its path names."""
    fs, at, _ = _fs(spark, path)
    return fs.exists(at)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Sequence numbers of the committed snapshots under ``root``, ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed snapshot, or None when there is none yet."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/v={versions[-1]}")


def save(df: DataFrame, root: str) -> DataFrame:
    """Commit ``df`` as the newest snapshot under ``root`` and return it as read back.

    A run that stops earlier leaves the previous snapshot in place; running again adds no rows twice.
    """
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/v={commit(df, root)}")


def keep(df: DataFrame) -> DataFrame:
    """``df`` written once to a new scratch folder, for steps that read a large table several times.

    Like ``cut_lineage``, but in compressed columns, which take less disk than a checkpoint's rows.
    """
    return save(df, scratch_path(df.sparkSession, "kept"))


def commit(df: DataFrame, root: str) -> int:
    """Write ``df`` as a new snapshot; returns its sequence number (a time-based increasing id)."""
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    seq = max(time.time_ns() // 1000, (versions[-1] + 1) if versions else 0)
    # every merge writes the whole table again, so its size counts more than the time to pack it
    df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{root}/v={seq}")
    return seq
