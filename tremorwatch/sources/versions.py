"""Snapshot folders for tables that are merged into rather than appended to.

Without a transactional table format, a merge writes the whole merged table
as a new numbered snapshot ``<path>/v=<n>``; readers take the highest snapshot
whose write finished (it holds ``_SUCCESS``). Writing snapshot ``n`` again
replaces it with the same content, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` was written to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path``."""
    fs, hpath, _ = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def versions(spark: SparkSession, path: str) -> list[int]:
    """Finished snapshot numbers under ``path``, ascending."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
    return sorted(found)


def snapshot_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v={version:09d}"


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    have = versions(spark, path)
    if not have:
        return None
    return spark.read.parquet(snapshot_path(path, have[-1]))


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(snapshot_path(path, version))


def write_next(df: DataFrame, path: str) -> int:
    have = versions(df.sparkSession, path)
    version = (have[-1] + 1) if have else 1
    write_version(df, path, version)
    return version


def newest_run(spark: SparkSession, path: str) -> str | None:
    """The latest finished folder directly under ``path``, or None."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    done = [(s.getModificationTime(), s.getPath().toString()) for s in fs.listStatus(hpath)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))]
    return max(done)[1] if done else None
