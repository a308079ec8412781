"""What a stored result was made from: cheap states of files, and digests of rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_state(spark: SparkSession, path: str) -> str:
    """Short name of the files at ``path``, their sizes and times; it changes when any of them does."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    files, found = root.getFileSystem(conf).listFiles(root, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().toUri().getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def row_digest(table: DataFrame) -> str:
    """Digest of all rows of a table, the same for any order of rows, files and partitions."""
    row = F.xxhash64(*sorted(table.columns))
    return ":".join(str(x) for x in table.agg(F.count("*"), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 31)))).first())
