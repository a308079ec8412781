"""Headered CSV files of the input tables, read by column name.

Spark takes the columns of all files from one header. Exports of several systems differ in the order of
their columns, so files are grouped by their own header here, and each group is read with its own.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorwatch.functions.timestamps import EXPORT_PATTERN, parse_timestamp
from tremorwatch.sources.tables import SCHEMAS

READERS = 32  # headers read at a time
COUNTERS = ("cum_volume", "cum_inj_energy")


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in the first line of one file, through any file system and compression that Spark reads."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        data = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(data, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(name.strip() for name in next(csv.reader([(line or "").removeprefix("\ufeff")]), ()))


def _typed(name: str, kind: T.DataType, time_pattern: str) -> Column:
    """The text of a column in its declared type; text of another kind is an error that names it."""
    text = F.col(name)
    if isinstance(kind, T.TimestampNTZType):
        return parse_timestamp(text, time_pattern)
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    wrong = F.raise_error(F.format_string(f"'%s' is no {kind.simpleString()} in column {name}", text)).cast(kind)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(wrong)


def read_csv(spark: SparkSession, path: str, name: str, optional: tuple[str, ...] = (), multiline: bool = False,
             time_pattern: str = EXPORT_PATTERN) -> DataFrame:
    """Rows of table ``name`` from the CSV files at ``path`` (a file, folder or glob), with the table's declared types.

    Each file's own header says where its columns stand; extra columns are ignored and ``optional`` ones may be
    absent, which gives NULL. Any other absent column is an error that names it and a file. Empty fields are
    NULL. Times must have the form ``time_pattern``; a value that does not fit its column fails the job by its text.

    Quotes inside quoted text are doubled. ``multiline`` allows line breaks there, and Spark then reads each file
    in one task. Headers are read by threads of Spark's driver, one short read a file.
    """
    wanted, groups = SCHEMAS[name], defaultdict(list)
    files = spark.read.text(path).inputFiles()
    with ThreadPoolExecutor(READERS) as pool:
        for file, header in zip(files, pool.map(lambda f: read_header(spark, f), files)):
            if header:
                groups[header].append(file)
    parts = []
    for header, found in groups.items():
        absent = [f.name for f in wanted if f.name not in header and f.name not in optional]
        if absent:
            raise ValueError(f"{found[0]} lacks the columns {', '.join(absent)}")
        if twice := [f.name for f in wanted if header.count(f.name) > 1]:
            raise ValueError(f"{found[0]} has the columns {', '.join(twice)} more than once")
        names = [n if n in wanted.names else f"extra {at}" for at, n in enumerate(header)]
        raw = spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])) \
            .options(header=True, escape='"', multiLine=multiline, mode="FAILFAST").csv(found)
        parts.append(raw.select(*[(_typed(f.name, f.dataType, time_pattern) if f.name in header else F.lit(None).cast(f.dataType)).alias(f.name) for f in wanted]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], wanted)


def read_telemetry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sensor telemetry from CSV files; the running counters may be absent."""
    return read_csv(spark, path, "telemetry", optional=COUNTERS)


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Seismic catalogue revisions from CSV files, whose remarks may hold line breaks; blank text is NULL."""
    rows = read_csv(spark, path, "seismic_events", multiline=True)
    texts = [f.name for f in SCHEMAS["seismic_events"] if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.trim(c) != "", F.col(c)) for c in texts})
