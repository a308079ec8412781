"""Telemetry ingestion: typed, deduplicated, dated readings.

Raw telemetry carries exact copies of rows (same ``seq``), undated rows and
NaN in measurements. The clean reading table has one row per ``seq`` among
dated rows with NaN turned into NULL; every later job reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorwatch.config import MEASUREMENTS
from tremorwatch.functions.columns import nan_to_null
from tremorwatch.sources.tables import SCHEMAS

READING_COLUMNS = ("seq", "site_id", "recorded_at", "ingested_at") + MEASUREMENTS
# Rows that one task may hold while it drops copies or sorts.
ROWS_PER_TASK = 500_000


def more_tasks(rows: DataFrame) -> list[int]:
    """How many tasks ``rows`` need, to be put before the columns of a repartition; empty where the session's own number will do.

    Parquet files are counted by their footers.
    """
    needed = -(-rows.count() // ROWS_PER_TASK)
    return [needed] if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def one_per_seq(rows: DataFrame, tasks: list[int]) -> DataFrame:
    """Drop copies. Most rows have none, so they are dealt out first: looking for copies before would only fill the memory."""
    return rows.repartition(*tasks, "seq").dropDuplicates(["seq"])


def normalise_telemetry(raw: DataFrame) -> DataFrame:
    """Declared column order with NaN measurements as NULL; no rows removed."""
    return raw.select(
        "seq", "site_id", "recorded_at", "ingested_at",
        *[nan_to_null(c).alias(c) for c in MEASUREMENTS],
    )


def clean_readings(raw: DataFrame) -> DataFrame:
    """One row per ``seq`` among dated rows, NaN as NULL.

    Rows sharing a ``seq`` are identical copies, so any one of them may stand
    for the group; rows are shuffled on ``seq`` only, which spreads
    evenly however skewed the sites are.
    """
    return one_per_seq(normalise_telemetry(raw).filter(F.col("recorded_at").isNotNull()), more_tasks(raw))


def undated_rows(raw: DataFrame) -> DataFrame:
    """The quarantined rows: one per ``seq`` whose ``recorded_at`` is missing."""
    return normalise_telemetry(raw).filter(F.col("recorded_at").isNull()).dropDuplicates(["seq"])


def write_readings(readings: DataFrame, path: str, tasks: list[int]) -> None:
    """Write the reading table by month, in files that each hold a short stretch of time.

    Rows are cut into time ranges, as many as the session has shuffle partitions or as ``tasks`` says, so a busy site or
    day is spread over files. Within a file a site's rows lie together. Scans for recent days or for one site skip the rest by
    the files' statistics.
    """
    out = readings.withColumn("month", F.date_format("recorded_at", "yyyy-MM"))
    out.repartitionByRange(*tasks, "recorded_at", "seq").sortWithinPartitions("month", "site_id", "recorded_at", "seq") \
        .write.partitionBy("month").parquet(path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The reading table at ``path``, with the input table's types also where it is empty."""
    schema = T.StructType([*SCHEMAS["telemetry"].fields, T.StructField("month", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*READING_COLUMNS)


def ingest_telemetry(raw: DataFrame, readings_path: str, quarantine_path: str) -> dict[str, int]:
    """Clean ``raw``, write the reading table and the undated quarantine; return counts."""
    readings = clean_readings(raw)
    write_readings(readings, readings_path, more_tasks(raw))
    undated = undated_rows(raw)
    undated.write.parquet(quarantine_path)
    spark = raw.sparkSession
    return {
        "readings": spark.read.parquet(readings_path).count(),
        "undated": spark.read.parquet(quarantine_path).count(),
    }
