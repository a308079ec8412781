"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema keeps types stable whatever the files hold and
lets Spark push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "telemetry": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("site_id", T.LongType()),
            T.StructField("recorded_at", _TS),
            T.StructField("ingested_at", _TS),
        ]
        + [
            T.StructField(c, T.DoubleType())
            for c in (
                "inj_flow", "inj_whp", "inj_temp", "prod_flow", "prod_whp", "prod_temp",
                "is_producing", "cum_volume", "cum_inj_energy",
            )
        ]
    ),
    "seismic_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("revision", T.IntegerType()),
            T.StructField("site_id", T.LongType()),
            T.StructField("occurred_at", _TS),
            T.StructField("magnitude", T.DoubleType()),
            T.StructField("mag_type", T.StringType()),
            T.StructField("depth_km", T.DoubleType()),
            T.StructField("east_km", T.DoubleType()),
            T.StructField("north_km", T.DoubleType()),
            T.StructField("status", T.StringType()),
            T.StructField("published_at", _TS),
        ]
    ),
    "shutdowns": T.StructType(
        [
            T.StructField("period_id", T.LongType()),
            T.StructField("site_id", T.LongType()),
            T.StructField("start_ts", _TS),
            T.StructField("end_ts", _TS),
            T.StructField("reason", T.StringType()),
        ]
    ),
    "alert_rules": T.StructType(
        [
            T.StructField("rule_id", T.LongType()),
            T.StructField("site_id", T.LongType()),
            T.StructField("param", T.StringType()),
            T.StructField("yellow", T.DoubleType()),
            T.StructField("red", T.DoubleType()),
            T.StructField("unit", T.StringType()),
            T.StructField("updated_at", _TS),
        ]
    ),
    "upload_lines": T.StructType(
        [
            T.StructField("upload_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("site_id", T.LongType()),
            T.StructField("recorded_at", T.StringType()),
        ]
        + [
            T.StructField(c, T.DoubleType())
            for c in ("inj_flow", "inj_whp", "prod_flow", "prod_whp", "inj_temp", "prod_temp", "is_producing")
        ]
        + [T.StructField("operator_note", T.StringType())]
    ),
    "warning_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("upload_id", T.LongType()),
            T.StructField("site_id", T.LongType()),
            T.StructField("target_date", T.StringType()),
            T.StructField("requested_at", _TS),
        ]
    ),
    "holdout_scores": T.StructType(
        [
            T.StructField("score_id", T.LongType()),
            T.StructField("run_id", T.LongType()),
            T.StructField("variant", T.StringType()),
            T.StructField("site_id", T.LongType()),
            T.StructField("sample_date", T.DateType()),
            T.StructField("fold", T.IntegerType()),
            T.StructField("label", T.IntegerType()),
            T.StructField("probability", T.DoubleType()),
        ]
    ),
    "live_scores": T.StructType(
        [
            T.StructField("live_id", T.LongType()),
            T.StructField("run_id", T.LongType()),
            T.StructField("site_id", T.LongType()),
            T.StructField("sample_date", T.DateType()),
            T.StructField("scored_at", _TS),
            T.StructField("probability", T.DoubleType()),
        ]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
