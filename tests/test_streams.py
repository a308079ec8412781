"""Telemetry streams and the chronological split on small hand-made rows."""

import datetime as dt

from tremorwatch.operators import sampling
from tremorwatch.sources.tables import SCHEMAS


def _land(spark, folder, rows):
    """Made-up readings ``(seq, recorded_at)`` of one site, as the next file of a feed."""
    filled = [(seq, 1, at, dt.datetime(2021, 3, 5), *[1.0] * 9) for seq, at in rows]
    spark.createDataFrame(filled, SCHEMAS["telemetry"]).coalesce(1).write.mode("append").parquet(folder)


def test_chronological_split_orders_ties_by_seq(spark):
    start = dt.datetime(2021, 3, 28, 1, 59, 30)
    rows = [(seq, start + dt.timedelta(seconds=20 * (seq // 3), days=seq // 12)) for seq in range(23)]
    samples = spark.createDataFrame(rows, "seq long, recorded_at timestamp_ntz")
    order = [seq for seq, at in sorted(rows, key=lambda r: (r[1], r[0]))]
    for fraction in (0.0, 0.1, 0.5, 0.8, 1.0):
        split = sampling.chronological_split(samples, fraction).collect()
        assert {r["seq"] for r in split if r["split"] == "train"} == set(order[: int(fraction * 23)])
