"""Significant events and the labels and pairs built from them.

Interval conditions between readings and events ("an event within the next
48 hours") are answered without pairing every reading with every event: the
time axis is cut into fixed buckets, each event is copied into the few buckets
whose look-back or look-ahead it can reach, and readings meet events through
an equi-join on ``(site, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorwatch.config import EVENT_HORIZON_HOURS, LABEL_DAYS_BEFORE, SIGNIFICANT_MAGNITUDE
from tremorwatch.functions.columns import time_bucket
from tremorwatch.operators import series

BUCKET_SECONDS = 3600


def significant_events(current: DataFrame, periods: DataFrame | None, min_magnitude: float = SIGNIFICANT_MAGNITUDE) -> DataFrame:
    """Current events attributed to a site, strictly above ``min_magnitude`` and outside shutdowns."""
    ev = current.filter(F.col("site_id").isNotNull() & (F.col("magnitude") > F.lit(min_magnitude)))
    ev = ev.select("event_id", "site_id", "occurred_at", "magnitude")
    if periods is not None:
        ev = series.exclude_periods(ev, "occurred_at", periods)
    return ev


def event_days(events: DataFrame, days_before: int = LABEL_DAYS_BEFORE, keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """Distinct (site, date) that lie on an event's date or up to ``days_before`` days before it."""
    d = F.to_date("occurred_at")
    day = F.explode(F.sequence(F.date_sub(d, days_before), d))
    return events.select(*keys, day.alias("date")).distinct()


def label_days(days: DataFrame, events: DataFrame, days_before: int = LABEL_DAYS_BEFORE,
               keys: Sequence[str] = ("site_id",)) -> DataFrame:
    """``has_event`` 1 on days that have an event that day or within the next ``days_before`` days."""
    hits = event_days(events, days_before, keys).withColumn("_hit", F.lit(1))
    return days.join(hits, [*keys, "date"], "left").withColumn(
        "has_event", F.coalesce(F.col("_hit"), F.lit(0)).cast("int")
    ).drop("_hit")


def _explode_buckets(df: DataFrame, time_col: str, lo: int, hi: int, bucket_seconds: int) -> DataFrame:
    own = time_bucket(time_col, bucket_seconds)
    return df.withColumn("_b", F.explode(F.sequence(own + F.lit(lo), own + F.lit(hi))))


def _marked_buckets(markers: DataFrame, marker_col: str, keys: Sequence[str], bucket_seconds: int) -> DataFrame:
    """First and last marker time of every bucket that has markers."""
    return markers.groupBy(*keys, time_bucket(marker_col, bucket_seconds).alias("_b")) \
        .agg(F.min(marker_col).alias("_first"), F.max(marker_col).alias("_last"))


def flag_followed(points: DataFrame, time_col: str, markers: DataFrame, marker_col: str, out: str,
                  horizon_seconds: int, keys: Sequence[str] = ("site_id",), strict_start: bool = False,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add boolean ``out``: some marker of the same keys lies in ``[t, t + horizon]``
    (``(t, t + horizon]`` when ``strict_start``). Row count is unchanged.

    Per bucket only two marker times matter: the latest marker inside the
    bucket and the first marker after it within reach. One marker per bucket is copied
    into ``horizon / bucket + 2`` buckets, so the side table grows with the time that
    markers cover, never with marker-reading pairs.
    """
    reach = -(-horizon_seconds // bucket_seconds)
    held = _marked_buckets(markers, marker_col, keys, bucket_seconds)
    inside = held.select(*keys, "_b", F.col("_last").alias("_in_max"))
    ahead = (
        _explode_buckets(held, "_first", -1 - reach, -1, bucket_seconds)
        .groupBy(*keys, "_b").agg(F.min("_first").alias("_next"))
    )
    table = inside.join(ahead, [*keys, "_b"], "full")
    t = F.col(time_col)
    first_ok = (F.col("_in_max") > t) if strict_start else (F.col("_in_max") >= t)
    second_ok = F.col("_next") <= t + F.make_dt_interval(secs=F.lit(horizon_seconds))
    res = (
        points.withColumn("_b", time_bucket(time_col, bucket_seconds))
        .join(table, [*keys, "_b"], "left")
        .withColumn(out, F.coalesce(first_ok, F.lit(False)) | F.coalesce(second_ok, F.lit(False)))
    )
    return res.drop("_b", "_in_max", "_next")


def first_warnings(judged: DataFrame, events: DataFrame, hours: int = EVENT_HORIZON_HOURS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """For every event, the alerts of its site in ``[occurred_at - hours, occurred_at]``.

    ``judged`` has ``site_id, recorded_at, level``. Returns ``event_id, site_id, occurred_at, n_readings, n_alerts,
    first_alert_at, first_red_at``. Readings are summed up per site and bucket of time, and only events are copied into
    the buckets before them. Single readings meet an event only in its first and last bucket, which it covers in part.
    """
    start = F.col("occurred_at") - F.make_dt_interval(hours=F.lit(hours))
    events = events.select("event_id", "site_id", "occurred_at")
    spans = events.withColumns({"_from": start, "_first": time_bucket(start, bucket_seconds), "_last": time_bucket("occurred_at", bucket_seconds)})
    alert = F.col("level").isin("RED", "YELLOW")
    readings = judged.select("site_id", time_bucket("recorded_at", bucket_seconds).alias("_b"), "recorded_at", F.lit(1).alias("n_readings"), alert.cast("int").alias("n_alerts"),
                             F.when(alert, F.col("recorded_at")).alias("first_alert_at"), F.when(F.col("level") == "RED", F.col("recorded_at")).alias("first_red_at"))
    sums = [*[F.sum(c).alias(c) for c in ("n_readings", "n_alerts")], *[F.min(c).alias(c) for c in ("first_alert_at", "first_red_at")]]
    names = ["n_readings", "n_alerts", "first_alert_at", "first_red_at"]
    inner = spans.where("_last - _first > 1").withColumn("_b", F.explode(F.sequence(F.col("_first") + 1, F.col("_last") - 1)))
    edges = spans.withColumn("_b", F.explode(F.array_distinct(F.array("_first", "_last"))))
    whole = inner.join(readings.groupBy("site_id", "_b").agg(*sums), ["site_id", "_b"]).select("event_id", *names)
    partly = edges.join(readings, ["site_id", "_b"]).where(F.col("recorded_at").between(F.col("_from"), F.col("occurred_at"))).select("event_id", *names)
    found = whole.unionByName(partly).groupBy("event_id").agg(*sums)
    return events.join(found, "event_id", "left").fillna(0, ["n_readings", "n_alerts"])


def label_readings(prepared: DataFrame, events: DataFrame, hours: int = EVENT_HORIZON_HOURS) -> DataFrame:
    """``near_event``: a training event of the site lies in ``[recorded_at, recorded_at + hours]``."""
    out = flag_followed(prepared, "recorded_at", events, "occurred_at", "near_event", hours * 3600)
    return out


def pre_event_pairs(prepared: DataFrame, events: DataFrame, hours: int = EVENT_HORIZON_HOURS,
                    bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every (event, reading) of one site with ``occurred_at - hours <= recorded_at < occurred_at``.

    Each event is copied into the buckets its look-back covers and joined on
    ``(site, bucket)``; every reading sits in exactly one bucket, so each pair
    is produced once. The pairs themselves are the result.
    """
    reach = -(-hours * 3600 // bucket_seconds)
    ev = _explode_buckets(
        events.select("event_id", "site_id", "occurred_at", "magnitude"), "occurred_at", -reach - 1, 0, bucket_seconds
    )
    rd = prepared.withColumn("_b", time_bucket("recorded_at", bucket_seconds))
    start = F.col("occurred_at") - F.make_dt_interval(hours=F.lit(hours))
    joined = rd.join(ev, ["site_id", "_b"], "inner").filter(
        (F.col("recorded_at") >= start) & (F.col("recorded_at") < F.col("occurred_at"))
    )
    return joined.drop("_b")
