"""Seismic catalogue: revisions merged into one current row per live event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = (
    "event_id", "revision", "site_id", "occurred_at", "magnitude", "mag_type",
    "depth_km", "east_km", "north_km", "status", "published_at",
)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The highest revision of every event, rejected ones included.

    A grouped ``max_by`` keeps one row per event with a partial (map-side)
    aggregate, so no group is ever buffered whole.
    """
    row = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    return (
        revisions.groupBy("event_id")
        .agg(F.max_by(row, F.col("revision")).alias("_r"))
        .select("_r.*")
    )


def is_rejected(status: str = "status"):
    return F.lower(F.trim(F.col(status))) == "rejected"


def current_events(revisions: DataFrame) -> DataFrame:
    """One row per event whose latest revision is not rejected; ``mag_type`` trimmed and upper-cased."""
    return (
        latest_revisions(revisions)
        .filter(~F.coalesce(is_rejected(), F.lit(False)))
        .withColumn("mag_type", F.upper(F.trim("mag_type")))
        .select(*EVENT_COLUMNS)
    )


def merge_revisions(stored_latest: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of revisions into the stored latest-revision table.

    A stored row is replaced only by a strictly higher revision; repeated or
    lower revisions change nothing, so replaying a batch is harmless. Rejected
    latest revisions are kept here as tombstones, which stops a late lower
    revision from bringing a deleted event back.
    """
    incoming = latest_revisions(batch)
    if stored_latest is None:
        return incoming
    return latest_revisions(stored_latest.select(*EVENT_COLUMNS).unionByName(incoming))


def live_events(latest: DataFrame) -> DataFrame:
    """The event table view of a latest-revision table: tombstones removed."""
    return (
        latest.filter(~F.coalesce(is_rejected(), F.lit(False)))
        .withColumn("mag_type", F.upper(F.trim("mag_type")))
        .select(*EVENT_COLUMNS)
    )


def upsert_catalogue(revisions: DataFrame, table_path: str) -> DataFrame:
    """Batch upsert: merge ``revisions`` into the latest-revision table at ``table_path``.

    Each merge writes a new numbered version folder and returns the live
    events; the newest complete version is the current table.
    """
    from tremorwatch.sources.versions import read_latest, write_next

    spark = revisions.sparkSession
    stored = read_latest(spark, table_path)
    merged = merge_revisions(stored, revisions)
    write_next(merged, table_path)
    return live_events(read_latest(spark, table_path))
