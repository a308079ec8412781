"""Input tables and the derived tables most jobs share, built lazily."""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tremorwatch.config import SIGNIFICANT_MAGNITUDE
from tremorwatch.operators import daily, labels, readings
from tremorwatch.session import shared_dir
from tremorwatch.sources import catalogue, digests, telemetry, versions
from tremorwatch.sources.tables import read_table, table_path


class Workspace:
    """Lazily built DataFrames over the input tables in ``base_dir``.

    Nothing is computed until a job asks for a result; each property only
    declares a plan, which Catalyst prunes to the columns a job actually uses.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def key(self) -> str:
        """Short stable name of the input folder, used to place derived tables."""
        return hashlib.sha1(self.base_dir.encode()).hexdigest()[:12]

    def output_path(self, kind: str, name: str) -> str:
        return f"{shared_dir(self.spark)}/tremorwatch/{kind}/{self.key}/{name}"

    @cached_property
    def periods(self) -> DataFrame:
        return self.table("shutdowns")

    def readings_path(self) -> str:
        """Where ingestion keeps the reading tables of the telemetry files as they are now."""
        state = digests.file_state(self.spark, table_path(self.base_dir, "telemetry"))
        return self.output_path("tables", f"readings/{state}")

    @cached_property
    def readings(self) -> DataFrame:
        """The stored reading table; raw telemetry is cleaned anew where it has changed since, or was never ingested."""
        stored = versions.newest_run(self.spark, self.readings_path())
        return telemetry.read_readings(self.spark, stored) if stored else telemetry.clean_readings(self.table("telemetry"))

    def bundle_path(self, variant: str) -> str:
        """Where the model of this variant is kept that learned from the tables as they are now.

        The name holds a digest of all rows of the tables that models learn from, so a model is never used after they
        change. Digests are stored by the state of the files, and so computed once for each state.
        """
        parts = []
        for name in ("telemetry", "seismic_events", "shutdowns"):
            path = self.output_path("digests", f"{name}-{digests.file_state(self.spark, table_path(self.base_dir, name))}")
            if not versions.newest_run(self.spark, path):
                rows = [(digests.row_digest(self.table(name)),)]
                self.spark.createDataFrame(rows, "digest string").coalesce(1).write.parquet(f"{path}/{uuid.uuid4().hex}")
            parts.append(self.spark.read.parquet(versions.newest_run(self.spark, path)).first()["digest"])
        return self.output_path("bundles", f"{variant}-{hashlib.sha1(' '.join(parts).encode()).hexdigest()[:12]}")

    @cached_property
    def current_events(self) -> DataFrame:
        return catalogue.current_events(self.table("seismic_events"))

    @cached_property
    def prepared(self) -> DataFrame:
        return readings.prepare_readings(self.readings, self.periods)

    def training_events(self, magnitude: float = SIGNIFICANT_MAGNITUDE) -> DataFrame:
        return labels.significant_events(self.current_events, self.periods, magnitude)

    @cached_property
    def daily(self) -> DataFrame:
        return daily.daily_rollup(self.prepared)

    def site_days(self, magnitude: float = SIGNIFICANT_MAGNITUDE) -> DataFrame:
        """The 28 window-model day features with ``has_event`` at ``magnitude``."""
        feats = daily.window_day_features(self.daily)
        return labels.label_days(feats, self.training_events(magnitude))

    def one_days(self, magnitude: float = SIGNIFICANT_MAGNITUDE) -> DataFrame:
        """The 29 one-day-model features with ``has_event`` at ``magnitude``."""
        feats = daily.one_day_features(self.daily)
        return labels.label_days(feats, self.training_events(magnitude))
