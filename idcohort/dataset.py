"""Access to the standard tables, plus the sources and dates used by the predefined queries.

Each package has a ``queries`` module whose functions take a SparkSession and the directory
containing these tables. Queries that write data do so in new scratch directories.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year
from pyspark.sql.types import StringType

from idcohort.operators.selection import select_events, filter_valid_sources
from idcohort.params import DEFAULT_ID_COL, DEFAULT_MAX_FILES, DateRange, Draw
from idcohort.sources.events import key_schema, read_events
from idcohort.sources.files import join_path
from idcohort.sources.scratch import create_scratch_folder
from idcohort.sources.store import Store

SOURCE = "bid_main"
MIXED_ID_FORMAT_SOURCE = "bid_remnant"
TRIAL_SOURCE = "trial a=b/2"
PING_SOURCE = "geo_sdk"
PREVIOUS_WEEK = DateRange("2018-09-02", "2018-09-08")
WEEK = DateRange("2018-09-09", "2018-09-15")
NEXT_WEEK = DateRange("2018-09-16", "2018-09-22")
DAY = "2018-09-18"
ALL_SOURCES_DAY = "2018-09-17"
TWO_WINDOW_SAMPLING = Draw(fraction=0.2, seed=124)

COHORT_SCHEMA = key_schema(DEFAULT_ID_COL, StringType())


@dataclass
class Dataset:
    """A directory of tables, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return join_path(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read the named table without transformations."""
        return self.spark.read.parquet(self.path(name))

    @property
    def event_path(self) -> str:
        """Path to the main event store."""
        return self.path("device_events")

    @property
    def cohort_path(self) -> str:
        """Path to the cohorts from previous runs."""
        return self.path("id_cohorts")

    @cached_property
    def events(self) -> DataFrame:
        """The main event store."""
        return read_events(self.spark, self.event_path)

    @cached_property
    def pings(self) -> DataFrame:
        """The secondary event store, containing device location pings."""
        return read_events(self.spark, self.path("location_pings"))

    @cached_property
    def cohorts(self) -> DataFrame:
        """The cohorts from previous runs."""
        return self.spark.read.schema(COHORT_SCHEMA).parquet(self.cohort_path)

    @property
    def cohort(self) -> DataFrame:
        """The stored cohort for ``SOURCE`` and ``WEEK``."""
        return select_events(self.cohorts, WEEK.end, SOURCE)

    def new_store(
        self, label: str, partition_by: tuple[str, ...] = ("src", "dt")
    ) -> Store:
        """Create an empty store in a new scratch directory."""
        return Store(self.spark, create_scratch_folder(self.spark, label), partition_by)

    def cohort_store(self) -> Store:
        """Create a cohort store partitioned by source and date, like the weekly job's output."""
        store = self.new_store("cohorts")
        store.write(filter_valid_sources(self.cohorts), max_files=DEFAULT_MAX_FILES)
        return store

    def event_store(self) -> Store:
        """Create an event store partitioned like collector output: year, source, delivery date."""
        store = self.new_store("events", ("year", "src", "dt_log"))
        store.write(
            filter_valid_sources(self.events).withColumn("year", year("dt_log"))
        )
        return store

    def ping_store(self) -> Store:
        """Create a ping store partitioned like collector output: source, delivery date."""
        store = self.new_store("pings", ("src", "dt_log"))
        store.write(filter_valid_sources(self.pings))
        return store
