"""Live monitoring tables for early detection of failing sources and inactive cohort members.

``cohorts`` is fixed for the lifetime of a table object. See ``runner.start`` for ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from idcohort.operators.cohorts import (
    CohortCalendar,
    filter_referenced_cohorts,
    select_cohort_rows,
    build_member_roster,
)
from idcohort.operators.joins import TableSize, choose_join_strategy, size_aggregates
from idcohort.operators.roster import IdLookup
from idcohort.sources.files import exists, join_path
from idcohort.sources.merging_table import MergeOnReadTable
from idcohort.sources.scratch import staged
from idcohort.sources.store import Store
from idcohort.streaming.runner import start

_DAILY_COUNTS_SCHEMA = (
    "src string, dt date, records long, active_members long, price_sum decimal(20,4)"
)
_LAST_SEEN_SCHEMA = "did string, records long, first_ts timestamp_ntz, last_ts timestamp_ntz, last_src string"


class DailyCounts:
    """Sampled record count, distinct active members and spend per source and day.

    The table is partitioned by day. An exact distinct count requires the member IDs, so each batch
    writes its totals per member and day to a state table. Only the days in the batch are then
    re-aggregated from that table. Both writes overwrite partitions, so batches are idempotent.
    """

    def __init__(self, cohorts: DataFrame, path: str) -> None:
        spark = cohorts.sparkSession
        self._cohorts = cohorts
        self._calendar = CohortCalendar(cohorts, "did")
        self._schema = StructType.fromDDL(_DAILY_COUNTS_SCHEMA)
        self._table = Store(spark, path, ("dt",))
        self._member_days = Store(spark, join_path(path, "_members"), ("dt", "batch"))

    def start(
        self, events: DataFrame, progress_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that updates the table."""
        # Project up front because Spark cannot prune columns across foreachBatch.
        projected_df = events.select("did", "src", "dt", "price")
        return start(
            projected_df.writeStream.foreachBatch(self.process), progress_path, interval
        )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._table.read(self._schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the days present in a micro-batch, reading only the cohorts for those days."""
        cohort_dates_df = self._calendar.with_cohort_in_force(
            batch_df.select("src", "dt").distinct()
        )
        with staged(cohort_dates_df, "batch-days") as staged_df:
            # There is only one row per source and day, so coalesce to group without a shuffle.
            days_df = staged_df.coalesce(1)
            member_totals_df = self._roster_of(days_df).summarize(
                choose_join_strategy(days_df)(
                    batch_df, days_df, ["src", "dt"], "inner"
                ),
                count("*").alias("records"),
                F.sum("price").alias("price_sum"),
                lit(batch_id).cast("bigint").alias("batch"),
                by=["dt"],
            )
            self._member_days.write(member_totals_df, "replace")
            changed_days = [
                day
                for day in self._table.partitions_of(days_df)
                if exists(
                    batch_df.sparkSession, self._member_days.folder((*day, batch_id))
                )
            ]
        counts_df = (
            self._member_days.read(member_totals_df.schema, changed_days)
            .groupBy("src", "dt")
            .agg(
                F.sum("records").alias("records"),
                count_distinct("did").alias("active_members"),
                F.sum("price_sum").alias("price_sum"),
            )
        )
        self._table.write(counts_df.to(self._schema), "replace", max_files=1)

    def _roster_of(self, days_df: DataFrame) -> IdLookup:
        """Build a member lookup for the cohorts in effect on the given days.

        Their size is computed only if the full cohort table is too large to broadcast.
        """
        cohorts = filter_referenced_cohorts(days_df, self._cohorts)
        size = self._calendar.size
        if not size.fits_broadcast(cohorts.sparkSession):
            members_df = select_cohort_rows(cohorts).dropna()
            size = TableSize(*members_df.agg(*size_aggregates(members_df)).first())
        return build_member_roster(cohorts, size=size)


class LastSeen:
    """Event count, first and last timestamps, and most recent source for each sampled ID.

    Each batch writes only its own IDs, keyed by batch ID, so retries are not double-counted.
    """

    def __init__(self, cohorts: DataFrame, path: str) -> None:
        self._roster = IdLookup(cohorts)
        schema = StructType.fromDDL(_LAST_SEEN_SCHEMA)
        self.table = MergeOnReadTable(
            cohorts.sparkSession, path, schema, _merge_last_seen
        )

    def start(
        self, events: DataFrame, progress_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that updates the table."""
        return start(
            events.writeStream.foreachBatch(self.process), progress_path, interval
        )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate a micro-batch of events and upsert the result by ID."""
        updates_df = self._roster.summarize(
            batch_df.dropna(subset="ts"),
            count("*").alias("records"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            by=[col("src").alias("last_src")],
        )
        self.table.upsert(updates_df, batch_id)


def _merge_last_seen(sightings: DataFrame) -> DataFrame:
    """Aggregate to one row per ID, breaking ties on ``last_ts`` by the smallest source."""
    latest_first = lit("1970-01-01").cast("timestamp_ntz") - col("last_ts")
    return sightings.groupBy("did").agg(
        F.sum("records").alias("records"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min(struct(latest_first, "last_src"))["last_src"].alias("last_src"),
    )
