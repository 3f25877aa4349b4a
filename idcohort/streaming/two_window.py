"""Streaming two-window sampling, where a record can arrive before the event qualifying its ID."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from idcohort.functions.dates import in_date_range
from idcohort.functions.draw import is_sampled
from idcohort.operators.joins import JoinStrategy, choose_join_strategy
from idcohort.params import (
    DEFAULT_FRACTION,
    DEFAULT_ID_COL,
    DEFAULT_SEED,
    DateRange,
    check_fraction,
    check_positive,
)
from idcohort.sources.files import join_path, read_text, write_text
from idcohort.sources.merging_table import MergeOnReadTable
from idcohort.sources.scratch import staged
from idcohort.sources.store import Partition, Store
from idcohort.streaming.runner import start

# Partition paths do not distinguish an empty source from a null one, so each record stores a flag.
_EMPTY_SOURCE_COL = "_empty_src"


@dataclass(frozen=True)
class TwoWindowStream:
    """Writes the records in ``record_window`` whose ID is sampled and appears in ``id_window``.

    Sampling depends only on the ID, so rows of unsampled IDs are dropped on arrival. A sampled ID's
    records are buffered in one of ``buckets`` hash buckets until the ID appears in ``id_window``.
    An index of buffered IDs identifies the partitions that contain newly qualified IDs, and only
    those are read. They are then marked inactive and their remaining rows are rewritten under the
    current batch, so emitted records are never scanned again.

    The output is partitioned by ``src``, ``dt`` and ``batch``. Each batch reads the state written
    by earlier batches and overwrites its own partitions, so it is idempotent.
    """

    record_path: str
    id_window: DateRange
    record_window: DateRange
    fraction: float = DEFAULT_FRACTION
    seed: int = DEFAULT_SEED
    id_col: str = DEFAULT_ID_COL
    buckets: int = 16

    def __post_init__(self) -> None:
        check_fraction(self.fraction)
        check_positive("buckets", self.buckets)

    def start(
        self, events: DataFrame, progress_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. See ``runner.start`` for ``interval``."""
        in_windows = in_date_range(self.id_window) | in_date_range(self.record_window)
        sampled_df = events.filter(
            in_windows & is_sampled(self.id_col, self.fraction, self.seed)
        )
        return start(
            sampled_df.writeStream.foreachBatch(self.process), progress_path, interval
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the output using the event schema. Filters on source and day prune partitions."""
        stored_schema = StructType(
            [*schema, StructField(_EMPTY_SOURCE_COL, BooleanType())]
        )
        stored_df = self._records(spark).read(stored_schema)
        no_source_df = stored_df.filter(isnull("src")).withColumn(
            "src", when(col(_EMPTY_SOURCE_COL), "")
        )
        return (
            stored_df.filter(isnotnull("src"))
            .union(no_source_df)
            .drop(_EMPTY_SOURCE_COL)
        )

    def process(self, sampled_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch that has already been filtered to sampled IDs."""
        join_key = [self.id_col]
        id_path = join_path(self.record_path, "_qualified")
        with staged(
            sampled_df.withColumn("batch", lit(batch_id).cast("long")), "drawn-rows"
        ) as batch_df:
            ids_df = batch_df.select(*join_key, "batch").distinct()
            join = choose_join_strategy(ids_df)
            qualified_table = MergeOnReadTable(
                batch_df.sparkSession, id_path, ids_df.schema
            )
            previous_ids_df = qualified_table.read().filter(col("batch") < batch_id)
            window_ids_df = batch_df.filter(in_date_range(self.id_window)).select(
                ids_df.columns
            )
            combined_df = join(
                previous_ids_df, ids_df.select(join_key), join_key, "left_semi"
            ).union(window_ids_df)
            first_seen_df = combined_df.groupBy(join_key).agg(
                F.min("batch").alias("batch")
            )
            with staged(first_seen_df, "qualified-ids") as qualified_df:
                new_ids_df = qualified_df.filter(col("batch") == batch_id)
                if has_new_ids := not new_ids_df.isEmpty():
                    qualified_table.upsert(new_ids_df, batch_id)
                self._release(
                    batch_df, qualified_df.select(join_key), join, batch_id, has_new_ids
                )

    def _release(
        self,
        batch_df: DataFrame,
        qualified_df: DataFrame,
        join: JoinStrategy,
        batch_id: int,
        has_new_ids: bool,
    ) -> None:
        """Write the incoming and buffered records of the batch's qualified IDs; buffer the rest."""
        spark = batch_df.sparkSession
        join_key = [self.id_col]
        buffer = self._side_table(spark, "_waiting", "_bucket")
        index = self._side_table(spark, "_waiting_ids")
        bucket = pmod(xxhash64(self.id_col), lit(self.buckets))
        incoming_df = batch_df.filter(in_date_range(self.record_window)).withColumn(
            "_bucket", bucket
        )
        index_schema = incoming_df.select(*join_key, "batch", "_bucket").schema

        active_partitions = self._live_folders(spark, batch_id)
        index_df = index.read(
            index_schema,
            {partition[:1] for partition in active_partitions if has_new_ids},
        )
        matched_partitions = active_partitions.intersection(
            buffer.partitions_of(join(index_df, qualified_df, join_key, "left_semi"))
        )
        buffered_df = buffer.read(incoming_df.schema, matched_partitions).withColumn(
            "batch", lit(batch_id)
        )
        pending_df = incoming_df.unionByName(buffered_df)

        output_df = join(pending_df, qualified_df, join_key, "left_semi").drop(
            "_bucket"
        )
        self._records(spark).write(
            output_df.withColumn(_EMPTY_SOURCE_COL, col("src") == ""), "replace"
        )
        active_partitions -= matched_partitions
        if buffer.write(
            join(pending_df, qualified_df, join_key, "left_anti"), "replace"
        ):
            remaining_df = buffer.read(index_schema, [(batch_id,)])
            index.write(remaining_df.distinct(), "replace")
            active_partitions.update(buffer.partitions_of(remaining_df))
        write_text(spark, self._marker(batch_id), json.dumps(sorted(active_partitions)))

    def _live_folders(self, spark: SparkSession, batch_id: int) -> set[Partition]:
        """Return the buffer partitions that are still active at the start of this batch."""
        manifests = (
            read_text(spark, self._marker(previous_id))
            for previous_id in reversed(range(batch_id))
        )
        return set(map(tuple, json.loads(next(filter(None, manifests), "[]"))))

    def _marker(self, batch_id: int) -> str:
        return join_path(self.record_path, "_live", str(batch_id))

    def _records(self, spark: SparkSession) -> Store:
        return Store(spark, self.record_path, ("src", "dt", "batch"))

    def _side_table(
        self, spark: SparkSession, name: str, *subpartition_cols: str
    ) -> Store:
        return Store(
            spark, join_path(self.record_path, name), ("batch", *subpartition_cols)
        )
