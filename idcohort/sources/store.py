"""Partitioned Parquet stores, used for tables such as cohorts and sampled records."""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType, StructType

from idcohort.functions.spread import get_shuffle_partitions, slot
from idcohort.params import WriteMode, check_mode, check_positive
from idcohort.sources.events import key_schema, empty_dataframe, read_events
from idcohort.sources.files import exists, join_path, list_names, partition_name
from idcohort.sources.saved_copies import require_no_pending_rewrites

Partition = tuple
"""Partition values that identify one directory of a store, in partition column order."""

# Maximum number of tasks that may write a partition smaller than the advisory size.
_TASKS_PER_LARGE_PARTITION = 16

# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def repartition_by_size(df: DataFrame, partition_by: Iterable[str]) -> DataFrame:
    """Rebalance ``df`` for a partitioned write so each task gets roughly the advisory size.

    Spark splits skewed partitions by compressed size only, and many identical rows compress to
    almost nothing. Each partition is therefore salted first, and Spark coalesces the small splits.
    """
    salted_df = df.withColumn("_slot", slot(_TASKS_PER_LARGE_PARTITION))
    return salted_df.hint("rebalance", *partition_by, "_slot").drop("_slot")


@dataclass(frozen=True)
class Store:
    """A Parquet directory partitioned by the ``partition_by`` columns.

    Partition paths do not distinguish empty strings from nulls: both are read back as null.
    Concurrent writers are not supported. If ``guarded`` is set, reads and writes fail while a
    rewrite is pending.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ("src", "dt")
    guarded: bool = True

    def folder(self, partition: Partition) -> str:
        """Return a partition's path, or a parent directory if only leading values are given."""
        return join_path(self.path, *map(partition_name, self.partition_by, partition))

    def sources(self) -> list[str]:
        """List the sources that have a top-level partition directory."""
        names = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("src=")
        ]
        return [unquote(name.removeprefix("src=")) for name in names]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``, cast to strings."""
        partition_cols = [col(column).cast("string") for column in self.partition_by]
        return [tuple(row) for row in df.select(partition_cols).distinct().collect()]

    def read(
        self, schema: StructType, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the whole store, or list and read only the given partitions.

        ``schema`` sets the partition column types and the column order, and allows a missing or
        empty store to be read as an empty DataFrame.
        """
        self._guard()
        reader, paths = self.spark.read.schema(schema), [self.path]
        if partitions is not None:
            reader = reader.option("basePath", self.path)
            paths = sorted({self.folder(partition) for partition in partitions})
        existing_paths = [path for path in paths if exists(self.spark, path)]
        if not existing_paths:
            return empty_dataframe(self.spark, schema)
        return reader.parquet(*existing_paths).to(schema.toNullable())

    def read_all(self, id_col: str) -> DataFrame:
        """Read a store partitioned by source and day, merging the schemas of all its files."""
        if self.sources():
            return read_events(self.spark, self.path, id_col=id_col, mergeSchema="true")
        if list_names(self.spark, self.path):
            raise ValueError(f"{self.path} is not a store with folders by src and dt")
        return self.read(key_schema(id_col, StringType()), partitions=[])

    def count_rows(self, schema: StructType) -> DataFrame:
        """Return the row ``count`` of each non-empty partition, using Parquet footer metadata.

        See ``read`` for ``schema``. The pushdown settings are applied to a copy of the session so
        they do not affect other queries.
        """
        session = self.spark.newSession()
        for key, value in (self.spark.conf.getAll | _AGGREGATE_PUSHDOWN_CONF).items():
            if session.conf.get(key, None) != value:
                session.conf.set(key, value)
        return (
            replace(self, spark=session)
            .read(schema)
            .groupBy(*self.partition_by)
            .count()
        )

    def write(
        self,
        df: DataFrame,
        mode: WriteMode = "append",
        *,
        max_files: int | str | None = None,
        few_partitions: bool = False,
        covers: Iterable[Partition] | DataFrame = (),
    ) -> int:
        """Write ``df`` and return the row count observed during the write.

        Args:
            mode: ``append`` keeps all existing data. ``replace`` overwrites only the partitions
                that receive rows, once all new files are complete (dynamic partition overwrite).
            max_files: Maximum number of data files to write per partition. Either a number, or the
                name of a column that holds each partition's limit and is not written. If None,
                Spark splits large partitions and coalesces small ones to its advisory size.
            few_partitions: Whether the data spans too few partitions to keep the cluster busy.
                If so, the number of tasks scales with the data volume, subject to ``max_files``.
            covers: Partitions that a ``replace`` must overwrite, or a DataFrame of rows in them.
                Any that receive no rows are truncated so no stale data from earlier runs remains.
        """
        check_mode(mode)
        self._guard()
        if max_files is None:
            output_df = repartition_by_size(df, self.partition_by)
        else:
            output_df = self._arrange_within_limit(df, max_files, few_partitions)
        files_before = self._files_of(covers) if mode == "replace" else {}

        observation = Observation()
        self._save(
            output_df.observe(observation, count("*").alias("rows")), mode, max_files
        )

        # New files have unique names, so an unchanged listing means the partition got no rows.
        for path, files in files_before.items():
            if files and files == list_names(self.spark, path):
                empty_df = empty_dataframe(
                    self.spark, output_df.drop(*self.partition_by).schema
                )
                empty_df.write.mode("overwrite").parquet(path)
        return observation.get["rows"]

    def _guard(self) -> None:
        if self.guarded:
            require_no_pending_rewrites(self.spark, self.path)

    def _save(
        self, df: DataFrame, mode: WriteMode, max_files: int | str | None
    ) -> None:
        writer = df.write.partitionBy(*self.partition_by)
        if max_files is not None:
            writer = writer.option("maxRecordsPerFile", 0)
        if mode == "replace":
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        else:
            # Appends with the same attempt ID share a staging directory. Use a unique ID to
            # avoid committing files that a killed run left there.
            attempt_id = 1 + secrets.randbelow(2**31 - 1)
            writer = writer.mode("append").option(
                "mapreduce.job.application.attempt.id", attempt_id
            )
        writer.parquet(self.path)

    def _files_of(
        self, partitions: Iterable[Partition] | DataFrame
    ) -> dict[str, list[str]]:
        if isinstance(partitions, DataFrame):
            partitions = self.partitions_of(partitions)
        return {
            path: list_names(self.spark, path) for path in map(self.folder, partitions)
        }

    def _arrange_within_limit(
        self, df: DataFrame, max_files: int | str, few_partitions: bool
    ) -> DataFrame:
        """Spread each partition over at most ``max_files`` tasks, each writing one of its files."""
        has_limit_col = isinstance(max_files, str)
        if not has_limit_col:
            check_positive("max_files", max_files)
        keys = [
            *self.partition_by,
            slot(col(max_files) if has_limit_col else max_files),
        ]
        # Without an explicit count, AQE coalesces small tasks and one writes all partitions serially.
        num_tasks_arg = [] if few_partitions else [get_shuffle_partitions(self.spark)]
        repartitioned_df = df.repartition(*num_tasks_arg, *keys)
        return repartitioned_df.drop(max_files) if has_limit_col else repartitioned_df
