"""A table of every ID ever sampled, updated incrementally as cohorts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    collect_set,
    count,
    explode,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from idcohort.params import DEFAULT_ID_COL
from idcohort.sources.files import exists, join_path, write_text
from idcohort.sources.merging_table import MergeOnReadTable

_DEVICE_ID_FIELD = StructField(DEFAULT_ID_COL, StringType())


class MemberRegistry:
    """A registry with one row per source and ID, holding the set of its cohort dates.

    It stores a set rather than a counter because set union makes loads idempotent and
    order-independent. Each set has at most one entry per calendar day.
    """

    def __init__(
        self, spark: SparkSession, path: str, id_field: StructField = _DEVICE_ID_FIELD
    ) -> None:
        self._id_col = id_field.name
        schema = StructType().add("src", StringType()).add(id_field)
        schema = schema.add("cohort_dates", ArrayType(DateType()))
        self.table = MergeOnReadTable(spark, path, schema, self._unite)

    def load(self, cohorts: DataFrame) -> None:
        """Upsert the members of ``cohorts`` into the registry.

        Cost scales with batch size, not registry size. Replays are detected by checksum and skipped.
        """
        members = cohorts.select("src", self._id_col, "dt").dropna()
        checksum_expr = F.sum(xxhash64(*members.columns).cast("decimal(38,0)"))
        row_count, checksum = members.agg(count("*"), checksum_expr).first()
        spark = self.table.spark
        marker_path = join_path(self.table.path, "_loads", f"{row_count}_{checksum}")
        if row_count and not exists(spark, marker_path):
            self.table.upsert(
                members.withColumn("cohort_dates", array("dt")).drop("dt")
            )
            write_text(spark, marker_path, "")

    def read(self) -> DataFrame:
        """Return each source and ID with its ``first_dt``, ``last_dt`` and number of ``cohorts``."""
        return self.table.read().select(
            "src",
            self._id_col,
            array_min("cohort_dates").alias("first_dt"),
            array_max("cohort_dates").alias("last_dt"),
            size("cohort_dates").cast("bigint").alias("cohorts"),
        )

    def _unite(self, df: DataFrame) -> DataFrame:
        dates_by_member = df.withColumn("dt", explode("cohort_dates")).groupBy(
            "src", self._id_col
        )
        return dates_by_member.agg(collect_set("dt").alias("cohort_dates"))
