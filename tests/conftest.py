"""Shared fixtures, including the local Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from idcohort import Store
from idcohort.operators.joins import BROADCAST_BYTES_CONF
from tests.helpers import SimulatedCrash
from tests.odd_tables import generate_edge_case_rows, write_tables

_JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session tuned for a large number of tiny jobs."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.driver.extraJavaOptions", _JAVA_OPTIONS)
        .config("spark.driver.memory", "4g")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "8k")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Provide a factory for DataFrames from tuples, defaulting to the event and cohort columns."""

    def create_df(
        rows: list[tuple], ddl: str = "did string, src string, dt date"
    ) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session options for the duration of a test."""
    original_conf = {}

    def set_options(options: dict[str, object]) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable broadcast joins so that every join is planned as if both sides were large."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_BYTES_CONF: 0})


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request) -> None:
    """Run a test with and without broadcast joins."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def rows_read(spark):
    """Provide a helper that runs a function and counts the rows its tasks read from files."""
    jvm_context = spark.sparkContext._jsc.sc()

    def count_input_records(func: Callable[[], object]) -> int:
        first_job_id = jvm_context.dagScheduler().nextJobId()
        func()
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        status_store = jvm_context.statusStore()
        jobs = map(
            tracker.getJobInfo,
            range(first_job_id, jvm_context.dagScheduler().nextJobId()),
        )
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        executed_stage_ids = [
            stage.stageId for stage in stages if stage and stage.numCompletedTasks
        ]
        return sum(
            status_store.lastStageAttempt(stage_id).inputRecords()
            for stage_id in executed_stage_ids
        )

    return count_input_records


@pytest.fixture
def stop_during_swap():
    """Provide a patch that crashes a write after deleting old rows but before adding new ones."""
    original_write = Store.write

    def truncate_and_crash(store: Store, df: DataFrame, *_, **__) -> None:
        original_write(store, df.limit(0), "replace", covers=df)
        raise SimulatedCrash

    return partial(patch.object, Store, "write", truncate_and_crash)


@pytest.fixture(scope="session")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)
