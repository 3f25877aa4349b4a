"""Predefined estimation queries on the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idcohort.dataset import Dataset
from idcohort.estimates import bootstrap, raking, sketches, totals
from idcohort.functions.device_ids import rejection_reason


def daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily totals from a 5% ID sample and return them with the actual totals."""
    return totals.estimate_daily_totals(Dataset(spark, sf_dir).events)


def required_fractions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of valid IDs needed for a 5% standard error per source and week."""
    valid_events = Dataset(spark, sf_dir).events.filter(
        rejection_reason("did").isNull()
    )
    return totals.compute_required_fractions(valid_events, relative_error=0.05)


def mean_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the mean price per source and market from a 5% ID sample."""
    return totals.mean_price(Dataset(spark, sf_dir).events, by=("src", "market"))


def median_price_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median price per source from a 5% ID sample, with a 95% confidence interval."""
    return bootstrap.bootstrap_median_price_ci(Dataset(spark, sf_dir).events)


def raking_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weights that calibrate each cohort to its population by device type and market."""
    dataset = Dataset(spark, sf_dir)
    return raking.compute_raking_weights(
        dataset.events, dataset.cohorts, margins=("device_type", "market")
    )


def population_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct IDs per source from stored daily sketches."""
    dataset = Dataset(spark, sf_dir)
    daily_sketches = sketches.build_daily_id_sketches(dataset.events)
    store = dataset.new_store("sketches", ())
    store.write(daily_sketches)
    return sketches.estimate_population_sizes(store.read(daily_sketches.schema))


def source_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate ID overlap to check whether one source's cohort can be a proxy for another's."""
    return sketches.estimate_source_overlap(Dataset(spark, sf_dir).events)


def records_per_id_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of records per ID, which indicate how skewed an ID sample will be."""
    return sketches.estimate_records_per_id_quantiles(Dataset(spark, sf_dir).events)


def heavy_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find IDs with at least 1% of a source's records, before they are sampled into a cohort."""
    return sketches.find_heavy_hitters(Dataset(spark, sf_dir).events)
