"""Predefined report queries on the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idcohort.dataset import DAY, NEXT_WEEK, WEEK, Dataset
from idcohort.reports import cohort_health, deliveries, draws, follow_up, sessions


def id_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, placeholder, misformatted and invalid IDs per delivery; all bias a cohort."""
    return deliveries.id_quality_by_delivery(Dataset(spark, sf_dir).events)


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily extraction completeness at delays of up to a week, to guide scheduling."""
    data = Dataset(spark, sf_dir)
    return deliveries.late_arrivals(data.events, data.cohorts)


def run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count input and output rows and IDs per source for the standard weekly and daily runs."""
    return draws.run_metrics(Dataset(spark, sf_dir).events, WEEK, DAY)


def fraction_ladder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report cohort size and next week's volume at five fractions, to size a sample in advance."""
    events = Dataset(spark, sf_dir).events
    return draws.fraction_ladder(events, WEEK, NEXT_WEEK, percents=(1, 5, 10, 20, 100))


def seed_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the share of records sampled by twenty seeds, to assess sampling variance."""
    return draws.seed_sensitivity(Dataset(spark, sf_dir).events, seeds=range(1, 21))


def sampling_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each stored cohort's actual sampling rate and members missing from its population."""
    data = Dataset(spark, sf_dir)
    return cohort_health.sampling_rates(data.events, data.cohorts)


def coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date ranges that have no recent cohort because weekly runs were missed."""
    data = Dataset(spark, sf_dir)
    return cohort_health.coverage_gaps(data.events, data.cohorts)


def turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each stored cohort with the previous cohort of the same source."""
    return cohort_health.turnover(Dataset(spark, sf_dir).cohorts)


def representativeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare cohort and source record distributions by device type, market and app."""
    data = Dataset(spark, sf_dir)
    attributes = ("device_type", "market", "app_id")
    return cohort_health.representativeness(data.events, data.cohorts, attributes)


def retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each cohort's retention over four weeks, to decide how often to resample."""
    data = Dataset(spark, sf_dir)
    return follow_up.retention(data.events, data.cohorts)


def cross_source_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the share of each cohort seen in each source, to evaluate cross-source extraction."""
    data = Dataset(spark, sf_dir)
    return follow_up.cross_source_reach(data.events, data.cohorts)


def member_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each member's records, active days, spend and top app in the week after sampling."""
    data = Dataset(spark, sf_dir)
    return follow_up.member_activity(data.events, data.cohorts)


def heavy_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cohort's top ten members by extracted record count."""
    data = Dataset(spark, sf_dir)
    return follow_up.heavy_members(data.events, data.cohorts)


def member_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each sampled device's full history, splitting at gaps of over 30 minutes."""
    data = Dataset(spark, sf_dir)
    return sessions.member_sessions(data.events, data.cohorts)
