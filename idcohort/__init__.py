"""Sample reproducible cohorts of IDs from large event stores and track them daily."""

from idcohort.operators.extraction import extract_history, extract_records, keep_members
from idcohort.operators.sampling import sample_ids, sample_records, sample_weekly
from idcohort.params import DateRange, Draw
from idcohort.plans.job import CohortJob
from idcohort.plans.two_window import run_two_window
from idcohort.sources.events import read_events, read_source_folder
from idcohort.sources.store import Store

__all__ = [
    "CohortJob",
    "DateRange",
    "Draw",
    "Store",
    "extract_history",
    "extract_records",
    "keep_members",
    "read_events",
    "read_source_folder",
    "run_two_window",
    "sample_ids",
    "sample_records",
    "sample_weekly",
]
