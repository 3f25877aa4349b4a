"""Filter events by cohort membership, for cohorts of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from idcohort.operators.bloom import WORD_BYTES, BloomFilter
from idcohort.operators.joins import (
    TableSize,
    broadcast_join,
    get_broadcast_limit,
    fits_broadcast,
    salted_join,
)
from idcohort.params import DEFAULT_ID_COL

# Keys per Bloom filter word: the sizing target, and the load at which false positives reach 20%.
_TARGET_FILTER_HEADROOM = 4
_FILTER_SATURATION_THRESHOLD = 16

_MIN_FILTER_WORD_LIMIT = 1024


class IdLookup:
    """Membership lookup over a table of IDs, sized once. Duplicate and null IDs are ignored.

    A small lookup table is broadcast, so non-matching events are never shuffled. For a large one, a
    Bloom filter within the broadcast limit drops nearly all of them during the scan, and an exact
    join removes the false positives.

    ``also_by`` lists additional join keys that must match between an event and a lookup row.
    Pass a known upper bound as ``size`` to avoid measuring the lookup table again.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        id_col: str = DEFAULT_ID_COL,
        *,
        also_by: Sequence[str] = (),
        size: TableSize | None = None,
    ) -> None:
        self._keys = [id_col, *also_by]
        self._listed = lookup_df.select(self._keys).dropna()
        can_broadcast = (
            size.fits_broadcast(lookup_df.sparkSession)
            if size
            else fits_broadcast(self._listed)
        )
        self._filter = (
            None if can_broadcast else _build_bloom_filter(self._listed, id_col, size)
        )

    def keep(self, events: DataFrame) -> DataFrame:
        """Return the events that match the lookup table, unchanged."""
        if self._filter is None:
            return broadcast_join(events, self._listed, self._keys, "left_semi")
        prefiltered = self._filter.screen(events)
        return salted_join(
            prefiltered, self._listed.distinct(), self._keys, "left_semi"
        )

    def screen(self, events: DataFrame) -> DataFrame:
        """Prefilter events without a shuffle. A large lookup table may yield false positives."""
        return (
            self.keep(events) if self._filter is None else self._filter.screen(events)
        )

    def confirm(self, results: DataFrame) -> DataFrame:
        """Remove false positives from per-ID results computed on the output of ``screen``."""
        if self._filter is None:
            return results
        return results.join(self._listed, self._keys, "left_semi")

    def summarize(
        self, events: DataFrame, *aggregates: Column, by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Aggregate matching events, grouped by ID, ``also_by`` and ``by``.

        A large lookup table is joined after aggregation, when even hot keys have few rows left.
        """
        if self._filter is None:
            return self.keep(events).groupBy(*self._keys, *by).agg(*aggregates)
        aggregated = (
            self._filter.screen(events).groupBy(*self._keys, *by).agg(*aggregates)
        )
        return aggregated.join(self._listed.distinct(), self._keys, "left_semi")


def _build_bloom_filter(
    lookup_df: DataFrame, id_col: str, size: TableSize | None
) -> BloomFilter:
    """Build a Bloom filter on the full join key, or on the ID alone if that would saturate it."""
    row_count = size.rows if size else lookup_df.count()
    max_words = max(
        get_broadcast_limit(lookup_df.sparkSession) // WORD_BYTES,
        _MIN_FILTER_WORD_LIMIT,
    )
    num_words = min(row_count // _TARGET_FILTER_HEADROOM + 1, max_words)
    return BloomFilter(
        (
            lookup_df
            if row_count <= _FILTER_SATURATION_THRESHOLD * num_words
            else lookup_df.select(id_col)
        ),
        num_words,
    )
