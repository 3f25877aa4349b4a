"""A merge-on-read Parquet table whose upsert cost scales with the batch size."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from idcohort.sources.events import empty_dataframe
from idcohort.sources.files import (
    ManagedFolder,
    join_path,
    list_names,
    read_text,
    write_text,
)


class _TableState(NamedTuple):
    upserts: int
    last_batch: int
    folders: list[str]


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table of ``schema`` rows, reduced to one per key by an associative ``merge`` function.

    Each upsert writes a new folder and leaves existing files unchanged. Compaction is tiered: every
    ``fan_in``-th upsert also merges the folders written since the last compaction, every
    ``fan_in``-th compaction does the same one level up, and so on. Write and read amplification
    are therefore logarithmic in the number of upserts. Omit ``merge`` if each key arrives once.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 8

    def read(self) -> DataFrame:
        """Return the current merged rows, or an empty DataFrame before the first upsert."""
        return self._merged(self._rows_in(self._state().folders))

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows atomically. Skip a ``batch_id`` at or below the last committed one."""
        state = self._state()
        if batch_id is not None and batch_id <= state.last_batch:
            return
        version = state.upserts + 1
        num_retained = len(state.folders)
        interval = self.fan_in
        while version % interval == 0:
            num_retained = num_retained - (self.fan_in - 1)
            interval = interval * self.fan_in
        merged = self._merged(
            self._rows_in(state.folders[num_retained:]).unionByName(rows)
        )
        folder = ManagedFolder(self.spark, self.path, f"upsert-{version}").path
        merged.write.mode("append").parquet(folder)

        last_batch = state.last_batch if batch_id is None else batch_id
        folders = [*state.folders[:num_retained], folder.rpartition("/")[2]]
        write_text(
            self.spark,
            self._marker(version),
            json.dumps([version, last_batch, folders]),
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted folders, which are safe to delete between upserts."""
        unused = set(list_names(self.spark, self.path)) - set(self._state().folders)
        return [join_path(self.path, name) for name in sorted(unused)]

    def _state(self) -> _TableState:
        """Load the latest valid state. Two state files alternate to tolerate a partial write."""
        states = [_TableState(0, -1, [])]
        for slot in (0, 1):
            state_json = read_text(self.spark, self._marker(slot))
            with suppress(json.JSONDecodeError):
                states.append(_TableState(*json.loads(state_json or "")))
        return max(states)

    def _marker(self, version: int) -> str:
        return join_path(self.path, f"_state-{version % 2}")

    def _rows_in(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        paths = [join_path(self.path, name) for name in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return (self.merge(rows) if self.merge else rows).to(self.schema)
