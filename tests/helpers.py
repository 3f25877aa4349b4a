"""Pure-Python reference implementations of library logic, and helpers for inspecting results."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import date
from hashlib import md5
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def sept(day: int) -> date:
    return date(2018, 9, day)


def md5_key(*parts: object) -> str:
    return md5("|".join(map(str, parts)).encode()).hexdigest()


def drawn(fraction: float, *parts: object) -> bool:
    return int(md5_key(*parts)[:8], 16) < int(fraction * 2**32)


def row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def distinct_values(df: DataFrame, column: str = "did") -> set:
    return {row[0] for row in df.select(column).collect()}


def list_data_files(path: Path | str) -> set[Path]:
    """Return the Parquet files under ``path``, excluding hidden paths that readers skip."""
    files = Path(path).rglob("*.parquet")
    return {
        f for f in files if not any(p[0] in "_." for p in f.relative_to(path).parts)
    }


def capture_stdout(func: Callable, *args: object) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        func(*args)
    return stdout.getvalue()


def explain_plan(df: DataFrame) -> str:
    return capture_stdout(df.explain, "formatted")


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
