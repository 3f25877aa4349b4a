"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

TEXT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = "key row value result id count number bytes words node guess draw _salt `a.b`".split()


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate a string of random lowercase words."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def edge_case_documents(long_doc_words: int = 200_000) -> list[tuple]:
    """Return document rows that cover edge cases.

    Includes null, empty, blank and very long text; null, duplicate and negative IDs; and a
    duplicate row.
    """
    duplicate_row = (6, random_text("twice", 90))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, "Éa\u00a0ß 東京 \x00 🙂"),
        (5, random_text("long", long_doc_words)),
        duplicate_row,
        duplicate_row,
        (7, random_text("tie", 30)),
        (7, random_text("other tie", 30)),
        (None, random_text("no id", 30)),
        (None, None),
        (-8, "one"),
    ]


def with_clashing_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that must pass through, and stale ``output_cols`` that must be overwritten."""
    return df.withColumns(
        {name.strip("`"): lit("extra") for name in [*CLASHING_COLUMNS, *output_cols]}
    )


def assert_passed_through(result: list, input_rows: list[tuple]) -> None:
    """Assert that the leading columns match ``input_rows`` and the extra columns are preserved."""
    assert Counter(repr(row[: len(input_rows[0])]) for row in result) == Counter(
        map(repr, input_rows)
    )
    assert_extra_columns_preserved(result)


def assert_extra_columns_preserved(result: list) -> None:
    assert len(set(result[0].__fields__)) == len(result[0])
    assert {row[name.strip("`")] for row in result for name in CLASHING_COLUMNS} == {
        "extra"
    }


def brute_force_components(
    items: list, has_edge: Callable[[object, object], bool]
) -> list[set[int]]:
    """Return each item's connected component as a set of indices, by comparing all pairs."""
    components = [{index} for index in range(len(items))]
    for a, b in combinations(range(len(items)), 2):
        if components[a] is not components[b] and has_edge(items[a], items[b]):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
