"""Distributed suffix array and longest common prefix (LCP) construction for numeric sequences.

Suffixes are ranked by prefix doubling with discarding (Dementiev et al., "Better external memory
suffix array construction", 2008). LCP values are derived from the irreducible ones, which sum to
O(n log n) (Karkkainen, Manzini and Puglisi, "Permuted longest-common-prefix array").
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    first,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    zip_with,
)

from idcohort.functions.spread import get_shuffle_partitions
from idcohort.llm.support.frames import checkpoint, add_row_numbers, union_all


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of ``sequences``, whose rows have a unique ``seq`` and non-null ``symbols``.

    Returns one row per suffix with ``seq``, ``pos``, ``rank`` (zero-based), ``part`` (its range
    partition) and ``lcp`` (the length of its common prefix with the previous suffix by rank). A
    suffix sorts before any longer suffix it is a prefix of, and ties are broken by ``seq``.
    """
    positions = sequences.select(
        "*", posexplode("symbols").alias("pos", "symbol")
    ).select(
        "seq",
        "pos",
        (size("symbols") - col("pos")).alias("remaining"),
        get("symbols", col("pos") - 1).alias("before"),
        array("symbol").alias("path"),
    )
    suffixes = positions.withColumn("open", col("remaining") > 1)
    resolved = []
    for level in count():
        suffixes = checkpoint(suffixes, "suffix-names")
        resolved.append(suffixes.filter(~col("open") & (size("path") == level + 1)))
        if suffixes.filter("open").isEmpty():
            break
        suffixes = _double_prefixes(suffixes, width=1 << level)
    ranked = add_row_numbers(union_all(resolved).drop("open"), ["path", "seq"])
    return checkpoint(
        _add_lcp(ranked.withColumnRenamed("number", "rank")), "suffix-array"
    )


def compute_lcp_intervals(suffixes: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Assign each suffix its LCP ``interval`` at each ``depth``.

    An interval contains the suffixes that share their first ``depth`` symbols and is identified by
    its first rank. It may span multiple range partitions, which are scanned independently.
    """
    rows = suffixes.withColumn("depth", explode(lit(sorted(set(depths)))))
    interval_start = when(col("lcp") < col("depth"), col("rank"))
    preceding_window = (
        Window.partitionBy("depth")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # One row per depth and shuffle partition: the interval carried over from earlier partitions.
    carryover = (
        rows.groupBy("depth", "part")
        .agg(F.max(interval_start).alias("last"))
        .select("depth", "part", F.max("last").over(preceding_window).alias("carried"))
    )
    running_window = Window.partitionBy("depth", "part").orderBy("rank")
    interval = coalesce(F.max(interval_start).over(running_window), col("carried"))
    joined = rows.join(broadcast(carryover), ["depth", "part"])
    return joined.select("seq", "pos", "depth", interval.alias("interval"))


def _double_prefixes(suffixes: DataFrame, width: int) -> DataFrame:
    """Derive lexicographic names for prefixes of length ``2 * width`` from those for ``width``.

    ``path`` holds the names assigned to a suffix so far, and paths sort in the same order as their
    prefixes. A suffix is unresolved (``open``) until its name is unique or covers its full length.
    A resolved suffix is retained only while an unresolved one may still look it up.

    Name pairs can be heavily skewed, for example by a common header. Suffixes are therefore salted
    by sequence, and each new name is replicated only to the salts in which its pair occurs.
    """
    sequence_window = Window.partitionBy("seq").orderBy("pos")

    def get_at_offset(offset: int, column: str) -> Column:
        return first(column).over(sequence_window.rangeBetween(offset, offset))

    paired = suffixes.withColumns(
        {
            "head": element_at("path", -1),
            "tail": get_at_offset(width, "path"),
            "needed": get_at_offset(-width, "open"),
        }
    )
    salt = pmod(F.hash("seq"), lit(get_shuffle_partitions(suffixes.sparkSession)))
    unresolved = paired.filter("open").withColumn("salt", salt)
    prefix_names = (
        unresolved.groupBy("head", "tail")
        .agg(F.count("*").alias("bearers"), collect_set("salt").alias("salts"))
        .orderBy("head", "tail")
        .withColumn("name", monotonically_increasing_id())
        .withColumn("salt", explode("salts"))
    )
    is_unresolved = (col("bearers") > 1) & (col("remaining") > 2 * width)
    extended = unresolved.join(prefix_names, ["head", "tail", "salt"]).withColumns(
        {"path": array_append("path", col("name")), "open": is_unresolved}
    )
    retained = paired.filter(~col("open") & col("needed"))
    return extended.select(suffixes.columns).unionByName(
        retained.select(suffixes.columns)
    )


def _add_lcp(ranked: DataFrame) -> DataFrame:
    """Add each suffix's LCP with its predecessor, comparing symbols only for irreducible values.

    An LCP value is reducible if the same symbol precedes both suffixes: their common prefix then
    ends where that of the suffixes starting one position earlier does. Otherwise the paths bound
    the value to within a factor of two, and only the symbols between those bounds are compared.
    """
    predecessor_struct = struct("seq", "pos", "remaining", "before", "path").alias(
        "other"
    )
    predecessors = ranked.select((col("rank") + 1).alias("rank"), predecessor_struct)
    path_matches = zip_with("path", "other.path", lambda left, right: left == right)
    matched_levels = coalesce(
        array_size(F.filter(path_matches, lambda is_match: is_match)), lit(0)
    )
    upper_bound = F.pow(lit(2), matched_levels).cast("long")
    pairs = ranked.join(predecessors, "rank", "left").select(
        "seq",
        "pos",
        "rank",
        "part",
        col("other.seq").alias("other_seq"),
        col("other.pos").alias("other_pos"),
        shiftright(upper_bound, 1).alias("at_least"),
        least(upper_bound - 1, "remaining", "other.remaining").alias("at_most"),
        coalesce(col("before") != col("other.before"), lit(True)).alias("irreducible"),
    )

    def join_symbol(
        probes: DataFrame, seq_col: str, pos_col: str, output_col: str
    ) -> DataFrame:
        symbols = ranked.select("seq", "pos", col("path")[0]).toDF(
            seq_col, pos_col, output_col
        )
        return probes.withColumn(pos_col, col(pos_col) + col("offset")).join(
            symbols, [seq_col, pos_col]
        )

    probe_offsets = sequence("at_least", col("at_most") - 1).cast("array<int>")
    probes = pairs.filter(col("irreducible") & (col("at_least") < col("at_most")))
    probes = join_symbol(
        probes.withColumn("offset", explode(probe_offsets)), "seq", "pos", "own"
    )
    mismatches = (
        join_symbol(probes, "other_seq", "other_pos", "others")
        .filter(col("own") != col("others"))
        .groupBy("rank")
        .agg(F.min("offset").alias("mismatch"))
    )
    prefix_end = when(col("irreducible"), col("pos") + coalesce("mismatch", "at_most"))
    lcp = F.max(prefix_end).over(Window.partitionBy("seq").orderBy("pos")) - col("pos")
    compared = pairs.join(mismatches, "rank", "left")
    return compared.select("seq", "pos", "rank", "part", lcp.alias("lcp"))
