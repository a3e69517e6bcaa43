"""Skew-tolerant joins and top-1 selections that stay parallel on hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, length, lit, sequence

MAX_BIGINT = 2**63 - 1
COPIES_PER_CHUNK = 20_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null keys form one group.

    Spark plans this filter as a window group limit on both sides of the shuffle, so a hot key
    shuffles only one row per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. A plain join against an
    aggregate meets neither condition. A null-safe join gets its own partitioning, which costs one
    extra shuffle of the aggregated side but lets any hot key be split, including null.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not nulls_match:
        lookup_df = lookup_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt: str
) -> DataFrame:
    """Perform a left :func:`lookup_join` on a string key that is null in many rows.

    Null-key rows match nothing, so they are distributed by the ``salt`` column to avoid skew.
    """
    condition = F.expr(
        f"coalesce({key}, string({salt})) <=> _lookup_key AND {key} IS NOT NULL"
    )
    joined = df.join(lookup_df.withColumnRenamed(key, "_lookup_key"), condition, "left")
    return joined.drop("_lookup_key")


def anti_join(df: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``exclude_df``. Rows with a null key are always kept."""
    return df.join(exclude_df.select(key).distinct(), key, "left_anti")


def join_ranges(
    df: DataFrame,
    value: Column,
    ranges: DataFrame,
    low: Column,
    high: Column | None = None,
) -> DataFrame:
    """Join each row to the ranges where ``low <= value <= high``. All three must be integers.

    Each range is exploded into one bucket per bit length it spans, at most 63. This turns the
    range join into an equi-join, which Spark can broadcast or shuffle depending on input size.
    """
    high = lit(MAX_BIGINT) if high is None else high
    bucketed = ranges.withColumn(
        "_band", explode(sequence(_bit_length(low), _bit_length(high)))
    )
    in_range = (_bit_length(value) == col("_band")) & value.between(low, high)
    return df.join(bucketed, in_range).drop("_band")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, which must be at least 1, and drop that column.

    Large counts are first split into chunks so that they are exploded across multiple tasks.
    """
    chunk_starts = F.expr(f"explode(sequence(1L, {count_col}, {COPIES_PER_CHUNK}L))")
    copy_index = F.expr(
        f"explode(sequence(_start, least(_start + {COPIES_PER_CHUNK} - 1, {count_col})))"
    )
    chunks = df.withColumn("_start", chunk_starts).repartition(*df.columns, "_start")
    return chunks.withColumn("_copy", copy_index).drop("_start", "_copy", count_col)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row when selected and then filtered.

    The optimizer inlines a plain projection into downstream filters, which would parse every order
    several times. A single-row generator acts as an optimization barrier.
    """
    return explode(array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _bit_length(number: Column) -> Column:
    return length(F.bin(greatest(number, lit(0))))
