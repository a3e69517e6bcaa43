"""Skew-tolerant running totals, row numbers, previous rows and medians over groups of any size.

A plain window processes each group in a single task. Here the rows are first range-partitioned by
key and sort order, so a large group spans many partitions. Each partition is computed independently
and then adjusted by the group's carry-over from earlier partitions. Only the first group in a
partition can have a carry-over, so there is at most one such row per partition, which makes the
carry-over safe to broadcast.

``order_by`` must uniquely identify the rows within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.window import WindowSpec

from vouchline.functions.amounts import zero_if_null, total
from vouchline.operators.relational import lookup_join
from vouchline.sources.scratch import materialize

_RANGE_ID = "_slice"


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column per amount with its cumulative sum in the group, including the current row."""
    partitioned = _range_partition(df, keys, order_by)
    carry_columns = {name: f"_carried_{name}" for name in amounts}
    preceding_window = _window_across_ranges(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_over = (
        partitioned.groupBy(*keys, _RANGE_ID)
        .agg(*(total(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(
            {
                carry_columns[name]: F.sum(name).over(preceding_window)
                for name in amounts
            }
        )
        .drop(*amounts)
        .dropna(subset=list(carry_columns.values()))
    )
    running_window = _window_within_range(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        name: zero_if_null(F.sum(amount).over(running_window))
        + zero_if_null(carry_columns[name])
        for name, amount in amounts.items()
    }
    return (
        _join_carry_over(partitioned, carry_over, keys)
        .withColumns(sums)
        .drop(_RANGE_ID, *carry_columns.values())
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add the 1-based row number within each group as ``output_col``."""
    return with_running_totals(df, keys, order_by, {output_col: lit(1)})


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order_by`` and ``columns`` values.

    Rows are sorted in ascending order. The struct is null for the first row of each group.
    """
    partitioned = _range_partition(df, keys, order_by)
    row_struct = struct(*order_by, *columns)
    carry_over = (
        partitioned.groupBy(*keys, _RANGE_ID)
        .agg(F.max(row_struct).alias("last"))
        .select(
            *keys,
            _RANGE_ID,
            lag("last").over(_window_across_ranges(keys)).alias("_carried"),
        )
        .dropna(subset="_carried")
    )
    previous = coalesce(
        lag(row_struct).over(_window_within_range(keys, order_by)), "_carried"
    )
    lagged = _join_carry_over(partitioned, carry_over, keys).withColumn(
        "previous", previous
    )
    return lagged.drop(_RANGE_ID, "_carried")


def compute_lower_medians(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` from a histogram of distinct values and their counts.

    If there are two middle values, the lower one is returned.
    """
    cumulative = with_running_totals(
        histogram, keys, [value_col], {"_up_to": col(count_col)}
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum(count_col).alias("_size"))
    upper_half = lookup_join(
        cumulative, group_sizes, keys, "inner", nulls_match=True
    ).filter("2 * _up_to >= _size")
    return upper_half.groupBy(*keys).agg(F.min(value_col).alias("median"))


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and materialize them with their partition ID.

    Range boundaries are sampled, so they must be computed only once.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(_RANGE_ID, spark_partition_id()))


def _window_across_ranges(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_RANGE_ID)


def _window_within_range(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*keys, _RANGE_ID).orderBy(*order_by)


def _join_carry_over(
    partitioned: DataFrame, carry_over: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return lookup_join(
        partitioned, broadcast(carry_over), [*keys, _RANGE_ID], nulls_match=True
    )
