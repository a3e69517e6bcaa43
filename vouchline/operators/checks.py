"""Uniqueness and not-null data quality checks for key columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when

from vouchline.functions.amounts import total_if

KEY_CHECKS = ("unique", "not_null")


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``. Null keys are ignored."""
    return _count_by_key(df.filter(col(key).isNotNull()), key).filter(col("copies") > 1)


def check_not_null(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a null key."""
    return df.filter(col(key).isNull())


def failed_keys(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate keys as ``check_name``, ``key_value`` (a string) and ``copies``."""
    is_null = col(key).isNull()
    return (
        _count_by_key(df, key)
        .filter(is_null | (col("copies") > 1))
        .select(
            when(is_null, "not_null").otherwise("unique").alias("check_name"),
            col(key).cast("string").alias("key_value"),
            "copies",
        )
    )


def count_key_failures(df: DataFrame, key: str) -> DataFrame:
    """Count the failures of both checks in one pass, returning one row with a column per check."""
    return failed_keys(df, key).agg(
        count("key_value").alias("unique"),
        total_if(isnull("key_value"), "copies").alias("not_null"),
    )


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias("copies"))
