"""Source data quality reports: duplicate keys, null keys, orphan rows and arrival lag."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.functions.amounts import total, total_if
from vouchline.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    floor_div,
    micros_between,
    month_index,
    format_month,
    shift_to_utc,
)
from vouchline.operators.checks import check_unique
from vouchline.operators.relational import union_all
from vouchline.operators.sequences import compute_lower_medians
from vouchline.sources.inputs import Sources
from vouchline.sources.scratch import materialize

UNIQUE_KEYS = {
    "tracking_orders": "id",
    "billing_customer": "id",
    "subscription_item": "id",
    "invoice": "id",
    "dim_products": "product",
    "reward_ledger": "pk",
    "reward_ledger_applied": "pk",
}
REQUIRED_COLUMNS = {
    "tracking_orders": ("id", "email", "dt"),
    "billing_customer": ("id", "email"),
    "subscription_history": ("id", "customer_id", "created"),
    "subscription_item": ("subscription_id", "plan_id"),
    "invoice": ("subscription_id",),
    "dim_products": ("product",),
}
# Maps each foreign key name to (referencing column, referenced column).
FOREIGN_KEYS = {
    "history_customer": ("subscription_history.customer_id", "billing_customer.id"),
    "history_item": ("subscription_history.id", "subscription_item.subscription_id"),
    "item_history": ("subscription_item.subscription_id", "subscription_history.id"),
    "item_product": ("subscription_item.plan_id", "dim_products.product"),
    "invoice_history": ("invoice.subscription_id", "subscription_history.id"),
}


def find_duplicate_keys(sources: Sources, unique_keys: Mapping[str, str]) -> DataFrame:
    """Return each table's duplicate key values, cast to string."""
    return union_all(
        check_unique(sources.table(table), key).select(
            lit(table).alias("table_name"),
            col(key).cast("string").alias("key_value"),
            "copies",
        )
        for table, key in unique_keys.items()
    )


def count_missing_values(
    sources: Sources, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the nulls in each table's required columns, scanning each table once."""

    def count_nulls(table: str) -> DataFrame:
        column_stats = [
            struct(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                count_if(col(column).isNull()).alias("null_rows"),
            )
            for column in required_columns[table]
        ]
        counts = sources.table(table).agg(array(*column_stats).alias("counts"))
        return counts.select(inline("counts"))

    status = when(col("null_rows") == 0, "pass").otherwise("fail")
    return union_all(map(count_nulls, required_columns)).withColumn("status", status)


def count_orphans(
    sources: Sources, foreign_keys: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count the orphan rows for each foreign key. Only distinct key values are joined."""

    def value_counts(qualified_column: str) -> DataFrame:
        table, column = qualified_column.split(".")
        return sources.table(table).groupBy(col(column).alias("value")).count()

    def check_foreign_key(name: str) -> DataFrame:
        child_counts, parent_counts = map(value_counts, foreign_keys[name])
        is_orphan = col("value").isNotNull() & col("targets").isNull()
        return child_counts.join(
            parent_counts.toDF("value", "targets"), "value", "left"
        ).agg(
            lit(name).alias("link"),
            total("count").alias("row_count"),
            total_if(col("value").isNull(), "count").alias("null_rows"),
            total_if(is_orphan, "count").alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )

    return union_all(map(check_foreign_key, foreign_keys))


def measure_arrival_lag(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute monthly warehouse arrival lag statistics for orders, subscriptions and items."""
    ordered_at = shift_to_utc(col("dt"), rules.shift_hours)
    records_by_table = {
        "tracking_orders": _earliest_timestamps_by_id(
            sources.orders.withColumn("created", ordered_at)
        ),
        "subscription_history": _earliest_timestamps_by_id(sources.history),
        "subscription_item": sources.items,
    }
    lag_seconds = floor_div(
        micros_between(col("created"), col("synced_at")), MICROS_PER_SECOND
    )
    lags = union_all(
        df.filter(col("created").isNotNull()).select(
            lit(table).alias("table_name"),
            month_index(col("created")).alias("event_month"),
            lag_seconds.alias("lag"),
        )
        for table, df in records_by_table.items()
    )
    group_cols = ["table_name", "event_month"]
    histogram = materialize(lags.groupBy(*group_cols, "lag").count())
    counts = histogram.groupBy(*group_cols).agg(
        total("count").alias("record_count"),
        total_if(col("lag") > SECONDS_PER_DAY, "count").alias("over_1_day"),
        total_if(col("lag") > 30 * SECONDS_PER_DAY, "count").alias("over_30_days"),
        F.max("lag").alias("max_lag_seconds"),
    )
    return counts.join(
        compute_lower_medians(histogram, group_cols, "lag", "count"), group_cols
    ).select(
        "table_name",
        format_month(col("event_month")).alias("event_month"),
        "record_count",
        "over_1_day",
        "over_30_days",
        col("median").alias("median_lag_seconds"),
        "max_lag_seconds",
    )


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate keys in the source tables."""
    return find_duplicate_keys(Sources(spark, source_dir), UNIQUE_KEYS)


def check_not_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report nulls in the join keys of orders, subscriptions, customers and invoices."""
    return count_missing_values(Sources(spark, source_dir), REQUIRED_COLUMNS)


def source_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orphan billing rows, which cause subscriptions to be dropped or to have no email."""
    return count_orphans(Sources(spark, source_dir), FOREIGN_KEYS)


def source_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the warehouse arrival lag of orders, subscriptions and plan items."""
    return measure_arrival_lag(Sources(spark, source_dir))


def _earliest_timestamps_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(
        *(F.min(column).alias(column) for column in ("created", "synced_at"))
    )
