"""Reports on referred members: cohort retention and active subscription counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
)

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.functions.amounts import zero_if_null, total, total_if
from vouchline.functions.times import month_index, format_month, utc_day
from vouchline.operators.eligibility import is_good_verdict
from vouchline.operators.relational import lookup_join
from vouchline.operators.subscriptions import (
    get_current_versions,
    with_end_dates,
    filter_qualifying_invoices,
)
from vouchline.plans.program import Program

RETENTION_MONTHS = 12
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 12, 31)


def compute_cohort_retention(
    verdicts: DataFrame,
    invoices: DataFrame,
    rules: Rules = DEFAULT_RULES,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Compute the paying share of each monthly cohort of accepted trials at offsets 0 to ``months``."""
    paying_months = (
        filter_qualifying_invoices(invoices, rules)
        .groupBy("billing_subscription_id")
        .agg(collect_set(month_index(col("due_date"))).alias("paying_months"))
    )
    members = verdicts.filter(is_good_verdict() & col("dt").isNotNull()).select(
        "billing_subscription_id", month_index(col("dt")).alias("cohort")
    )
    payer_counts = [
        count_if(array_contains("paying_months", col("cohort") + offset))
        for offset in range(months + 1)
    ]
    return (
        lookup_join(members, paying_months, "billing_subscription_id")
        .groupBy("cohort")
        .agg(count("*").alias("cohort_size"), array(*payer_counts).alias("payers"))
        .select("*", posexplode("payers").alias("month_offset", "paying"))
        .select(
            format_month(col("cohort")).alias("cohort_month"),
            "month_offset",
            "cohort_size",
            "paying",
            (col("paying") / col("cohort_size")).alias("paying_share"),
        )
    )


def count_active_subscriptions(
    history: DataFrame, verdicts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count active subscriptions per day, both overall and from accepted trials.

    Each subscription contributes +1 on its start date and -1 on its end date. These deltas are
    aggregated by day first, so the unpartitioned running total only processes one row per day.
    """
    referred = verdicts.filter(is_good_verdict()).selectExpr(
        "billing_subscription_id", "true AS referred"
    )
    active_intervals = (
        with_end_dates(get_current_versions(history))
        .filter(col("created").isNotNull())
        .join(referred.distinct(), "billing_subscription_id", "left")
        .withColumn("begins", greatest(utc_day(col("created")), lit(first_day)))
        .withColumn("ends", utc_day(col("cancel_date")))
        .filter("ends IS NULL OR ends > begins")
    )
    daily_deltas = (
        active_intervals.selectExpr(
            "referred", "stack(2, begins, 1, ends, -1) AS (active_day, change)"
        )
        .groupBy("active_day")
        .agg(
            total("change").alias("active"),
            total_if(col("referred"), "change").alias("active_referred"),
        )
    )
    date_spine = history.sparkSession.range(1).select(
        explode(sequence(lit(first_day), lit(last_day))).alias("active_day")
    )
    running_window = Window.orderBy("active_day")
    return date_spine.join(daily_deltas, "active_day", "left").withColumns(
        {
            name: zero_if_null(F.sum(name).over(running_window))
            for name in ("active", "active_referred")
        }
    )


def referred_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report twelve-month payment retention for each monthly cohort of accepted referrals."""
    program = Program.open(spark, source_dir)
    return compute_cohort_retention(program.verdicts, program.sources.invoices)


def daily_active_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report total and referred active subscriptions for each day of 2024 and 2025."""
    program = Program.open(spark, source_dir)
    return count_active_subscriptions(
        program.sources.history, program.verdicts, FIRST_DAY, LAST_DAY
    )
