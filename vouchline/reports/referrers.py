"""Performance reports for individual referrers and the overall program."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    trim,
    try_divide,
    upper,
)

from vouchline.functions.amounts import zero_if_null, total, total_if
from vouchline.functions.times import month_index, format_month
from vouchline.operators.awards import sum_points_by_referrer
from vouchline.operators.eligibility import is_good_verdict, verdict_counts
from vouchline.operators.relational import lookup_join
from vouchline.operators.sequences import with_row_number
from vouchline.operators.subscriptions import filter_paid_invoices
from vouchline.plans.program import Program
from vouchline.reports.tiers import with_tier_status

LEADERBOARD_SIZE = 10


def build_referrer_scorecard(priced_verdicts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Aggregate trial counts by verdict, conversion rate and rewards for each referrer."""
    referrer_stats = priced_verdicts.groupBy("referrer_id").agg(
        *verdict_counts(),
        avg("is_good_referral").alias("good_rate"),
        F.sum("points").alias("total_points"),
        F.min("dt").alias("first_trial"),
        F.max("dt").alias("last_trial"),
    )
    leading_cols = referrer_stats.columns[
        : referrer_stats.columns.index("total_points")
    ]
    return with_tier_status(referrer_stats, tiers).select(
        *leading_cols,
        zero_if_null("total_points").alias("points"),
        col("total_credits").alias("credits"),
        "first_trial",
        "last_trial",
    )


def compute_monthly_funnel(priced_verdicts: DataFrame) -> DataFrame:
    """Count each month's trials at each funnel stage: matched, paid, accepted and awarded."""
    monthly_counts = priced_verdicts.groupBy(
        month_index(col("dt")).alias("trial_month")
    ).agg(
        count("*").alias("trials"),
        count("billing_subscription_id").alias("matched"),
        count_if("is_paid").alias("paid"),
        count_if(is_good_verdict()).alias("good"),
        count("points").alias("awarded"),
        total("points").alias("points"),
        count_distinct("referrer_id").alias("referrers"),
    )
    month_label = coalesce(format_month(col("trial_month")), lit("unknown"))
    return monthly_counts.withColumn("trial_month", month_label)


def rank_referrers(awards: DataFrame, top_n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each month's top referrers by points, with their overall rank in the previous month."""
    earnings = (
        awards.filter(col("dt").isNotNull())
        .groupBy(month_index(col("dt")).alias("month"), "referrer_id")
        .agg(count("*").alias("awards"), F.sum("points").alias("points"))
    )
    order_by = [desc("points"), desc("awards"), "referrer_id"]
    ranked = with_row_number(earnings, ["month"], order_by, "place")
    previous_ranks = ranked.selectExpr(
        "month + 1 AS month", "referrer_id", "place AS previous_place"
    )
    return (
        ranked.filter(col("place") <= top_n)
        .join(previous_ranks, ["month", "referrer_id"], "left")
        .withColumn("trial_month", format_month(col("month")))
        .select(
            "trial_month", "place", "referrer_id", "awards", "points", "previous_place"
        )
    )


def compute_referrer_revenue(
    priced_verdicts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Compare the revenue from each referrer's matched subscriptions with the points earned."""
    payments = (
        filter_paid_invoices(invoices)
        .select("id", "billing_subscription_id", "subtotal")
        .distinct()
        .groupBy("billing_subscription_id")
        .agg(count("*").alias("invoices"), F.sum("subtotal").alias("paid"))
    )
    referrer_subscriptions = priced_verdicts.groupBy(
        "referrer_id", "billing_subscription_id"
    ).agg(bool_or(is_good_verdict()).alias("any_good"), F.sum("points").alias("points"))
    referrer_totals = (
        lookup_join(referrer_subscriptions, payments, "billing_subscription_id")
        .groupBy("referrer_id")
        .agg(
            total("invoices").alias("paid_invoices"),
            total("paid").alias("revenue"),
            total_if(col("any_good"), "paid").alias("good_revenue"),
            total("points").alias("points"),
        )
    )
    revenue_per_point = try_divide(col("good_revenue").cast("double"), "points")
    return referrer_totals.withColumn("revenue_per_point", revenue_per_point)


def find_code_variants(priced_verdicts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return referrer codes with multiple variants that differ in case or surrounding whitespace.

    Each variant accrues rewards separately. ``credits`` is the sum across variants, and
    ``merged_credits`` is what they would earn as a single referrer, which may be higher or lower.
    """
    codes_with_variants = (
        with_tier_status(sum_points_by_referrer(priced_verdicts), tiers)
        .groupBy(upper(trim("referrer_id")).alias("code"))
        .agg(
            count("*").alias("spellings"),
            F.sum("total_points").alias("total_points"),
            F.sum("total_credits").alias("credits"),
        )
        .filter(col("spellings") > 1)
    )
    return with_tier_status(codes_with_variants, tiers).select(
        "code",
        "spellings",
        zero_if_null("total_points").alias("points"),
        "credits",
        col("total_credits").alias("merged_credits"),
    )


def referrer_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each referrer's trials, rejections by reason, conversion rate and rewards."""
    program = Program.open(spark, source_dir)
    return build_referrer_scorecard(program.priced_verdicts, program.sources.tiers)


def monthly_referral_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the conversion funnel for each month's referred trials."""
    return compute_monthly_funnel(Program.open(spark, source_dir).priced_verdicts)


def monthly_referrer_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the ten referrers who earned the most points from each month's trials."""
    return rank_referrers(Program.open(spark, source_dir).awards)


def referrer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the revenue generated by each referrer, in total and per point."""
    program = Program.open(spark, source_dir)
    return compute_referrer_revenue(program.priced_verdicts, program.sources.invoices)


def referrer_code_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report referrers whose points are split across code variants, and the impact on credits."""
    program = Program.open(spark, source_dir)
    return find_code_variants(program.priced_verdicts, program.sources.tiers)
