"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    month_index,
    format_month,
)
from vouchline.operators.attribution import parse_order_json
from vouchline.operators.eligibility import is_good_verdict
from vouchline.plans.program import Program
from vouchline.sources.inputs import Sources

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REACH_PRECISION_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
DAYS_TO_PAYMENT_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# With this many counters, a key's count error is below 0.1% of all rows. A 0.75% threshold thus
# finds every key with at least 1% of the rows and none below 0.5%, so fewer than 200 keys qualify.
MAX_TRACKED_KEYS = 4_000
DOMINANT_SHARE_THRESHOLD = 0.0075
MAX_DOMINANT_KEYS = 200

# Each scan task builds its own sketches, which are pre-merged in this many groups.
NUM_MERGE_GROUPS = 512


def estimate_reach(referred_orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct emails per referrer, by month and overall (``all``)."""
    orders = referred_orders.dropna(subset=["email", "dt"]).select(
        "id_tracking_order",
        "referrer_id",
        month_index(col("dt")).alias("month"),
        xxhash64("email").alias("person"),
    )
    monthly_sketches = (
        orders.distinct()
        .groupBy("referrer_id", "month")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("person", REACH_PRECISION_BITS).alias("people"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(format_month(col("month")), lit("all")))
        )
        .groupBy("referrer_id", "period")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("people")).alias("approx_emails"),
        )
    )


def estimate_days_to_payment(verdicts: DataFrame) -> DataFrame:
    """Estimate percentiles of the days from an accepted trial to its first payment, per category."""
    days = micros_between(col("dt"), col("first_paid")) / MICROS_PER_DAY
    quantiles = list(DAYS_TO_PAYMENT_QUANTILES.values())
    category_stats = (
        verdicts.filter(is_good_verdict())
        .dropna(subset=["dt", "first_paid", "sub_category"])
        .groupBy("sub_category")
        .agg(
            count("*").alias("referrals"),
            percentile_approx(days, quantiles, QUANTILE_ACCURACY).alias("days"),
        )
    )
    quantile_cols = {
        name: col("days")[index] for index, name in enumerate(DAYS_TO_PAYMENT_QUANTILES)
    }
    return category_stats.withColumns(quantile_cols).drop("days")


def estimate_dominant_keys(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find heavy hitters: emails and referrer codes that appear in roughly 1% or more of order rows."""
    keys = parse_order_json(orders).select(
        rules.email_rule(col("email")).alias("email"),
        rules.referrer_rule(col("tag")).alias("referrer"),
    )
    sketch = expr(f"approx_top_k_accumulate(key_value, {MAX_TRACKED_KEYS})")
    merged_sketch_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})"
    top_keys = expr(f"approx_top_k_estimate({merged_sketch_sql}, {MAX_DOMINANT_KEYS})")
    return (
        keys.unpivot([], ["email", "referrer"], "key_type", "key_value")
        .filter(col("key_value") != "")
        .withColumn("merge_group", spark_partition_id() % NUM_MERGE_GROUPS)
        .groupBy("key_type", "merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("key_type")
        .agg(top_keys.alias("frequent"), F.sum("rows").alias("total_rows"))
        .select(
            "key_type",
            inline("frequent").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(col("approx_rows") >= DOMINANT_SHARE_THRESHOLD * col("total_rows"))
    )


def approx_referred_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct people each referrer reaches, per month and overall."""
    return estimate_reach(Program.open(spark, source_dir).referred_orders)


def approx_days_to_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the time to first payment for accepted referrals, per product category."""
    return estimate_days_to_payment(Program.open(spark, source_dir).verdicts)


def approx_dominant_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report codes and emails with an outsized share of orders, such as leaked codes or placeholders."""
    return estimate_dominant_keys(Sources(spark, source_dir).orders)
