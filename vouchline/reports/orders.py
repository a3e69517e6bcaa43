"""Reports on raw orders: payload parsing, email normalization and attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.functions.payloads import referrer_by_key, referrer_by_position
from vouchline.operators.attribution import (
    ORDER_PRECEDENCE,
    first_order_per_email,
    filter_funnel_orders,
    parse_order_json,
)
from vouchline.operators.relational import lookup_join, union_all
from vouchline.plans.program import Program
from vouchline.sources.inputs import Sources
from vouchline.sources.scratch import materialize


def inspect_order_payloads(orders: DataFrame) -> DataFrame:
    """Return each order's tag and whether parsing by position and by key yields the same referrer."""
    parsed_orders = (
        parse_order_json(orders).select("id", "tag", "subscription_id").distinct()
    )
    referrer_cols = {
        "referrer_positional": referrer_by_position(col("tag")),
        "referrer_keyed": referrer_by_key(col("tag")),
    }
    referrers_match = col("referrer_positional").eqNullSafe(col("referrer_keyed"))
    return parsed_orders.withColumns(referrer_cols).withColumn("agree", referrers_match)


def count_email_variants(
    orders: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count raw variants, distinct orders and billing accounts per normalized email."""
    email_occurrences = union_all(
        [
            orders.select("id", "email")
            .distinct()
            .selectExpr("email", "true AS is_order"),
            customers.selectExpr("email", "false AS is_order"),
        ]
    )
    return (
        email_occurrences.filter(col("email").isNotNull())
        .groupBy(col("email").alias("spelling"))
        .agg(count_if("is_order").alias("orders"), count("*").alias("uses"))
        .groupBy(rules.email_rule(col("spelling")).alias("email"))
        .agg(
            count("*").alias("spellings"),
            F.sum("orders").alias("order_count"),
            F.sum(col("uses") - col("orders")).alias("customer_count"),
        )
    )


def explain_attribution(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Label each distinct order with its attribution outcome and the winning order for its email."""
    funnel_orders = materialize(
        filter_funnel_orders(orders, rules)
        .select(*ORDER_PRECEDENCE, "email", "referrer_id")
        .distinct()
    )
    referred_orders = funnel_orders.filter(col("referrer_id").isNotNull())
    winning_orders = first_order_per_email(referred_orders).selectExpr(
        "email", "id_tracking_order AS winning_order", "referrer_id AS winning_referrer"
    )
    outcome = (
        when(col("id_tracking_order") == col("winning_order"), "attributed")
        .when(col("referrer_id") == col("winning_referrer"), "repeat_same_referrer")
        .otherwise("lost_to_other_referrer")
    )
    referred_outcomes = lookup_join(
        referred_orders, winning_orders, "email", "inner", nulls_match=True
    ).select(
        col("id_tracking_order").alias("id"),
        outcome.alias("outcome"),
        "referrer_id",
        "winning_order",
        "winning_referrer",
    )
    unreferred_orders = funnel_orders.filter(col("referrer_id").isNull())
    other_funnel_orders = orders.filter(
        ~col("funnel_id").eqNullSafe(str(rules.funnel_id))
    )
    return union_all(
        [
            referred_outcomes,
            unreferred_orders.selectExpr(
                "id_tracking_order AS id", "'no_referrer' AS outcome"
            ),
            other_funnel_orders.select("id")
            .distinct()
            .withColumn("outcome", lit("other_funnel")),
        ]
    )


def compare_attribution_models(referred_orders: DataFrame) -> DataFrame:
    """Count each referrer's emails under first-touch, last-touch and even-split attribution."""
    sort_key = struct(*ORDER_PRECEDENCE)
    claims = referred_orders.groupBy("email", "referrer_id").agg(
        F.min(sort_key).alias("first_order"), F.max(sort_key).alias("last_order")
    )
    email_stats = claims.groupBy("email").agg(
        count("*").alias("claimants"),
        F.min("first_order").alias("first_of_all"),
        F.max("last_order").alias("last_of_all"),
    )
    # Sum as decimals so the result does not depend on row order.
    share = (1 / col("claimants")).cast("decimal(21,20)")
    return (
        lookup_join(claims, email_stats, "email", "inner", nulls_match=True)
        .groupBy("referrer_id")
        .agg(
            count("*").alias("emails"),
            count_if(col("claimants") > 1).alias("contested"),
            count_if(col("first_order") == col("first_of_all")).alias("first_touch"),
            count_if(col("last_order") == col("last_of_all")).alias("last_touch"),
            F.sum(share).cast("double").alias("even_share"),
        )
    )


def parse_order_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each order's parsed payload and whether the two referrer parsers agree."""
    return inspect_order_payloads(Sources(spark, source_dir).orders)


def normalize_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report normalized order and billing emails, with their variants and duplicate accounts."""
    sources = Sources(spark, source_dir)
    return count_email_variants(sources.orders, sources.customers)


def order_attribution_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report why each order did or did not become a referred trial."""
    return explain_attribution(Sources(spark, source_dir).orders)


def attribution_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each referrer's sign-up counts under three attribution models."""
    return compare_attribution_models(Program.open(spark, source_dir).referred_orders)
