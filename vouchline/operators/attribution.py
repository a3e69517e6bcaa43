"""Attribute each trial to a referrer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.functions.keys import surrogate_key
from vouchline.functions.payloads import parse_purchase, strip_quotes
from vouchline.functions.times import shift_to_utc, utc_day
from vouchline.operators.relational import prevent_inlining, first_per_key
from vouchline.sources.schemas import TRIALS

# Sort keys that determine which of an email's orders becomes its trial. Null timestamps sort first.
ORDER_PRECEDENCE = ("dt", "id_tracking_order")


def parse_order_json(orders: DataFrame) -> DataFrame:
    """Extract ``tag`` and ``subscription_id`` from the ``json`` column; null if it is malformed."""
    fields = {
        "tag": col("_purchase.contact.cart_affiliate_id"),
        "subscription_id": strip_quotes(col("_purchase.subscription_id")),
    }
    parsed = orders.withColumn("_purchase", parse_purchase(col("json")))
    return parsed.withColumns(fields).drop("_purchase")


def filter_funnel_orders(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the trial funnel's orders with a normalized email, UTC timestamp and referrer.

    ``referrer_id`` is null for unreferred orders. Duplicate rows are preserved.
    """
    in_funnel = orders.filter(col("funnel_id") == str(rules.funnel_id))
    return parse_order_json(in_funnel).select(
        col("id").alias("id_tracking_order"),
        rules.email_rule(col("email")).alias("email"),
        col("email").alias("email_orig"),
        shift_to_utc(col("dt"), rules.shift_hours).alias("dt"),
        "subscription_id",
        prevent_inlining(rules.referrer_rule(col("tag"))).alias("referrer_id"),
        "json",
        "synced_at",
    )


def referred_orders(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the orders from :func:`filter_funnel_orders` that have a referrer."""
    return filter_funnel_orders(orders, rules).filter(col("referrer_id").isNotNull())


def first_order_per_email(referred: DataFrame) -> DataFrame:
    """Deduplicate by email, keeping the first order. Orders without an email form one group."""
    return first_per_key(referred, ["email"], ORDER_PRECEDENCE)


def attribute_trials(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one trial per email, attributed to its first referred order.

    Earlier unreferred orders are ignored.
    """
    trials = first_order_per_email(referred_orders(orders, rules))
    email_day_key = surrogate_key(col("email"), utc_day(col("dt")))
    return trials.withColumn("uq_email_created", email_day_key).selectExpr(
        *TRIALS.names
    )
