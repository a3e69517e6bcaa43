"""Build subscriptions from the billing system's history, items, customers and invoices."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, desc, isnull, struct

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.functions.keys import surrogate_key
from vouchline.functions.times import instant, descending_time_key, utc_day
from vouchline.operators.relational import (
    first_per_key,
    lookup_join,
    repeat_rows,
    union_all,
)

# Sentinel end date for subscriptions that are not cancelled, used when comparing end dates.
OPEN_END_DATE = datetime(9000, 12, 31, tzinfo=UTC)

# Invoice status indicating that payment was received.
PAID = "paid"

# A subscription's current version sorts last by these columns, with nulls first.
VERSION_ORDER = ("synced_at", "canceled_at", "cancel_at", "created", "customer_id")


def get_latest_items(items: DataFrame) -> DataFrame:
    """Return the latest item for each subscription, breaking ties by smallest ``plan_id``."""
    subscription_items = items.filter(col("subscription_id").isNotNull())
    return first_per_key(
        subscription_items, ["subscription_id"], [desc("created"), "plan_id"]
    )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the most recently synced version of each subscription."""
    return first_per_key(history, ["id"], [desc(column) for column in VERSION_ORDER])


def with_end_dates(history: DataFrame) -> DataFrame:
    """Derive ``cancel_date`` and a non-null ``ref_date`` for each version.

    The scheduled end takes precedence over the cancellation time, since the member stays
    subscribed until then.
    """
    cancel_date = coalesce("cancel_at", "canceled_at")
    return history.select(
        col("id").alias("billing_subscription_id"),
        "customer_id",
        "created",
        cancel_date.alias("cancel_date"),
        coalesce(cancel_date, instant(OPEN_END_DATE)).alias("ref_date"),
        "synced_at",
    )


def get_customer_emails(
    customers: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return ``customer_id`` and the account's normalized ``email``."""
    return customers.select(
        col("id").alias("customer_id"), rules.email_rule(col("email")).alias("email")
    )


def merge_versions(history: DataFrame) -> DataFrame:
    """Merge versions that differ only in end date, keeping just what eligibility checks need.

    ``ref_date`` is their latest end date and ``earliest_ref_date`` is their earliest.
    """
    return (
        with_end_dates(history)
        .groupBy("billing_subscription_id", "customer_id", "created")
        .agg(
            F.max("ref_date").alias("ref_date"),
            F.min("ref_date").alias("earliest_ref_date"),
        )
    )


def enrich_versions(
    versions: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: Rules = DEFAULT_RULES,
    invoices: DataFrame | None = None,
) -> DataFrame:
    """Add ``product`` (the latest plan), ``email``, ``sub_category`` and ``is_good_subscription``.

    Subscriptions without items are dropped. A plan is eligible if it is listed in ``products``, and
    a version appears once per matching row there. If ``invoices`` is given, ``is_paid`` and
    ``first_paid`` are also added. ``first_paid`` is the earliest due date of a qualifying invoice
    and is null if none has a due date, so it does not indicate whether a subscription was paid.
    """
    plans = (
        _plans(items)
        if invoices is None
        else _aggregate_plans_and_payments(items, invoices, rules)
    )
    eligible_products = products.selectExpr(
        "product", "sub_category", "true AS is_good_subscription"
    )
    versions = lookup_join(versions, plans, "billing_subscription_id", "inner")
    versions = lookup_join(
        versions, get_customer_emails(customers, rules), "customer_id"
    )
    return lookup_join(versions, eligible_products, "product").fillna(
        {"is_good_subscription": False}
    )


def build_subscriptions(
    history: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply :func:`enrich_versions` to every history row, preserving duplicates.

    Duplicates are collapsed to a count before the joins and expanded afterwards. They compress so
    well that skew join handling, which is based on size in bytes, would leave them all in one task.
    """
    version_counts = (
        with_end_dates(history)
        .groupBy(
            "billing_subscription_id",
            "customer_id",
            "created",
            "cancel_date",
            "ref_date",
        )
        .count()
    )
    enriched = enrich_versions(version_counts, items, customers, products, rules)
    return repeat_rows(enriched, "count").select(
        "billing_subscription_id",
        "created",
        "cancel_date",
        "ref_date",
        "customer_id",
        "email",
        surrogate_key(col("email"), utc_day(col("created"))).alias("uq_email_created"),
        "product",
        "sub_category",
        "is_good_subscription",
    )


def filter_paid_invoices(invoices: DataFrame) -> DataFrame:
    """Keep the paid invoices of subscriptions, naming their ``billing_subscription_id``."""
    paid = invoices.filter((col("status") == PAID) & col("subscription_id").isNotNull())
    return paid.withColumnRenamed("subscription_id", "billing_subscription_id")


def filter_qualifying_invoices(
    invoices: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return paid subscription invoices above ``min_subtotal``, to exclude nominal trial charges."""
    return filter_paid_invoices(invoices).filter(col("subtotal") > rules.min_subtotal)


def _plans(items: DataFrame) -> DataFrame:
    return get_latest_items(items).selectExpr(
        "subscription_id AS billing_subscription_id", "plan_id AS product"
    )


def _aggregate_plans_and_payments(
    items: DataFrame, invoices: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate items and invoices together to avoid a separate join for payments."""
    item = struct(descending_time_key(col("created")), "plan_id").alias("item")
    subscription_items = items.select(
        col("subscription_id").alias("billing_subscription_id"), item
    )
    payments = filter_qualifying_invoices(invoices, rules).select(
        "billing_subscription_id", "due_date"
    )
    return (
        union_all([subscription_items, payments])
        .groupBy("billing_subscription_id")
        .agg(
            F.min("item").alias("latest"),
            bool_or(isnull("item")).alias("is_paid"),
            F.min("due_date").alias("first_paid"),
        )
        .filter("latest IS NOT NULL")
        .selectExpr(
            "billing_subscription_id",
            "latest.plan_id AS product",
            "is_paid",
            "first_paid",
        )
    )
