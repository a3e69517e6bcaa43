"""Validate orders, storing valid ones and quarantining those that would corrupt attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.functions.emails import is_plausible_email
from vouchline.functions.payloads import is_json_object, is_malformed_tag
from vouchline.operators.attribution import parse_order_json
from vouchline.sources.folders import Folder
from vouchline.sources.inputs import Sources
from vouchline.sources.schemas import BOOLEAN, ORDERS, STRING, schema
from vouchline.sources.scratch import create_scratch_folder
from vouchline.sources.tables import Table

VALIDATED_ORDERS = schema(*ORDERS, reason=STRING, quarantined=BOOLEAN)


def with_quarantine_reason(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add a ``reason`` column with the order's first failed check, or null if it is valid."""
    # A payload with an extracted tag is a valid JSON object, so avoid parsing it again.
    is_invalid_json = col("tag").isNull() & ~is_json_object(col("json"))
    reason = (
        when(is_invalid_json, "bad_json")
        .when(col("funnel_id").isNull(), "no_funnel")
        .when(col("dt").isNull(), "no_time")
        .when(~is_plausible_email(rules.email_rule(col("email"))), "bad_email")
        .when(is_malformed_tag(col("tag")), "unreadable_affiliate")
    )
    return parse_order_json(orders).select(*orders.columns, reason.alias("reason"))


def validate_orders(
    orders: DataFrame, folder: Folder, rules: Rules = DEFAULT_RULES
) -> Table:
    """Write deduplicated orders, with all columns, to a table partitioned by ``quarantined``.

    Both partitions come from a single write, so each order ends up in exactly one of them.
    """
    validated_df = with_quarantine_reason(orders, rules).distinct()
    table = Table(folder, VALIDATED_ORDERS)
    table.replace(
        validated_df.withColumn("quarantined", col("reason").isNotNull()),
        ["quarantined"],
    )
    return table


def quarantine_bad_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quarantined orders from all funnels, with the reason each failed validation."""
    orders = Sources(spark, source_dir).orders
    validated_df = validate_orders(
        orders, create_scratch_folder(spark, "validation") / "orders"
    ).read()
    return validated_df.filter("quarantined").select(
        "id", "reason", "email", "funnel_id"
    )
