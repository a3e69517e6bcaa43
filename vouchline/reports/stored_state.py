"""Consistency checks across a program's stored referrers, awards, credits and ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, struct

from vouchline.functions.amounts import zero_if_null, total
from vouchline.operators.ledger import get_latest_entries
from vouchline.operators.relational import union_all
from vouchline.sources.inputs import Sources


def audit_stored_rewards(
    referrers: DataFrame,
    awards: DataFrame,
    credits: DataFrame,
    ledger: DataFrame,
    tiers: DataFrame,
) -> DataFrame:
    """Reconcile each referrer's stored totals with the ledger and count missing and unearned tiers.

    A tier is missing if the awarded points reach it but it has no credit row. A credit row is
    unearned if its own threshold exceeds the awarded points. The four tables are unioned and
    aggregated once, and no collected array is longer than the tier list.
    """
    facts = [
        referrers.selectExpr("referrer_id", "true AS registered"),
        awards.select("referrer_id", "points"),
        credits.select(
            "referrer_id", "credits", struct("level", "points").alias("granted")
        ),
        get_latest_entries(ledger).select(
            "referrer_id", "points_agg_new", "credits_agg_new"
        ),
    ]
    referrer_totals = (
        union_all(facts)
        .groupBy("referrer_id")
        .agg(
            (count("registered") > 0).alias("registered"),
            F.sum("points").alias("awarded"),
            total("credits").alias("stored_credits"),
            total("points_agg_new").alias("ledger_points"),
            total("credits_agg_new").alias("ledger_credits"),
            collect_list("granted").alias("granted"),
        )
        .withColumn("stored_points", zero_if_null("awarded"))
        .withColumn(
            "tiers", tiers.agg(collect_list(struct("level", "points"))).scalar()
        )
    )
    is_missing = "t.points <= awarded AND NOT array_contains(granted.level, t.level)"
    return referrer_totals.selectExpr(
        *("referrer_id", "registered", "stored_points", "stored_credits"),
        *("ledger_points", "ledger_credits"),
        f"bigint(size(filter(tiers, t -> {is_missing}))) AS missing_tiers",
        "bigint(size(filter(granted, t -> t.points > stored_points))) AS unearned_tiers",
        """registered AND stored_points = ledger_points AND stored_credits = ledger_credits
           AND missing_tiers + unearned_tiers = 0 AS consistent""",
    )


def stored_rewards_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each referrer's stored state is consistent, e.g. before migrating a program."""
    table_names = (
        "reward_referrers",
        "reward_awards",
        "reward_credits",
        "reward_ledger",
        "dim_credit",
    )
    return audit_stored_rewards(*map(Sources(spark, source_dir).table, table_names))
