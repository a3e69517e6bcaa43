"""Audits for incorrectly granted and missed awards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    struct,
    trim,
    when,
)

from vouchline.functions.amounts import zero_if_null, total
from vouchline.functions.emails import drop_plus_tag
from vouchline.operators.attribution import ORDER_PRECEDENCE
from vouchline.operators.eligibility import is_good_verdict
from vouchline.operators.relational import first_per_key, lookup_join, anti_join
from vouchline.plans.program import EARLIER_RUN, Program
from vouchline.sources.inputs import Sources
from vouchline.sources.scratch import materialize_all


def find_award_drift(awards: DataFrame, priced_verdicts: DataFrame) -> DataFrame:
    """Return stored ``awards`` that the current verdicts would not grant or would price differently."""
    current_verdicts = priced_verdicts.select(
        "id_tracking_order", "is_good_referral", col("points").alias("current_points")
    )
    cause = (
        when(col("is_good_referral").isNull(), "displaced")
        .when(~is_good_verdict(), "now_rejected")
        .when(zero_if_null("current_points") != col("points"), "points_changed")
    )
    drifted_awards = (
        awards.select("id_tracking_order", "email", "referrer_id", "points")
        .join(current_verdicts, "id_tracking_order", "left")
        .filter(cause.isNotNull())
    )
    award_counts = awards.groupBy("email").agg(count("*").alias("awards_for_email"))
    return lookup_join(drifted_awards, award_counts, "email", nulls_match=True).select(
        "id_tracking_order",
        "referrer_id",
        cause.alias("cause"),
        col("points").alias("stored_points"),
        zero_if_null("current_points").alias("current_points"),
        "awards_for_email",
    )


def find_unrewarded_plans(verdicts: DataFrame, point_rules: DataFrame) -> DataFrame:
    """Count accepted trials per plan whose category has no point rule.

    ``near_miss`` flags a category that matches a rewarded one after trimming and lowercasing.
    """
    normalized_category = lower(trim("sub_category")).alias("loose_category")
    rewarded_categories = point_rules.select(
        normalized_category, lit(True).alias("near_miss")
    ).distinct()
    plans = (
        anti_join(verdicts.filter(is_good_verdict()), point_rules, "sub_category")
        .groupBy("product", "sub_category")
        .agg(
            count("*").alias("referrals"),
            count_distinct("referrer_id").alias("referrers"),
            F.min("dt").alias("first_trial"),
            F.max("dt").alias("last_trial"),
        )
    )
    flagged_plans = lookup_join(
        plans.select("*", normalized_category), rewarded_categories, "loose_category"
    )
    return flagged_plans.drop("loose_category").fillna({"near_miss": False})


def find_alias_abuse(priced_verdicts: DataFrame) -> DataFrame:
    """Return mailboxes with multiple trials. ``excess_points`` sums the points of all but the first."""
    points = zero_if_null("points").alias("points")
    first_trial_points = F.min(struct(*ORDER_PRECEDENCE, points))["points"]
    return (
        priced_verdicts.filter(col("email").contains("@"))
        .groupBy(drop_plus_tag(col("email")).alias("mailbox"))
        .agg(
            count("*").alias("trials"),
            count_distinct("referrer_id").alias("referrers"),
            count_if(is_good_verdict()).alias("good"),
            total("points").alias("points"),
            (total("points") - first_trial_points).alias("excess_points"),
        )
        .filter(col("trials") > 1)
    )


def measure_plan_change_impact(
    priced_verdicts: DataFrame, sources: Sources
) -> DataFrame:
    """Count accepted trials that changed plans, grouped by sign-up plan and current plan.

    ``points`` is the amount earned, and ``sign_up_points`` is what the sign-up plan would earn.
    Ties between items, and between a plan's categories, are broken the same way as in verdicts.
    """
    linked_items = sources.items.filter(col("subscription_id").isNotNull())
    sign_up_plans = first_per_key(
        linked_items, ["subscription_id"], ["created", "plan_id"]
    ).selectExpr(
        "subscription_id AS billing_subscription_id", "plan_id AS sign_up_product"
    )
    categories = first_per_key(sources.products, ["product"], ["sub_category"])
    plan_points = categories.join(sources.point_rules, "sub_category").selectExpr(
        "product AS sign_up_product", "points AS sign_up_points"
    )
    trials = lookup_join(
        priced_verdicts.filter(is_good_verdict()),
        sign_up_plans,
        "billing_subscription_id",
    )
    return (
        lookup_join(
            trials.filter("sign_up_product IS DISTINCT FROM product"),
            plan_points,
            "sign_up_product",
        )
        .groupBy("sign_up_product", "product")
        .agg(
            count("*").alias("referrals"),
            total("sign_up_points").alias("sign_up_points"),
            total("points").alias("points"),
        )
    )


def award_drift_from_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report permanent awards from two yearly runs that a full rebuild would not reproduce."""
    program = Program.open(spark, source_dir)
    columns = ("id_tracking_order", "email", "referrer_id", "points")
    earlier_awards, current_verdicts = materialize_all(
        program.as_of(EARLIER_RUN).awards.select(*columns),
        program.priced_verdicts.select(*columns, "is_good_referral"),
    )
    current_awards = current_verdicts.filter(col("points").isNotNull()).select(*columns)
    awards = earlier_awards.union(
        anti_join(current_awards, earlier_awards, "id_tracking_order")
    )
    return find_award_drift(awards, current_verdicts)


def unrewarded_good_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report plans whose qualifying referrals silently earn no points."""
    program = Program.open(spark, source_dir)
    return find_unrewarded_plans(program.verdicts, program.sources.point_rules)


def email_alias_abuse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report mailboxes that started multiple trials using plus-tagged addresses."""
    return find_alias_abuse(Program.open(spark, source_dir).priced_verdicts)


def plan_change_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how upgrades and downgrades affect points, since awards are based on the latest plan."""
    program = Program.open(spark, source_dir)
    return measure_plan_change_impact(program.priced_verdicts, program.sources)
