"""Tier reports: referrer progress, threshold crossings and credit liability."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lead, lit, struct

from vouchline.functions.amounts import zero_if_null
from vouchline.operators.awards import join_reached_tiers, sum_points_by_referrer
from vouchline.operators.relational import MAX_BIGINT, join_ranges
from vouchline.operators.sequences import with_running_totals
from vouchline.plans.program import Program
from vouchline.sources.schemas import TIERS, dataframe_from_rows

# Sentinel total for referrers with no awards. It is below every threshold, including 0 points.
_NO_POINTS = -MAX_BIGINT


def with_tier_status(totals: DataFrame, tiers: DataFrame) -> DataFrame:
    """Add tier status columns to each row based on its nullable ``total_points``.

    ``current_level`` and ``total_credits`` describe the tiers reached. ``next_level``,
    ``next_points`` and ``next_credits`` describe the lowest tier not yet reached.
    """
    sentinel_tier = dataframe_from_rows(
        tiers.sparkSession, TIERS, [(None, _NO_POINTS, 0)]
    )
    tier_window = Window.orderBy("points", "level")
    tier_ranges = tiers.unionByName(sentinel_tier).select(
        col("points").alias("step_points"),
        col("level").alias("current_level"),
        F.sum("credits").over(tier_window).alias("total_credits"),
        *(
            lead(column).over(tier_window).alias(f"next_{column}")
            for column in TIERS.names
        ),
    )
    points = coalesce("total_points", lit(_NO_POINTS))
    range_end = coalesce(col("next_points") - 1, lit(MAX_BIGINT))
    return join_ranges(totals, points, tier_ranges, col("step_points"), range_end).drop(
        "step_points"
    )


def compute_tier_progress(priced_verdicts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return each referrer's current tier, next tier and the points needed to reach it."""
    return with_tier_status(sum_points_by_referrer(priced_verdicts), tiers).select(
        "referrer_id",
        zero_if_null("total_points").alias("points"),
        "current_level",
        "next_level",
        "next_credits",
        (col("next_points") - zero_if_null("total_points")).alias("points_needed"),
    )


def find_tier_crossings(awards: DataFrame, tiers: DataFrame) -> DataFrame:
    """Find the award with which each referrer first reached each tier threshold.

    Awards are dated by their first payment, falling back to the trial timestamp if that is null.
    """
    dated_awards = awards.select(
        "referrer_id",
        "id_tracking_order",
        coalesce("first_paid", "dt").alias("reached_at"),
        col("points").alias("earned"),
    )
    sum_exprs = {"total_points": col("earned"), "awards_needed": lit(1)}
    running_totals = with_running_totals(
        dated_awards, ["referrer_id"], ["reached_at", "id_tracking_order"], sum_exprs
    )
    crossing = struct(
        "awards_needed", "id_tracking_order", "reached_at", "total_points"
    )
    was_below_threshold = col("total_points") - col("earned") < col("points")
    return (
        join_reached_tiers(running_totals, tiers)
        .filter(was_below_threshold | (col("awards_needed") == 1))
        .groupBy("referrer_id", "level")
        .agg(F.min(crossing).alias("first"))
        .selectExpr(
            "referrer_id",
            "level",
            "first.id_tracking_order",
            "first.reached_at",
            "first.total_points AS running_points",
            "first.awards_needed",
        )
    )


def compute_credit_liability(
    awards: DataFrame, tiers: DataFrame, point_rules: DataFrame
) -> DataFrame:
    """Compute, per tier, the credits owed and the credits that one more award could trigger."""
    max_award_points = zero_if_null(point_rules.agg(F.max("points")).scalar())
    tier_bounds = tiers.withColumn(
        "near_from", col("points") - greatest(max_award_points, lit(0))
    )
    has_reached = col("total_points") >= col("points")
    counts = (
        join_ranges(
            sum_points_by_referrer(awards),
            col("total_points"),
            tier_bounds,
            col("near_from"),
        )
        .groupBy("level")
        .agg(
            count_if(has_reached).alias("reached"), count_if(~has_reached).alias("near")
        )
    )
    return tiers.join(counts, "level", "left").select(
        "level",
        col("points").alias("threshold"),
        zero_if_null("reached").alias("referrers_reached"),
        (zero_if_null("reached") * col("credits")).alias("credits_owed"),
        zero_if_null("near").alias("referrers_near"),
        (zero_if_null("near") * col("credits")).alias("credits_near"),
    )


def tier_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each referrer's current tier and the points needed for the next one."""
    program = Program.open(spark, source_dir)
    return compute_tier_progress(program.priced_verdicts, program.sources.tiers)


def tier_reached_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report when each referrer reached each tier, and with which referral."""
    program = Program.open(spark, source_dir)
    return find_tier_crossings(program.awards, program.sources.tiers)


def credit_liability_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the credits owed per tier and those that one more referral could trigger."""
    program = Program.open(spark, source_dir)
    return compute_credit_liability(
        program.awards, program.sources.tiers, program.sources.point_rules
    )
