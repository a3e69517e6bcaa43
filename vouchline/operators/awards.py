"""Award points for each qualifying trial and credits for each tier reached.

Awards are append-only. Functions that take an ``existing`` table return only the rows to append,
so refunds, later rejections and rule changes never revoke an award.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from vouchline.functions.keys import surrogate_key
from vouchline.functions.times import instant
from vouchline.operators.eligibility import is_good_verdict
from vouchline.operators.relational import join_ranges, lookup_join, anti_join


def register_referrers(
    trials: DataFrame, existing: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the referrers not yet in ``existing``, regardless of their trials' verdicts."""
    referrers = trials.select("referrer_id").distinct()
    return with_load_timestamp(anti_join(referrers, existing, "referrer_id"), run_at)


def award_points(
    verdicts: DataFrame, point_rules: DataFrame, existing: DataFrame, run_at: datetime
) -> DataFrame:
    """Return new awards for orders that have not already been rewarded."""
    earned = filter_earned_awards(verdicts, point_rules)
    return with_load_timestamp(anti_join(earned, existing, "id_tracking_order"), run_at)


def award_credits(
    referrers: DataFrame,
    awards: DataFrame,
    tiers: DataFrame,
    existing: DataFrame,
    run_at: datetime,
) -> DataFrame:
    """Return new credits for tiers that registered referrers have reached but not been credited for."""
    totals = sum_points_by_referrer(awards).join(referrers, "referrer_id", "left_semi")
    return with_load_timestamp(
        anti_join(compute_earned_credits(totals, tiers), existing, "pk"), run_at
    )


def filter_earned_awards(verdicts: DataFrame, point_rules: DataFrame) -> DataFrame:
    """Return the qualifying trials whose category has a point rule, with their ``points``."""
    return lookup_join(
        verdicts.filter(is_good_verdict()), point_rules, "sub_category", "inner"
    )


def with_points(verdicts: DataFrame, point_rules: DataFrame) -> DataFrame:
    """Add the ``points`` earned by each verdict, or null if it earns no award."""
    joined = lookup_join(verdicts, point_rules, "sub_category")
    return joined.withColumn(
        "points", when(col("rejection_reason").isNull(), col("points"))
    )


def sum_points_by_referrer(awards: DataFrame) -> DataFrame:
    """Sum each referrer's awarded points into ``total_points``."""
    return awards.groupBy("referrer_id").agg(F.sum("points").alias("total_points"))


def join_reached_tiers(totals: DataFrame, tiers: DataFrame) -> DataFrame:
    """Join each row to every tier at or below its ``total_points``, not only the highest."""
    return join_ranges(totals, col("total_points"), tiers, col("points"))


def compute_earned_credits(totals: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return one keyed row per referrer and reached tier. ``points`` is the tier's threshold."""
    pk = credit_key().alias("pk")
    return join_reached_tiers(totals, tiers).select(
        pk, "referrer_id", "level", "points", "credits"
    )


def credit_key() -> Column:
    """Return the surrogate key used to credit each ``referrer_id`` only once per ``level``."""
    return surrogate_key(col("referrer_id"), col("level"))


def with_load_timestamp(df: DataFrame, run_at: datetime) -> DataFrame:
    """Add ``row_load_date_time``, the timestamp of the run that writes the rows."""
    return df.withColumn("row_load_date_time", instant(run_at))
