"""Verdict reports: root-cause diagnostics, sensitivity analysis and change detection."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from vouchline.config import DEFAULT_RULES, Lookback, Rules
from vouchline.functions.amounts import zero_if_null
from vouchline.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    add_hours,
    floor_div,
    micros_between,
    utc_day,
)
from vouchline.operators.awards import with_points
from vouchline.operators.eligibility import (
    NO_MATCHING_SUBSCRIPTION,
    is_blocked,
    evaluate_trials,
    best_match_on_day,
    rejection_reason,
    verdict_counts,
    with_subscription_calendar,
    join_subscription_attributes,
)
from vouchline.operators.relational import lookup_join, salted_lookup_join
from vouchline.operators.subscriptions import get_current_versions, filter_paid_invoices
from vouchline.plans.program import EARLIER_RUN, Program
from vouchline.sources.schemas import INT, dataframe_from_rows, schema
from vouchline.sources.scratch import materialize

SWEEP_PARAMETERS_SCHEMA = schema(shift_hours=INT, lookback_months=INT, min_subtotal=INT)


def compare_lookback_rules(
    trials: DataFrame, subscriptions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each trial against billed subscriptions under both lookback modes."""
    day = utc_day(col("dt"))
    months = lit(rules.lookback_months)
    daily_starts = (
        subscriptions.filter(col("email").isNotNull())
        .groupBy("email", "billing_subscription_id")
        .agg(utc_day(F.min("created")).alias("day"))
        .groupBy("email", "day")
        .count()
        .groupBy("email")
        .agg(collect_list(struct("day", "count")).alias("starts_per_day"))
    )
    prior_subscription_count = aggregate(
        F.filter("starts_per_day", lambda entry: entry["day"] < day),
        lit(0).cast("long"),
        lambda acc, entry: acc + entry["count"],
    )
    evaluated_trials = (
        with_subscription_calendar(trials, subscriptions)
        .join(daily_starts, "email", "left")
        .select(
            "id_tracking_order",
            "referrer_id",
            zero_if_null(prior_subscription_count).alias("earlier_subscriptions"),
            is_blocked(day, months, Lookback.AS_WRITTEN).alias("blocked_as_written"),
            is_blocked(day, months, Lookback.RECENT).alias("blocked_if_recent"),
            best_match_on_day(day)["is_paid"].alias("is_paid"),
        )
    )
    match_flags = col("is_paid").isNotNull(), col("is_paid")
    reasons = {
        "reason_as_written": rejection_reason(col("blocked_as_written"), *match_flags),
        "reason_if_recent": rejection_reason(col("blocked_if_recent"), *match_flags),
    }
    return evaluated_trials.withColumns(reasons).drop("is_paid")


def diagnose_unmatched(
    verdicts: DataFrame, subscriptions: DataFrame, history: DataFrame
) -> DataFrame:
    """Find the most likely cause for each trial rejected for having no matching subscription.

    ``gap_seconds`` is the time between the trial and the email's nearest eligible subscription.
    """
    unmatched_trials = materialize(
        verdicts.filter(col("rejection_reason") == NO_MATCHING_SUBSCRIPTION).select(
            "id_tracking_order", "referrer_id", "email", "dt", "subscription_id"
        )
    )
    gap_micros = F.abs(micros_between(col("dt"), col("created")))
    eligible_gap_micros = when(col("is_good_subscription"), gap_micros)
    email_match_stats = (
        lookup_join(subscriptions, unmatched_trials, "email", "inner")
        .groupBy("id_tracking_order")
        .agg(
            floor_div(F.min(eligible_gap_micros), MICROS_PER_SECOND).alias(
                "gap_seconds"
            ),
            bool_or(utc_day(col("created")) == utc_day(col("dt"))).alias("same_day"),
            bool_or(col("billing_subscription_id") == col("subscription_id")).alias(
                "owned"
            ),
        )
    )
    subscription_ids = history.selectExpr(
        "id AS subscription_id", "false AS has_item"
    ).union(subscriptions.selectExpr("billing_subscription_id", "true"))
    known_subscriptions = subscription_ids.groupBy("subscription_id").agg(
        bool_or("has_item").alias("has_item")
    )
    cause = (
        when(col("same_day"), "ineligible_product")
        .when(col("gap_seconds") < SECONDS_PER_DAY, "adjacent_day")
        .when(col("has_item") & ~col("owned").eqNullSafe(True), "other_email")
        .when(~col("has_item"), "no_item")
        .otherwise("unexplained")
    )
    return (
        salted_lookup_join(
            unmatched_trials,
            known_subscriptions,
            "subscription_id",
            salt="id_tracking_order",
        )
        .join(email_match_stats, "id_tracking_order", "left")
        .select("id_tracking_order", "referrer_id", cause.alias("cause"), "gap_seconds")
    )


def find_ambiguous_matches(verdicts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return trials with multiple candidate subscriptions, flagging unpaid matches chosen over paid."""
    ambiguous_days = (
        subscriptions.filter("is_good_subscription")
        .withColumn("day", utc_day(col("created")))
        .select("email", "day", "billing_subscription_id", "is_paid")
        .distinct()
        .groupBy("email", "day")
        .agg(
            count("*").alias("candidates"), count_if("is_paid").alias("paid_candidates")
        )
        .filter(col("candidates") > 1)
    )
    trials = verdicts.withColumn("day", utc_day(col("dt")))
    return lookup_join(
        trials, ambiguous_days, ["email", "day"], "inner", nulls_match=True
    ).select(
        "id_tracking_order",
        "referrer_id",
        "billing_subscription_id",
        "candidates",
        "paid_candidates",
        (~col("is_paid") & (col("paid_candidates") > 0)).alias("paid_passed_over"),
        "rejection_reason",
    )


def run_parameter_sweep(
    program: Program,
    shifts: Sequence[int],
    lookbacks: Sequence[int],
    thresholds: Sequence[int],
) -> DataFrame:
    """Aggregate verdicts and points for every combination of time shift, lookback and threshold.

    The sources are read and joined once. A shift applies equally to all orders, so the set of
    trials is unchanged; only the trial date, and therefore the match, can differ.
    """
    sources, rules = program.sources, program.rules
    shifted_day = utc_day(add_hours(col("dt"), col("shift_hours") - rules.shift_hours))
    blocked_flags = [
        struct(
            lit(months).alias("lookback_months"),
            is_blocked(col("day"), lit(months), rules.lookback).alias("is_blocked"),
        )
        for months in lookbacks
    ]
    trial_matches = (
        with_subscription_calendar(program.trials, program.subscriptions)
        .withColumn("shift_hours", explode(lit(list(shifts))))
        .withColumn("day", shifted_day)
        .withColumns(
            {"match": best_match_on_day(col("day")), "blocks": array(*blocked_flags)}
        )
        .select("id_tracking_order", "shift_hours", "match.*", "blocks")
    )
    max_payments = (
        filter_paid_invoices(sources.invoices)
        .groupBy("billing_subscription_id")
        .agg(F.max("subtotal").alias("largest"))
    )
    reason = rejection_reason(
        col("is_blocked"),
        col("billing_subscription_id").isNotNull(),
        (col("largest") > col("min_subtotal")).eqNullSafe(True),
    )
    verdicts = (
        join_subscription_attributes(trial_matches, max_payments)
        .select("*", inline("blocks"))
        .withColumn("min_subtotal", explode(lit(list(thresholds))))
        .withColumn("rejection_reason", reason)
    )
    counts = (
        with_points(verdicts, sources.point_rules)
        .groupBy(*SWEEP_PARAMETERS_SCHEMA.names)
        .agg(*verdict_counts(), F.sum("points").alias("points"))
    )
    param_grid = dataframe_from_rows(
        sources.spark,
        SWEEP_PARAMETERS_SCHEMA,
        list(product(shifts, lookbacks, thresholds)),
    )
    return param_grid.join(counts, SWEEP_PARAMETERS_SCHEMA.names, "left").fillna(0)


def find_changed_verdicts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the emails whose trial order or verdict differs between ``old`` and ``new``."""

    def select_with_prefix(verdicts: DataFrame, prefix: str) -> DataFrame:
        return verdicts.selectExpr(
            "email",
            f"id_tracking_order AS {prefix}_order",
            f"referrer_id AS {prefix}_referrer",
            f"coalesce(rejection_reason, 'good') AS {prefix}_verdict",
        )

    order_changed = col("old_order") != col("new_order")
    return (
        lookup_join(
            select_with_prefix(old, "old"),
            select_with_prefix(new, "new"),
            "email",
            "inner",
            nulls_match=True,
        )
        .filter(order_changed | (col("old_verdict") != col("new_verdict")))
        .select(
            *("old_order", "new_order", "email"),
            *("old_referrer", "new_referrer", "old_verdict", "new_verdict"),
            when(order_changed, "displaced")
            .otherwise("verdict_changed")
            .alias("change_type"),
        )
    )


def lookback_rule_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each trial's verdict under the ``AS_WRITTEN`` and ``RECENT`` lookback modes."""
    program = Program.open(spark, source_dir)
    return compare_lookback_rules(
        program.trials, materialize(program.billed_subscriptions)
    )


def unmatched_trial_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report why trials matched no subscription, including near misses across a date boundary."""
    program = Program.open(spark, source_dir)
    subscriptions = materialize(program.billed_subscriptions)
    verdicts = evaluate_trials(program.trials, subscriptions)
    return diagnose_unmatched(verdicts, subscriptions, program.sources.history)


def ambiguous_subscription_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report trials with multiple same-day subscriptions, flagging unpaid matches chosen over paid."""
    program = Program.open(spark, source_dir)
    subscriptions = materialize(program.billed_subscriptions)
    return find_ambiguous_matches(
        evaluate_trials(program.trials, subscriptions), subscriptions
    )


def eligibility_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how verdicts and points vary with the time shift, lookback and payment threshold."""
    return run_parameter_sweep(
        Program.open(spark, source_dir),
        shifts=(7, 8),
        lookbacks=(0, 6, 12),
        thresholds=(0, 40, 80),
    )


def trial_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report verdicts from a year ago that were changed by rows ingested since then."""
    program = Program.open(spark, source_dir)
    return find_changed_verdicts(program.as_of(EARLIER_RUN).verdicts, program.verdicts)


def superseded_version_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report verdicts that depend on a stale subscription version, e.g. a reverted cancellation."""
    program = Program.open(spark, source_dir)
    current_sources = program.sources.using(
        subscription_history=get_current_versions(program.sources.history)
    )
    trials = materialize(
        program.trials.select("id_tracking_order", "email", "dt", "referrer_id")
    )
    subscription_variants = (
        program.billed_subscriptions,
        Program(current_sources).billed_subscriptions,
    )
    verdicts = (
        evaluate_trials(trials, subscriptions)
        for subscriptions in subscription_variants
    )
    return find_changed_verdicts(*verdicts).selectExpr(
        "old_order AS id_tracking_order",
        "old_referrer AS referrer_id",
        "old_verdict AS verdict",
        "new_verdict AS verdict_if_current",
    )
