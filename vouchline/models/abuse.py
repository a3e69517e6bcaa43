"""Abuse scoring to prioritize referrers for review before payout.

Each *signal* is a rate: suspicious cases divided by total cases. A referrer's rate is converted to
a z-score against the program-wide rate, and the abuse score is the L2 norm of those z-scores.
Negative z-scores are clipped to 0, so a low rate on one signal cannot offset a high rate on another.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from vouchline.functions.amounts import total
from vouchline.functions.emails import drop_plus_tag
from vouchline.functions.times import MICROS_PER_DAY, micros_between
from vouchline.operators.attribution import first_order_per_email
from vouchline.operators.awards import with_points
from vouchline.operators.bursts import find_bursts
from vouchline.operators.eligibility import (
    evaluate_trials,
    join_subscription_attributes,
)
from vouchline.operators.relational import lookup_join, union_all
from vouchline.operators.sequences import with_row_number
from vouchline.operators.subscriptions import get_current_versions
from vouchline.plans.program import Program
from vouchline.reports.networks import MAX_REFERRERS_PER_EMAIL
from vouchline.sources.scratch import materialize

# Signal name -> (suspicious count column, total count column).
SIGNALS = {
    "aliases": ("alias_trials", "trials"),
    "bursts": ("burst_orders", "orders"),
    "shared_people": ("shared_emails", "emails"),
    "rejections": ("rejected_trials", "trials"),
    "early_cancellations": ("early_cancellations", "awards"),
}

# A rewarded member who cancels within this many days of sign-up has paid just enough to qualify.
EARLY_CANCELLATION_DAYS = 45

# Intraclass correlation among a legitimate referrer's cases. Without this overdispersion
# correction, the largest referrers would be flagged for minor differences in their audience.
CASE_CORRELATION = 0.02


def score_abuse(
    referred: DataFrame, verdicts_with_points: DataFrame, history: DataFrame
) -> DataFrame:
    """Rank every referrer in the deduplicated ``referred`` orders by abuse score.

    Returns ``review_rank`` (1-based), ``abuse_score``, ``main_signal``, the ``points`` earned, the
    counts behind each signal and its z-score as ``<signal>_z``.
    """
    signal_counts = union_all(
        [
            _order_signal_counts(referred),
            _trial_signal_counts(verdicts_with_points, history),
        ]
    )
    sums = [
        total(name).alias(name)
        for name in signal_counts.columns
        if name != "referrer_id"
    ]
    counts = materialize(signal_counts.groupBy("referrer_id").agg(*sums))
    totals = counts.agg(*sums).first()

    z_scores = {
        f"{signal}_z": _excess_z_score(
            cases_col, total_col, totals[cases_col] / max(totals[total_col], 1)
        )
        for signal, (cases_col, total_col) in SIGNALS.items()
    }
    top_signal = greatest(
        *(
            struct(col(f"{name}_z").alias("z"), lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    scored = counts.withColumns(z_scores).withColumns(
        {
            "abuse_score": sqrt(sum(col(z_col) ** 2 for z_col in z_scores)),
            "main_signal": when(top_signal["z"] > 0, top_signal["name"]),
        }
    )
    review_order = [desc("abuse_score"), desc("points"), "referrer_id"]
    ranked = with_row_number(scored, [], review_order, "review_rank")
    leading_cols = [
        "referrer_id",
        "review_rank",
        "abuse_score",
        "main_signal",
        "points",
    ]
    return ranked.select(
        *leading_cols, *(name for name in ranked.columns if name not in leading_cols)
    )


def referrer_abuse_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all referrers, ranked by abuse score."""
    program = Program.open(spark, source_dir)
    referred = materialize(
        program.referred_orders.select(
            "id_tracking_order", "email", "dt", "referrer_id"
        ).distinct()
    )
    sources = program.sources
    trials = first_order_per_email(referred)
    verdicts = evaluate_trials(trials, program.billed_subscriptions)
    return score_abuse(
        referred, with_points(verdicts, sources.point_rules), sources.history
    )


def _order_signal_counts(referred: DataFrame) -> DataFrame:
    order_counts = referred.groupBy("referrer_id", "email").agg(
        count("*").alias("orders")
    )
    has_email = col("email") != ""
    referrers_per_email = (
        order_counts.filter(has_email)
        .groupBy("email")
        .agg(count("*").alias("claimants"))
    )
    email_counts = lookup_join(order_counts, referrers_per_email, "email").select(
        "referrer_id",
        "orders",
        has_email.cast("int").alias("emails"),
        col("claimants")
        .between(2, MAX_REFERRERS_PER_EMAIL)
        .cast("int")
        .alias("shared_emails"),
    )
    bursts = find_bursts(referred.filter(col("dt").isNotNull()))
    return union_all(
        [email_counts, bursts.selectExpr("referrer_id", "order_count AS burst_orders")]
    )


def _trial_signal_counts(
    verdicts_with_points: DataFrame, history: DataFrame
) -> DataFrame:
    cancellations = get_current_versions(history).selectExpr(
        "id AS billing_subscription_id", "canceled_at"
    )
    micros_to_cancel = micros_between(col("dt"), col("canceled_at"))
    is_awarded = col("points").isNotNull()
    flags = {
        "trials": lit(True),
        "alias_trials": drop_plus_tag(col("email")) != col("email"),
        "rejected_trials": col("rejection_reason").isNotNull(),
        "awards": is_awarded,
        "early_cancellations": is_awarded
        & (micros_to_cancel <= EARLY_CANCELLATION_DAYS * MICROS_PER_DAY),
    }
    return join_subscription_attributes(verdicts_with_points, cancellations).select(
        "referrer_id",
        "points",
        *(flag.cast("int").alias(name) for name, flag in flags.items()),
    )


def _excess_z_score(cases_col: str, total_col: str, base_rate: float) -> Column:
    """Return the z-score of the case count against ``base_rate``, clipped below at 0."""
    size = col(total_col)
    variance = size * base_rate * (1 - base_rate) * (1 + (size - 1) * CASE_CORRELATION)
    return greatest(
        try_divide(col(cases_col) - size * base_rate, sqrt(variance)), lit(0.0)
    )
