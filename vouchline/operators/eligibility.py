"""Eligibility: whether a trial earns its referrer a reward, and if not, why.

A trial qualifies if its email started an eligible subscription on the same day, paid for it, and
had no earlier subscription that blocks it. Subscriptions and their payments are aggregated to one
row per email before the join with trials. This way the trials are shuffled once and no join fans
out, even for a hot key such as a placeholder address or a house account.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    get,
    isnotnull,
    lit,
    struct,
    when,
)

from vouchline.config import DEFAULT_RULES, Lookback, Rules
from vouchline.functions.times import descending_time_key, utc_day
from vouchline.operators.relational import salted_lookup_join

# Rejection reasons, in evaluation order.
RECENT_SUBSCRIPTION = "recent_subscription"
NO_MATCHING_SUBSCRIPTION = "no_matching_subscription"
NO_GOOD_PAYMENT = "no_good_payment"
REJECTION_REASONS = (RECENT_SUBSCRIPTION, NO_MATCHING_SUBSCRIPTION, NO_GOOD_PAYMENT)

# Columns of the matched subscription that are included in a verdict.
MATCH_COLUMNS = (
    "billing_subscription_id",
    "customer_id",
    "sub_category",
    "product",
    "subscription_created",
)
PAYMENT_COLUMNS = ("first_paid", "is_paid")


def evaluate_trials(
    trials: DataFrame, subscriptions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the columns from :func:`match_trials` and :func:`with_verdict` to each trial.

    ``subscriptions`` must be merged versions with payment columns, such as
    ``Program.billed_subscriptions``.
    """
    return with_verdict(match_trials(trials, subscriptions, rules))


def match_trials(
    trials: DataFrame, subscriptions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add :data:`MATCH_COLUMNS` (null if unmatched) and ``is_blocked`` to each trial.

    The match's :data:`PAYMENT_COLUMNS` are also added if ``subscriptions`` has them.
    """
    trial_day = utc_day(col("dt"))
    match_exprs = {
        "match": best_match_on_day(trial_day),
        "is_blocked": is_blocked(trial_day, lit(rules.lookback_months), rules.lookback),
    }
    matched = with_subscription_calendar(trials, subscriptions).withColumns(match_exprs)
    match_fields = MATCH_COLUMNS + (
        PAYMENT_COLUMNS if _has_payment_columns(subscriptions) else ()
    )
    return matched.selectExpr(
        *trials.columns, *(f"match.{name}" for name in match_fields), "is_blocked"
    )


def with_verdict(matched: DataFrame) -> DataFrame:
    """Add ``is_good_referral`` and ``rejection_reason``. An unmatched trial counts as unpaid."""
    is_paid = col("is_paid").eqNullSafe(True)
    is_matched = col("billing_subscription_id").isNotNull()
    reason = rejection_reason(col("is_blocked"), is_matched, is_paid)
    verdict_columns = {
        "is_paid": is_paid,
        "is_good_referral": reason.isNull().cast("int"),
        "rejection_reason": reason,
    }
    return matched.withColumns(verdict_columns)


def match_candidate_struct(with_payment: bool) -> Column:
    """Build a sortable struct for an eligible subscription version; the minimum is the best match.

    Candidates are ranked by latest end, then latest creation time. Payment fields sort after the
    subscription ID, so they do not affect which subscription is chosen: an open, unpaid one
    outranks a cancelled, paid one. Between two states of the same subscription, the one with the
    earlier payment sorts first.
    """
    fields = [
        descending_time_key(col("ref_date")).alias("end_rank"),
        descending_time_key(col("created")).alias("start_rank"),
        *MATCH_COLUMNS[:-1],
        col("created").alias("subscription_created"),
    ]
    if with_payment:
        payment_rank = (
            when(isnotnull("first_paid"), 0).when(col("is_paid"), 1).otherwise(2)
        )
        fields += [payment_rank.alias("payment_rank"), *PAYMENT_COLUMNS]
    return when(col("is_good_subscription"), struct(*fields))


def join_subscription_attributes(
    matched: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Left join subscription ``attributes`` to trials, salted because many have a null join key."""
    return salted_lookup_join(
        matched, attributes, "billing_subscription_id", salt="id_tracking_order"
    )


def with_subscription_calendar(
    trials: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Add ``calendar``, an array with one entry per day the trial's email started a subscription.

    Each entry holds the ``day``, the ``first_end`` and ``last_end`` of that day's subscriptions,
    and their best :func:`match_candidate_struct` as ``match``. The array size is therefore bounded
    by the number of days, however many subscriptions an email has. A trial with a null email gets
    the calendar of the subscriptions with a null email.
    """
    calendars = (
        subscriptions.groupBy("email", utc_day(col("created")).alias("day"))
        .agg(
            utc_day(F.min("earliest_ref_date")).alias("first_end"),
            utc_day(F.max("ref_date")).alias("last_end"),
            F.min(match_candidate_struct(_has_payment_columns(subscriptions))).alias(
                "match"
            ),
        )
        .groupBy(struct("email").alias("person"))
        .agg(
            collect_list(struct("day", "first_end", "last_end", "match")).alias(
                "calendar"
            )
        )
    )
    # Both sides have one row per email. Wrapping the join key in a struct makes nulls compare equal
    # and, unlike a null-safe comparison, lets the join reuse the aggregate's partitioning.
    return trials.join(calendars, struct("email") == col("person"), "left").drop(
        "person"
    )


def best_match_on_day(trial_day: Column) -> Column:
    """Return the match in ``calendar`` for ``trial_day``, using a null-safe comparison."""
    same_day_entries = F.filter(
        "calendar", lambda entry: entry["day"].eqNullSafe(trial_day)
    )
    return get(same_day_entries, 0)["match"]


def is_blocked(trial_day: Column, months: Column, lookback: Lookback) -> Column:
    """Return whether an earlier subscription in ``calendar`` blocks the trial. Never null.

    A trial with a null email or day is never blocked.
    """
    has_blocker = exists(
        "calendar", lambda entry: entry_blocks_trial(entry, trial_day, months, lookback)
    )
    return col("email").isNotNull() & coalesce(has_blocker, lit(False))


def entry_blocks_trial(
    entry: Column, trial_day: Column, months: Column, lookback: Lookback
) -> Column:
    """Return whether the subscriptions in one calendar entry block a trial on ``trial_day``."""
    if lookback == Lookback.AS_WRITTEN:
        in_lookback = add_months(entry["first_end"], -months) < trial_day
    else:
        in_lookback = entry["last_end"] > add_months(trial_day, -months)
    return (entry["day"] < trial_day) & in_lookback


def rejection_reason(blocked: Column, matched: Column, paid: Column) -> Column:
    """Return the reason for the first check a trial fails, or null if it qualifies."""
    return (
        when(blocked, RECENT_SUBSCRIPTION)
        .when(~matched, NO_MATCHING_SUBSCRIPTION)
        .when(~paid, NO_GOOD_PAYMENT)
    )


def is_good_verdict() -> Column:
    """Return whether the verdict marks the trial as a qualifying referral."""
    return col("is_good_referral") == 1


def verdict_counts() -> list[Column]:
    """Return verdict aggregates: ``trials``, ``good`` and one count per rejection reason."""
    reason = col("rejection_reason")
    return [
        count("*").alias("trials"),
        count_if(reason.isNull()).alias("good"),
        *(count_if(reason == name).alias(name) for name in REJECTION_REASONS),
    ]


def _has_payment_columns(subscriptions: DataFrame) -> bool:
    return set(PAYMENT_COLUMNS) <= set(subscriptions.columns)
