"""Test that models beat simple baselines on held-out data, avoid leakage and are deterministic."""

import math
from collections import defaultdict
from datetime import timedelta
from random import Random
from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support.rows import create_df, collect_rows, utc
from tests.support.sql import run_query
from vouchline.functions.times import instant
from vouchline.models import abuse, forecast, qualification, segments
from vouchline.operators.eligibility import REJECTION_REASONS
from vouchline.plans.program import Program
from vouchline.sources.schemas import HISTORY, dataframe_from_rows
from vouchline.sources.scratch import materialize

JOBS = (
    qualification.predict_trial_qualification,
    forecast.forecast_referrer_trials,
    segments.segment_referrers,
    abuse.referrer_abuse_scores,
)


@pytest.fixture(scope="module")
def verdicts(spark, medium_dir):
    return materialize(Program.open(spark, medium_dir).verdicts)


def compute_roc_auc(scores: list[float], labels: list[int]) -> float:
    positive_ranks = pd.Series(scores).rank()[pd.Series(labels) == 1]
    n_pos = sum(labels)
    return (positive_ranks.sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def assert_segments_converged(
    segment_rows: list[tuple], expected_segments: int
) -> None:
    profiles = defaultdict(list)
    for _, _, *profile, segment, _ in segment_rows:
        profiles[segment].append(profile)
    assert sorted(profiles) == list(range(expected_segments))
    centroids = {
        key: list(map(fmean, zip(*profiles[key], strict=True))) for key in profiles
    }
    for _, _, *profile, segment, distance in segment_rows:
        assert sum(profile) == pytest.approx(1)
        assert distance == pytest.approx(
            math.dist(profile, centroids[segment]), abs=1e-9
        )
        assert (
            distance
            <= min(math.dist(profile, centroid) for centroid in centroids.values())
            + 0.02
        )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_models_handle_messy_and_empty_tables(spark, messy_dir, empty_dir, job):
    messy_df = job(spark, messy_dir)
    empty_df = job(spark, empty_dir)
    assert empty_df.isEmpty() and empty_df.dtypes == messy_df.dtypes
    numeric_rows = collect_rows(
        messy_df, *(name for name, dtype in messy_df.dtypes if dtype != "string")
    )
    assert numeric_rows and all(
        0 <= value < math.inf for row in numeric_rows for value in row
    )


def test_qualification_model_beats_traffic_source_baseline(spark, medium_dir):
    columns = (
        "id_tracking_order, json ->> '$.purchase.contact.utm_source', is_good_referral"
    )
    trials_sql = f"SELECT {columns} FROM {{verdicts}}"
    train_rows = run_query(medium_dir, f"{trials_sql} WHERE dt < '2025-07-01'")
    test_rows = run_query(
        medium_dir, f"{trials_sql} WHERE dt >= '2025-07-01' ORDER BY 1"
    )
    labels_by_source = defaultdict(list)
    for _, source, label in train_rows:
        labels_by_source[source].append(label)
    baseline = [
        fmean(labels_by_source[source] or [row[2] for row in train_rows])
        for _, source, _ in test_rows
    ]

    predictions = collect_rows(
        qualification.predict_trial_qualification(spark, medium_dir)
    )
    assert [(row[0], row[3]) for row in predictions] == [
        (row[0], row[2]) for row in test_rows
    ]
    probabilities = [row[2] for row in predictions]
    labels = [row[3] for row in predictions]
    assert all(0 <= probability <= 1 for probability in probabilities)
    assert (
        compute_roc_auc(probabilities, labels)
        > compute_roc_auc(baseline, labels) + 0.02
    )


def test_holdout_labels_do_not_leak_into_qualification_scores(verdicts):
    def collect_scores(verdicts_df):
        scored_df = qualification.score_trials(
            verdicts_df, qualification.TRAINING_CUTOFF
        )
        return collect_rows(scored_df, "id_tracking_order", "probability")

    is_holdout = col("dt") >= instant(qualification.TRAINING_CUTOFF)
    label = col("is_good_referral")
    flipped_df = verdicts.withColumn(
        "is_good_referral", when(is_holdout, 1 - label).otherwise(label)
    )
    assert collect_scores(flipped_df.repartition(3)) == collect_scores(verdicts)


def compute_relative_error(forecasts: list[tuple]) -> float:
    baseline_error, model_error = (
        fmean((math.log1p(row[column]) - math.log1p(row[2])) ** 2 for row in forecasts)
        for column in (1, 3)
    )
    return model_error / baseline_error


def test_forecast_beats_previous_quarter_baseline(spark, medium_dir):
    forecasts = collect_rows(forecast.forecast_referrer_trials(spark, medium_dir))
    assert [row[:3] for row in forecasts] == sorted(
        run_query(medium_dir, "FROM {quarterly_trials}")
    )
    assert compute_relative_error(forecasts) <= 0.7


@pytest.mark.parametrize(("trials_per_quarter", "bound"), [(0.5, 0.7), (5, 0.8)])
def test_forecast_does_not_require_full_quarter_of_history(
    spark, trials_per_quarter, bound
):
    """The high-volume bound is looser: even the true rate distribution only achieves 0.76."""
    rng, trials = Random(3), []
    for referrer_index in range(500):
        day = rng.uniform(0, 91)
        rate = rng.gammavariate(2, trials_per_quarter / 2)
        while day < 184:
            trials.append(
                (f"R{referrer_index}", utc("2025-07-01") + timedelta(days=day))
            )
            day += 91 * rng.expovariate(rate)
    trials_df = create_df(spark, "referrer_id string, dt timestamp", trials)
    forecasts = collect_rows(
        forecast.forecast_trials(trials_df, forecast.FORECAST_QUARTER)
    )
    assert len(forecasts) == 500 and compute_relative_error(forecasts) <= bound


def test_target_quarter_does_not_leak_into_forecast(verdicts):
    def collect_forecasts(trials_df):
        forecast_df = forecast.forecast_trials(trials_df, forecast.FORECAST_QUARTER)
        return collect_rows(forecast_df, "referrer_id", "forecast")

    history_df = verdicts.where(col("dt") < instant(utc("2025-10-01")))
    assert collect_forecasts(history_df.repartition(3)) == collect_forecasts(verdicts)


def test_segments_converge_independently_of_partitioning(spark, medium_dir, verdicts):
    segment_rows = collect_rows(segments.segment_referrers(spark, medium_dir))
    assert [row[:6] for row in segment_rows] == sorted(
        run_query(medium_dir, "FROM {referrer_profiles}")
    )
    assert_segments_converged(segment_rows, 3)
    assert (
        collect_rows(segments.segment_by_outcome(verdicts.repartition(7)))
        == segment_rows
    )


@pytest.mark.parametrize(
    ("outcome_counts", "expected_segments"),
    [
        ([(5, 0, 0, 0), (10, 0, 0, 0)], 1),
        ([(4, 1, 0, 0), (8, 2, 0, 0), (3, 2, 0, 0), (0, 0, 4, 0)], 2),
        ([(100, 0, 0, 0), (99, 1, 0, 0), (98, 2, 0, 0), (98, 2, 0, 0)], 3),
    ],
)
def test_creates_one_segment_per_distinct_profile(
    spark, outcome_counts, expected_segments
):
    rows = [
        (f"R{referrer_index}", reason)
        for referrer_index, counts in enumerate(outcome_counts)
        for reason, count in zip((None, *REJECTION_REASONS), counts, strict=True)
        for _ in range(count)
    ]
    outcomes_df = create_df(spark, "referrer_id string, rejection_reason string", rows)
    assert_segments_converged(
        collect_rows(segments.segment_by_outcome(outcomes_df)), expected_segments
    )


def test_each_abuse_pattern_ranks_above_legitimate_referrers(spark):
    trials, competing_orders, history = [], [], []
    for referrer in [*abuse.SIGNALS, *(f"honest{i}" for i in range(25))]:
        for trial_index in range(12):
            order_id = len(trials)
            ordered_at = utc("2025-01-01") + timedelta(
                minutes=trial_index * (1 if referrer == "bursts" else 900)
            )
            email = (
                f"me+{trial_index}@example.com"
                if referrer == "aliases"
                else f"{order_id}@example.com"
            )
            is_rejected = referrer == "rejections" or trial_index < 3
            outcome = ("no_good_payment", None) if is_rejected else (None, 100)
            trials.append(
                (referrer, email, ordered_at, order_id, f"s{order_id}", *outcome)
            )
            tenure = timedelta(
                days=(
                    20 if referrer == "early_cancellations" or trial_index == 5 else 300
                )
            )
            history.append(
                (
                    f"s{order_id}",
                    None,
                    ordered_at,
                    None,
                    ordered_at + tenure,
                    ordered_at,
                )
            )
            if referrer == "shared_people":
                competing_orders.append(
                    (f"honest{trial_index}", email, ordered_at + timedelta(days=99))
                )

    order_schema = "referrer_id string, email string, dt timestamp"
    verdict_schema = (
        "billing_subscription_id string, rejection_reason string, points long"
    )
    orders_df = create_df(
        spark, order_schema, [trial[:3] for trial in trials] + competing_orders
    )
    trials_df = create_df(
        spark, f"{order_schema}, id_tracking_order long, {verdict_schema}", trials
    )
    scores_df = abuse.score_abuse(
        orders_df, trials_df, dataframe_from_rows(spark, HISTORY, history)
    )
    ranked_rows = collect_rows(scores_df, "review_rank", "referrer_id", "main_signal")
    assert [row[0] for row in ranked_rows] == list(range(1, 31))
    assert {row[1:] for row in ranked_rows[:5]} == {
        (signal, signal) for signal in abuse.SIGNALS
    }
