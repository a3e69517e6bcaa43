"""Forecast each referrer's trial count for the next quarter, for reward budgeting."""

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    when,
)

from vouchline.functions.amounts import total, total_if
from vouchline.functions.times import utc_day
from vouchline.plans.program import Program
from vouchline.sources.scratch import materialize

FORECAST_QUARTER = date(2025, 10, 1)
DAYS_PER_QUARTER = 91

# Start of each training quarter, in months before the forecast quarter.
TRAINING_ORIGINS = (3, 4, 5, 6)

# Prior strength: the quarters of history at which a referrer's own trial rate and the program-wide
# rate are weighted equally.
PRIOR_QUARTERS = 0.5
RIDGE_PENALTY = 2.0
FEATURES = ("constant", "prior", "last_quarter", "regularity", "age", "silence")


def forecast_trials(trials: DataFrame, quarter_start: date) -> DataFrame:
    """Forecast each known referrer's trials in the three months from ``quarter_start``.

    The prior is the referrer's trial rate since their first trial, shrunk towards the typical rate.
    A ridge regression predicts the log-scale residual. It is trained on rolling past quarters, using
    point-in-time features as of each quarter's first day. Less history gives a smaller correction.
    ``baseline`` (the previous quarter's count) and ``actual`` are included for comparison.
    """
    quarters = materialize(
        _with_features(_quarterly_trial_counts(trials, quarter_start))
    )
    train_df = quarters.filter("months_back > 0").withColumn(
        "miss", log1p("actual") - col("prior")
    )
    weights = _fit_ridge(train_df, "miss")
    log_forecast = sum(
        (weight * col(name) for name, weight in weights.items()), col("prior")
    )
    # Round for reproducibility: the last digits depend on task completion order.
    forecast = F.round(expm1(greatest(log_forecast, lit(0.0))), 6).alias("forecast")
    return quarters.filter("months_back = 0").select(
        "referrer_id", "baseline", "actual", forecast
    )


def forecast_referrer_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each referrer's forecast and actual trial counts for Q4 2025."""
    return forecast_trials(Program.open(spark, source_dir).trials, FORECAST_QUARTER)


def _fit_ridge(df: DataFrame, target_col: str) -> dict[str, float]:
    """Aggregate the normal equations in Spark and solve them. Empty input gives zero weights."""
    pairs = product(FEATURES, (*FEATURES, target_col))
    products = [total(col(left) * col(right)) for left, right in pairs]
    sums = np.reshape(df.agg(*products).first(), (len(FEATURES), -1))
    weights = np.linalg.solve(
        sums[:, :-1] + RIDGE_PENALTY * np.eye(len(FEATURES)), sums[:, -1]
    )
    return dict(zip(FEATURES, weights.tolist(), strict=True))


def _quarterly_trial_counts(trials: DataFrame, quarter_start: date) -> DataFrame:
    """Return ``actual`` trials per referrer and quarter, with activity metrics as of its start."""
    day, start = col("day"), col("start")
    past_day = when(day < start, day)
    return materialize(
        trials.filter(col("dt").isNotNull())
        .groupBy("referrer_id", utc_day(col("dt")).alias("day"))
        .count()
        .withColumn("months_back", explode(lit([0, *TRAINING_ORIGINS])))
        .withColumn("start", add_months(lit(quarter_start), -col("months_back")))
        .groupBy("referrer_id", "months_back")
        .agg(
            total_if(past_day >= add_months(start, -3), "count").alias("baseline"),
            total_if((day >= start) & (day < add_months(start, 3)), "count").alias(
                "actual"
            ),
            (total_if(day < start, "count") - 1).alias("further_trials"),
            count(past_day).alias("active_days"),
            (F.max(datediff(start, past_day)) / DAYS_PER_QUARTER).alias(
                "quarters_known"
            ),
            (F.min(datediff(start, past_day)) / DAYS_PER_QUARTER).alias(
                "quarters_silent"
            ),
        )
        .filter("active_days > 0")
    )


def _with_features(counts: DataFrame) -> DataFrame:
    tenure = col("quarters_known")
    # Average in log space so that one high-volume referrer cannot dominate the typical rate.
    log_rate = log1p(col("further_trials") / tenure)
    quarter_stats = counts.groupBy("months_back").agg(
        expm1(F.sum(tenure * log_rate) / F.sum(tenure)).alias("typical_pace"),
        greatest(F.max(tenure), lit(1.0)).alias("program_age"),
    )
    pseudo_count = PRIOR_QUARTERS * col("typical_pace")
    smoothed_rate = (col("further_trials") + pseudo_count) / (tenure + PRIOR_QUARTERS)
    raw_features = (
        "baseline",
        col("active_days") / col("program_age"),
        tenure,
        "quarters_silent",
    )
    features = lit(1.0), _expected_log_count(smoothed_rate), *map(log1p, raw_features)
    enriched = counts.join(broadcast(quarter_stats), "months_back")
    return enriched.withColumns(dict(zip(FEATURES, features, strict=True)))


def _expected_log_count(rate: Column) -> Column:
    """Approximate the mean of ``log(1 + n)`` for a Poisson count ``n``, to second order."""
    return log1p(rate) - rate / (2 * (1 + rate) ** 2)
