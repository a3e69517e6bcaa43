"""Predict the probability that a new trial qualifies, using only the fields on its order."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    get_json_object,
    lit,
    pmod,
    when,
    xxhash64,
)

from vouchline.functions.times import instant
from vouchline.operators.relational import lookup_join
from vouchline.plans.program import Program
from vouchline.sources.scratch import materialize

SIGN_UP_FIELDS = {
    "card_funding": "$.purchase.card_funding",
    "utm_source": "$.purchase.contact.utm_source",
    "device": "$.purchase.contact.device",
}
TRAINING_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)

# Smoothing pseudo-count that shrinks each referrer's qualification rate towards the global mean.
PRIOR_TRIALS = 30
NUM_FOLDS = 5
NUM_HASHED_FEATURES = 2**12


def score_trials(verdicts: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on the trials before ``training_cutoff`` and predict a ``probability`` for the rest.

    The model is a logistic regression on the sign-up fields and the target-encoded referrer. The
    fields are hashed, so missing or unseen values need no special handling.
    """
    trials = materialize(
        verdicts.filter(col("dt").isNotNull()).select(
            "id_tracking_order",
            "referrer_id",
            "is_good_referral",
            *(
                get_json_object("json", path).alias(name)
                for name, path in SIGN_UP_FIELDS.items()
            ),
            (col("dt") < instant(training_cutoff)).alias("is_past"),
        )
    )
    base_rate = trials.filter("is_past").agg(avg("is_good_referral")).first()[0]
    if base_rate in (None, 0, 1):
        scored = trials.withColumn(
            "probability", lit(0.5 if base_rate is None else base_rate)
        )
    else:
        scored = _fit_and_score(_with_referrer_target_encoding(trials, base_rate))
    return scored.filter("NOT is_past").select(
        "id_tracking_order", "referrer_id", "probability", "is_good_referral"
    )


def predict_trial_qualification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the qualification probability and actual verdict of each trial since July 2025."""
    return score_trials(Program.open(spark, source_dir).verdicts, TRAINING_CUTOFF)


def _with_referrer_target_encoding(trials: DataFrame, base_rate: float) -> DataFrame:
    """Add ``record``, the referrer's smoothed historical qualification rate minus ``base_rate``.

    Training rows are encoded out-of-fold to prevent target leakage. Rows to be scored form an extra
    fold that contributes no labels and is encoded from all the training folds.
    """
    fold = when(
        col("is_past"), pmod(xxhash64("id_tracking_order"), NUM_FOLDS)
    ).otherwise(NUM_FOLDS)
    with_folds = trials.withColumn("fold", fold)
    referrer_window = Window.partitionBy("referrer_id")
    oof_total, oof_good = (
        F.sum(name).over(referrer_window) - col(name) for name in ("seen", "good")
    )
    encodings = (
        with_folds.groupBy("referrer_id", "fold")
        .agg(
            count_if("is_past").alias("seen"),
            count_if(col("is_past") & (col("is_good_referral") == 1)).alias("good"),
        )
        .withColumn(
            "record", (oof_good - oof_total * base_rate) / (oof_total + PRIOR_TRIALS)
        )
        .drop("seen", "good")
    )
    return lookup_join(with_folds, encodings, ["referrer_id", "fold"], "inner")


def _fit_and_score(trials: DataFrame) -> DataFrame:
    input_cols = [*SIGN_UP_FIELDS, "record"]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    features = hasher.transform(trials)
    estimator = LogisticRegression(labelCol="is_good_referral", regParam=0.01, tol=1e-5)
    scored = estimator.fit(features.filter("is_past")).transform(features)
    # Round for reproducibility: the last digits depend on task completion order.
    return scored.withColumn(
        "probability", F.round(vector_to_array("probability")[1], 6)
    )
