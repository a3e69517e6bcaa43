"""Segment referrers by trial outcome.

Runs k-means on each referrer's profile, the share of their trials with each verdict. Spark ML's
KMeans initializes from random rows, so its result depends on the input layout. Here each centroid
is initialized to the profile nearest a predefined archetype and means are aggregated as decimals,
so the result is independent of row order and partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, expr, get, lit, struct

from vouchline.operators.eligibility import REJECTION_REASONS, verdict_counts
from vouchline.plans.program import Program
from vouchline.sources.scratch import materialize

Profile = tuple[float, ...]

SHARE_COLUMNS = ("good_share", "recent_share", "unmatched_share", "unpaid_share")
MIN_TRIALS = 5

# Initialization targets: referrers of qualifying trials, returning members, and unmatched or
# unpaid trials.
ARCHETYPES = ((1.0, 0.0, 0.0, 0.0), (0.0, 1.0, 0.0, 0.0), (0.0, 0.0, 0.5, 0.5))

# Iteration stops when no centroid moves further than this. A profile's assigned centroid is then
# at most twice this tolerance further away than its nearest centroid.
CONVERGENCE_TOLERANCE = 0.005


def segment_by_outcome(verdicts: DataFrame, min_trials: int = MIN_TRIALS) -> DataFrame:
    """Assign a ``segment`` and centroid ``distance`` to referrers with at least ``min_trials``."""
    counts = verdicts.groupBy("referrer_id").agg(*verdict_counts())
    shares = [
        (col(count_col) / col("trials")).alias(share_col)
        for count_col, share_col in zip(
            ("good", *REJECTION_REASONS), SHARE_COLUMNS, strict=True
        )
    ]
    profiles = materialize(
        counts.filter(col("trials") >= min_trials).select(
            "referrer_id", "trials", *shares
        )
    )
    centroids = _initial_centroids(profiles)
    if not centroids:
        return profiles.withColumns({"segment": lit(0), "distance": lit(0.0)})
    centroids, means = _run_kmeans(profiles, centroids)
    segmented = profiles.withColumn("segment", _nearest_centroid(centroids)["segment"])
    return segmented.withColumn(
        "distance", get(array(*map(_distance_to, means)), "segment")
    )


def segment_referrers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster referrers by typical trial outcome: qualifying, returning member or unmatched/unpaid."""
    return segment_by_outcome(Program.open(spark, source_dir).verdicts)


def _initial_centroids(profiles: DataFrame) -> list[Profile]:
    """Select the nearest distinct profile for each archetype, or fewer if profiles run out."""
    centroids: list[Profile] = []
    for archetype in ARCHETYPES:
        if (
            nearest := profiles.select(*SHARE_COLUMNS)
            .orderBy(_distance_to(archetype), *SHARE_COLUMNS)
            .first()
        ):
            centroids.append(tuple(nearest))
            profiles = profiles.filter(_distance_to(centroids[-1]) > 0)
    return centroids


def _run_kmeans(
    profiles: DataFrame, centroids: list[Profile]
) -> tuple[list[Profile], list[Profile]]:
    """Run k-means to convergence and return the centroids and the means of their clusters."""
    mean = struct(
        *(avg(col(share_col).cast("decimal(19,18)")) for share_col in SHARE_COLUMNS)
    )
    while True:
        nearest = _nearest_centroid(centroids)
        segments = (
            profiles.groupBy(nearest["segment"].alias("segment"))
            .agg(
                mean.alias("mean"),
                F.max(struct(nearest["distance"], *SHARE_COLUMNS)).alias("outlier"),
            )
            .collect()
        )
        means = [tuple(map(float, segment.mean)) for segment in sorted(segments)]
        if len(means) < len(centroids):
            # Reinitialize empty clusters with the profile farthest from its centroid.
            _, *farthest_profile = max(segment.outlier for segment in segments)
            means += [tuple(farthest_profile)] * (len(centroids) - len(means))
        elif max(map(math.dist, centroids, means)) <= CONVERGENCE_TOLERANCE:
            return centroids, means
        centroids = means


def _nearest_centroid(centroids: Sequence[Profile]) -> Column:
    candidates = [
        struct(_distance_to(centroid).alias("distance"), lit(segment).alias("segment"))
        for segment, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _distance_to(centre: Profile) -> Column:
    squared_diffs = (
        f"pow({share} - {value!r}D, 2)"
        for share, value in zip(SHARE_COLUMNS, centre, strict=True)
    )
    return expr(f"sqrt({' + '.join(squared_diffs)})")
