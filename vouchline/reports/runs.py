"""Reports on the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from vouchline.operators import run_log
from vouchline.operators.relational import lookup_join
from vouchline.operators.run_log import (
    ERROR_STATUSES,
    SUCCESS_STATUSES,
    WARN_STATUSES,
    has_status,
)
from vouchline.operators.sequences import with_running_totals
from vouchline.sources.inputs import Sources

MIN_STREAK_LENGTH = 2


def find_failure_streaks(
    runs: DataFrame, results: DataFrame, min_length: int = MIN_STREAK_LENGTH
) -> DataFrame:
    """Find streaks of consecutive failures for each step, and when the step recovered.

    Results with a skipped or unknown status neither extend nor end a streak.
    """
    completed_results = results.filter(
        has_status(ERROR_STATUSES + SUCCESS_STATUSES + WARN_STATUSES)
    )
    steps = completed_results.select(
        "node_name", "run_id", "seq", has_status(ERROR_STATUSES).alias("failed")
    )
    timestamped_steps = lookup_join(
        steps.distinct(), runs.select("run_id", "started_at"), "run_id", "inner"
    )

    # Gaps and islands: a streak and the recovery that ends it share the same count of prior recoveries.
    is_failure = col("failed")
    order_by = ["started_at", "run_id", "seq"]
    recovery_flag = (~is_failure).cast("int")
    return (
        with_running_totals(
            timestamped_steps, ["node_name"], order_by, {"recoveries": recovery_flag}
        )
        .groupBy("node_name", col("recoveries") - recovery_flag)
        .agg(
            F.min(struct(*order_by)).alias("first"),
            count_if(is_failure).alias("failures"),
            F.max(when(is_failure, col("started_at"))).alias("last_failed_at"),
            F.max(when(~is_failure, col("started_at"))).alias("recovered_at"),
        )
        .filter(col("failures") >= min_length)
        .selectExpr(
            "node_name",
            "first.run_id AS first_run_id",
            "first.seq AS first_seq",
            "failures",
            "first.started_at AS first_failed_at",
            "last_failed_at",
            "recovered_at",
        )
    )


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each run's step outcomes, duration, data billed, errors and warnings."""
    sources = Sources(spark, source_dir)
    return run_log.summarize_runs(sources.runs, sources.run_results)


def run_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report errors and warnings for each run that logged steps, even if its run record is missing."""
    return run_log.build_run_digest(Sources(spark, source_dir).run_results)


def run_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each run's problem digest and whether it triggers an alert or blocks delivery."""
    sources = Sources(spark, source_dir)
    return run_log.evaluate_runs(sources.runs, sources.run_results)


def step_failure_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report consecutive failures of each build step, and when it recovered."""
    sources = Sources(spark, source_dir)
    return find_failure_streaks(sources.runs, sources.run_results)
