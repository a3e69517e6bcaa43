"""Build log analysis: per-run summaries, alerts and delivery gating."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from vouchline.functions.amounts import zero_if_null

# Step statuses by outcome. Table steps report success or error; checks report pass or fail.
SUCCESS_STATUSES = ("success", "pass")
WARN_STATUSES = ("warn",)
ERROR_STATUSES = ("error", "fail")
SKIP_STATUSES = ("skipped",)

BYTES_PER_GB = 1000**3


def deduplicate_steps(results: DataFrame) -> DataFrame:
    """Deduplicate steps that were logged more than once."""
    return results.dropDuplicates(["run_id", "seq"])


def has_status(statuses: Sequence[str]) -> Column:
    """Return whether a step's status is one of ``statuses``."""
    return col("status").isin(*statuses)


def problem_counts() -> list[Column]:
    """Return the step aggregates ``num_warn``, ``num_error`` and ``num_skip``."""
    return [
        count_if(has_status(WARN_STATUSES)).alias("num_warn"),
        count_if(has_status(ERROR_STATUSES)).alias("num_error"),
        count_if(has_status(SKIP_STATUSES)).alias("num_skip"),
    ]


def summarize_runs(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Summarize each run's step outcomes, elapsed time, gigabytes billed, errors and warnings.

    ``is_success`` is 1 if every step succeeded or the run has no steps.
    """
    line = concat("node_name", lit(" - "), coalesce("message", lit("")))
    step_stats = (
        deduplicate_steps(results)
        .groupBy("run_id")
        .agg(
            count_if(has_status(SUCCESS_STATUSES)).alias("num_success"),
            *problem_counts(),
            count("*").alias("num_total"),
            F.sum(col("bytes_billed").cast("decimal(19,0)")).alias("bytes_billed"),
            _concat_step_lines(line, ERROR_STATUSES).alias("errors"),
            _concat_step_lines(line, WARN_STATUSES).alias("warnings"),
        )
    )
    count_columns = ["num_success", "num_warn", "num_error", "num_skip", "num_total"]
    rounded_bytes = F.round(zero_if_null("bytes_billed"), -8)
    return runs.join(step_stats, "run_id", "left").select(
        "run_id",
        col("num_success").eqNullSafe(col("num_total")).cast("int").alias("is_success"),
        *(zero_if_null(name).alias(name) for name in count_columns),
        "elapsed_time",
        (rounded_bytes / BYTES_PER_GB).cast("double").alias("gb_processed"),
        *(coalesce(name, lit("")).alias(name) for name in ("errors", "warnings")),
    )


def build_run_digest(results: DataFrame) -> DataFrame:
    """Concatenate errors and warnings into ``digest`` for each run with steps; null if none."""
    line = concat("node_name", lit(": "), coalesce("message", lit("None")))
    digest = _concat_step_lines(line, ERROR_STATUSES + WARN_STATUSES).alias("digest")
    return deduplicate_steps(results).groupBy("run_id").agg(digest)


def evaluate_runs(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Determine whether each run triggers an alert and whether it blocks payout delivery.

    ``alert`` flags a successful run with errors or warnings. ``raises`` flags a successful run with
    no steps, or a failed run with errors or warnings. ``silent_failure`` flags a failed run that
    logged neither. Both ``raises`` and ``silent_failure`` block delivery.
    """
    digests = build_run_digest(results).withColumn("has_steps", lit(True))
    succeeded = coalesce("success", lit(False))
    has_digest = col("digest").isNotNull()
    raises = when(succeeded, col("has_steps").isNull()).otherwise(has_digest)
    silent_failure = ~succeeded & ~has_digest
    return runs.join(digests, "run_id", "left").select(
        "run_id",
        "digest",
        (succeeded & has_digest).alias("alert"),
        raises.alias("raises"),
        silent_failure.alias("silent_failure"),
        (raises | silent_failure).alias("blocks_delivery"),
    )


def _concat_step_lines(line: Column, statuses: Sequence[str]) -> Column:
    """Aggregate the lines of steps with these statuses into a string in step order; null if none."""
    numbered_line = struct("seq", concat(line, lit("\n")).alias("text"))
    lines = sort_array(collect_list(when(has_status(statuses), numbered_line)))
    return nullif(array_join(lines["text"], ""), lit(""))
