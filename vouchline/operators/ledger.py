"""The ledger that drives payouts: one row each time a referrer's points or credits increase."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from vouchline.functions.amounts import change
from vouchline.functions.keys import surrogate_key
from vouchline.functions.times import as_utc, descending_time_key
from vouchline.operators.awards import with_load_timestamp
from vouchline.operators.relational import first_per_key, union_all
from vouchline.sources.schemas import LEDGER


def compute_referrer_totals(
    referrers: DataFrame, awards: DataFrame, credits: DataFrame
) -> DataFrame:
    """Sum points and credits per registered referrer. A total is null if there is nothing to sum."""
    amounts = union_all(
        [
            awards.select("referrer_id", "points"),
            credits.select("referrer_id", "credits"),
        ]
    )
    totals = amounts.groupBy("referrer_id").agg(
        F.sum("credits").alias("credits_agg_new"),
        F.sum("points").alias("points_agg_new"),
    )
    return totals.join(referrers, "referrer_id", "left_semi")


def build_initial_ledger(totals: DataFrame, run_at: datetime) -> DataFrame:
    """Build the initial ledger from :func:`compute_referrer_totals`, with previous totals of 0."""
    zero = lit(0).cast("long")
    return _to_ledger_entries(
        totals.withColumns({"credits_agg_old": zero, "points_agg_old": zero}), run_at
    )


def compute_ledger_delta(
    totals: DataFrame, ledger: DataFrame, run_at: datetime
) -> DataFrame:
    """Return the rows to append to ``ledger``, given totals from :func:`compute_referrer_totals`.

    Previous totals come from the referrer's latest entry and are null for a new referrer.
    """
    previous_totals = get_latest_entries(ledger).selectExpr(
        "referrer_id",
        "credits_agg_new AS credits_agg_old",
        "points_agg_new AS points_agg_old",
    )
    return _to_ledger_entries(
        totals.join(previous_totals, "referrer_id", "left"), run_at
    )


def get_latest_entries(ledger: DataFrame) -> DataFrame:
    """Return the latest entry for each referrer, breaking ties by smallest ``pk``."""
    return first_per_key(ledger, ["referrer_id"], [desc("row_load_date_time"), "pk"])


def latest_totals_agg() -> Column:
    """Aggregate to a struct with the new totals of the row :func:`get_latest_entries` selects."""
    recency = descending_time_key(col("row_load_date_time")).alias("recency")
    return F.min(struct(recency, "pk", "points_agg_new", "credits_agg_new"))


def compute_increases(totals: DataFrame) -> DataFrame:
    """Compute the ``credits`` and ``points`` deltas and keep rows where either is positive.

    The other delta may be zero, negative or null.
    """
    deltas = {
        "credits": change("credits_agg_new", "credits_agg_old"),
        "points": change("points_agg_new", "points_agg_old"),
    }
    return totals.withColumns(deltas).filter("credits > 0 OR points > 0")


def _to_ledger_entries(totals: DataFrame, run_at: datetime) -> DataFrame:
    run_timestamp = lit(as_utc(run_at).strftime("%Y-%m-%d %H:%M:%S.%f"))
    entries = compute_increases(totals).withColumn(
        "pk", surrogate_key(col("referrer_id"), run_timestamp)
    )
    return with_load_timestamp(entries, run_at).selectExpr(*LEDGER.names)
