"""Detect bursts: sequences of closely spaced orders from the same referrer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, unix_micros, when

from vouchline.functions.times import MICROS_PER_MINUTE, floor_div, micros_between
from vouchline.operators.relational import lookup_join

MAX_GAP_MINUTES = 10
MIN_BURST_EMAILS = 5


def find_bursts(
    orders: DataFrame,
    max_gap_minutes: int = MAX_GAP_MINUTES,
    min_emails: int = MIN_BURST_EMAILS,
) -> DataFrame:
    """Sessionize orders into bursts and return those with at least ``min_emails`` distinct emails.

    ``orders`` must be deduplicated and have a non-null timestamp and referrer. An order continues
    the previous order's burst if it follows within ``max_gap_minutes``. Orders are grouped into
    time buckets of that length. Orders in a bucket always share a burst, so the window runs over
    buckets, which bounds its partition size by the time range regardless of referrer skew.
    """
    max_gap_micros = max_gap_minutes * MICROS_PER_MINUTE
    bucketed = orders.withColumn("cell", floor_div(unix_micros("dt"), max_gap_micros))
    window = Window.partitionBy("referrer_id").orderBy("cell")
    continues_burst = (
        micros_between(lag("last_dt").over(window), col("first_dt")) <= max_gap_micros
    )
    buckets = (
        bucketed.groupBy("referrer_id", "cell")
        .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
        .withColumn("opening", when(continues_burst, None).otherwise(col("first_dt")))
        .select(
            "referrer_id", "cell", F.max("opening").over(window).alias("burst_start")
        )
    )
    return (
        lookup_join(bucketed, buckets, ["referrer_id", "cell"], "inner")
        .groupBy("referrer_id", "burst_start")
        .agg(
            F.max("dt").alias("burst_end"),
            count("*").alias("order_count"),
            count_distinct("email").alias("emails"),
        )
        .filter(col("emails") >= min_emails)
    )
