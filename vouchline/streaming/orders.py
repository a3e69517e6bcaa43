"""Streaming jobs over orders: trial attribution and hourly counts."""

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, struct

from vouchline.functions.times import utc_hour
from vouchline.operators.attribution import (
    ORDER_PRECEDENCE,
    filter_funnel_orders,
    referred_orders,
)
from vouchline.sources.schemas import BIGINT, STRING, TIMESTAMP, schema
from vouchline.sources.tables import Table
from vouchline.streaming.job import StreamStep, StreamJob
from vouchline.streaming.replay import replay_sources
from vouchline.streaming.sinks import Revisions, add_to_totals
from vouchline.streaming.state import first_copies

STREAM_TRIALS_SCHEMA = schema(
    id_tracking_order=BIGINT,
    email=STRING,
    dt=TIMESTAMP,
    subscription_id=STRING,
    referrer_id=STRING,
)
HOURLY_COUNTS_SCHEMA = schema(
    hour_start=TIMESTAMP, order_count=BIGINT, referred=BIGINT, referrers=BIGINT
)


class TrialStream(StreamJob):
    """Upserts the earliest referred order for each email, however late that order arrives."""

    streamed = ("tracking_orders",)

    @cached_property
    def _trials(self) -> Revisions:
        return Revisions(self.folder / "trials", STREAM_TRIALS_SCHEMA, ["email"])

    def steps(self, orders: DataFrame) -> Iterator[StreamStep]:
        first_order = F.min(
            struct(*ORDER_PRECEDENCE, "subscription_id", "referrer_id")
        ).alias("first")
        by_email = referred_orders(orders, self.rules).groupBy("email")
        yield StreamStep(
            "trials",
            by_email.agg(first_order).select("email", "first.*"),
            self._trials.upsert,
        )

    def read(self) -> DataFrame:
        return self._trials.current()


class HourlyCountStream(StreamJob):
    """Counts the trial funnel's orders, referred orders and distinct referrers per hour."""

    streamed = ("tracking_orders",)

    @cached_property
    def _hours(self) -> Table:
        return Table(self.folder / "hours", HOURLY_COUNTS_SCHEMA)

    def steps(self, orders: DataFrame) -> Iterator[StreamStep]:
        # Streaming aggregations do not support distinct counts. Instead, emit two events per order,
        # one for the order and one for its referrer in that hour, and deduplicate before counting.
        events = (
            filter_funnel_orders(orders, self.rules)
            .filter(col("dt").isNotNull())
            .select(
                utc_hour(col("dt")).alias("hour_start"),
                "referrer_id",
                explode(array("id_tracking_order", lit(None))).alias("order"),
            )
        )
        yield StreamStep("sightings", first_copies(events), self._count)

    def read(self) -> DataFrame:
        return self._hours.read()

    def _count(self, events: DataFrame, batch_id: int) -> None:
        is_order_event = col("order").isNotNull()
        is_referred = col("referrer_id").isNotNull()
        counts = events.groupBy("hour_start").agg(
            count_if(is_order_event).alias("order_count"),
            count_if(is_order_event & is_referred).alias("referred"),
            count_if(~is_order_event & is_referred).alias("referrers"),
        )
        add_to_totals(self._hours, ["hour_start"], counts, batch_id)


def stream_attribute_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all orders as a stream and return the earliest referred order for each email."""
    return replay_sources(TrialStream, spark, source_dir)


def stream_referred_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all orders and return hourly trial funnel counts, to spot referral tracking outages."""
    return replay_sources(HourlyCountStream, spark, source_dir)
