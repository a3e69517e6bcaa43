"""Streaming jobs that award points and credits as soon as the qualifying payment arrives."""

from collections.abc import Iterator
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from vouchline.functions.amounts import total_if
from vouchline.operators.awards import credit_key, join_reached_tiers
from vouchline.operators.eligibility import match_trials
from vouchline.operators.relational import lookup_join, union_all
from vouchline.operators.subscriptions import filter_qualifying_invoices
from vouchline.plans.program import Program
from vouchline.sources.schemas import BIGINT, STRING, schema
from vouchline.sources.scratch import materialized
from vouchline.sources.tables import Table
from vouchline.streaming.job import StreamStep, StreamJob
from vouchline.streaming.replay import replay_sources
from vouchline.streaming.sinks import append_batch
from vouchline.streaming.state import first_in_this_batch, with_batch_time

STREAM_AWARDS_SCHEMA = schema(
    id_tracking_order=BIGINT,
    referrer_id=STRING,
    billing_subscription_id=STRING,
    sub_category=STRING,
    points=BIGINT,
    invoice_id=STRING,
)
STREAM_CREDITS_SCHEMA = schema(
    pk=STRING, referrer_id=STRING, level=BIGINT, points=BIGINT, credits=BIGINT
)


class PointStream(StreamJob):
    """Awards points once per trial, in the micro-batch containing its first qualifying invoice.

    Orders and subscriptions are static inputs, matched on the job's first run. Trials that are
    eligible apart from payment are then held in state, keyed by subscription.
    """

    streamed = ("invoice",)

    @cached_property
    def _awards(self) -> Table:
        return Table(self.folder / "awards", STREAM_AWARDS_SCHEMA)

    def steps(self, invoices: DataFrame) -> Iterator[StreamStep]:
        payments = filter_qualifying_invoices(invoices, self.rules).select(
            "billing_subscription_id", "id"
        )
        awards = (
            with_batch_time(
                union_all([self.preload("prospects", self._prospects()), payments])
            )
            .groupBy("billing_subscription_id")
            .agg(
                collect_list("prospect").alias("prospects"),
                F.min("id").alias("invoice_id"),
                first_in_this_batch(col("prospect").isNull()).alias("is_newly_paid"),
            )
            .filter("is_newly_paid")
            .select("billing_subscription_id", "invoice_id", inline("prospects"))
        )
        yield StreamStep("awards", awards, partial(append_batch, self._awards))

    def read(self) -> DataFrame:
        return self._awards.read()

    def _prospects(self) -> DataFrame:
        program = Program(self.sources, self.rules)
        matched_trials = match_trials(program.trials, program.subscriptions, self.rules)
        trials_with_points = lookup_join(
            matched_trials, self.sources.point_rules, "sub_category", "inner"
        )
        trial_struct = struct(
            "id_tracking_order", "referrer_id", "sub_category", "points"
        )
        unblocked_trials = trials_with_points.filter("NOT is_blocked")
        return unblocked_trials.select(
            "billing_subscription_id", trial_struct.alias("prospect")
        )


class CreditStream(PointStream):
    """Also credits each tier once per referrer, in the micro-batch whose awards reach it."""

    @cached_property
    def _credits(self) -> Table:
        return Table(self.folder / "credits", STREAM_CREDITS_SCHEMA)

    def steps(self, invoices: DataFrame) -> Iterator[StreamStep]:
        yield from super().steps(invoices)
        # Each award counts towards both its batch total and the running total (null batch_time).
        point_sums = (
            with_batch_time(self.follow(self._awards))
            .withColumn("batch_time", explode(array("batch_time", lit(None))))
            .groupBy("referrer_id", "batch_time")
            .agg(F.sum("points").alias("points"))
        )
        yield StreamStep("credits", point_sums, self._credit)

    def read(self) -> DataFrame:
        return self._credits.read()

    def _credit(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(self.spark, batch_df) as point_sums:
            totals = point_sums.groupBy("referrer_id").agg(
                total_if(isnull("batch_time"), "points").alias("total_points"),
                total_if(isnotnull("batch_time"), "points").alias("added"),
            )
            reached_tiers = join_reached_tiers(totals, self.sources.tiers)
            new_tiers = reached_tiers.filter(
                "points > total_points - added OR total_points = added"
            )
            append_batch(
                self._credits, new_tiers.withColumn("pk", credit_key()), batch_id
            )


def stream_award_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all invoices as a stream and return each award with its qualifying invoice."""
    return replay_sources(PointStream, spark, source_dir)


def stream_award_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all invoices as a stream and return the tiers each referrer reached."""
    return replay_sources(CreditStream, spark, source_dir)
