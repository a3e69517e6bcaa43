"""Incremental trial classification over independent order, subscription and invoice streams.

Three stateful aggregations run in sequence, each emitting only the keys that changed:

1. By subscription: its versions and its first payment.
2. By email and day: the first order, and the best match among subscriptions started that day.
3. By email: the earliest order with that day's match, and subscription dates that could block it.

New data can only yield an earlier order, a better match or an earlier payment. Each step therefore
keeps minimums, so the result is unaffected by arrival order or duplicate rows.
"""

from collections.abc import Iterator
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_set,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from vouchline.config import Lookback
from vouchline.functions.times import utc_day
from vouchline.operators.attribution import ORDER_PRECEDENCE, referred_orders
from vouchline.operators.eligibility import (
    match_candidate_struct,
    is_blocked,
    with_verdict,
)
from vouchline.operators.relational import lookup_join, union_all
from vouchline.operators.subscriptions import (
    with_end_dates,
    enrich_versions,
    filter_qualifying_invoices,
)
from vouchline.sources.schemas import (
    BIGINT,
    INT,
    STRING,
    TIMESTAMP,
    empty_dataframe,
    schema,
)
from vouchline.sources.scratch import materialized
from vouchline.sources.tables import Table
from vouchline.streaming.job import StreamStep, StreamJob
from vouchline.streaming.replay import replay_sources
from vouchline.streaming.sinks import Revisions, append_batch
from vouchline.streaming.state import with_batch_time

STREAM_CLASSIFICATIONS_SCHEMA = schema(
    id_tracking_order=BIGINT,
    email=STRING,
    referrer_id=STRING,
    billing_subscription_id=STRING,
    sub_category=STRING,
    first_paid=TIMESTAMP,
    is_good_referral=INT,
    rejection_reason=STRING,
)


class VerdictStream(StreamJob):
    """Reclassifies the emails affected by each micro-batch, without rereading earlier batches.

    Classifications are upserted by email, so a trial superseded by an earlier order is replaced in
    the table.
    """

    streamed = ("tracking_orders", "subscription_history", "invoice")

    @cached_property
    def _verdicts(self) -> Revisions:
        return Revisions(
            self.folder / "verdicts", STREAM_CLASSIFICATIONS_SCHEMA, ["email"]
        )

    def steps(
        self, orders: DataFrame, history: DataFrame, invoices: DataFrame
    ) -> Iterator[StreamStep]:
        changed_versions = self._changed_versions(history, invoices)
        empty_enriched_df = self._describe(
            empty_dataframe(self.spark, changed_versions.schema)
        )
        starts_table = Table(self.folder / "starts", empty_enriched_df.schema)
        yield StreamStep(
            "subscriptions",
            changed_versions,
            partial(self._store_described, starts_table),
        )

        daily_aggregates = self._by_day(orders, self.follow(starts_table))
        days_table = Table(self.folder / "days", daily_aggregates.schema)
        yield StreamStep("days", daily_aggregates, partial(append_batch, days_table))
        yield StreamStep(
            "emails", self._judged(self.follow(days_table)), self._verdicts.upsert
        )

    def read(self) -> DataFrame:
        return self._verdicts.current()

    def _changed_versions(self, history: DataFrame, invoices: DataFrame) -> DataFrame:
        """Emit all of a subscription's versions when one arrives or its first payment changes."""
        version_struct = struct("customer_id", "created", "ref_date").alias("version")
        payment_struct = struct(isnull("due_date"), "due_date", "batch_time").alias(
            "payment"
        )
        versions = with_batch_time(with_end_dates(history)).select("*", version_struct)
        payments = with_batch_time(
            filter_qualifying_invoices(invoices, self.rules)
        ).select("*", payment_struct)
        return (
            union_all([versions, payments])
            .groupBy("billing_subscription_id")
            .agg(
                collect_set("version").alias("versions"),
                F.min("payment").alias("payment"),
                F.max(when(isnotnull("version"), col("batch_time"))).alias(
                    "version_time"
                ),
                F.max("batch_time").alias("batch_time"),
            )
            .filter("batch_time IN (version_time, payment.batch_time)")
            .selectExpr(
                "billing_subscription_id",
                "inline(versions)",
                "payment.due_date AS first_paid",
                "payment IS NOT NULL AS is_paid",
            )
        )

    def _store_described(
        self, table: Table, batch_df: DataFrame, batch_id: int
    ) -> None:
        with materialized(self.spark, batch_df) as versions:
            append_batch(table, self._describe(versions), batch_id)

    def _describe(self, versions: DataFrame) -> DataFrame:
        """Enrich versions with plans and emails, shuffling only the matching static table rows."""
        subscription_ids = versions.selectExpr(
            "billing_subscription_id AS subscription_id"
        )
        items = _filter_by_keys(self.sources.items, subscription_ids)
        customers = _filter_by_keys(
            self.sources.customers, versions.selectExpr("customer_id AS id")
        )
        enriched_versions = enrich_versions(
            versions, items, customers, self.sources.products, self.rules
        )
        return enriched_versions.select(
            "email",
            utc_day(col("created")).alias("day"),
            utc_day(col("ref_date")).alias("end"),
            match_candidate_struct(with_payment=True).alias("match"),
        )

    def _by_day(self, orders: DataFrame, subscription_starts: DataFrame) -> DataFrame:
        trial_struct = struct(*ORDER_PRECEDENCE, "referrer_id").alias("trial")
        referred_df = referred_orders(orders, self.rules)
        return (
            union_all(
                [
                    referred_df.select(
                        "email", utc_day(col("dt")).alias("day"), trial_struct
                    ),
                    subscription_starts,
                ]
            )
            .groupBy("email", "day")
            .agg(
                F.min("trial").alias("trial"),
                F.min("match").alias("match"),
                F.min("end").alias("first_end"),
                F.max("end").alias("last_end"),
            )
        )

    def _judged(self, daily_aggregates: DataFrame) -> DataFrame:
        matched_trial = when(
            isnotnull("trial"), struct("trial", isnull("match"), "match")
        )
        lookback_months = lit(self.rules.lookback_months)
        trials = (
            daily_aggregates.groupBy("email")
            .agg(
                F.min(matched_trial).alias("best"),
                self._blocking_days().alias("calendar"),
            )
            .filter("best IS NOT NULL")
            .select("email", "calendar", "best.trial.*", "best.match.*")
            .withColumn(
                "is_blocked",
                is_blocked(utc_day(col("dt")), lookback_months, self.rules.lookback),
            )
        )
        return with_verdict(trials)

    def _blocking_days(self) -> Column:
        """Aggregate the subscription dates needed to check if an email's trial on any day is blocked.

        ``Lookback.RECENT`` needs every distinct pair of start and end days. Under the rule as
        written, a subscription blocks all trials from some day onward, so only the one that starts
        blocking first is needed.
        """
        has_subscription_start = isnotnull("day") & isnotnull("last_end")
        if self.rules.lookback == Lookback.RECENT:
            return collect_set(when(has_subscription_start, struct("day", "last_end")))
        blocked_since = greatest(
            "day", add_months("first_end", -self.rules.lookback_months)
        )
        return array(
            F.min(
                when(has_subscription_start, struct(blocked_since, "day", "first_end"))
            )
        )


def stream_classify_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all orders, subscriptions and invoices and return each trial's classification."""
    return replay_sources(VerdictStream, spark, source_dir)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the single-column ``keys_df``, keeping only rows with a matching key."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")
