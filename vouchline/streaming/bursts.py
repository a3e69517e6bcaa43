"""Streaming detection of sign-up bursts per referrer code, with revisions for late orders."""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit, sequence, unix_micros
from pyspark.sql.types import StructType

from vouchline.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_div
from vouchline.operators.attribution import referred_orders
from vouchline.operators.bursts import MAX_GAP_MINUTES, MIN_BURST_EMAILS, find_bursts
from vouchline.operators.relational import first_per_key, lookup_join
from vouchline.sources.schemas import (
    BIGINT,
    BOOLEAN,
    STRING,
    TIMESTAMP,
    empty_dataframe,
    schema,
)
from vouchline.sources.scratch import materialized
from vouchline.streaming.job import StreamStep, StreamJob
from vouchline.streaming.replay import replay_sources

SEEN_ORDERS_SCHEMA = schema(
    id_tracking_order=BIGINT, email=STRING, dt=TIMESTAMP, referrer_id=STRING
)
BURSTS_SCHEMA = schema(
    referrer_id=STRING,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    order_count=BIGINT,
    emails=BIGINT,
)
BURST_REVISIONS_SCHEMA = schema(*BURSTS_SCHEMA, is_withdrawn=BOOLEAN, batch_id=BIGINT)

_HOURS_PER_PERIOD = {"hour": 1, "fortnight": 14 * 24}


class BurstStream(StreamJob):
    """Stores each referrer's order bursts and reports those with at least ``MIN_BURST_EMAILS`` emails.

    A late order can extend or merge stored bursts, so each micro-batch retracts the bursts near its
    orders and recomputes only those. Orders and bursts are partitioned by fortnight, and a batch
    reads only the affected partitions. Duplicate rows written by a retry do not change the result.
    """

    streamed = ("tracking_orders",)

    def steps(self, orders: DataFrame) -> Iterator[StreamStep]:
        timestamped_orders = referred_orders(orders, self.rules).filter(
            col("dt").isNotNull()
        )
        yield StreamStep(
            "bursts", timestamped_orders.select(*SEEN_ORDERS_SCHEMA.names), self._revise
        )

    def read(self) -> DataFrame:
        bursts = _get_current_bursts(
            self._stored("bursts", BURST_REVISIONS_SCHEMA, ["*"])
        )
        return bursts.filter(col("emails") >= MIN_BURST_EMAILS)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        with (
            materialized(self.spark, batch_df) as new_orders,
            materialized(
                self.spark, self._bursts_near(new_orders, batch_id)
            ) as affected_bursts,
        ):
            affected_orders = (
                self._orders_in(affected_bursts).union(new_orders).distinct()
            )
            revised_bursts = find_bursts(affected_orders, min_emails=0).withColumn(
                "is_withdrawn", lit(False)
            )
            changes = revised_bursts.unionByName(
                affected_bursts.withColumn("is_withdrawn", lit(True))
            )
            changes = changes.withColumn("batch_id", lit(batch_id).cast("long"))
            self._append(
                "bursts", changes.select("*", _explode_burst_periods("fortnight"))
            )
            self._append(
                "orders", new_orders.select("*", _explode_order_periods("fortnight"))
            )

    def _bursts_near(self, new_orders: DataFrame, batch_id: int) -> DataFrame:
        fortnights = _values(
            new_orders.select(_explode_order_periods("fortnight", MAX_GAP_MINUTES))
        )
        revisions = self._stored("bursts", BURST_REVISIONS_SCHEMA, fortnights)
        prior_revisions = revisions.filter(col("batch_id") < batch_id)
        bursts = _get_current_bursts(prior_revisions).select(
            "*", _explode_burst_periods("hour")
        )
        nearby_hours = new_orders.select(
            "referrer_id", _explode_order_periods("hour", MAX_GAP_MINUTES)
        ).distinct()
        return (
            bursts.join(nearby_hours, ["referrer_id", "hour"], "left_semi")
            .drop("hour")
            .distinct()
        )

    def _orders_in(self, bursts: DataFrame) -> DataFrame:
        orders = self._stored(
            "orders",
            SEEN_ORDERS_SCHEMA,
            _values(bursts.select(_explode_burst_periods("fortnight"))),
        )
        hourly_dfs = orders.select("*", _explode_order_periods("hour")), bursts.select(
            "*", _explode_burst_periods("hour")
        )
        candidates = lookup_join(*hourly_dfs, ["referrer_id", "hour"], "inner")
        return candidates.filter("dt BETWEEN burst_start AND burst_end").select(
            *SEEN_ORDERS_SCHEMA.names
        )

    def _append(self, table_name: str, df: DataFrame) -> None:
        writer = df.hint("rebalance", "fortnight").write.partitionBy("fortnight")
        writer.mode("append").parquet((self.folder / table_name).path)

    def _stored(
        self, table_name: str, table_schema: StructType, fortnights: Iterable[str]
    ) -> DataFrame:
        partitions = (self.folder / table_name).matching(
            f"fortnight={{{','.join(fortnights)}}}"
        )
        if not partitions:
            return empty_dataframe(self.spark, table_schema)
        return self.spark.read.schema(table_schema).parquet(
            *(partition.path for partition in partitions)
        )


def stream_referral_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all orders as a stream and return the sign-up bursts for each referrer code."""
    return replay_sources(BurstStream, spark, source_dir)


def _get_current_bursts(revisions: DataFrame) -> DataFrame:
    order_by = [desc("batch_id"), "is_withdrawn"]
    latest_revisions = first_per_key(
        revisions, ["referrer_id", "burst_start"], order_by
    )
    return latest_revisions.filter("NOT is_withdrawn").select(*BURSTS_SCHEMA.names)


def _values(periods: DataFrame) -> list[str]:
    """Collect the distinct period indexes as strings. Low cardinality makes this safe to collect."""
    return [str(index) for (index,) in periods.distinct().collect()]


def _explode_burst_periods(period: str) -> Column:
    return _explode_periods(
        period, unix_micros("burst_start"), unix_micros("burst_end")
    )


def _explode_order_periods(period: str, margin_minutes: int = 0) -> Column:
    order_micros = unix_micros("dt")
    margin_micros = margin_minutes * MICROS_PER_MINUTE
    return _explode_periods(
        period, order_micros - margin_micros, order_micros + margin_micros
    )


def _explode_periods(period: str, start_micros: Column, end_micros: Column) -> Column:
    """Explode an inclusive time range into the index of each hour or fortnight it overlaps."""
    period_micros = _HOURS_PER_PERIOD[period] * MICROS_PER_HOUR
    indexes = sequence(
        floor_div(start_micros, period_micros), floor_div(end_micros, period_micros)
    )
    return explode(indexes).alias(period)
