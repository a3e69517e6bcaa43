"""Streaming job that maintains each subscription's latest plan from subscription items."""

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from vouchline.functions.times import descending_time_key
from vouchline.operators.relational import lookup_join
from vouchline.sources.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, schema
from vouchline.streaming.job import StreamStep, StreamJob
from vouchline.streaming.replay import replay_sources
from vouchline.streaming.sinks import Revisions

LATEST_PLANS_SCHEMA = schema(
    subscription_id=STRING,
    plan_id=STRING,
    created=TIMESTAMP,
    item_count=BIGINT,
    is_good_subscription=BOOLEAN,
)


class PlanStream(StreamJob):
    """Upserts the latest item per subscription. Older items arriving late only add to the count."""

    streamed = ("subscription_item",)

    @cached_property
    def _plans(self) -> Revisions:
        return Revisions(
            self.folder / "plans", LATEST_PLANS_SCHEMA, ["subscription_id"]
        )

    def steps(self, items: DataFrame) -> Iterator[StreamStep]:
        item_struct = struct(
            descending_time_key(col("created")).alias("age"), "plan_id", "created"
        )
        latest_plans = (
            items.filter(col("subscription_id").isNotNull())
            .groupBy("subscription_id")
            .agg(F.min(item_struct).alias("latest"), count("*").alias("item_count"))
            .select("subscription_id", "latest.plan_id", "latest.created", "item_count")
        )
        yield StreamStep("plans", latest_plans, self._store)

    def read(self) -> DataFrame:
        return self._plans.current()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        eligible_plans = self.sources.products.selectExpr(
            "product AS plan_id", "true AS is_good_subscription"
        )
        plans = lookup_join(batch_df, eligible_plans.distinct(), "plan_id")
        self._plans.upsert(plans.fillna({"is_good_subscription": False}), batch_id)


def stream_latest_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all subscription items as a stream and return each subscription's latest plan."""
    return replay_sources(PlanStream, spark, source_dir)
