"""Streaming delivery of payouts from ledger changes."""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, isnotnull, lit, struct

from vouchline.operators.relational import union_all
from vouchline.plans.delivery import deliver_payouts, next_delivery_number
from vouchline.plans.delivery_drills import (
    read_received_records,
    with_acknowledgement_counts,
)
from vouchline.sources.folders import Folder
from vouchline.sources.inputs import Sources
from vouchline.sources.receivers import Receiver, make_echo_receiver
from vouchline.sources.schemas import INT, LEDGER, schema
from vouchline.sources.scratch import create_scratch_folder
from vouchline.sources.tables import Table
from vouchline.sources.warehouse import Warehouse
from vouchline.streaming.job import StreamStep, StreamJob
from vouchline.streaming.replay import replay
from vouchline.streaming.sinks import append_batch
from vouchline.streaming.state import first_in_this_batch, with_batch_time

DUE_PAYOUTS_SCHEMA = schema(*LEDGER, first_delivery=INT)


class PayoutStream(StreamJob):
    """Delivers each unpaid ledger row in the micro-batch where it first appears.

    State tracks every key seen so far, plus those the sources marked as delivered on the job's
    first run. A rejected delivery stops the stream before the batch is committed, so a restart
    sends the batch's remaining rows.
    """

    streamed = ("reward_ledger",)

    def __init__(self, sources: Sources, folder: Folder, receiver: Receiver) -> None:
        super().__init__(sources, folder)
        self.receiver = receiver
        self.warehouse = Warehouse(self.spark, folder.path)

    def steps(self, ledger: DataFrame) -> Iterator[StreamStep]:
        paid_keys = self.preload("paid_before", self.sources.applied.select("pk"))
        entries = ledger.select("pk", struct("*").alias("entry"))
        due_payouts = (
            with_batch_time(union_all([entries, paid_keys]))
            .groupBy("pk")
            .agg(
                F.min("entry").alias("entry"),
                (first_in_this_batch() & every(isnotnull("entry"))).alias("is_due"),
            )
            .filter("is_due")
        )
        yield StreamStep("ledger", due_payouts.select("entry.*"), self._pay)

    def read(self) -> DataFrame:
        return self.warehouse.read("acknowledgements")

    def _pay(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deliver a micro-batch, recording the delivery number of its first attempt.

        Only attempts at this batch can have paid its rows, so earlier deliveries need no checking.
        """
        payouts = batch_df.withColumn(
            "first_delivery", lit(next_delivery_number(self.warehouse))
        )
        due_payouts = append_batch(
            Table(self.folder / "due", DUE_PAYOUTS_SCHEMA), payouts, batch_id
        )
        if first_row := due_payouts.select("first_delivery").first():
            now = datetime.now(UTC)
            deliver_payouts(
                self.warehouse,
                self.receiver,
                now,
                ledger=due_payouts,
                since_delivery=first_row[0],
            )


def stream_deliver_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the ledger as a stream and return the totals sent to a stub receiver per referrer."""
    job = PayoutStream(
        Sources(spark, source_dir),
        create_scratch_folder(spark, "stream"),
        make_echo_receiver(),
    )
    replay(job)
    received_totals = (
        read_received_records(job.warehouse)
        .groupBy("affiliate_code")
        .agg(
            F.sum("credits").alias("credits"),
            F.sum("points").alias("points"),
            F.max("cumulative_points").alias("cumulative_points"),
            count("*").alias("requests"),
        )
    )
    acknowledgement_counts = (
        with_acknowledgement_counts(job.sources.ledger, job.warehouse)
        .groupBy(col("referrer_id").alias("affiliate_code"))
        .agg(F.sum("acknowledgements").alias("acknowledged_rows"))
    )
    return received_totals.join(acknowledgement_counts, "affiliate_code").select(
        "affiliate_code",
        "credits",
        "points",
        "cumulative_points",
        "acknowledged_rows",
        "requests",
    )
