"""Dry runs of payout delivery, failures and recovery, using an existing ledger's backlog.

They send payouts to a mock receiver and write acknowledgements to a scratch warehouse.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, when

from vouchline.functions.amounts import zero_if_null
from vouchline.functions.times import instant
from vouchline.operators.payouts import (
    assign_batches,
    decode_body,
    build_payout_records,
    filter_pending_rows,
    build_request_bodies,
)
from vouchline.operators.relational import union_all
from vouchline.plans.delivery import (
    DeliveryFailed,
    deliver_payouts,
    enqueue_pending_payouts,
    next_delivery_number,
    send_outbox,
)
from vouchline.plans.program import LATEST_RUN
from vouchline.sources.inputs import Sources
from vouchline.sources.receivers import ACCEPTED_STATUS, Receiver, make_echo_receiver
from vouchline.sources.schemas import PAYOUT_RECORD
from vouchline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SMALL_BATCH_SIZE = 100
_NOVEMBER_CUTOFF = datetime(2025, 11, 1, tzinfo=UTC)
_DECEMBER_CUTOFF = datetime(2025, 12, 1, tzinfo=UTC)


def pending_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the records that the next delivery would send, without sending or writing them."""
    return build_payout_records(_read_backlog(spark, source_dir))


def payout_request_bodies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the backlog as JSON bodies of up to 100 records, with ledger keys. Nothing is sent."""
    batched_df = assign_batches(_read_backlog(spark, source_dir), SMALL_BATCH_SIZE)
    batch_keys = batched_df.groupBy("batch_id").agg(
        sort_array(collect_list("pk")).alias("pks")
    )
    return (
        build_request_bodies(batched_df)
        .drop("idempotency_key")
        .join(batch_keys, "batch_id")
    )


def post_pending_payouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliver the entire backlog to a mock receiver and return the records it received."""
    warehouse = Warehouse.scratch(spark)
    deliver_payouts(
        warehouse,
        make_echo_receiver(),
        LATEST_RUN,
        ledger=_read_backlog(spark, source_dir),
    )
    return read_received_records(warehouse).select(*PAYOUT_RECORD.names)


def retry_failed_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the records sent in four attempts on a growing backlog, where the first two fail."""
    warehouse = Warehouse.scratch(spark)
    attempts = [
        (_NOVEMBER_CUTOFF, 500),
        (_DECEMBER_CUTOFF, 201),
        (None, ACCEPTED_STATUS),
        (None, ACCEPTED_STATUS),
    ]
    received_dfs = []
    for attempt, (cutoff, status) in enumerate(attempts, start=1):
        delivery = next_delivery_number(warehouse)
        _try_delivery(
            warehouse,
            make_echo_receiver(status),
            ledger=_read_backlog(spark, source_dir, cutoff),
        )
        records = read_received_records(warehouse).filter(col("delivery") == delivery)
        received_dfs.append(records.withColumn("attempt", lit(attempt)))
    return union_all(received_dfs).select(
        "attempt", "status_code", *PAYOUT_RECORD.names
    )


def resume_interrupted_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the records sent by a delivery interrupted before acknowledging and by its restart."""
    warehouse = Warehouse.scratch(spark)
    enqueue_pending_payouts(
        warehouse, _read_backlog(spark, source_dir, _NOVEMBER_CUTOFF)
    )
    send_outbox(warehouse, make_echo_receiver())
    before_restart = col("delivery") < next_delivery_number(warehouse)
    deliver_payouts(
        warehouse,
        make_echo_receiver(),
        LATEST_RUN,
        ledger=_read_backlog(spark, source_dir),
    )

    ack_counts = (
        with_acknowledgement_counts(warehouse.read("outbox"), warehouse)
        .groupBy("delivery", col("referrer_id").alias("affiliate_code"))
        .agg(F.sum("acknowledgements").alias("acknowledged_rows"))
    )
    return (
        read_received_records(warehouse)
        .join(ack_counts, ["delivery", "affiliate_code"])
        .withColumn("delivery", when(before_restart, 1).otherwise(2))
        .select("delivery", *PAYOUT_RECORD.names, "acknowledged_rows")
    )


def partial_batch_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the delivery status of each pending ledger row when every third request fails."""
    warehouse = Warehouse.scratch(spark)
    flaky_receiver = make_echo_receiver(
        lambda request: 500 if request.batch_id % 3 == 1 else ACCEPTED_STATUS
    )
    _try_delivery(
        warehouse,
        flaky_receiver,
        ledger=_read_backlog(spark, source_dir),
        max_records=SMALL_BATCH_SIZE,
    )
    sent_rows = warehouse.read("outbox").join(
        warehouse.read("answers"), ["delivery", "batch_id"]
    )
    return with_acknowledgement_counts(sent_rows, warehouse).selectExpr(
        "pk",
        "referrer_id AS affiliate_code",
        "batch_id",
        "status_code",
        "acknowledgements",
    )


def read_received_records(warehouse: Warehouse) -> DataFrame:
    """Return the records echoed by a mock receiver, with their delivery, batch and status code."""
    records = decode_body(col("response"))
    return warehouse.read("answers").select(
        "delivery", "batch_id", "status_code", records
    )


def with_acknowledgement_counts(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add an ``acknowledgements`` column counting the stored acknowledgements for each ``pk``."""
    counts = warehouse.read("acknowledgements").groupBy("pk").count()
    joined_df = df.join(counts, "pk", "left")
    return joined_df.withColumn("acknowledgements", zero_if_null("count")).drop("count")


def _read_backlog(
    spark: SparkSession, source_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Return the source ledger's undelivered rows, limited to those before ``cutoff`` if given."""
    sources = Sources(spark, source_dir)
    pending = filter_pending_rows(sources.ledger, sources.applied)
    return (
        pending.filter(col("row_load_date_time") < instant(cutoff))
        if cutoff
        else pending
    )


def _try_delivery(warehouse: Warehouse, receiver: Receiver, **options) -> None:
    try:
        deliver_payouts(warehouse, receiver, LATEST_RUN, **options)
    except DeliveryFailed as error:
        logger.info("Refused, as rehearsed: %s", error)
