"""Send pending ledger rows to the receiver and record them as paid.

A delivery writes three tables in order, and can be resumed after an interruption at any point:

1. ``outbox``: the assignment of ledger rows to requests.
2. ``answers``: the receiver's responses.
3. ``acknowledgements``: one row for each ledger row in an accepted request.

Delivery is at-least-once. A request whose response never arrived, or was lost in a task failure,
may already have been paid. It is therefore retried until accepted, unchanged and before any newer
rows, so that the receiver can deduplicate it by its idempotency key.
"""

import logging
from bisect import bisect_left
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from vouchline.operators.awards import with_load_timestamp
from vouchline.operators.payouts import (
    assign_batches,
    filter_pending_rows,
    write_request_bodies,
)
from vouchline.operators.relational import lookup_join
from vouchline.sources.receivers import ACCEPTED_STATUS, Receiver, send_requests
from vouchline.sources.scratch import temporary_folder
from vouchline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class DeliveryFailed(RuntimeError):
    """Raised when requests fail. ``status_code`` and ``response`` describe the first failure."""

    def __init__(
        self, failed_count: int, sent_count: int, status_code: int | None, response: str
    ) -> None:
        super().__init__(
            f"{failed_count} of {sent_count} requests were refused; first status {status_code}\n{response}"
        )
        self.status_code = status_code
        self.response = response


def deliver_payouts(
    warehouse: Warehouse,
    receiver: Receiver,
    run_at: datetime,
    *,
    ledger: DataFrame | None = None,
    max_records: int | None = None,
    since_delivery: int | None = None,
) -> int:
    """Resume any interrupted delivery, pay all pending rows and return the number of requests sent.

    Args:
        warehouse: Stores the ``outbox``, ``answers`` and ``acknowledgements`` tables.
        receiver: Called on the executors with each request.
        run_at: The load timestamp for the acknowledgements.
        ledger: The ledger rows to pay. Defaults to the warehouse's ledger.
        max_records: The maximum number of referrers per request. If unset, the entire backlog is
            sent as one request, which succeeds or fails as a whole.
        since_delivery: The earliest delivery that could contain any of the rows, if known.
            Acknowledgements from earlier deliveries are not read.

    Raises:
        DeliveryFailed: A request did not return status 200. Its rows remain pending, while rows in
            accepted requests are acknowledged.
    """
    sent_count = _complete_delivery(warehouse, receiver, run_at)
    if _requeue_unconfirmed_requests(warehouse):
        sent_count += _complete_delivery(warehouse, receiver, run_at)
    ledger_df = warehouse.read("ledger") if ledger is None else ledger
    if enqueue_pending_payouts(warehouse, ledger_df, max_records, since_delivery):
        sent_count += _complete_delivery(warehouse, receiver, run_at)
    logger.info("Sent %d requests; no payouts are pending", sent_count)
    return sent_count


def enqueue_pending_payouts(
    warehouse: Warehouse,
    ledger: DataFrame,
    max_records: int | None = None,
    since_delivery: int | None = None,
) -> bool:
    """Write pending ledger rows to the outbox as a new delivery. Return whether there were any."""
    acknowledgements = warehouse.table("acknowledgements")
    if since_delivery is None:
        ledger = filter_pending_rows(ledger, acknowledgements.read())
    elif recent_deliveries := range(since_delivery, next_delivery_number(warehouse)):
        ledger = filter_pending_rows(
            ledger, acknowledgements.read(*map(_delivery_load_name, recent_deliveries))
        )
    return _create_delivery(
        warehouse, assign_batches(ledger, max_records), is_repeat=False
    )


def next_delivery_number(warehouse: Warehouse) -> int:
    """Return the next 1-based delivery number, using exponential search to avoid a full listing."""
    outbox, upper_bound = warehouse.table("outbox"), 1

    def is_unused(delivery: int) -> bool:
        return not outbox.has_load(_delivery_load_name(delivery))

    while not is_unused(upper_bound):
        upper_bound *= 2
    return bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused)


def send_outbox(warehouse: Warehouse, receiver: Receiver) -> DataFrame:
    """Send the latest delivery unless its responses are already stored, and return them."""
    if warehouse.spark.conf.get("spark.speculation", "false").lower() == "true":
        raise RuntimeError(
            "Turn spark.speculation off: a speculative task would pay twice"
        )
    delivery = next_delivery_number(warehouse) - 1
    response_table = warehouse.table("answers")
    load_name = _delivery_load_name(delivery)
    if response_table.has_load(load_name):
        return response_table.read(load_name)
    with temporary_folder(warehouse.spark, "requests") as folder:
        parts_folder = folder / "parts"
        requests = write_request_bodies(
            warehouse.table("outbox").read(load_name), parts_folder.path
        )
        responses = send_requests(requests, parts_folder.uri(), receiver)
        return response_table.append_once(
            responses.withColumn("delivery", lit(delivery)), load_name
        )


def _delivery_load_name(delivery: int) -> str:
    """Return the load name that a delivery uses in all three tables."""
    return f"delivery-{delivery}"


def _create_delivery(
    warehouse: Warehouse, batched_df: DataFrame, is_repeat: bool
) -> bool:
    outbox = warehouse.table("outbox")
    delivery = next_delivery_number(warehouse)
    outbox_df = batched_df.withColumns(
        {"delivery": lit(delivery), "is_repeat": lit(is_repeat)}
    )
    with outbox.staged(outbox_df, _delivery_load_name(delivery)) as load:
        if has_rows := not load.table.read().isEmpty():
            outbox.publish(load)
    return has_rows


def _complete_delivery(
    warehouse: Warehouse, receiver: Receiver, run_at: datetime
) -> int:
    """Send and acknowledge the latest delivery. Earlier deliveries are always complete."""
    outbox = warehouse.table("outbox")
    acknowledgements = warehouse.table("acknowledgements")
    load_name = _delivery_load_name(next_delivery_number(warehouse) - 1)
    if not outbox.has_load(load_name) or acknowledgements.has_load(load_name):
        return 0
    already_sent = warehouse.table("answers").has_load(load_name)
    responses = send_outbox(warehouse, receiver)
    accepted_batches = responses.filter(col("status_code") == ACCEPTED_STATUS).select(
        "batch_id"
    )
    paid_rows = lookup_join(
        outbox.read(load_name), accepted_batches, "batch_id", "left_semi"
    )
    acknowledgements.append_once(with_load_timestamp(paid_rows, run_at), load_name)
    return 0 if already_sent else _require_accepted_responses(responses)


def _requeue_unconfirmed_requests(warehouse: Warehouse) -> bool:
    """Requeue the latest delivery's requests with an unknown outcome. Return whether any exist."""
    outbox = warehouse.table("outbox")
    load_name = _delivery_load_name(next_delivery_number(warehouse) - 1)
    if not outbox.has_load(load_name):
        return False
    responses = (
        warehouse.table("answers").read(load_name).select("batch_id", "status_code")
    )
    failed_batches = responses.filter(~col("status_code").eqNullSafe(ACCEPTED_STATUS))
    if failed_batches.isEmpty():
        return False
    failed_rows = lookup_join(
        outbox.read(load_name), failed_batches, "batch_id", "inner"
    )
    unconfirmed_rows = failed_rows.filter("status_code IS NULL OR is_repeat")
    return _create_delivery(warehouse, unconfirmed_rows, is_repeat=True)


def _require_accepted_responses(responses: DataFrame) -> int:
    is_failed = ~col("status_code").eqNullSafe(ACCEPTED_STATUS)
    sent_count, failed_count, first_failure = responses.agg(
        count("*"),
        count_if(is_failed),
        F.min(when(is_failed, struct("batch_id", "status_code", "response"))),
    ).first()
    if failed_count:
        raise DeliveryFailed(
            failed_count, sent_count, first_failure.status_code, first_failure.response
        )
    return sent_count
