"""Payouts: build JSON payout requests from undelivered ledger rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    from_json,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from vouchline.functions.amounts import total
from vouchline.functions.times import floor_div
from vouchline.operators.relational import lookup_join, anti_join
from vouchline.operators.sequences import with_row_number
from vouchline.sources.schemas import PAYOUT_RECORD

# The receiver expects credits in hundredths. Points are sent unscaled.
CREDIT_SCALE = 100


def filter_pending_rows(ledger: DataFrame, acknowledgements: DataFrame) -> DataFrame:
    """Return the ledger rows that have not been acknowledged."""
    return anti_join(ledger, acknowledgements, "pk")


def build_payout_records(pending: DataFrame) -> DataFrame:
    """Aggregate ledger rows to one record per referrer, in the receiver's schema."""
    return pending.groupBy(col("referrer_id").alias("affiliate_code")).agg(
        *_payout_amount_aggs()
    )


def assign_batches(pending: DataFrame, max_records: int | None) -> DataFrame:
    """Add a zero-based ``batch_id``, splitting sorted referrers into batches of ``max_records``.

    If ``max_records`` is None, all rows go into a single batch.
    """
    if max_records is None:
        return pending.withColumn("batch_id", lit(0))
    if max_records < 1:
        raise ValueError("A request must have room for at least one record")
    referrers = with_row_number(
        pending.select("referrer_id").distinct(), [], ["referrer_id"], "position"
    )
    batch_id = floor_div(col("position") - 1, max_records).alias("batch_id")
    return lookup_join(
        pending, referrers.select("referrer_id", batch_id), "referrer_id", "inner"
    )


def build_request_bodies(batched: DataFrame) -> DataFrame:
    """Serialize each batch to ``batch_id``, ``record_count``, ``body`` and ``idempotency_key``.

    The body is ``{"payload":[...]}`` with records sorted by affiliate code. The idempotency key
    depends only on the underlying ledger rows, so it is stable when those rows are resent.
    """
    payload = sort_array(collect_list(struct(*PAYOUT_RECORD.names))).alias("payload")
    bodies = (
        _aggregate_batch_records(batched)
        .groupBy("batch_id")
        .agg(
            count("*").alias("record_count"),
            to_json(struct(payload), {"ignoreNullFields": "false"}).alias("body"),
            F.hex(bit_xor("fingerprint")).alias("fingerprint"),
        )
    )
    idempotency_key = sha2(concat("fingerprint", "body"), 256)
    return bodies.withColumn("idempotency_key", idempotency_key).drop("fingerprint")


def write_request_bodies(batched: DataFrame, path: str) -> DataFrame:
    """Write each batch's sorted, comma-terminated JSON records to the new directory ``path``.

    Each batch is written as numbered part files under ``batch_id=<id>``, so no row or task has to
    hold a whole body. Returns each ``batch_id`` with its ``record_count`` and the ``fingerprint``
    of its ledger rows.
    """
    records = _aggregate_batch_records(batched)
    record_json = to_json(struct(*PAYOUT_RECORD.names), {"ignoreNullFields": "false"})
    sorted_records = records.orderBy("batch_id", "affiliate_code").select(
        "batch_id", record_json
    )
    sorted_records.write.partitionBy("batch_id").text(
        path, compression="none", lineSep=","
    )
    return records.groupBy("batch_id").agg(
        count("*").alias("record_count"),
        F.hex(bit_xor("fingerprint")).alias("fingerprint"),
    )


def decode_body(body: Column) -> Column:
    """Parse a request body and explode it into one row per record, with one column per field."""
    return inline(
        from_json(body, f"payload array<{PAYOUT_RECORD.simpleString()}>")["payload"]
    )


def _aggregate_batch_records(batched: DataFrame) -> DataFrame:
    return batched.groupBy("batch_id", col("referrer_id").alias("affiliate_code")).agg(
        *_payout_amount_aggs(), bit_xor(xxhash64("pk")).alias("fingerprint")
    )


def _payout_amount_aggs() -> list[Column]:
    return [
        (total("credits") * CREDIT_SCALE).alias("credits"),
        total("points").alias("points"),
        F.max("points_agg_new").alias("cumulative_points"),
    ]
