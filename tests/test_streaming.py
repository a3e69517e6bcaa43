"""Test that streaming results do not depend on arrival order, batch boundaries, crashes or restarts."""

import time
from datetime import timedelta
from decimal import Decimal
from urllib.parse import urlparse

import pytest
from pyarrow.parquet import read_metadata
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from tests.support.rows import (
    make_referral_event,
    collect_rows,
    utc,
    collect_values,
    write_sources,
    write_table,
)
from tests.support.sql import assert_matches_sql, run_query
from vouchline.sources.inputs import Sources
from vouchline.sources.receivers import make_echo_receiver
from vouchline.streaming.awards import CreditStream, stream_award_points
from vouchline.streaming.bursts import BurstStream
from vouchline.streaming.payouts import PayoutStream, stream_deliver_payouts
from vouchline.streaming.verdicts import VerdictStream


@pytest.fixture
def land(tmp_path):
    """Return a function that writes rows to a new Parquet file in the landing folder."""
    file_ids = iter(range(1000))
    return lambda table_name, rows: write_table(
        tmp_path / "landing" / table_name / f"{next(file_ids)}.parquet",
        table_name,
        rows,
    )


def generate_sign_ups(ids: range) -> dict[str, list[tuple]]:
    """Generate one paid, referred sign-up and one ledger row per ID, four hours apart."""
    utc_times = {n: utc("2024-01-01 09:00") + timedelta(hours=4 * n) for n in ids}
    local_times = {
        n: ts.replace(tzinfo=None) - timedelta(hours=7) for n, ts in utc_times.items()
    }
    row_factories = {
        "tracking_orders": lambda n: (
            n,
            f"{n}@example.com",
            local_times[n],
            "100",
            make_referral_event("R"),
        ),
        "billing_customer": lambda n: (f"c{n}", f"{n}@example.com"),
        "subscription_history": lambda n: (f"s{n}", f"c{n}", utc_times[n], None, None),
        "subscription_item": lambda n: (f"i{n}", f"s{n}", "plan", utc_times[n]),
        "invoice": lambda n: (f"in{n}", f"s{n}", "paid", Decimal(97), utc_times[n]),
        "reward_ledger": lambda n: (f"k{n}", "R", 1, 0, 1, 1, 0, 1),
    }
    return {
        name: [(*make_row(n), utc_times[n]) for n in ids]
        for name, make_row in row_factories.items()
    }


@pytest.fixture
def rows_opened(monkeypatch) -> list[int]:
    """Record the row count of every Parquet file opened by a batch (non-streaming) read."""
    row_counts = []
    original_read = DataFrameReader.parquet

    def recording_read(reader, *paths):
        df = original_read(reader, *paths)
        row_counts.extend(
            read_metadata(urlparse(uri).path).num_rows for uri in df.inputFiles()
        )
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", recording_read)
    return row_counts


@pytest.mark.parametrize(
    "job_type", [VerdictStream, BurstStream, CreditStream, PayoutStream]
)
def test_micro_batch_read_volume_does_not_grow_with_history(
    spark, folder, tmp_path, land, rows_opened, job_type
):
    rule_tables = {
        "dim_products": [("plan", "monthly", "subscription")],
        "dim_points": [("monthly", 1)],
        "dim_credit": [(1, 50, 5)],
    }
    sources = Sources(
        spark,
        write_sources(
            tmp_path / "sources", generate_sign_ups(range(1010)) | rule_tables
        ),
    )
    job = job_type(
        sources, folder / "job", *[make_echo_receiver()] * (job_type is PayoutStream)
    )

    def measure_rows_read(ids: range) -> int:
        for table_name in job.streamed:
            land(table_name, generate_sign_ups(ids)[table_name])
        rows_opened.clear()
        job.run(folder / "landing")
        return sum(rows_opened)

    batches = range(100), range(100, 105), range(105, 1005), range(1005, 1010)
    _, early_rows_read, _, late_rows_read = map(measure_rows_read, batches)
    assert 0 < early_rows_read and late_rows_read < early_rows_read + 200


def test_late_arriving_order_merges_two_bursts(spark, empty_dir, folder, land):
    def process_orders(*minutes: int) -> list[tuple]:
        order_times = [
            utc(f"2025-01-01 {3 + minute // 60:02d}:{minute % 60:02d}")
            for minute in minutes
        ]
        orders = [
            (
                minute,
                f"{minute}@example.com",
                ts.replace(tzinfo=None),
                "100",
                make_referral_event("R"),
                ts,
            )
            for minute, ts in zip(minutes, order_times, strict=True)
        ]
        land("tracking_orders", orders)
        job = BurstStream(Sources(spark, empty_dir), folder / "job")
        job.run(folder / "landing")
        return collect_rows(job.read(), "burst_start", "order_count")

    first_start = utc("2025-01-01 10:41")
    second_start = utc("2025-01-01 11:05")
    assert process_orders(*range(41, 46), *range(65, 70)) == [
        (first_start, 5),
        (second_start, 5),
    ]
    assert process_orders(55, 41) == [(first_start, 11)]
    assert process_orders(31) == [(utc("2025-01-01 10:31"), 12)]


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
def test_each_award_references_qualifying_invoice_of_its_subscription(
    spark, request, tables
):
    source_dir = request.getfixturevalue(tables)
    awards_df = stream_award_points(spark, source_dir)
    assert_matches_sql(awards_df.drop("invoice_id"), source_dir, "FROM {live_awards}")
    qualifying_invoices = run_query(
        source_dir, "SELECT id, billing_subscription_id FROM {qualifying_invoices}"
    )
    assert set(collect_rows(awards_df, "invoice_id", "billing_subscription_id")) <= set(
        qualifying_invoices
    )


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
def test_streamed_payout_totals_match_backlog(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    payouts_df = stream_deliver_payouts(spark, source_dir)
    assert_matches_sql(
        payouts_df.drop("requests"), source_dir, "FROM {streamed_payouts}"
    )
    assert payouts_df.filter("requests NOT BETWEEN 1 AND acknowledged_rows").isEmpty()


def test_payout_stream_fails_on_http_error_and_retries_on_restart(
    spark, empty_dir, folder, land, inbox
):
    def run_stream(http_status: int) -> PayoutStream:
        job = PayoutStream(
            Sources(spark, empty_dir), folder / "job", inbox.receiver(http_status)
        )
        job.run(folder / "landing")
        return job

    ledger_row = ("k1", "R1", 1, 0, 1, 10, 0, 10, utc("2025-01-01"))
    land("reward_ledger", [ledger_row])
    with pytest.raises(StreamingQueryException, match="status 500"):
        run_stream(500)
    assert collect_values(run_stream(200).read(), "pk") == ["k1"]
    assert inbox.take_records() == [("R1", 100, 10, 10)] * 2

    land("reward_ledger", [ledger_row])
    assert collect_values(run_stream(200).read(), "pk") == ["k1"]
    assert inbox.take_requests() == []
