"""Tests for payout delivery, verified against the requests sent to the receiver."""

import io
import urllib.request
import urllib.response
from email.message import Message

import pytest

from tests.support.rows import collect_rows, utc, collect_values
from vouchline.operators.payouts import build_request_bodies
from vouchline.plans.delivery import (
    DeliveryFailed,
    deliver_payouts,
    enqueue_pending_payouts,
    send_outbox,
)
from vouchline.session import changed_settings
from vouchline.sources.receivers import Response, HttpReceiver, Request, StoredBody
from vouchline.sources.schemas import LEDGER, dataframe_from_rows

NOW = utc("2025-06-01 05:00")


@pytest.fixture
def enter(spark, warehouse):
    """Return a function that appends (pk, referrer, credits, points, new points total) ledger rows."""

    def append_entries(*entries: tuple) -> None:
        rows = [
            (pk, referrer, None, None, credits, total_points, None, points, NOW)
            for pk, referrer, credits, points, total_points in entries
        ]
        warehouse.table("ledger").append(dataframe_from_rows(spark, LEDGER, rows))

    return append_entries


def get_acknowledged_keys(warehouse) -> list[str]:
    return collect_values(warehouse.read("acknowledgements"), "pk")


def test_backlog_is_sent_once_in_single_sorted_request(warehouse, enter, inbox):
    enter(
        ("k1", "é", None, None, None),
        ("k2", 'a"b', 999999999999, 10, 30),
        ("k3", 'a"b', -1, None, 20),
        ("k4", "Z", 0, 5, 5),
    )
    assert deliver_payouts(warehouse, inbox.receiver(), NOW) == 1
    assert [request.body for request in inbox.take_requests()] == [
        '{"payload":['
        '{"affiliate_code":"Z","credits":0,"points":5,"cumulative_points":5},'
        '{"affiliate_code":"a\\"b","credits":99999999999800,"points":10,"cumulative_points":30},'
        '{"affiliate_code":"é","credits":0,"points":0,"cumulative_points":null}]}'
    ]
    assert deliver_payouts(warehouse, inbox.receiver(), NOW) == 0
    assert inbox.take_requests() == []
    assert collect_rows(warehouse.read("acknowledgements")) == [
        (f"k{n}", NOW) for n in (1, 2, 3, 4)
    ]


@pytest.mark.parametrize("status", [201, 204, 500])
def test_non_200_status_leaves_rows_pending(warehouse, enter, inbox, status):
    enter(("k1", "R1", 1, 1, 1))
    with pytest.raises(DeliveryFailed, match=f"status {status}\nnoted"):
        deliver_payouts(warehouse, inbox.receiver(status), NOW)
    assert get_acknowledged_keys(warehouse) == []


def test_receiver_exception_fails_only_affected_request(warehouse, enter, inbox):
    def time_out_second_batch(request: Request) -> int:
        if request.batch_id == 1:
            raise TimeoutError("no reply")
        return 200

    enter(*((f"k{n}", f"R{n // 2}", 1, 1, 1) for n in range(10)))
    with pytest.raises(DeliveryFailed, match="1 of 3 requests") as exc_info:
        deliver_payouts(
            warehouse, inbox.receiver(time_out_second_batch), NOW, max_records=2
        )
    assert (exc_info.value.status_code, exc_info.value.response) == (
        None,
        "TimeoutError: no reply",
    )
    assert [request.batch_id for request in inbox.take_requests()] == [0, 1, 2]
    assert get_acknowledged_keys(warehouse) == ["k0", "k1", "k2", "k3", "k8", "k9"]

    deliver_payouts(warehouse, inbox.receiver(), NOW, max_records=2)
    assert inbox.take_records() == [("R2", 200, 2, 1), ("R3", 200, 2, 1)]


def test_idempotency_key_is_reused_only_for_same_ledger_rows(warehouse, enter, inbox):
    enter(("k1", "R1", 1, 1, 1))
    with pytest.raises(DeliveryFailed):
        deliver_payouts(warehouse, inbox.receiver(503), NOW)
    deliver_payouts(warehouse, inbox.receiver(), NOW)
    rejected_request, retry = inbox.take_requests()
    enter(("k2", "R1", 1, 1, 1))
    deliver_payouts(warehouse, inbox.receiver(), NOW)
    (new_request,) = inbox.take_requests()
    assert rejected_request == retry
    assert (
        new_request.body == retry.body
        and new_request.idempotency_key != retry.idempotency_key
    )


def test_restart_acknowledges_accepted_request_without_resending(
    warehouse, enter, inbox
):
    enter(("k1", "R1", 1, 10, 10))
    enqueue_pending_payouts(warehouse, warehouse.read("ledger"))
    send_outbox(warehouse, inbox.receiver())
    assert (
        inbox.take_records() == [("R1", 100, 10, 10)]
        and get_acknowledged_keys(warehouse) == []
    )
    enter(("k2", "R1", 2, 5, 15))
    deliver_payouts(warehouse, inbox.receiver(), NOW)
    assert inbox.take_records() == [("R1", 200, 5, 15)] and get_acknowledged_keys(
        warehouse
    ) == ["k1", "k2"]


def test_request_with_lost_response_is_retried_unchanged(warehouse, enter, inbox):
    def crash_worker(request: Request) -> int:
        raise SystemExit("killed on purpose")

    enter(("k1", "R1", 1, 10, 10))
    with pytest.raises(Exception, match="killed on purpose"):
        deliver_payouts(warehouse, inbox.receiver(crash_worker), NOW)
    (in_flight_request,) = inbox.take_requests()
    enter(("k2", "R1", 2, 5, 15))
    assert deliver_payouts(warehouse, inbox.receiver(), NOW) == 2
    assert inbox.take_requests().count(in_flight_request) == 1
    assert get_acknowledged_keys(warehouse) == ["k1", "k2"]


def test_timed_out_request_is_retried_unchanged_until_accepted(warehouse, enter, inbox):
    def raise_timeout(request: Request) -> int:
        raise TimeoutError("no reply")

    enter(("k1", "R1", 1, 10, 10))
    with pytest.raises(DeliveryFailed):
        deliver_payouts(warehouse, inbox.receiver(raise_timeout), NOW)
    (timed_out_request,) = inbox.take_requests()
    enter(("k2", "R1", 2, 5, 15))
    with pytest.raises(DeliveryFailed):
        deliver_payouts(warehouse, inbox.receiver(503), NOW)
    assert inbox.take_requests() == [timed_out_request]
    assert deliver_payouts(warehouse, inbox.receiver(), NOW) == 2
    (new_request,) = set(inbox.take_requests()) - {timed_out_request}
    assert '"credits":200,"points":5' in new_request.body and get_acknowledged_keys(
        warehouse
    ) == ["k1", "k2"]


def test_large_backlog_is_sent_in_single_request_by_default(spark, warehouse, inbox):
    ledger_df = spark.range(100_001).selectExpr(
        *("string(id) AS pk", "pk AS referrer_id"),
        *("1L AS credits", "1L AS points", "1L AS points_agg_new"),
    )
    assert deliver_payouts(warehouse, inbox.receiver(), NOW, ledger=ledger_df) == 1
    assert len(inbox.take_records()) == 100_001


def test_request_body_is_streamed_from_multiple_part_files(spark, warehouse, enter):
    def echo_chunks(request: Request) -> Response:
        return Response(200, b"\n".join(request.body).decode())

    echo_chunks.streams_body = True
    enter(*((f"k{n}", f"R{n}", n, 1, 1) for n in range(200)))
    settings = {
        "spark.sql.shuffle.partitions": 12,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with changed_settings(spark, settings):
        assert deliver_payouts(warehouse, echo_chunks, NOW) == 1
    (expected,) = build_request_bodies(warehouse.read("outbox")).collect()
    (response_row,) = warehouse.read("answers").collect()
    chunks = response_row.response.split("\n")
    assert (
        "".join(chunks) == expected.body
        and max(map(len, chunks)) < len(expected.body) / 4
    )
    assert response_row.idempotency_key == expected.idempotency_key


def test_delivery_rejects_speculative_execution(spark, warehouse, enter, inbox):
    enter(("k1", "R1", 1, 1, 1))
    with (
        changed_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
        ),
        changed_settings(spark, {"spark.speculation": True}),
        pytest.raises(RuntimeError, match="spark.speculation"),
    ):
        deliver_payouts(warehouse, inbox.receiver(), NOW)
    assert inbox.take_requests() == []


@pytest.mark.parametrize("status", [200, 302, 500])
def test_http_receiver_posts_once_and_returns_status(monkeypatch, tmp_path, status):
    http_requests = []

    def fake_https_open(handler, http_request):
        http_requests.append(http_request)
        headers = Message()
        headers["Location"] = "https://rewards.example/login"
        response = urllib.response.addinfourl(
            io.BytesIO(b"reply"), headers, http_request.full_url, status
        )
        response.msg = "stand-in"
        return response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", fake_https_open)
    # The URL and credentials are dummy test values.
    receiver = HttpReceiver("https://rewards.example/credits", "user", "secret")
    assert receiver(Request(0, "key", '{"payload":["é"]}')) == Response(status, "reply")
    (http_request,) = http_requests
    assert (http_request.method, http_request.data) == (
        "POST",
        '{"payload":["é"]}'.encode(),
    )
    assert http_request.headers == {
        "Authorization": "Basic dXNlcjpzZWNyZXQ=",
        "Content-type": "application/json",
        "Idempotency-key": "key",
    }
    assert "secret" not in repr(receiver)

    (tmp_path / "part-00000-a.c000.txt").write_text("1,2,")
    assert receiver(Request(0, "key", StoredBody(tmp_path.as_uri()))) == Response(
        status, "reply"
    )
    assert b"".join(http_requests[1].data) == b'{"payload":[1,2]}'
    assert http_requests[1].headers["Content-length"] == "17"
