"""Tests that approximate aggregations stay within their error bounds."""

import math
from collections import Counter

import pytest

from tests.support.rows import collect_rows
from tests.support.sql import run_query
from vouchline.reports import estimates


@pytest.fixture(params=["medium_dir", "messy_dir", "empty_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_has_exact_order_counts_and_approx_distinct_emails(spark, source_dir):
    orders = run_query(
        source_dir, "SELECT referrer_id, email, dt FROM {referred_orders}"
    )
    emails_by_key = {}
    for referrer, email, ordered_at in orders:
        if email is not None and ordered_at is not None:
            for period in (f"{ordered_at:%Y-%m}", "all"):
                emails_by_key.setdefault((referrer, period), []).append(email)
    reach_rows = collect_rows(estimates.approx_referred_reach(spark, source_dir))
    assert [row[:3] for row in reach_rows] == sorted(
        (*key, len(emails_by_key[key])) for key in emails_by_key
    )
    for referrer, period, _, estimate in reach_rows:
        distinct_count = len(set(emails_by_key[referrer, period]))
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_reach_is_accurate_for_high_cardinality_referrer(spark):
    orders_df = spark.range(300_000).selectExpr(
        "id AS id_tracking_order",
        "'HOT' AS referrer_id",
        "concat(id DIV 2, '@example.com') AS email",
        "timestamp_seconds(id * 100) AS dt",
    )
    overall = estimates.estimate_reach(orders_df).filter("period = 'all'").first()
    assert overall.order_count == 300_000
    assert overall.approx_emails == pytest.approx(150_000, rel=0.03)


def test_days_to_payment_quantiles_are_within_half_percent_rank_error(
    spark, source_dir
):
    from_clause = (
        "FROM {verdicts} WHERE is_good_referral = 1 AND (first_paid - dt) IS NOT NULL"
    )
    days_by_category = {}
    for category, ordered_at, paid_at in run_query(
        source_dir, f"SELECT sub_category, dt, first_paid {from_clause}"
    ):
        days_by_category.setdefault(category, []).append(
            (paid_at - ordered_at).total_seconds() / 86_400
        )
    days_by_category.pop(None, None)
    actual = collect_rows(estimates.approx_days_to_payment(spark, source_dir))
    assert [row[:2] for row in actual] == sorted(
        (name, len(days_by_category[name])) for name in days_by_category
    )
    for category, row_count, *quantiles in actual:
        days = sorted(days_by_category[category])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * row_count), 1)
            max_rank = min(math.ceil((probability + 0.005) * row_count) + 1, row_count)
            assert days[min_rank - 1] - 1e-9 <= estimate <= days[max_rank - 1] + 1e-9


def test_dominant_keys_include_all_heavy_hitters_and_no_rare_keys(spark, source_dir):
    join_clause = (
        "tracking_orders AS raw JOIN {read_orders} AS orders ON id = id_tracking_order"
    )
    orders = run_query(
        source_dir, f"SELECT orders.email, referrer_id FROM {join_clause}"
    )
    actual = collect_rows(estimates.approx_dominant_order_keys(spark, source_dir))
    for column_index, key_type in enumerate(("email", "referrer")):
        counts = Counter(order[column_index] for order in orders if order[column_index])
        row_count = counts.total()
        reported = {row[1]: row[2:] for row in actual if row[0] == key_type}
        assert {
            key for key in counts if counts[key] >= 0.01 * row_count
        } <= reported.keys()
        for key, (estimate, total_rows) in reported.items():
            assert total_rows == row_count
            assert abs(estimate - counts[key]) <= 0.005 * row_count <= counts[key]


def test_dominant_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    orders_df = spark.range(0, 400_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'large' WHEN id % 201 = 0 THEN 'small' ELSE string(id) END",
        "string(NULL)",
    )
    (actual,) = collect_rows(
        estimates.estimate_dominant_keys(orders_df.toDF("email", "json"))
    )
    assert actual == ("email", "large", pytest.approx(4_000, abs=400), 400_000)
