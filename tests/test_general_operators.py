"""Tests comparing the scalable window and join operators with brute-force implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, desc

from tests.support.rows import create_df, collect_rows, utc, collect_values
from vouchline.operators.bursts import find_bursts
from vouchline.operators.checks import check_not_null, check_unique, count_key_failures
from vouchline.operators.components import connected_components
from vouchline.operators.relational import (
    COPIES_PER_CHUNK,
    join_ranges,
    lookup_join,
    salted_lookup_join,
    repeat_rows,
    anti_join,
)
from vouchline.operators.sequences import (
    compute_lower_medians,
    with_row_number,
    with_running_totals,
    with_previous_row,
)
from vouchline.session import changed_settings


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with changed_settings(
        spark, {"spark.sql.shuffle.partitions": 13, **no_coalesce_conf}
    ):
        yield


@pytest.fixture
def grouped_rows() -> list[tuple]:
    rng = Random(5)
    keys = ["hot"] * 8 + [None, None, None, *"abcdef"]
    return [
        (rng.choice(keys), position, rng.choice([None, -3, 1, 20]))
        for position in range(200)
    ]


def group_by_key(rows: list[tuple]) -> dict[object, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = create_df(spark, "key string", [("a",), ("a",), ("",), (None,)])
    lookup_df = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_rows(lookup_join(df, lookup_df, "key")) == [
        (None, None),
        ("", None),
        ("a", 1),
        ("a", 1),
    ]
    matched_df = lookup_join(df, lookup_df, "key", "inner", nulls_match=True)
    assert collect_rows(matched_df) == [(None, 2), ("a", 1), ("a", 1)]


def test_salt_does_not_collide_with_join_key(spark):
    df = create_df(
        spark, "key string, id int", [("7", 1), ("8", 2), (None, 7), (None, None)]
    )
    lookup_df = create_df(spark, "key string, value int", [("7", 70), (None, 0)])
    joined_df = salted_lookup_join(df, lookup_df, "key", salt="id")
    assert collect_rows(joined_df) == [
        (None, None, None),
        (None, 7, None),
        ("7", 1, 70),
        ("8", 2, None),
    ]


def test_anti_join_keeps_rows_with_null_keys(spark):
    df = create_df(spark, "key int", [(1,), (2,), (2,), (None,)])
    existing_df = create_df(spark, "key int", [(1,), (1,), (None,)])
    assert collect_values(anti_join(df, existing_df, "key"), "key") == [None, 2, 2]


def test_join_ranges_finds_each_pair_once(spark):
    numbers = [-(2**62), -1, 0, 1, 2, 3, 4, 1023, 1024, 1025, 2**40, 2**63 - 1]
    bounds = [(low, high) for low in numbers for high in numbers]
    values_df = create_df(
        spark, "value long", [(number,) for number in [*numbers, None]]
    )
    ranges_df = create_df(spark, "low long, high long", bounds)
    joined_df = join_ranges(values_df, col("value"), ranges_df, col("low"), col("high"))
    expected = [
        (n, low, high) for n in numbers for low, high in bounds if low <= n <= high
    ]
    assert collect_rows(joined_df) == expected


def test_repeat_rows_across_chunk_boundaries(spark):
    counts = [(None, 1), ("a", COPIES_PER_CHUNK), ("b", 2 * COPIES_PER_CHUNK + 1)]
    repeated_df = repeat_rows(
        create_df(spark, "key string, copies long", counts), "copies"
    )
    assert collect_rows(repeated_df.groupBy(*repeated_df.columns).count()) == counts


def test_key_checks_detect_duplicates_and_nulls(spark):
    keys_df = create_df(spark, "key int", [(1,), (1,), (1,), (2,), (None,), (None,)])
    assert collect_rows(check_unique(keys_df, "key")) == [(1, 3)]
    assert check_not_null(keys_df, "key").count() == 2
    assert count_key_failures(keys_df, "key").first().asDict() == {
        "unique": 1,
        "not_null": 2,
    }


def test_running_totals_across_partition_boundaries(spark, many_slices, grouped_rows):
    df = create_df(spark, "key string, place int, amount int", grouped_rows)
    expected = {
        row[1]: running_total
        for group in group_by_key(grouped_rows).values()
        for row, running_total in zip(
            group, accumulate(row[2] or 0 for row in group), strict=True
        )
    }
    totals_df = with_running_totals(df, ["key"], ["place"], {"so_far": col("amount")})
    assert collect_rows(totals_df, "place", "so_far") == sorted(expected.items())


def test_global_row_number_in_descending_order(spark, many_slices):
    ranked_df = with_row_number(spark.range(100), [], [desc("id")], "position")
    assert collect_rows(ranked_df) == [(number, 100 - number) for number in range(100)]


def test_previous_row_across_partition_boundaries(spark, many_slices, grouped_rows):
    df = create_df(spark, "key string, place int, amount int", grouped_rows)
    expected = [
        (row[1], previous_row[1], previous_row[2])
        for group in group_by_key(grouped_rows).values()
        for previous_row, row in pairwise([(None, None, None), *group])
    ]
    lagged_df = with_previous_row(df, ["key"], ["place"], ["amount"])
    pairs_df = lagged_df.selectExpr("place AS own", "previous.place", "previous.amount")
    assert collect_rows(pairs_df) == sorted(expected)


def test_lower_medians_are_exact(spark, many_slices, grouped_rows):
    values = [(key, position // 3) for key, position, _ in grouped_rows]
    counts = [(*value, frequency) for value, frequency in Counter(values).items()]
    histogram_df = create_df(spark, "key string, value int, copies long", counts)
    expected = {
        key: median_low(row[1] for row in group)
        for key, group in group_by_key(values).items()
    }
    assert (
        dict(
            collect_rows(
                compute_lower_medians(histogram_df, ["key"], "value", "copies")
            )
        )
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((1000, leaf) for leaf in range(900, 1100)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)),
        *[(5000, 5001), (5001, 5000), (5000, 5001), (6000, 6000)],
    ]
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
        if len(members) > 1
    ]
    components_df = connected_components(create_df(spark, "one int, other int", edges))
    assert collect_rows(components_df) == sorted(expected)


def test_bursts_split_only_on_gaps_over_ten_minutes(spark):
    rng, orders, expected = Random(9), [], []
    for referrer in "AB":
        ts = utc("1969-12-31 20:00")
        for _ in range(15):
            gaps = [
                rng.choice([600.000001, 1199, 5000]),
                *rng.choices([0, 1, 600], k=6),
            ]
            timestamps = [
                ts := ts + timedelta(seconds=gap) for gap in gaps[: rng.randint(1, 7)]
            ]
            emails = rng.choices([None, *"pqrstu"], k=len(timestamps))
            orders += [
                (referrer, *order) for order in zip(timestamps, emails, strict=True)
            ]
            expected.append(
                (
                    referrer,
                    timestamps[0],
                    timestamps[-1],
                    len(timestamps),
                    len(set(emails) - {None}),
                )
            )
    orders_df = create_df(
        spark, "referrer_id string, dt timestamp, email string", orders
    )
    bursts_df = find_bursts(orders_df, min_emails=2)
    assert collect_rows(bursts_df) == [burst for burst in expected if burst[-1] >= 2]
