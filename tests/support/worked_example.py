"""Seventeen synthetic orders over four runs of the daily job, each covering one business rule."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.support.rows import make_referral_event, utc

# The fourth run has no new data.
RUN_TIMES = {run: utc(f"2024-{run + 3:02d}-01 05:00") for run in (1, 2, 3, 4)}

# Reward rules: points per product category, and tiers as (level, points, credits).
POINT_RULES = [("97 membership", 1000), ("997 membership", 3000)]
TIERS = [
    (1, 1000, 100),
    (2, 2000, 100),
    (3, 3000, 200),
    (4, 5000, 300),
    (5, 8000, 400),
    (6, 12000, 500),
    (7, 20000, 600),
    (8, 30000, 700),
    (9, 40000, 800),
    (10, 50000, 999999999999),
]
PRODUCTS = [
    ("p97", "97 membership", "subscription"),
    ("p997", "997 membership", "subscription"),
    ("p47", "47 membership", "subscription"),
    ("pcourse", "course", "one_time"),
]

# Fields: first run that includes the row, order ID, email, local time, funnel, referrer.
ORDERS = [
    (
        1,
        1,
        "A@Example.com",
        "2024-03-01 10:00",
        "100",
        "R1",
    ),  # email needs normalization
    (
        1,
        2,
        "a@example.com",
        "2024-03-05 10:00",
        "100",
        "R2",
    ),  # not this email's first order
    (
        1,
        3,
        "b@example.com",
        "2024-03-01 17:00",
        "100",
        "R1",
    ),  # falls on the next day in UTC
    (
        1,
        4,
        "c@example.com",
        "2024-03-01 10:00",
        "100",
        "R2",
    ),  # membership ended in 2020
    (1, 5, "d@example.com", "2024-03-01 10:00", "100", "R2"),  # existing active member
    (1, 6, "e@example.com", "2024-03-01 10:00", "100", "R3"),  # subscribes a day late
    (
        1,
        7,
        "f@example.com",
        "2024-03-01 10:00",
        "100",
        "R3",
    ),  # pays exactly 40, and more later
    (
        1,
        8,
        "g@example.com",
        "2024-03-01 10:00",
        "100",
        "R3",
    ),  # null due date, no points rule
    (
        1,
        9,
        None,
        "2024-03-10 10:00",
        "100",
        "R4",
    ),  # matches a subscription without a customer
    (1, 10, "h@example.com", "2024-03-01 10:00", "200", "R1"),  # different funnel
    (1, 11, "i@example.com", "2024-03-01 10:00", "100", ""),  # empty referral code
    (1, 12, "j@example.com", "2024-03-01 10:00", "100", "R3"),  # non-subscription plan
    (
        1,
        13,
        "k@example.com",
        "2024-03-01 10:00",
        "100",
        "R5",
    ),  # on the lookback boundary
    (
        1,
        14,
        "l@example.com",
        "2024-03-01 10:00",
        "100",
        "R5",
    ),  # just inside lookback, at month end
    (
        1,
        15,
        "m@example.com",
        "2024-03-01 10:00",
        "100",
        "R5",
    ),  # active unpaid ranks above paid
    (2, 16, "n@example.com", "2024-04-01 10:00", "100", "R1"),  # reaches tier 4 exactly
    (
        3,
        17,
        "o@example.com",
        "2024-05-01 10:00",
        "100",
        "R1",
    ),  # more points, but no new tier
]

CUSTOMERS = "abcdefghijklmno"

# Fields: first run that includes the row, ID, customer, start, scheduled end, cancellation time.
SUBSCRIPTIONS = [
    (1, "s1", "a", "2024-03-01 17:05", None, None),
    (1, "s3", "b", "2024-03-02 00:05", None, None),
    (1, "s4old", "c", "2019-01-01", None, "2020-01-01"),
    (1, "s4", "c", "2024-03-01 17:05", None, None),
    (1, "s5old", "d", "2023-01-01", None, None),
    (1, "s5", "d", "2024-03-01 17:05", None, None),
    (1, "s6", "e", "2024-03-02 09:00", None, None),
    (1, "s7", "f", "2024-03-01 17:05", None, None),
    (1, "s8", "g", "2024-03-01 17:05", None, None),
    (1, "s9", "gone", "2024-03-10 08:00", None, None),
    (1, "s12", "j", "2024-03-01 17:05", None, None),
    (1, "s13old", "k", "2023-09-01", "2024-09-01", "2024-02-01"),
    (1, "s14old", "l", "2023-08-31", "2024-08-31", None),
    (1, "s15a", "m", "2024-03-01 17:05", None, None),
    (1, "s15b", "m", "2024-03-01 18:00", None, "2024-03-20"),
    (2, "s16", "n", "2024-04-01 17:05", None, None),
    (3, "s17", "o", "2024-05-01 17:05", None, None),
]

# Every subscription starts on p97. These change their plan two days later.
PLAN_CHANGES = [("s3", "p997"), ("s8", "p47"), ("s12", "pcourse")]

# Fields: first run that includes the row, subscription ID, status, subtotal, due date.
INVOICES = [
    (1, "s1", "paid", 0, "2024-03-01"),
    (1, "s1", "paid", 97, "2024-03-15"),
    (1, "s1", "paid", 97, "2024-03-29"),
    (1, "s3", "paid", 997, "2024-03-16"),
    (1, "s4", "paid", 97, "2024-03-15"),
    (1, "s5", "paid", 97, "2024-03-15"),
    (1, "s6", "paid", 97, "2024-03-16"),
    (1, "s7", "paid", 40, "2024-03-01"),
    (1, "s7", "open", 97, "2024-03-15"),
    (1, "s8", "paid", 47, None),
    (1, "s9", "paid", 97, "2024-03-24"),
    (1, "s15b", "paid", 97, "2024-03-15"),
    (2, "s7", "paid", 97, "2024-04-15"),
    (2, "s16", "paid", 97, "2024-04-15"),
    (3, "s17", "paid", 97, "2024-05-15"),
]


def build_example_tables() -> dict[str, list[tuple]]:
    synced_at = {run: run_at - timedelta(hours=1) for run, run_at in RUN_TIMES.items()}
    initial_items = [
        (f"{sub_id}-1", sub_id, "p97", utc(start), synced_at[run])
        for run, sub_id, _, start, _, _ in SUBSCRIPTIONS
    ]
    plan_change_items = [
        (f"{sub_id}-2", sub_id, plan, utc("2024-03-03"), synced_at[1])
        for sub_id, plan in PLAN_CHANGES
    ]
    return {
        "tracking_orders": [
            (
                order_id,
                email,
                datetime.fromisoformat(time),
                funnel,
                make_referral_event(code),
                synced_at[run],
            )
            for run, order_id, email, time, funnel, code in ORDERS
        ],
        "billing_customer": [
            (name, f"{name}@example.com", synced_at[1]) for name in CUSTOMERS
        ],
        "subscription_history": [
            (sub_id, customer_id, *map(utc, timestamps), synced_at[run])
            for run, sub_id, customer_id, *timestamps in SUBSCRIPTIONS
        ],
        "subscription_item": initial_items + plan_change_items,
        "invoice": [
            (f"in{i}", sub_id, status, Decimal(subtotal), utc(due_date), synced_at[run])
            for i, (run, sub_id, status, subtotal, due_date) in enumerate(INVOICES)
        ],
        "dim_products": PRODUCTS,
        "dim_points": POINT_RULES,
        "dim_credit": TIERS,
    }
