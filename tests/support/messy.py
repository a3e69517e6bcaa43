"""Generate small random source tables with many edge cases.

The data includes nulls, ties, duplicates, boundary values and orphaned foreign keys.
All email addresses, payloads and messages, including the malformed ones, are synthetic.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from hashlib import md5
from random import Random

from tests.support.rows import make_order_event, make_referral_event, utc

REFERRERS = [
    "HOT",
    "HOT",
    "HOT",
    "hot",
    "HOT ",
    "Ré",
    "😀",
    "Ｚ",
    *(f"R{n}" for n in range(14)),
]
EDGE_CASE_EMAILS = [
    None,
    None,
    "",
    " ",
    "no-at-sign",
    "two@@example.com",
    "@example.com",
    "t@a+b.test\t",
]
EDGE_CASE_EVENTS = [
    None,
    "timed out",
    "[]",
    "{}",
    make_referral_event("CUT")[:-1],
    make_referral_event("TAIL") + " and more",
    make_order_event(None),
    make_order_event(""),
    make_order_event("BARE"),
    make_order_event({"affiliate_id": "OBJECT"}),
    make_order_event('{"affiliate_id":""}'),
    make_order_event('{"affiliate_id":77}'),
    make_order_event('{"affiliate_id":null}'),
    make_order_event('{"affiliate-id":"DASH"}'),
    make_order_event('{"affiliate_id"=>"ARROW"}'),
    make_order_event('{"via":"ad","affiliate_id":"SECOND"}'),
]
PRODUCTS = [
    ("basic", "monthly", "subscription"),
    ("basic", "monthly", "subscription"),
    ("bundle", "annual", "subscription"),
    ("bundle", "monthly", "subscription"),
    ("cafe", 'café, "plus"', "subscription"),
    ("import", " Monthly", "subscription"),
    ("pilot", None, "subscription"),
    ("course", "annual", "single"),
    ("typo", "monthly", "Subscription"),
    (None, "annual", "subscription"),
]
PLANS = ["basic"] * 6 + [product for product, _, _ in PRODUCTS] + ["unlisted"]
POINT_RULES = [("monthly", 100), ("annual", 700), ('café, "plus"', 50)]
TIERS = [
    (1, 150, 5),
    (3, 200, 10),
    (2, 200, 7),
    (4, 800, 20),
    (5, 1024, 2**33),
    (6, 10**6, 1),
]
DAYS = [
    "2024-01-31",
    "2024-02-29",
    "2024-08-31",
    "2024-12-31",
    "2025-03-01",
    "2025-10-31",
]
STATUSES = [
    "success",
    "pass",
    "warn",
    "error",
    "error",
    "fail",
    "skipped",
    "no-op",
    None,
]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _MessyDataGenerator(seed)
    for _ in range(320):
        generator.add_sign_up()
    for _ in range(4):
        generator.add_burst()
    for _ in range(500):
        generator.add_ledger_row()
    for _ in range(30):
        generator.add_run()
    for rows in generator.tables.values():
        generator.random.shuffle(rows)
    generator.add_stored_rewards()
    return generator.tables | {
        "dim_products": PRODUCTS,
        "dim_points": POINT_RULES,
        "dim_credit": TIERS,
    }


class _MessyDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.tables: dict[str, list[tuple]] = {}
        self.ids = iter(self.random.sample(range(10**5), 10**4))
        self.subscriptions = ["unknown"]

    def add_sign_up(self) -> None:
        user_id = self.random.randrange(400)
        ts = self.moment()
        user_sub_ids = [
            self.add_subscription(user_id, ts) for _ in range(self.pick(0, 1, 1, 2, 3))
        ]
        if self.random.random() < 0.3:
            self.add_subscription(user_id, ts, days_earlier=self.pick(1, 30, 900))
        for _ in range(self.pick(1, 1, 2, 3)):
            sub_id = self.pick(
                None, None, self.pick(*self.subscriptions), *user_sub_ids
            )
            payload = self.mostly(
                make_referral_event(self.pick(*REFERRERS), sub_id), *EDGE_CASE_EVENTS
            )
            ordered_at = self.mostly(
                ts, None, ts - timedelta(days=1), ts + timedelta(minutes=1)
            )
            self.add_order(user_id, ordered_at, payload, ts)

    def add_burst(self) -> None:
        referrer = self.pick(*REFERRERS)
        ts = self.moment()
        for _ in range(14):
            ts += timedelta(
                seconds=self.mostly(self.pick(0, 200, 600), 600.000001, 1500)
            )
            self.add_order(
                self.random.randrange(900, 930), ts, make_referral_event(referrer), ts
            )

    def add_order(
        self, user_id: int, ts: datetime | None, payload: str, base_ts: datetime
    ) -> None:
        local_time = ts and ts.replace(tzinfo=None) - timedelta(hours=7)
        funnel = self.mostly("100", "1000", "100 ", None)
        order = (
            self.email(user_id),
            local_time,
            funnel,
            payload,
            self.arrival(base_ts),
        )
        self.add("tracking_orders", (2**33 + next(self.ids), *order), may_repeat=True)

    def add_subscription(
        self, user_id: int, ts: datetime, days_earlier: int = 0
    ) -> str:
        sub_id = f"sub{next(self.ids)}"
        customer_id = f"cus{next(self.ids)}"
        self.subscriptions.append(sub_id)
        self.add(
            "billing_customer", (customer_id, self.email(user_id), self.arrival(ts))
        )
        offset = timedelta(
            days=-days_earlier, seconds=self.pick(0, 0, 0, 60, -0.5, 3600)
        )
        created_at = self.mostly(ts + offset, None)
        for _ in range(self.pick(1, 1, 2, 3)):
            end_times = [self.pick(None, None, None, self.end(ts)) for _ in range(2)]
            owner_id = self.mostly(customer_id, None, "unknown")
            started_at = self.mostly(created_at, self.moment())
            version = (sub_id, owner_id, started_at, *end_times, self.arrival(ts))
            self.add("subscription_history", version, may_repeat=True)
        for _ in range(self.mostly(self.pick(1, 1, 2, 3), 0)):
            added_at = self.pick(ts, ts, self.end(ts), None)
            item = (self.mostly(sub_id, None), self.pick(*PLANS), added_at)
            self.add(
                "subscription_item", (f"item{next(self.ids)}", *item, self.arrival(ts))
            )
        for _ in range(self.pick(0, 1, 2, 3)):
            self.add_invoice(self.mostly(sub_id, None, "gone"), ts)
        return sub_id

    def add_invoice(self, sub_id: str | None, ts: datetime) -> None:
        status = self.mostly("paid", "Paid", "open", None)
        subtotal = self.mostly(
            Decimal(self.pick("97", "97", "80", "40.01", "40", "-5")), None
        )
        invoice = (sub_id, status, subtotal, self.pick(None, ts, self.end(ts)))
        self.add(
            "invoice",
            (f"in{next(self.ids)}", *invoice, self.arrival(ts)),
            may_repeat=True,
        )

    def add_ledger_row(self) -> None:
        referrer = self.pick(
            self.pick(*REFERRERS), *[f"L{self.random.randrange(600)}"] * 3
        )
        age = timedelta(days=self.pick(1, 7, 8, 30, 31, 61, 90, 91, 400))
        written_at = utc("2026-01-01") - age
        credits_change = self.change()
        points_change = self.change()
        for _ in range(self.mostly(1, 2)):
            pk = f"pk{next(self.ids)}"
            self.add(
                "reward_ledger",
                (pk, referrer, *credits_change, *points_change, written_at),
            )
            for _ in range(self.pick(0, 0, 0, 0, 1, 2) if age.days > 7 else 0):
                delivered_at = written_at + timedelta(hours=self.pick(1, 24, 25))
                self.add(
                    "reward_ledger_applied", (self.mostly(pk, "unknown"), delivered_at)
                )

    def add_stored_rewards(self) -> None:
        order_ids = sorted({order[0] for order in self.tables["tracking_orders"]})
        for order_id in self.random.sample(order_ids, 120):
            award = (
                self.mostly(self.pick(*REFERRERS), "gone"),
                "monthly",
                self.pick(10, 50),
            )
            self.add(
                "reward_awards",
                (order_id, self.email(order_id), None, *award, self.moment()),
            )
        for referrer in [*dict.fromkeys(REFERRERS), "idle", "honoured"]:
            if self.random.random() < 0.8:
                self.add("reward_referrers", (referrer, self.moment()))
            for level, points, credits in self.random.sample(TIERS, self.pick(0, 1, 3)):
                pk = md5(f"{referrer}-{level}".encode()).hexdigest()
                self.add(
                    "reward_credits",
                    (pk, referrer, level, points, credits, self.moment()),
                )

    def add_run(self) -> None:
        run_id = f"run{next(self.ids)}"
        outcome = (self.pick(True, True, False, None), self.pick(1.5, None))
        self.add(
            "runs", (self.mostly(run_id, f"empty-{run_id}"), self.moment(), *outcome)
        )
        for seq in self.random.sample(range(1, 13), self.pick(1, 2, 8)):
            step = (self.pick("load", "model", "check"), self.pick(*STATUSES))
            message = self.pick(None, "", "två\nlines", "broke")
            bytes_billed = self.pick(None, 50_000_000, 49_999_999, -250_000_000, 2**35)
            self.add(
                "run_results",
                (run_id, seq, *step, message, bytes_billed),
                may_repeat=True,
            )

    def add(self, table: str, row: tuple, may_repeat: bool = False) -> None:
        self.tables.setdefault(table, []).extend(
            [row] * (self.mostly(1, 2) if may_repeat else 1)
        )

    def change(self) -> tuple:
        old = self.pick(None, 0, 100)
        new = self.pick(None, 0, 100, 300)
        return new, old, self.mostly((new or 0) - (old or 0), None, 7)

    def email(self, user_id: int) -> str | None:
        tag = self.mostly("", "+a", "+b+c")
        address = f"zoë{user_id}{tag}@example.com"
        return self.mostly(
            self.pick(address, address, f" {address.upper()} "), *EDGE_CASE_EMAILS
        )

    def moment(self) -> datetime:
        return utc(
            f"{self.pick(*DAYS)} {self.pick('00:00', '06:59', '12:00', '23:59:30')}"
        )

    def end(self, start: datetime) -> datetime:
        return start + timedelta(
            days=self.pick(-184, -181, 0, 1, 31, 181, 182, 184, 365, 550)
        )

    def arrival(self, ts: datetime) -> datetime:
        shifted_times = [ts + timedelta(days=days) for days in (-1, 2, 35, 200)]
        boundary_times = [
            utc("2025-01-01 05:00"),
            utc("2024-09-01 05:00"),
            utc("2026-01-01 05:00"),
        ]
        return self.mostly(
            self.pick(ts, ts, ts, self.pick(*shifted_times)), *boundary_times
        )

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *edge_cases):
        return self.pick(*edge_cases) if self.random.random() < 0.1 else default
