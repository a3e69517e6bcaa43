"""Test each group of reports against hand-computed expected rows, without reference SQL."""

import pytest

from tests.support.rows import collect_rows, utc, write_sources
from vouchline.reports import (
    awards,
    ledger,
    orders,
    referrers,
    runs,
    stored_state,
    tiers,
    verdicts,
)

RECENT = "recent_subscription"
UNMATCHED = "no_matching_subscription"
UNPAID = "no_good_payment"
DAY = {day: utc(f"2025-01-0{day}") for day in range(1, 6)}

# Synthetic stored state and run log, with one example of each type of anomaly.
STORED_TABLES = {
    "reward_ledger": [
        ("k1", "A", 10, 0, 10, 100, 0, 100, utc("2025-10-01")),
        ("k2", "A", 10, 0, 10, 100, 0, 100, utc("2025-10-02")),
        ("k3", "A", 10, 10, 0, 300, 200, 100, utc("2025-12-30")),
        ("k4", "B", None, None, None, 50, None, 70, utc("2025-11-15")),
        ("k5", "B", None, None, None, 40, 50, -10, utc("2025-12-10")),
    ],
    "reward_ledger_applied": [
        ("k1", utc("2025-10-01 01:00")),
        ("k1", utc("2025-10-01 01:00")),
        ("k2", utc("2025-10-02 01:00")),
        ("k2", utc("2025-10-03")),
        ("k5", utc("2025-12-12")),
        ("zz", utc("2025-12-12")),
    ],
    "reward_referrers": [("A", DAY[1]), ("C", DAY[1])],
    "reward_awards": [
        (1, None, None, "A", "monthly", 300, DAY[1]),
        (2, None, None, "B", "monthly", 100, DAY[1]),
    ],
    "reward_credits": [
        ("c1", "A", 1, 100, 10, DAY[1]),
        ("c2", "C", 2, 500, 20, DAY[1]),
    ],
    "dim_credit": [(1, 100, 10), (2, 500, 20)],
    "runs": [
        ("r1", DAY[1], True, 1.5),
        ("r2", DAY[2], False, 2.0),
        ("r3", DAY[3], False, None),
        ("r4", DAY[4], None, None),
        ("r5", DAY[5], True, 1.0),
    ],
    "run_results": [
        ("r1", 1, "model", "warn", "slow", 100_000_000),
        ("r1", 1, "model", "warn", "slow", 100_000_000),
        ("r1", 2, "check", "pass", None, 50_000_000),
        ("r2", 2, "check", "skipped", None, None),
        ("r2", 1, "model", "error", None, 49_999_999),
        ("r3", 1, "model", "fail", "broke", None),
        ("r5", 1, "model", "success", None, 2_000_000_000),
    ],
}


@pytest.fixture(scope="module")
def stored_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("stored"), STORED_TABLES)


def test_ledger_audits(spark, stored_dir):
    assert collect_rows(ledger.ledger_chain_audit(spark, stored_dir)) == [
        ("k2", "A", "k1", "written_twice", -100, -10),
        ("k3", "A", "k2", "broken_chain", 100, 0),
        ("k4", "B", None, "bad_change", 0, 0),
        ("k5", "B", "k4", "total_fell", 0, 0),
    ]
    assert collect_rows(ledger.acknowledgement_audit(spark, stored_dir)) == [
        ("k2", "sent_twice", "A", 2, utc("2025-10-02 01:00"), 10, 100),
        ("k4", "passed_over", "B", 0, None, None, 70),
        ("k5", "late", "B", 1, utc("2025-12-12"), None, -10),
        ("zz", "unknown_row", None, 1, utc("2025-12-12"), None, None),
    ]
    assert collect_rows(stored_state.stored_rewards_audit(spark, stored_dir)) == [
        ("A", True, 300, 10, 300, 10, 0, 0, True),
        ("B", False, 100, 0, 40, 0, 1, 0, False),
        ("C", True, 0, 20, 0, 0, 0, 1, False),
    ]


def test_ledger_balances(spark, stored_dir):
    assert collect_rows(ledger.ledger_reconciliation(spark, stored_dir)) == [
        ("A", 300, 10, 200, 20, 100, 0, 0, 10),
        ("B", 40, 0, -10, 0, 70, 0, 20, 0),
    ]
    assert collect_rows(ledger.monthly_ledger_statements(spark, stored_dir)) == [
        ("A", "2025-10", 2, 200, 20, 100, 10),
        ("A", "2025-11", 0, 0, 0, 100, 10),
        ("A", "2025-12", 1, 100, 0, 300, 10),
        ("B", "2025-11", 1, 70, 0, 50, 0),
        ("B", "2025-12", 1, -10, 0, 40, 0),
    ]
    assert collect_rows(ledger.payout_backlog_aging(spark, stored_dir)) == [
        ("31_to_90", 1, 1, 0, 70, utc("2025-11-15")),
        ("up_to_7", 1, 1, 0, 100, utc("2025-12-30")),
    ]


def test_run_log_reports(spark, stored_dir):
    assert collect_rows(runs.run_summary(spark, stored_dir)) == [
        ("r1", 0, 1, 1, 0, 0, 2, 1.5, 0.2, "", "model - slow\n"),
        ("r2", 0, 0, 0, 1, 1, 2, 2.0, 0.0, "model - \n", ""),
        ("r3", 0, 0, 0, 1, 0, 1, None, 0.0, "model - broke\n", ""),
        ("r4", 1, 0, 0, 0, 0, 0, None, 0.0, "", ""),
        ("r5", 1, 1, 0, 0, 0, 1, 1.0, 2.0, "", ""),
    ]
    assert collect_rows(runs.run_verdict(spark, stored_dir)) == [
        ("r1", "model: slow\n", True, False, False, False),
        ("r2", "model: None\n", False, True, False, True),
        ("r3", "model: broke\n", False, True, False, True),
        ("r4", None, False, False, True, True),
        ("r5", None, False, False, False, False),
    ]
    streaks_df = runs.step_failure_streaks(spark, stored_dir)
    assert collect_rows(streaks_df) == [("model", "r2", 1, 2, DAY[2], DAY[3], DAY[5])]


def test_tier_reports(spark, example_dir):
    assert collect_rows(tiers.tier_progress(spark, example_dir)) == [
        ("R1", 6000, 4, 5, 400, 2000),
        *((referrer, 1000, 1, 2, 100, 1000) for referrer in ("R2", "R3", "R4")),
        ("R5", 0, None, 1, 100, 1000),
    ]
    assert collect_rows(tiers.tier_reached_dates(spark, example_dir)) == [
        ("R1", 1, 1, utc("2024-03-15"), 1000, 1),
        ("R1", 2, 3, utc("2024-03-16"), 4000, 2),
        ("R1", 3, 3, utc("2024-03-16"), 4000, 2),
        ("R1", 4, 16, utc("2024-04-15"), 5000, 3),
        ("R2", 1, 5, utc("2024-03-15"), 1000, 1),
        ("R3", 1, 7, utc("2024-04-15"), 1000, 1),
        ("R4", 1, 9, utc("2024-03-24"), 1000, 1),
    ]
    assert collect_rows(tiers.credit_liability_by_tier(spark, example_dir))[:6] == [
        (1, 1000, 4, 400, 0, 0),
        (2, 2000, 1, 100, 3, 300),
        (3, 3000, 1, 200, 3, 600),
        (4, 5000, 1, 300, 0, 0),
        (5, 8000, 0, 0, 1, 400),
        (6, 12000, 0, 0, 0, 0),
    ]


def test_verdict_reports(spark, example_dir):
    comparison_df = verdicts.lookback_rule_comparison(spark, example_dir)
    assert collect_rows(comparison_df.filter("earlier_subscriptions > 0")) == [
        (4, "R2", 1, True, False, RECENT, None),
        (5, "R2", 1, False, True, None, RECENT),
        (13, "R5", 1, False, True, UNMATCHED, RECENT),
        (14, "R5", 1, True, True, RECENT, RECENT),
    ]
    assert collect_rows(verdicts.unmatched_trial_diagnosis(spark, example_dir)) == [
        (6, "R3", "adjacent_day", 16 * 3600),
        (12, "R3", "ineligible_product", None),
        (13, "R5", "unexplained", (182 * 24 + 17) * 3600),
    ]
    ambiguous_df = verdicts.ambiguous_subscription_matches(spark, example_dir)
    assert collect_rows(ambiguous_df) == [(15, "R5", "s15a", 2, 1, True, UNPAID)]


def test_order_award_and_referrer_reports(spark, example_dir):
    march_1, march_10, may_1 = (
        utc(f"2024-{day} 17:00") for day in ("03-01", "03-10", "05-01")
    )
    audit_df = orders.order_attribution_audit(spark, example_dir)
    assert collect_rows(audit_df.filter("outcome != 'attributed'")) == [
        (2, "lost_to_other_referrer", "R2", 1, "R1"),
        (10, "other_funnel", None, None, None),
        (11, "no_referrer", None, None, None),
    ]
    unrewarded_df = awards.unrewarded_good_referrals(spark, example_dir)
    assert collect_rows(unrewarded_df) == [
        ("p47", "47 membership", 1, 1, march_1, march_1, False)
    ]
    assert collect_rows(referrers.referrer_scorecard(spark, example_dir)) == [
        ("R1", 4, 4, 0, 0, 0, 1.0, 6000, 700, march_1, may_1),
        ("R2", 2, 1, 1, 0, 0, 0.5, 1000, 100, march_1, march_1),
        ("R3", 4, 2, 0, 2, 0, 0.5, 1000, 100, march_1, march_1),
        ("R4", 1, 1, 0, 0, 0, 1.0, 1000, 100, march_10, march_10),
        ("R5", 3, 0, 1, 1, 1, 0.0, 0, 0, march_1, march_1),
    ]
