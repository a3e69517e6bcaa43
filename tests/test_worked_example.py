"""Test four daily runs over the worked example against hand-computed expected results."""

from contextlib import nullcontext

import pytest

from tests.support.receivers import RequestRecorder
from tests.support.rows import collect_rows, utc
from tests.support.worked_example import RUN_TIMES
from vouchline.config import Lookback, Rules
from vouchline.plans.backfill import REWARD_HISTORY, Backfill
from vouchline.plans.daily import run_daily
from vouchline.plans.delivery import DeliveryFailed
from vouchline.plans.program import Program
from vouchline.sources.inputs import Sources
from vouchline.sources.schemas import LEDGER
from vouchline.sources.warehouse import Warehouse

RUN_NUMBERS = {run_at: run for run, run_at in RUN_TIMES.items()}
HTTP_STATUS_BY_RUN = {1: 200, 2: 500, 3: 200, 4: 200}
RECENT = "recent_subscription"
UNMATCHED = "no_matching_subscription"
UNPAID = "no_good_payment"


@pytest.fixture(scope="module")
def four_runs(
    spark, example_dir, tmp_path_factory
) -> tuple[Warehouse, dict[int, list]]:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    recorder = RequestRecorder(tmp_path_factory.mktemp("inbox"))
    payouts_by_run = {}
    for run, run_at in RUN_TIMES.items():
        sources = Sources(spark, example_dir).as_of(run_at)
        with (
            nullcontext()
            if HTTP_STATUS_BY_RUN[run] == 200
            else pytest.raises(DeliveryFailed)
        ):
            run_daily(
                sources, warehouse, recorder.receiver(HTTP_STATUS_BY_RUN[run]), run_at
            )
        payouts_by_run[run] = recorder.take_records()
    return warehouse, payouts_by_run


def get_added_rows_by_run(
    warehouse: Warehouse, table_name: str, *columns: str
) -> dict[int, list]:
    rows_by_run = {}
    for run_at, *values in collect_rows(
        warehouse.read(table_name), "row_load_date_time", *columns
    ):
        rows_by_run.setdefault(RUN_NUMBERS[run_at], []).append(
            tuple(values) if values[1:] else values[0]
        )
    return rows_by_run


def test_first_run_verdicts(spark, example_dir):
    verdicts_df = Program.open(spark, example_dir).as_of(RUN_TIMES[1]).verdicts
    trial_columns = (
        "id_tracking_order",
        "referrer_id",
        "billing_subscription_id",
        "product",
    )
    assert collect_rows(
        verdicts_df,
        *trial_columns,
        "first_paid",
        "is_good_referral",
        "rejection_reason",
    ) == [
        (1, "R1", "s1", "p97", utc("2024-03-15"), 1, None),
        (3, "R1", "s3", "p997", utc("2024-03-16"), 1, None),
        (4, "R2", "s4", "p97", utc("2024-03-15"), 0, RECENT),
        (5, "R2", "s5", "p97", utc("2024-03-15"), 1, None),
        (6, "R3", None, None, None, 0, UNMATCHED),
        (7, "R3", "s7", "p97", None, 0, UNPAID),
        (8, "R3", "s8", "p47", None, 1, None),
        (9, "R4", "s9", "p97", utc("2024-03-24"), 1, None),
        (12, "R3", None, None, None, 0, UNMATCHED),
        (13, "R5", None, None, None, 0, UNMATCHED),
        (14, "R5", None, None, None, 0, RECENT),
        (15, "R5", "s15a", "p97", None, 0, UNPAID),
    ]


def test_recent_lookback_rejects_active_members_but_not_long_churned_members(
    spark, example_dir
):
    program = Program(Sources(spark, example_dir), Rules(lookback=Lookback.RECENT))
    rejected_df = program.verdicts.filter(f"rejection_reason = '{RECENT}'")
    assert collect_rows(rejected_df, "id_tracking_order") == [(5,), (13,), (14,)]


def test_funnel_id_accepts_integer(spark, example_dir):
    trials_df = Program(Sources(spark, example_dir), Rules(funnel_id=200)).trials
    assert collect_rows(trials_df, "id_tracking_order", "referrer_id") == [(10, "R1")]


def test_each_referrer_award_and_tier_is_inserted_once(four_runs):
    warehouse, _ = four_runs
    referrers_by_run = get_added_rows_by_run(warehouse, "referrers", "referrer_id")
    awards_by_run = get_added_rows_by_run(warehouse, "referrals", "id_tracking_order")
    assert referrers_by_run == {1: ["R1", "R2", "R3", "R4", "R5"]}
    assert awards_by_run == {1: [1, 3, 5, 9], 2: [7, 16], 3: [17]}
    assert get_added_rows_by_run(warehouse, "credits", "referrer_id", "level") == {
        1: [("R1", 1), ("R1", 2), ("R1", 3), ("R2", 1), ("R4", 1)],
        2: [("R1", 4), ("R3", 1)],
    }


def test_ledger_records_each_balance_increase(four_runs):
    warehouse, _ = four_runs
    assert get_added_rows_by_run(warehouse, "ledger", *LEDGER.names[1:-1]) == {
        1: [
            ("R1", 400, 0, 400, 4000, 0, 4000),
            ("R2", 100, 0, 100, 1000, 0, 1000),
            ("R4", 100, 0, 100, 1000, 0, 1000),
        ],
        2: [
            ("R1", 700, 400, 300, 5000, 4000, 1000),
            ("R3", 100, None, 100, 1000, None, 1000),
        ],
        3: [("R1", 700, 700, 0, 6000, 5000, 1000)],
    }


def test_failed_payout_is_retried_on_next_run(four_runs):
    warehouse, payouts_by_run = four_runs
    assert payouts_by_run == {
        1: [
            ("R1", 40000, 4000, 4000),
            ("R2", 10000, 1000, 1000),
            ("R4", 10000, 1000, 1000),
        ],
        2: [("R1", 30000, 1000, 5000), ("R3", 10000, 1000, 1000)],
        3: [("R1", 30000, 2000, 6000), ("R3", 10000, 1000, 1000)],
        4: [],
    }
    acknowledged_keys = collect_rows(warehouse.read("acknowledgements"), "pk")
    assert acknowledged_keys == collect_rows(warehouse.read("ledger"), "pk")


def test_backfill_matches_incremental_runs(spark, example_dir, four_runs):
    warehouse, _ = four_runs
    backfill = Backfill(Program.open(spark, example_dir), list(RUN_TIMES.values()))
    assert collect_rows(backfill.ledger()) == collect_rows(
        warehouse.read("ledger"), *REWARD_HISTORY.names
    )
