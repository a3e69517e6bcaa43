"""Tests for build failure handling, run logging and warehouse maintenance."""

import logging
import shutil

import pytest

from tests.support.rows import (
    create_df,
    make_referral_event,
    collect_rows,
    utc,
    collect_values,
)
from tests.support.worked_example import RUN_TIMES
from vouchline.config import Rules
from vouchline.definitions import definition
from vouchline.operators.attribution import attribute_trials
from vouchline.operators.run_log import summarize_runs, evaluate_runs
from vouchline.plans.build import (
    TABLE_DEPENDENCIES,
    SOURCE_DEPENDENCIES,
    Build,
    LedgerRefreshRefused,
    run_build,
)
from vouchline.plans.current_subscriptions import apply_load
from vouchline.plans.daily import run_daily
from vouchline.plans.quarantine import validate_orders
from vouchline.plans.steps import BuildFailed
from vouchline.plans.upkeep import (
    IMPORTABLE_TABLES,
    import_existing_tables,
    compact_warehouse,
)
from vouchline.reports.ledger import write_statements
from vouchline.sources.folders import Folder
from vouchline.sources.inputs import Sources
from vouchline.sources.schemas import LEDGER, ORDERS, dataframe_from_rows
from vouchline.sources.tables import list_stale_folders
from vouchline.sources.warehouse import TABLE_LAYOUT, Warehouse


@pytest.fixture
def sources(spark, example_dir) -> Sources:
    return Sources(spark, example_dir)


@pytest.fixture
def collected_plans(spark, monkeypatch) -> list[str]:
    """Capture the final physical plan of each DataFrame collected during a test."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_collect = dataframe_cls.collect

    def collect_and_record(df):
        rows = original_collect(df)
        plan = df._jdf.queryExecution().executedPlan().toString()
        plans.append(plan.partition("== Initial Plan ==")[0])
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_and_record)
    return plans


def assert_row_counts_logged(steps, sources, warehouse) -> None:
    for step in (step for step in steps if not step.check):
        input_dfs = [
            sources.table(name) for name in SOURCE_DEPENDENCIES.get(step.table, ())
        ]
        input_dfs += [
            warehouse.read(name) for name in TABLE_DEPENDENCIES.get(step.table, ())
        ]
        assert step.input_rows == sum(df.count() for df in input_dfs)
        assert step.output_rows == warehouse.table(step.table).read(step.load).count()


def get_unsuccessful_statuses(steps) -> dict[str, str]:
    return {
        step.name: step.status
        for step in steps
        if step.status not in ("success", "pass")
    }


def test_successful_build_logs_steps_and_summary(sources, warehouse, caplog):
    with caplog.at_level(logging.INFO, "vouchline"):
        steps = run_build(sources, warehouse, RUN_TIMES[4])
    assert len(steps) == 16 and get_unsuccessful_statuses(steps) == {}
    assert "'num_success': 16" in caplog.text
    summary_df = summarize_runs(warehouse.read("runs"), warehouse.read("run_results"))
    assert collect_rows(summary_df, "is_success", "num_total", "errors") == [
        (1, 16, "")
    ]


def test_run_log_reads_row_counts_from_parquet_footers(
    spark, sources, warehouse, collected_plans
):
    build = Build(sources, warehouse, RUN_TIMES[4])
    steps = build.run()
    original_conf = spark.conf.getAll
    collected_plans.clear()
    build.with_sizes(steps)
    scans = [
        line
        for plan in collected_plans
        for line in plan.splitlines()
        if "Scan " in line
    ]
    assert len(scans) == 7
    assert all("PushedAggregation: [COUNT(*)]" in scan for scan in scans)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_initial_incremental_and_noop_runs_log_exact_row_counts(
    spark, warehouse, request, tables
):
    sources = Sources(spark, request.getfixturevalue(tables))
    for day, snapshot in enumerate(
        [sources.as_of(utc("2025-01-01")), sources, sources], start=1
    ):
        steps = run_build(snapshot, warehouse, utc(f"2026-01-0{day}"))
        assert_row_counts_logged(steps, sources, warehouse)
    assert steps[-1].output_rows == 0


def test_view_and_dataframe_sources_log_result_row_counts(spark, sources, warehouse):
    sources.invoices.filter("subtotal > 40").createTempView("large_invoices")
    duplicated_df = sources.customers.union(sources.customers)
    mixed_sources = sources.using(
        invoice="table:large_invoices", billing_customer=duplicated_df
    )
    steps = run_build(
        mixed_sources, warehouse, RUN_TIMES[4], select=["trials", "verdicts"]
    )
    assert_row_counts_logged(steps, mixed_sources, warehouse)
    spark.catalog.dropTempView("large_invoices")


def test_failed_key_check_blocks_table_write_and_all_payouts(sources, warehouse, inbox):
    duplicated_sources = sources.using(
        dim_points=sources.point_rules.union(sources.point_rules)
    )
    with pytest.raises(BuildFailed, match="referrals.unique: 7 failures") as exc_info:
        run_daily(duplicated_sources, warehouse, inbox.receiver(), RUN_TIMES[3])
    assert get_unsuccessful_statuses(exc_info.value.steps) == {
        "referrals": "skipped",
        "referrals.unique": "fail",
        **dict.fromkeys(
            ["credits", "credits.unique", "credits.not_null", "ledger"], "skipped"
        ),
    }
    assert not any(
        warehouse.table(name).exists() for name in ("referrals", "credits", "ledger")
    )
    assert inbox.take_requests() == []
    assert collect_rows(warehouse.read("failed_keys")) == [
        (RUN_TIMES[3], "referrals", "unique", order_id, 2)
        for order_id in "1 16 17 3 5 7 9".split()
    ]
    evaluation_df = evaluate_runs(warehouse.read("runs"), warehouse.read("run_results"))
    assert collect_rows(evaluation_df, "raises", "blocks_delivery") == [(True, True)]

    run_daily(sources, warehouse, inbox.receiver(), RUN_TIMES[4])
    assert inbox.take_records()[0] == ("R1", 70000, 6000, 6000)


def test_unreadable_source_blocks_only_downstream_tables(sources, warehouse, tmp_path):
    with pytest.raises(BuildFailed, match="verdicts") as exc_info:
        run_build(sources.using(invoice=f"{tmp_path}/missing"), warehouse, RUN_TIMES[1])
    statuses = get_unsuccessful_statuses(
        step for step in exc_info.value.steps if not step.check
    )
    skipped = dict.fromkeys(["referrals", "credits", "ledger"], "skipped")
    assert statuses == {"verdicts": "error", **skipped}
    assert warehouse.read("referrers").count() == 5


def test_build_without_steps_fails(sources, warehouse):
    with pytest.raises(BuildFailed, match="no steps"):
        run_build(sources, warehouse, RUN_TIMES[1], select=())
    assert collect_values(warehouse.read("runs"), "success") == [False]


def test_build_fails_when_upstream_table_is_missing(sources, warehouse):
    with pytest.raises(
        BuildFailed, match="ledger: The table referrers has to be built first"
    ):
        run_build(sources, warehouse, RUN_TIMES[1], select=["ledger"])


def test_unknown_table_raises_value_error(sources, warehouse):
    with pytest.raises(ValueError, match="ledgers"):
        run_build(sources, warehouse, RUN_TIMES[1], exclude=["ledgers"])


def test_funnel_without_trials_sends_alert(sources, warehouse):
    alerts, rules = [], Rules(funnel_id="999")
    run_build(
        sources, warehouse, RUN_TIMES[1], rules, select=["trials"], notify=alerts.append
    )
    assert alerts == ["trials: funnel '999' has no referred orders\n"]


def test_ledger_rejects_out_of_order_entries(sources, warehouse):
    run_build(sources.as_of(RUN_TIMES[1]), warehouse, RUN_TIMES[1])
    run_build(sources.as_of(RUN_TIMES[1]), warehouse, RUN_TIMES[1], select=["ledger"])
    with pytest.raises(BuildFailed, match="already has entries"):
        run_build(sources, warehouse, RUN_TIMES[1])
    assert warehouse.read("ledger").count() == 3


def test_later_entry_for_another_referrer_does_not_block_build(
    spark, sources, warehouse
):
    entry = ("k1", "unrelated", 1, 0, 1, 1, 0, 1, RUN_TIMES[2])
    warehouse.table("ledger").append(dataframe_from_rows(spark, LEDGER, [entry]))
    run_build(sources.as_of(RUN_TIMES[1]), warehouse, RUN_TIMES[1])
    ledger_df = spark.read.parquet(f"{warehouse.root}/marts/ledger")
    assert collect_values(ledger_df, "referrer_id") == ["R1", "R2", "R4", "unrelated"]


def test_imported_ledger_update_is_idempotent(spark, messy_dir, warehouse):
    sources = Sources(spark, messy_dir)
    warehouse.table("ledger").replace(sources.ledger)
    run_build(sources, warehouse, utc("2026-01-01"))
    updated_rows = collect_rows(warehouse.read("ledger"))
    assert set(collect_rows(sources.ledger)) < set(updated_rows)
    run_build(sources, warehouse, utc("2026-01-02"), select=["ledger"])
    assert collect_rows(warehouse.read("ledger")) == updated_rows


def test_new_point_rules_update_awards_only_on_full_refresh(spark, sources, warehouse):
    run_build(sources, warehouse, RUN_TIMES[1])
    award_rows = collect_rows(warehouse.read("referrals"))
    ledger_rows = collect_rows(warehouse.read("ledger"))
    rules_df = create_df(
        spark, "sub_category string, points long", [("97 membership", 1)]
    )
    updated_sources = sources.using(dim_points=rules_df)

    run_build(updated_sources, warehouse, RUN_TIMES[2])
    with pytest.raises(LedgerRefreshRefused, match="Exclude the ledger"):
        run_build(updated_sources, warehouse, RUN_TIMES[3], full_refresh=True)
    assert collect_rows(warehouse.read("referrals")) == award_rows

    run_build(
        updated_sources, warehouse, RUN_TIMES[3], full_refresh=True, exclude=["ledger"]
    )
    assert collect_values(warehouse.read("referrals"), "points") == [1] * 6
    assert warehouse.read("credits").isEmpty()
    assert collect_rows(warehouse.read("ledger")) == ledger_rows


def test_import_and_compaction_do_not_duplicate_payouts(
    spark, sources, warehouse, inbox
):
    legacy_warehouse = Warehouse.scratch(spark)
    run_daily(
        sources.as_of(RUN_TIMES[2]), legacy_warehouse, inbox.receiver(), RUN_TIMES[2]
    )
    inbox.take_requests()
    exports = {
        name: legacy_warehouse.read(name).drop("is_blocked", "is_paid")
        for name in IMPORTABLE_TABLES
    }
    assert import_existing_tables(warehouse, exports)
    run_daily(sources, warehouse, inbox.receiver(), RUN_TIMES[3])
    assert inbox.take_records() == [("R1", 0, 1000, 6000)]

    rows_by_table = {name: collect_rows(warehouse.read(name)) for name in TABLE_LAYOUT}
    assert not import_existing_tables(warehouse, exports)
    compact_warehouse(warehouse)
    stale_folders = list_stale_folders(Folder(spark, warehouse.root))
    assert stale_folders
    for path in stale_folders:
        shutil.rmtree(path.removeprefix("file:"))
    assert {
        name: collect_rows(warehouse.read(name)) for name in TABLE_LAYOUT
    } == rows_by_table
    run_daily(sources, warehouse, inbox.receiver(), RUN_TIMES[4])
    assert inbox.take_requests() == []
    assert (
        collect_rows(warehouse.read("acknowledgements"))
        == rows_by_table["acknowledgements"]
    )


def test_validate_orders_deduplicates_and_preserves_all_columns(
    spark, messy_dir, folder
):
    orders_df = Sources(spark, messy_dir).orders
    validated_df = validate_orders(orders_df, folder / "orders").read()
    assert collect_rows(validated_df, *orders_df.columns) == collect_rows(
        orders_df.distinct()
    )


def test_event_with_trailing_text_is_quarantined_and_creates_no_trial(spark, folder):
    # These malformed events are synthetic test data.
    valid_event = make_referral_event("R1")
    suffixes = ',"event":"purchase"', ',"complete":true} junk'
    events = [
        *(valid_event + suffix for suffix in suffixes),
        '{},"value":' + valid_event,
    ]
    timestamp = RUN_TIMES[1]
    local_time = timestamp.replace(tzinfo=None)
    rows = [
        (n, f"{n}@example.com", local_time, "100", event, timestamp)
        for n, event in enumerate(events)
    ]
    orders_df = dataframe_from_rows(spark, ORDERS, rows)
    validated_df = validate_orders(orders_df, folder / "orders").read()
    assert collect_values(validated_df, "reason") == ["bad_json"] * 3
    assert attribute_trials(orders_df).isEmpty()


def test_replaying_subscription_loads_is_a_noop(spark, messy_dir, folder):
    sources = Sources(spark, messy_dir)
    first_load_df = sources.as_of(RUN_TIMES[4]).history
    folder = folder / "subscriptions"
    apply_load(first_load_df, folder, load=1)
    current_rows = collect_rows(apply_load(sources.history, folder, load=2).read())
    assert (
        collect_rows(apply_load(sources.history, folder, load=2).read()) == current_rows
    )
    assert (
        collect_rows(apply_load(first_load_df, folder, load=1).read()) == current_rows
    )


def test_write_statements_overwrites_monthly_partitions(spark, messy_dir, folder):
    ledger_df = Sources(spark, messy_dir).ledger
    initial_rows = collect_rows(
        write_statements(ledger_df, folder / "statements").read()
    )
    rewritten_df = write_statements(ledger_df, folder / "statements").read()
    assert all("/statement_month=20" in path for path in rewritten_df.inputFiles())
    assert collect_rows(rewritten_df) == initial_rows
