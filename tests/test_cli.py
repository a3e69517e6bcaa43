"""Tests for the command-line interface."""

import re

import pytest

from tests.support.rows import collect_rows, collect_values, write_table
from tests.support.worked_example import build_example_tables
from vouchline import cli
from vouchline.plans.upkeep import IMPORTABLE_TABLES


@pytest.fixture
def places(example_dir, warehouse) -> list[str]:
    return ["--sources", example_dir, "--warehouse", warehouse.root]


@pytest.fixture
def answer_with(monkeypatch, inbox):
    """Return a function that stubs the HTTP receiver to respond with a given status code."""
    for name in cli.RECEIVER_ENV_VARS:
        monkeypatch.setenv(name, "made up for the test")

    def patch_receiver(status: int) -> None:
        monkeypatch.setattr(cli, "HttpReceiver", lambda *_: inbox.receiver(status))

    return patch_receiver


def test_daily_fails_on_rejected_request_and_deliver_retries_payouts(
    places, warehouse, answer_with
):
    answer_with(500)
    assert cli.main(["daily", *places, "--run-at", "2024-07-01T05:00"]) == 1
    answer_with(200)
    assert (
        cli.main(["deliver", "--warehouse", warehouse.root, "--max-records", "3"]) == 0
    )
    responses = collect_rows(
        warehouse.read("answers"), "delivery", "record_count", "status_code"
    )
    assert responses == [(1, 4, 500), (2, 1, 200), (2, 3, 200)]


def test_daily_exits_before_build_without_receiver_config(
    places, warehouse, monkeypatch
):
    monkeypatch.delenv(cli.RECEIVER_ENV_VARS[0], raising=False)
    with pytest.raises(SystemExit, match=cli.RECEIVER_ENV_VARS[0]):
        cli.main(["daily", *places])
    assert not warehouse.table("trials").exists()


def test_build_accepts_program_rule_options(places, warehouse):
    rule_args = ["--funnel-id", "200", "--email-rule", "pyspark.sql.functions:upper"]
    assert cli.main(["build", *places, *rule_args, "--select", "trials"]) == 0
    assert collect_values(warehouse.read("trials"), "email") == ["H@EXAMPLE.COM"]


def test_full_refresh_must_exclude_ledger(places, caplog):
    assert cli.main(["build", *places, "--full-refresh"]) == 1
    assert "Exclude the ledger" in caplog.text


def test_job_writes_result_to_output_path(spark, example_dir, tmp_path):
    args = ["--sources", example_dir, "--output", f"{tmp_path}/result"]
    assert cli.main(["job", "reports.tiers.tier_progress", *args]) == 0
    assert collect_rows(spark.read.parquet(f"{tmp_path}/result"))[0] == (
        "R1",
        6000,
        4,
        5,
        400,
        2000,
    )


def test_stream_processes_available_data_and_stops(spark, example_dir, tmp_path):
    items = build_example_tables()["subscription_item"]
    write_table(
        tmp_path / "in" / "subscription_item" / "0.parquet", "subscription_item", items
    )
    folder_args = ["--landing", f"{tmp_path}/in", "--state", f"{tmp_path}/state"]
    assert cli.main(["stream", "plans", "--sources", example_dir, *folder_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/state/plans").count() == 17


def test_unused_lists_stale_folders_after_import_and_compaction(
    spark, warehouse, tmp_path, capsys
):
    export_args = []
    for name in IMPORTABLE_TABLES:
        warehouse.read(name).write.parquet(f"{tmp_path}/{name}")
        export_args += [f"--{name}", f"{tmp_path}/{name}"]
    assert cli.main(["adopt", "--warehouse", warehouse.root, *export_args]) == 0
    warehouse.table("ledger").append(warehouse.read("ledger"))
    assert cli.main(["compact", "--warehouse", warehouse.root]) == 0
    assert cli.main(["unused", warehouse.root]) == 0
    retired_tables = re.findall(r"/marts/_retired/(\w+)-", capsys.readouterr().out)
    assert sorted(retired_tables) == ["credits", "ledger", "referrals", "referrers"]
