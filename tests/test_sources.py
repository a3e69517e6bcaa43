"""Test source and seed loading, table writes and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.rows import create_df, collect_rows, collect_values, write_table
from tests.support.worked_example import RUN_TIMES
from vouchline.config import DEVELOPMENT, DeploymentTarget
from vouchline.plans.reward_rules import list_reward_rules, load_reward_rules
from vouchline.plans.steps import BuildFailed
from vouchline.session import changed_settings
from vouchline.sources.folders import Folder
from vouchline.sources.inputs import Sources
from vouchline.sources.schemas import INT, STRING, schema
from vouchline.sources.scratch import materialize, materialized, create_scratch_folder
from vouchline.sources.tables import Table, list_stale_folders

KEY_VALUE_SCHEMA = schema(key=STRING, value=INT)
POINTS_CSV = 'sub_category,points\n97 membership,1000\n" café, ""plus"" ",3000\n"",1'
TIERS_CSV = "level,points,credits\r\n1,1000,100\r\n10,50000,999999999999"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "key string, value int", rows)


@pytest.fixture
def table(folder) -> Table:
    return Table(folder / "pairs", KEY_VALUE_SCHEMA)


def read_published_rows(table: Table) -> list[tuple]:
    """Read the table as plain Parquet and assert that ``Table.read`` returns the same rows."""
    parquet_rows = collect_rows(
        table.folder.spark.read.parquet(table.folder.path).drop("load")
    )
    assert collect_rows(table.read()) == parquet_rows
    return parquet_rows


@pytest.fixture
def seeds(spark, tmp_path) -> Sources:
    (tmp_path / "points.csv").write_bytes(POINTS_CSV.encode())
    (tmp_path / "tiers.csv").write_bytes(TIERS_CSV.encode())
    seed_paths = {
        "dim_points": f"{tmp_path}/points.csv",
        "dim_credit": f"{tmp_path}/tiers.csv",
    }
    return Sources(spark, str(tmp_path), seed_paths)


def test_as_of_filters_later_rows_but_not_rule_tables(spark, example_dir):
    snapshot = Sources(spark, example_dir).as_of(RUN_TIMES[1])
    assert collect_values(snapshot.orders, "id") == list(range(1, 16))
    assert snapshot.tiers.count() == 10


def test_deployment_target_selects_and_filters_products(spark, example_dir, tmp_path):
    def collect_products(**options) -> list[str]:
        return collect_values(
            Sources(spark, example_dir, **options).products, "product"
        )

    write_table(tmp_path / "own.parquet", "dim_products", [("trial", "none", None)])
    assert collect_products() == ["p47", "p97", "p997"]
    assert collect_products(target=DEVELOPMENT) == ["p47", "p97", "p997", "pcourse"]
    assert collect_products(
        target=DeploymentTarget(f"{tmp_path}/own.parquet", False)
    ) == ["trial"]


def test_catalog_table_is_conformed_to_declared_schema(spark, example_dir):
    spark.sql("SELECT 5 AS points, 'x' AS note, 'gold' AS sub_category").createTempView(
        "rules"
    )
    point_rules_df = (
        Sources(spark, example_dir).using(dim_points="table:rules").point_rules
    )
    assert point_rules_df.dtypes == [("sub_category", "string"), ("points", "bigint")]
    assert collect_rows(point_rules_df) == [("gold", 5)]


def test_unknown_table_name_raises(spark, example_dir):
    with pytest.raises(ValueError, match="invoices"):
        Sources(spark, example_dir, {"invoices": "elsewhere"})


def test_seed_load_preserves_values_and_overwrites_tables(seeds, warehouse):
    load_reward_rules(seeds, warehouse)
    load_reward_rules(seeds, warehouse)
    assert collect_rows(list_reward_rules(warehouse)) == [
        ("dim_credit", "1", 1000, 100),
        ("dim_credit", "10", 50000, 999999999999),
        ("dim_points", "", 1, None),
        ("dim_points", ' café, "plus" ', 3000, None),
        ("dim_points", "97 membership", 1000, None),
    ]


@pytest.mark.parametrize(
    "bad_edit",
    [
        "level,points,credits\n1,many,100",
        "level,points,credits\n1,1000.5,100",
        "level,points,credits\n1,,100",
        "level,points,credits\n1,1000",
        "level,credits,points\n1,100,1000",
    ],
)
def test_invalid_seed_raises_and_preserves_existing_rules(
    seeds, warehouse, tmp_path, bad_edit
):
    load_reward_rules(seeds, warehouse)
    (tmp_path / "tiers.csv").write_text(bad_edit)
    with pytest.raises(BuildFailed, match="dim_credit"):
        load_reward_rules(seeds, warehouse)
    assert collect_values(warehouse.read("dim_credit"), "level") == [1, 10]


def test_exists_distinguishes_empty_table_from_missing_table(table, pairs):
    assert not table.exists() and table.read().schema == KEY_VALUE_SCHEMA
    table.append(pairs())
    assert table.exists() and read_published_rows(table) == []


def test_table_can_be_overwritten_from_its_own_rows(spark, folder, table, pairs):
    table.append(pairs(("a", 1)))
    table.append(pairs(("b", 2)))
    table.replace(table.read().selectExpr("key", "value * 10 AS value"))
    table.append(pairs(("c", 3)))
    assert read_published_rows(table) == [("a", 10), ("b", 20), ("c", 3)]
    assert collect_rows(
        spark.read.parquet(*list_stale_folders(folder)).drop("load")
    ) == [("a", 1), ("b", 2)]


def test_staged_rows_are_not_visible_until_published(folder, table, pairs):
    table.append(pairs(("a", 1)))
    with table.staged(pairs(("b", 2))) as load:
        assert collect_rows(load.table.read()) == [("b", 2)] and read_published_rows(
            table
        ) == [("a", 1)]
    assert read_published_rows(table) == [("a", 1)] and list_stale_folders(folder) == []


@pytest.mark.parametrize(("moves", "survivor"), [(0, "old"), (1, "old"), (2, "new")])
def test_interrupted_replace_leaves_one_complete_version(
    table, pairs, monkeypatch, moves, survivor
):
    original_move = Folder.move_to
    allowed_moves = iter(range(moves))

    def failing_move(source: Folder, destination: Folder) -> None:
        if next(allowed_moves, None) is None:
            raise OSError("killed on purpose")
        original_move(source, destination)

    table.append(pairs(("old", 1)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(Folder, "move_to", failing_move)
        table.replace(pairs(("new", 1)))
    table.append(pairs(("later", 2)))
    assert read_published_rows(table) == [("later", 2), (survivor, 1)]
    table.replace(pairs(("last", 3)))
    assert read_published_rows(table) == [("last", 3)]


def test_append_once_is_idempotent_per_load_name(table, pairs):
    table.append(pairs(("a", 1)))
    for value in (2, 3):
        assert collect_rows(table.append_once(pairs(("b", value)), "batch-7")) == [
            ("b", 2)
        ]
    assert read_published_rows(table) == [("a", 1), ("b", 2)]


def test_scratch_tables_use_configured_checkpoint_dir(spark, pairs, tmp_path):
    (tmp_path / "of-another-job").mkdir()
    allow_core_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path)}
    with changed_settings(spark, allow_core_conf), changed_settings(
        spark, checkpoint_conf
    ):
        with materialized(spark, pairs(("a", 1))) as temp_df:
            assert collect_rows(temp_df) == [("a", 1)]
        assert list(tmp_path.iterdir()) == [tmp_path / "of-another-job"]
        materialized_df = materialize(pairs(("a", 1)))
    assert all(
        path.startswith(Path(tmp_path).as_uri())
        for path in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )
