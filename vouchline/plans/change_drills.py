"""Dry runs that preview the payouts resulting from a migration or a rule change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vouchline.functions.amounts import total
from vouchline.operators.relational import union_all
from vouchline.plans.daily import run_daily
from vouchline.plans.delivery import next_delivery_number
from vouchline.plans.delivery_drills import (
    read_received_records,
    with_acknowledgement_counts,
)
from vouchline.plans.program import EARLIER_RUN, LATEST_RUN
from vouchline.plans.run_drills import try_daily_run
from vouchline.plans.steps import StepResult
from vouchline.plans.upkeep import IMPORTABLE_TABLES, import_existing_tables
from vouchline.sources.inputs import Sources
from vouchline.sources.receivers import make_echo_receiver
from vouchline.sources.schemas import PAYOUT_RECORD
from vouchline.sources.warehouse import Warehouse

_ADDED_COUNT_COLUMNS = {"referrals": "new_awards", "credits": "new_tiers"}


def adopt_existing_program(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the payouts of the first run after migrating another system's tables."""
    sources = Sources(spark, source_dir)
    warehouse = _create_migrated_warehouse(sources)
    steps = run_daily(sources, warehouse, make_echo_receiver(), LATEST_RUN)
    ack_counts = (
        with_acknowledgement_counts(warehouse.read("outbox"), warehouse)
        .groupBy(col("referrer_id").alias("affiliate_code"))
        .agg(F.sum("acknowledgements").alias("acknowledged_rows"))
    )
    return _payouts_with_added_counts(warehouse, steps, delivery=1).join(
        ack_counts, "affiliate_code"
    )


def find_migration_key_failures(sources: Sources) -> DataFrame:
    """Simulate a migration and return the imported or new keys that fail its first run's checks."""
    warehouse = _create_migrated_warehouse(sources)
    try_daily_run(sources, warehouse)
    return warehouse.read("failed_keys").drop("run_at")


def simulate_rule_change(
    sources: Sources, point_rules: DataFrame, tiers: DataFrame
) -> DataFrame:
    """Return the payouts of two yearly runs by ``run_number``, using the given rules in the second.

    Existing awards and credits keep their amounts. New ones are calculated with the new rules,
    even if they come from a historical trial or points total.
    """
    warehouse = Warehouse.scratch(sources.spark)
    payouts = []
    updated_sources = sources.using(dim_points=point_rules, dim_credit=tiers)
    runs = (sources.as_of(EARLIER_RUN), EARLIER_RUN), (updated_sources, LATEST_RUN)
    for run_number, (run_sources, run_at) in enumerate(runs, start=1):
        delivery = next_delivery_number(warehouse)
        steps = run_daily(run_sources, warehouse, make_echo_receiver(), run_at)
        records = _payouts_with_added_counts(warehouse, steps, delivery)
        payouts.append(records.select(lit(run_number).alias("run_number"), "*"))
    return union_all(payouts)


def _create_migrated_warehouse(sources: Sources) -> Warehouse:
    warehouse = Warehouse.scratch(sources.spark)
    import_existing_tables(
        warehouse,
        {
            name: sources.table(source_name)
            for name, source_name in IMPORTABLE_TABLES.items()
        },
    )
    return warehouse


def _payouts_with_added_counts(
    warehouse: Warehouse, steps: list[StepResult], delivery: int
) -> DataFrame:
    """Return a delivery's records with per-referrer counts of the build's new awards and tiers."""
    added_rows = union_all(
        warehouse.table(step.table)
        .read(step.load)
        .selectExpr(
            "referrer_id AS affiliate_code", f"1 AS {_ADDED_COUNT_COLUMNS[step.table]}"
        )
        for step in steps
        if step.load and step.table in _ADDED_COUNT_COLUMNS
    )
    count_columns = list(_ADDED_COUNT_COLUMNS.values())
    counts = added_rows.groupBy("affiliate_code").agg(
        *(total(name).alias(name) for name in count_columns)
    )
    records = read_received_records(warehouse).filter(col("delivery") == delivery)
    joined_df = records.select(*PAYOUT_RECORD.names).join(
        counts, "affiliate_code", "left"
    )
    return joined_df.fillna(0, count_columns)
