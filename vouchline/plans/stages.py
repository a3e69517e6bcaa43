"""Standalone jobs for inspecting the output of each build stage for a source directory.

The jobs use a scratch warehouse, so they never modify production data.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vouchline.config import DEVELOPMENT, Rules
from vouchline.functions.emails import normalize_mailbox
from vouchline.functions.payloads import referrer_by_key
from vouchline.functions.times import utc_text
from vouchline.operators import subscriptions
from vouchline.plans.build import TABLE_DEPENDENCIES, Build
from vouchline.plans.program import LATEST_RUN, Program, yearly_runs
from vouchline.plans.steps import StepResult, require_success
from vouchline.sources.inputs import Sources
from vouchline.sources.warehouse import Warehouse

_VERDICT_SUMMARY_COLUMNS = (
    "id_tracking_order",
    "email",
    "referrer_id",
    "billing_subscription_id",
    "product",
    "sub_category",
    "first_paid",
    "is_good_referral",
    "rejection_reason",
)
_DETAIL_COLUMNS = (
    "email_orig",
    "uq_email_created",
    "subscription_id",
    "json",
    "is_blocked",
    "is_paid",
)


def attribute_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first referred order for each email in the trial funnel, with its referrer."""
    return _table_after_one_run(spark, source_dir, "trials")


def build_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each subscription history row with its latest plan, email, end date and eligibility.

    ``ref_date`` is formatted as a string because the sentinel for open-ended subscriptions is
    outside the pandas timestamp range.
    """
    sources = Sources(spark, source_dir)
    billing_dfs = sources.history, sources.items, sources.customers, sources.products
    versions = subscriptions.build_subscriptions(*billing_dfs)
    return versions.withColumn("ref_date", utc_text(col("ref_date")))


def classify_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return whether each referred trial qualifies, with the rejection reason if it does not."""
    return _table_after_one_run(spark, source_dir, "verdicts").drop(*_DETAIL_COLUMNS)


def classify_trials_all_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify trials using the development target, where all plan types are eligible."""
    return Program(Sources(spark, source_dir, target=DEVELOPMENT)).verdicts.select(
        *_VERDICT_SUMMARY_COLUMNS
    )


def classify_trials_custom_email_rule(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Classify trials, treating plus-addressed aliases of an email as the same person."""
    rules = Rules(email_rule=normalize_mailbox)
    return Program(Sources(spark, source_dir), rules).verdicts.select(
        *_VERDICT_SUMMARY_COLUMNS
    )


def classify_trials_keyed_referrer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify trials, extracting the referrer from the order's tag by key instead of position."""
    rules = Rules(referrer_rule=referrer_by_key)
    return Program(Sources(spark, source_dir), rules).verdicts.select(
        *_VERDICT_SUMMARY_COLUMNS
    )


def register_referrers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all referrers after two yearly runs, timestamped by the run that inserted them."""
    return _table_after_two_runs(spark, source_dir, "referrers")


def award_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all awards after two yearly runs, with trial data as of the run that granted each."""
    eligibility_columns = (
        "customer_id",
        "subscription_created",
        "is_good_referral",
        "rejection_reason",
    )
    return _table_after_two_runs(spark, source_dir, "referrals").drop(
        *_DETAIL_COLUMNS, *eligibility_columns
    )


def award_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all tiers reached after two yearly runs, timestamped by the run that credited them."""
    return _table_after_two_runs(spark, source_dir, "credits")


def ledger_initial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the initial ledger, containing each referrer's total points and credits."""
    return _table_after_one_run(spark, source_dir, "ledger")


def ledger_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rows that an incremental run appends to a copy of the source ledger."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table("ledger").replace(sources.ledger)
    *_, ledger_step = _build_with_dependencies("ledger", sources, warehouse, LATEST_RUN)
    return warehouse.table("ledger").read(ledger_step.load)


def _table_after_one_run(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    _build_with_dependencies(table, Sources(spark, source_dir), warehouse, LATEST_RUN)
    return warehouse.read(table)


def _table_after_two_runs(
    spark: SparkSession, source_dir: str, table: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    for sources, run_at in yearly_runs(Sources(spark, source_dir)):
        _build_with_dependencies(table, sources, warehouse, run_at)
    return warehouse.read(table)


def _build_with_dependencies(
    table: str, sources: Sources, warehouse: Warehouse, run_at: datetime
) -> list[StepResult]:
    return require_success(
        Build(sources, warehouse, run_at).run(_resolve_dependencies(table))
    )


def _resolve_dependencies(table: str) -> Collection[str]:
    return {table}.union(*map(_resolve_dependencies, TABLE_DEPENDENCIES.get(table, ())))
