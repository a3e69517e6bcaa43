"""Build and validate the reward tables in dependency order, without sending payouts.

Trials and verdicts are recomputed over the full history, so late-arriving payments are always
counted. The other derived tables are insert-only and receive only their missing rows, so an
interrupted build can be recovered by rerunning it.
"""

import logging
import time
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.functions.times import instant
from vouchline.operators.awards import award_credits, award_points, register_referrers
from vouchline.operators.checks import KEY_CHECKS, failed_keys, count_key_failures
from vouchline.operators.eligibility import evaluate_trials
from vouchline.operators.ledger import (
    compute_ledger_delta,
    build_initial_ledger,
    compute_referrer_totals,
)
from vouchline.parallel import run_concurrently
from vouchline.plans.program import Program
from vouchline.plans.steps import Notifier, StepResult, record_run, require_success
from vouchline.sources.inputs import Sources
from vouchline.sources.schemas import empty_dataframe
from vouchline.sources.sizes import (
    create_count_pushdown_session,
    file_bytes,
    count_rows_by_load,
    count_rows,
)
from vouchline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Tables in build order. Tables within a stage do not depend on each other.
STAGES = (
    ("dim_points", "dim_credit", "trials"),
    ("verdicts", "referrers"),
    ("referrals",),
    ("credits",),
    ("ledger",),
)
TABLES = tuple(table for stage in STAGES for table in stage)

# The upstream warehouse tables and source tables that each table depends on.
TABLE_DEPENDENCIES = {
    "verdicts": {"trials"},
    "referrers": {"trials"},
    "referrals": {"verdicts", "dim_points"},
    "credits": {"referrers", "referrals", "dim_credit"},
    "ledger": {"referrers", "referrals", "credits"},
}
SOURCE_DEPENDENCIES = {
    "dim_points": {"dim_points"},
    "dim_credit": {"dim_credit"},
    "trials": {"tracking_orders"},
    "verdicts": {
        "subscription_history",
        "subscription_item",
        "billing_customer",
        "dim_products",
        "invoice",
    },
}
CHECKED_KEYS = {
    "verdicts": "id_tracking_order",
    "referrers": "referrer_id",
    "referrals": "id_tracking_order",
    "credits": "pk",
}
INSERT_ONLY_TABLES = {"referrers", "referrals", "credits", "ledger"}
COPIED_SOURCES = {"dim_points", "dim_credit"}


class LedgerRefreshRefused(ValueError):
    """Raised when a full refresh includes the ledger."""

    def __init__(self) -> None:
        super().__init__(
            "A rebuilt ledger would get new keys and pay all history again. "
            "Exclude the ledger from the full refresh."
        )


def run_build(
    sources: Sources,
    warehouse: Warehouse,
    run_at: datetime,
    rules: Rules = DEFAULT_RULES,
    *,
    select: Collection[str] = TABLES,
    exclude: Collection[str] = (),
    full_refresh: bool = False,
    notify: Notifier = logger.warning,
) -> list[StepResult]:
    """Build the reward tables, log the run and return the step results.

    Args:
        sources: The input tables.
        warehouse: Where the tables are stored. Their existence determines whether this is an
            initial or an incremental run.
        run_at: The load timestamp for all rows added by this run.
        rules: The referral program's rules.
        select: The tables to build. Unselected tables are read as currently stored.
        exclude: Tables to exclude from ``select``.
        full_refresh: Rebuild referrers, referrals and credits from scratch.
        notify: Called with the run digest when the build succeeds with warnings.

    Raises:
        BuildFailed: A step failed, or no steps ran.
        LedgerRefreshRefused: The full refresh includes the ledger. Nothing was written.
    """
    if unknown_tables := sorted({*select, *exclude} - set(TABLES)):
        raise ValueError(f"Unknown tables: {', '.join(unknown_tables)}")
    start_time = time.monotonic()
    build = Build(sources, warehouse, run_at, rules, full_refresh)
    steps = build.with_sizes(build.run(set(select) - set(exclude)))
    record_run(warehouse, steps, run_at, time.monotonic() - start_time, notify)
    return require_success(steps)


@dataclass(frozen=True)
class Build:
    """A single build of the warehouse tables from the sources. See :func:`run_build`."""

    sources: Sources
    warehouse: Warehouse
    run_at: datetime
    rules: Rules = DEFAULT_RULES
    full_refresh: bool = False

    def run(self, tables: Collection[str] = TABLES) -> list[StepResult]:
        """Build and validate ``tables``, skipping any downstream of a failed or skipped table."""
        if self.full_refresh and "ledger" in tables:
            raise LedgerRefreshRefused
        steps: list[StepResult] = []
        for stage in STAGES:
            failed_or_skipped = {
                step.table for step in steps if step.failed or step.status == "skipped"
            }
            tasks = [
                partial(self._attempt, name, failed_or_skipped)
                for name in stage
                if name in tables
            ]
            for results in run_concurrently(self.warehouse.spark, *tasks):
                steps += results
        return steps

    def with_sizes(self, steps: list[StepResult]) -> list[StepResult]:
        """Add the unfiltered input size and output row count to each step that wrote a table."""
        inputs = {step.table: self._inputs(step.table) for step in steps if step.load}
        row_counts, load_counts = self._count_rows(set(inputs))

        def with_metrics(step: StepResult) -> StepResult:
            return replace(
                step,
                input_bytes=sum(map(file_bytes, inputs[step.table].values())),
                input_rows=sum(row_counts[name] for name in inputs[step.table]),
                output_rows=load_counts[step.table][step.load],
            )

        return [with_metrics(step) if step.load else step for step in steps]

    def _count_rows(
        self, built_tables: set[str]
    ) -> tuple[dict[str, int], dict[str, dict[str, int]]]:
        """Return row counts for the built tables' :meth:`_inputs`, and per-load counts by table."""
        spark = create_count_pushdown_session(self.warehouse.spark)
        stored_tables = built_tables | {
            name for table in built_tables for name in TABLE_DEPENDENCIES.get(table, ())
        }
        load_counts = count_rows_by_load(
            replace(self.warehouse, spark=spark), stored_tables
        )
        row_counts = {
            f"stored {name}": sum(counts.values())
            for name, counts in load_counts.items()
        }
        row_counts |= {
            f"source {name}": row_counts[f"stored {name}"]
            for name in built_tables & COPIED_SOURCES
        }

        unfiltered = replace(self.sources, spark=spark).as_of(None)
        source_names = {
            name
            for table in built_tables - COPIED_SOURCES
            for name in SOURCE_DEPENDENCIES.get(table, ())
        }
        row_counts |= count_rows(
            {f"source {name}": unfiltered.table(name) for name in sorted(source_names)}
        )
        return row_counts, load_counts

    def _inputs(self, table: str) -> dict[str, DataFrame]:
        unfiltered = self.sources.as_of(None)
        return {
            **{
                f"source {name}": unfiltered.table(name)
                for name in SOURCE_DEPENDENCIES.get(table, ())
            },
            **{
                f"stored {name}": self.warehouse.read(name)
                for name in TABLE_DEPENDENCIES.get(table, ())
            },
        }

    def _attempt(self, name: str, failed_or_skipped: set[str]) -> list[StepResult]:
        if TABLE_DEPENDENCIES.get(name, set()) & failed_or_skipped:
            return [StepResult(name, "skipped"), *_skipped_checks(name)]
        try:
            return self._store(name)
        except Exception as error:
            logger.exception("Could not build %s", name)
            return [
                StepResult(name, "error", message=str(error)),
                *_skipped_checks(name),
            ]

    def _store(self, name: str) -> list[StepResult]:
        """Write, audit, then publish the table, since an invalid award or credit is permanent."""
        table = self.warehouse.table(name)
        with table.staged(self._rows(name)) as load:
            staged_df = load.table.read()
            checks = self._check_key(name, staged_df) if name in CHECKED_KEYS else []
            if any(check.failed for check in checks):
                return [
                    StepResult(name, "skipped", message="withheld; see failed_keys"),
                    *checks,
                ]
            if name == "ledger" and table.exists():
                self._require_newest(staged_df, table.read())
            result = StepResult(name, "success", load=load.name)
            if name == "trials" and staged_df.isEmpty():
                message = f"funnel {self.rules.funnel_id!r} has no referred orders"
                result = replace(result, status="warn", message=message)
            table.publish(load, replacing=not self._keeps_rows(name))
        return [result, *checks]

    def _check_key(self, name: str, staged_df: DataFrame) -> list[StepResult]:
        """Validate the key across existing and staged rows, and record any failing keys."""
        combined_df = self._kept(name).union(staged_df)
        key = CHECKED_KEYS[name]
        counts = count_key_failures(combined_df, key).first()
        if any(counts):
            audit_columns = {"run_at": instant(self.run_at), "table_name": lit(name)}
            self.warehouse.table("failed_keys").append(
                failed_keys(combined_df, key).withColumns(audit_columns)
            )
        return [
            (
                StepResult(
                    name,
                    "fail",
                    check,
                    counts[check],
                    f"{counts[check]} failures on {key}",
                )
                if counts[check]
                else StepResult(name, "pass", check, 0)
            )
            for check in KEY_CHECKS
        ]

    def _require_newest(self, new_entries: DataFrame, ledger: DataFrame) -> None:
        """Raise if a new entry's referrer already has ledger entries at or after ``run_at``.

        An entry that is not its referrer's latest would be inserted and paid again on every run.
        """
        same_or_later = ledger.filter(col("row_load_date_time") >= instant(self.run_at))
        conflicts = same_or_later.select("referrer_id").join(
            new_entries, "referrer_id", "left_semi"
        )
        if conflict := conflicts.first():
            raise ValueError(
                f"{conflict.referrer_id} already has entries at or after {self.run_at}"
            )

    def _keeps_rows(self, name: str) -> bool:
        return name in INSERT_ONLY_TABLES and not self.full_refresh

    def _kept(self, name: str) -> DataFrame:
        """Return the existing rows that this run retains, or none if it overwrites the table."""
        table = self.warehouse.table(name)
        return (
            table.read()
            if self._keeps_rows(name)
            else empty_dataframe(table.folder.spark, table.schema)
        )

    def _upstream(self, name: str) -> DataFrame:
        table = self.warehouse.table(name)
        if not table.exists():
            raise LookupError(f"The table {name} has to be built first")
        return table.read()

    def _rows(self, name: str) -> DataFrame:
        """Return all rows for an overwritten table, or only new rows for an insert-only table."""
        program = Program(self.sources, self.rules)
        read_upstream = self._upstream
        match name:
            case "trials":
                return program.trials
            case "verdicts":
                return evaluate_trials(
                    read_upstream("trials"), program.billed_subscriptions, self.rules
                )
            case "referrers":
                return register_referrers(
                    read_upstream("trials"), self._kept(name), self.run_at
                )
            case "referrals":
                inputs = read_upstream("verdicts"), read_upstream("dim_points")
                return award_points(*inputs, self._kept(name), self.run_at)
            case "credits":
                inputs = (
                    read_upstream("referrers"),
                    read_upstream("referrals"),
                    read_upstream("dim_credit"),
                )
                return award_credits(*inputs, self._kept(name), self.run_at)
            case "ledger":
                return self._ledger_rows()
            case _:
                return self.sources.table(name)

    def _ledger_rows(self) -> DataFrame:
        read_upstream = self._upstream
        table = self.warehouse.table("ledger")
        totals = compute_referrer_totals(
            read_upstream("referrers"),
            read_upstream("referrals"),
            read_upstream("credits"),
        )
        if not table.exists():
            return build_initial_ledger(totals, self.run_at)
        return compute_ledger_delta(totals, table.read(), self.run_at)


def _skipped_checks(name: str) -> list[StepResult]:
    return [
        StepResult(name, "skipped", check)
        for check in KEY_CHECKS
        if name in CHECKED_KEYS
    ]
