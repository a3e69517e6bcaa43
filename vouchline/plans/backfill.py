"""Backfill: reconstruct the ledger that scheduled runs would have written, using row arrival times.

Replaying the runs would read every source once per run. Instead, each source is read once and each
row is assigned a validity interval, or *span*, of runs: ``from_run <= run < until_run``. A trial is
then evaluated only in the runs where its inputs change.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from vouchline.functions.amounts import zero_if_null
from vouchline.functions.times import instant, descending_time_key, utc_day
from vouchline.operators.attribution import ORDER_PRECEDENCE
from vouchline.operators.awards import join_reached_tiers
from vouchline.operators.eligibility import entry_blocks_trial
from vouchline.operators.ledger import compute_increases
from vouchline.operators.relational import first_per_key, lookup_join
from vouchline.operators.subscriptions import with_end_dates, filter_qualifying_invoices
from vouchline.plans.program import Program
from vouchline.sources.schemas import BIGINT, STRING, TIMESTAMP, schema
from vouchline.sources.scratch import (
    materialize,
    materialize_all,
    create_scratch_folder,
)
from vouchline.sources.tables import Table

REWARD_HISTORY = schema(
    referrer_id=STRING,
    row_load_date_time=TIMESTAMP,
    points_agg_new=BIGINT,
    points=BIGINT,
    credits_agg_new=BIGINT,
    credits=BIGINT,
)

# One run on the first of each month, from February 2024 to January 2026.
MONTHLY_RUNS = tuple(
    datetime(2024 + month // 12, month % 12 + 1, 1, 5, tzinfo=UTC)
    for month in range(1, 25)
)


def backfill_reward_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the ledger for 24 monthly runs into a scratch table, separate from any live ledger."""
    table = Table(create_scratch_folder(spark, "backfill") / "history", REWARD_HISTORY)
    table.replace(Backfill(Program.open(spark, source_dir), MONTHLY_RUNS).ledger())
    return table.read()


class Backfill:
    """Computes the output of runs at ``run_times``, indexed from 0, starting with no stored tables.

    Each run includes the rows that arrived before its run time. The last run includes all rows.
    """

    def __init__(self, program: Program, run_times: Sequence[datetime]) -> None:
        if not run_times or list(run_times) != sorted(set(run_times)):
            raise ValueError(
                "A backfill needs at least one run time, in strictly rising order"
            )
        self._program = program
        self._sources = program.sources
        self._rules = program.rules
        self._run_times = run_times
        self._never = lit(len(run_times))
        self._arrival = self._first_run_after(col("synced_at"), 0, len(run_times) - 1)

    def ledger(self) -> DataFrame:
        """Return one row per referrer and run in which their points or credits increased."""
        run_window = Window.partitionBy("referrer_id").orderBy("run")
        totals = materialize(
            self.awards()
            .groupBy("referrer_id", "run")
            .agg(F.sum(F.sum("points")).over(run_window).alias("total_points"))
        )
        credits = (
            join_reached_tiers(totals, self._sources.tiers)
            .groupBy("referrer_id", "run")
            .agg(F.sum("credits").alias("credits_agg_new"))
        )
        entries = totals.join(credits, ["referrer_id", "run"], "left").withColumns(
            {
                "points_agg_new": col("total_points"),
                "points_agg_old": lag("total_points").over(run_window),
                "credits_agg_old": lag("credits_agg_new").over(run_window),
                "row_load_date_time": get(array(*map(instant, self._run_times)), "run"),
            }
        )
        return compute_increases(entries).select(*REWARD_HISTORY.names)

    def awards(self) -> DataFrame:
        """Return each award with its ``points`` and the first ``run`` in which it was earned."""
        trials, versions = materialize_all(self._trial_spans(), self._version_spans())
        matches = self._matches(materialize(self._candidates(trials, versions)))
        paid_matches = matches.filter(col("paid_from") <= col("run"))
        earned = lookup_join(
            paid_matches, self._sources.point_rules, "sub_category", "inner"
        )
        first_earned = first_per_key(earned, ["id_tracking_order"], ["run"])
        return first_earned.select("id_tracking_order", "referrer_id", "points", "run")

    def _first_run_after(self, arrived_at: Column, low: int, high: int) -> Column:
        """Binary search runs ``low`` to ``high`` for the first one that includes the row."""
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        arrived_before_mid = arrived_at < instant(self._run_times[mid])
        return when(
            arrived_before_mid, self._first_run_after(arrived_at, low, mid)
        ).otherwise(self._first_run_after(arrived_at, mid + 1, high))

    def _leaders(self, df: DataFrame, key: str, rank: Column) -> DataFrame:
        """Return the fields of each key's running minimum ``rank``, with the span it is valid for.

        Rows are pre-aggregated, so the windows process at most one row per key and run.
        """
        run_window = Window.partitionBy(key).orderBy("from_run")
        preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            df.groupBy(key, self._arrival.alias("from_run"))
            .agg(F.min(rank).alias("best"))
            .withColumn("best_before", F.min("best").over(preceding_window))
            .filter("best_before IS NULL OR best < best_before")
            .withColumn(
                "until_run", coalesce(lead("from_run").over(run_window), self._never)
            )
            .select(key, "best.*", "from_run", "until_run")
        )

    def _trial_spans(self) -> DataFrame:
        """Return each order that was ever a trial, valid until an earlier order supersedes it."""
        rank = struct(*ORDER_PRECEDENCE, "referrer_id")
        spans = self._leaders(self._program.referred_orders, "email", rank)
        return spans.withColumn("day", utc_day(col("dt"))).drop("dt")

    def _plan_spans(self) -> DataFrame:
        """Return the ``product`` and span of each item that was ever its subscription's latest."""
        items = self._sources.items.withColumnsRenamed(
            {"subscription_id": "billing_subscription_id", "plan_id": "product"}
        )
        rank = struct(descending_time_key(col("created")).alias("age"), "product")
        return self._leaders(items, "billing_subscription_id", rank).drop("age")

    def _version_spans(self) -> DataFrame:
        """Return one span per subscription version and each plan and email it had over time.

        Versions with the same creation day and arrival run are merged, keeping the one with the
        latest end date, then the latest creation time.
        """
        versions = (
            with_end_dates(self._sources.history)
            .groupBy(
                "billing_subscription_id",
                "customer_id",
                utc_day(col("created")).alias("day"),
                self._arrival.alias("version_from"),
            )
            .agg(
                F.max(struct("ref_date", "created")).alias("best"),
                utc_day(F.min("ref_date")).alias("first_end"),
            )
        )
        accounts = self._sources.customers.select(
            col("id").alias("customer_id"),
            self._rules.email_rule(col("email")).alias("account_email"),
            self._arrival.alias("account_from"),
        )
        versions = lookup_join(
            versions, self._plan_spans(), "billing_subscription_id", "inner"
        )

        # A version's email is null until its customer record arrives.
        start_run = greatest("version_from", "from_run")
        email_from = coalesce("account_from", self._never)
        phases = array(
            _phase_struct(
                lit(None).cast("string"), start_run, least("until_run", email_from)
            ),
            _phase_struct(
                col("account_email"), greatest(start_run, email_from), col("until_run")
            ),
        )
        columns = (
            "billing_subscription_id",
            "customer_id",
            "product",
            "day",
            "first_end",
            "best.*",
        )
        spans = lookup_join(versions, accounts, "customer_id").select(
            *columns, inline(phases)
        )
        return spans.filter("from_run < until_run")

    def _candidates(self, trials: DataFrame, versions: DataFrame) -> DataFrame:
        """Join trials to eligible same-day versions for the runs where their spans overlap."""
        first_payments = (
            filter_qualifying_invoices(self._sources.invoices, self._rules)
            .groupBy("billing_subscription_id")
            .agg(F.min(self._arrival).alias("paid_from"))
        )
        unblocked = trials.join(
            self._blocks(trials, versions), "id_tracking_order", "left"
        ).select(
            "email",
            "day",
            "id_tracking_order",
            "referrer_id",
            col("from_run").alias("trial_from"),
            least("until_run", "blocked_from").alias("trial_until"),
        )
        products = self._sources.products.select("product", "sub_category")
        eligible = lookup_join(versions, products, "product", "inner")
        overlap = {
            "from_run": greatest("from_run", "trial_from"),
            "until_run": least("until_run", "trial_until"),
        }
        pairs = (
            lookup_join(
                eligible, unblocked, ["email", "day"], "inner", nulls_match=True
            )
            .withColumns(overlap)
            .filter("from_run < until_run")
            .drop("email", "day", "product", "trial_from", "trial_until")
        )
        best_per_span = _select_best_candidate(
            pairs, ["id_tracking_order", "from_run", "until_run"]
        )
        return lookup_join(best_per_span, first_payments, "billing_subscription_id")

    def _blocks(self, trials: DataFrame, versions: DataFrame) -> DataFrame:
        """Return the first run in which each trial is blocked. Once blocked, it stays blocked."""
        entry = struct("day", "first_end", utc_day(col("ref_date")).alias("last_end"))
        months = lit(self._rules.lookback_months)
        trial_days = trials.selectExpr("email", "id_tracking_order", "day AS trial_day")
        return (
            lookup_join(versions, trial_days, "email", "inner")
            .filter(
                entry_blocks_trial(
                    entry, col("trial_day"), months, self._rules.lookback
                )
            )
            .groupBy("id_tracking_order")
            .agg(F.min("from_run").alias("blocked_from"))
        )

    def _matches(self, candidates: DataFrame) -> DataFrame:
        """Select a trial's best match in each run where a candidate starts, ends or is first paid."""
        run = explode(array("from_run", "until_run", zero_if_null("paid_from"))).alias(
            "run"
        )
        change_points = candidates.select("id_tracking_order", run).distinct()
        active_candidates = candidates.join(change_points, "id_tracking_order").filter(
            "from_run <= run AND run < until_run"
        )
        return _select_best_candidate(active_candidates, ["id_tracking_order", "run"])


def _phase_struct(email: Column, from_run: Column, until_run: Column) -> Column:
    return struct(
        email.alias("email"), from_run.alias("from_run"), until_run.alias("until_run")
    )


def _select_best_candidate(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    tiebreakers = ("billing_subscription_id", "customer_id", "sub_category")
    return first_per_key(
        candidates, keys, [desc("ref_date"), desc("created"), *tiebreakers]
    )
