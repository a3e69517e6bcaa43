"""Audits and statements for a stored ledger and its acknowledgements."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from vouchline.functions.amounts import zero_if_null, total, total_if
from vouchline.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    month_index,
    format_month,
    utc_day,
)
from vouchline.operators.ledger import latest_totals_agg
from vouchline.operators.payouts import CREDIT_SCALE, filter_pending_rows
from vouchline.operators.sequences import with_previous_row
from vouchline.plans.program import LATEST_RUN
from vouchline.sources.folders import Folder
from vouchline.sources.inputs import Sources
from vouchline.sources.schemas import BIGINT, STRING, schema
from vouchline.sources.scratch import create_scratch_folder
from vouchline.sources.tables import Table

AMOUNT_COLUMNS = ("points", "credits")
LATE_AFTER_HOURS = 24
STATEMENTS = schema(
    referrer_id=STRING,
    statement_month=STRING,
    entries=BIGINT,
    points_added=BIGINT,
    credits_added=BIGINT,
    closing_points=BIGINT,
    closing_credits=BIGINT,
)


def audit_ledger_continuity(ledger: DataFrame) -> DataFrame:
    """Return ledger rows that are inconsistent with their own totals or the referrer's previous row."""
    total_cols = [
        f"{amount}_agg_{suffix}"
        for amount in AMOUNT_COLUMNS
        for suffix in ("old", "new")
    ]
    lagged = with_previous_row(
        ledger.fillna(0), ["referrer_id"], ["row_load_date_time", "pk"], total_cols
    )

    def has_delta_mismatch(amount: str) -> Column:
        return col(amount) != col(f"{amount}_agg_new") - col(f"{amount}_agg_old")

    def balance_gap(amount: str) -> Column:
        return col(f"{amount}_agg_old") - zero_if_null(f"previous.{amount}_agg_new")

    is_duplicate = struct(*total_cols) == struct(
        *(f"previous.{name}" for name in total_cols)
    )
    problem = (
        when(has_delta_mismatch("points") | has_delta_mismatch("credits"), "bad_change")
        .when(is_duplicate, "written_twice")
        .when(
            (balance_gap("points") != 0) | (balance_gap("credits") != 0), "broken_chain"
        )
        .when(least(*AMOUNT_COLUMNS) < 0, "total_fell")
    )
    return lagged.filter(problem.isNotNull()).select(
        "pk",
        "referrer_id",
        col("previous.pk").alias("previous_pk"),
        problem.alias("problem"),
        *(balance_gap(amount).alias(f"{amount}_gap") for amount in AMOUNT_COLUMNS),
    )


def reconcile_ledger(ledger: DataFrame, acknowledgements: DataFrame) -> DataFrame:
    """Reconcile each referrer's balance with their delivered and pending amounts.

    The differences are 0 for a consistent ledger. Positive values indicate overpayment.
    """
    acknowledged_keys = acknowledgements.selectExpr(
        "pk", "true AS acknowledged"
    ).distinct()
    is_delivered = col("acknowledged").isNotNull()
    balances = {
        amount: zero_if_null(latest_totals_agg()[f"{amount}_agg_new"])
        for amount in AMOUNT_COLUMNS
    }
    differences = {
        amount: total(amount) - balances[amount] for amount in AMOUNT_COLUMNS
    }
    return (
        ledger.join(acknowledged_keys, "pk", "left")
        .groupBy("referrer_id")
        .agg(
            *(balances[amount].alias(f"balance_{amount}") for amount in AMOUNT_COLUMNS),
            *(
                total_if(is_delivered, amount).alias(f"delivered_{amount}")
                for amount in AMOUNT_COLUMNS
            ),
            *(
                total_if(~is_delivered, amount).alias(f"pending_{amount}")
                for amount in AMOUNT_COLUMNS
            ),
            *(
                differences[amount].alias(f"{amount}_difference")
                for amount in AMOUNT_COLUMNS
            ),
        )
    )


def build_monthly_statements(ledger: DataFrame) -> DataFrame:
    """Build one statement per referrer and month, from their first month to the ledger's last."""
    month = month_index(col("row_load_date_time"))
    last_month = ledger.agg(F.max(month)).scalar()
    referrer_window = Window.partitionBy("referrer_id").orderBy("busy_month")
    monthly_totals = (
        ledger.groupBy("referrer_id", month.alias("busy_month"))
        .agg(
            count("*").alias("entries"),
            *(total(amount).alias(f"{amount}_added") for amount in AMOUNT_COLUMNS),
            latest_totals_agg().alias("closing"),
        )
        .withColumn(
            "quiet_until",
            coalesce(lead("busy_month").over(referrer_window) - 1, last_month),
        )
        .withColumn("month", explode(sequence("busy_month", "quiet_until")))
    )
    has_activity = col("month") == col("busy_month")
    activity_cols = ("entries", "points_added", "credits_added")
    return monthly_totals.select(
        "referrer_id",
        format_month(col("month")).alias("statement_month"),
        *(
            when(has_activity, col(name)).otherwise(0).alias(name)
            for name in activity_cols
        ),
        *(
            zero_if_null(f"closing.{amount}_agg_new").alias(f"closing_{amount}")
            for amount in AMOUNT_COLUMNS
        ),
    )


def write_statements(ledger: DataFrame, folder: Folder) -> Table:
    """Overwrite the statements table in ``folder``, partitioned by month."""
    table = Table(folder, STATEMENTS)
    statements = build_monthly_statements(ledger).hint("rebalance", "statement_month")
    table.replace(statements, ["statement_month"])
    return table


def compute_backlog_aging(pending_rows: DataFrame, as_of_date: date) -> DataFrame:
    """Aggregate pending ledger rows into buckets by age in days. Credits are scaled to payout units."""
    age_days = datediff(lit(as_of_date), utc_day(col("row_load_date_time")))
    age_band = (
        when(age_days <= 7, "up_to_7")
        .when(age_days <= 30, "8_to_30")
        .when(age_days <= 90, "31_to_90")
        .otherwise("over_90")
    )
    return pending_rows.groupBy(age_band.alias("age_band")).agg(
        count("*").alias("ledger_rows"),
        count_distinct("referrer_id").alias("referrers"),
        (total("credits") * CREDIT_SCALE).alias("credits"),
        total("points").alias("points"),
        F.min("row_load_date_time").alias("oldest"),
    )


def audit_acknowledgements(ledger: DataFrame, acknowledgements: DataFrame) -> DataFrame:
    """Return keys that are missing from the ledger, were delivered twice or late, or were skipped.

    A row counts as skipped (``passed_over``) if it is still pending but a newer row was delivered.
    """
    load_time = col("row_load_date_time")
    deliveries = acknowledgements.groupBy("pk").agg(
        count_distinct(load_time).alias("deliveries"),
        F.min(load_time).alias("first_delivered"),
    )
    max_delivered_load_time = (
        ledger.join(deliveries, "pk", "left_semi").agg(F.max(load_time)).scalar()
    )
    latency_micros = micros_between(load_time, col("first_delivered"))
    finding = (
        when(load_time.isNull(), "unknown_row")
        .when(col("deliveries") > 1, "sent_twice")
        .when(
            col("deliveries").isNull() & (load_time < max_delivered_load_time),
            "passed_over",
        )
        .when(latency_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR, "late")
    )
    audited_keys = ledger.join(deliveries, "pk", "full").select(
        "pk",
        finding.alias("finding"),
        "referrer_id",
        zero_if_null("deliveries").alias("deliveries"),
        "first_delivered",
        "credits",
        "points",
    )
    return audited_keys.filter(col("finding").isNotNull())


def ledger_chain_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report ledger rows that break balance continuity, e.g. after overlapping runs or deletions."""
    return audit_ledger_continuity(Sources(spark, source_dir).ledger)


def ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each referrer's latest balance with their delivered and pending amounts."""
    sources = Sources(spark, source_dir)
    return reconcile_ledger(sources.ledger, sources.applied)


def monthly_ledger_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each referrer's monthly changes and closing balances, including inactive months."""
    ledger = Sources(spark, source_dir).ledger
    return write_statements(
        ledger, create_scratch_folder(spark, "report") / "statements"
    ).read()


def payout_backlog_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report pending payouts by age as of the latest run date."""
    sources = Sources(spark, source_dir)
    return compute_backlog_aging(
        filter_pending_rows(sources.ledger, sources.applied), LATEST_RUN.date()
    )


def acknowledgement_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate, skipped or late payouts, and acknowledgements with no matching ledger row."""
    sources = Sources(spark, source_dir)
    return audit_acknowledgements(sources.ledger, sources.applied)
