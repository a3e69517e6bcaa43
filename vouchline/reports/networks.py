"""Graph reports: identity resolution across emails, and rings of referrers who claim the same people."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from vouchline.config import DEFAULT_RULES, Rules
from vouchline.functions.times import utc_day
from vouchline.operators.attribution import parse_order_json
from vouchline.operators.components import connected_components
from vouchline.operators.eligibility import is_blocked, with_subscription_calendar
from vouchline.operators.relational import prevent_inlining, lookup_join
from vouchline.operators.subscriptions import get_customer_emails
from vouchline.plans.program import Program
from vouchline.sources.inputs import Sources
from vouchline.sources.scratch import materialize

# An email claimed by more referrers than this is treated as a placeholder and creates no edges.
MAX_REFERRERS_PER_EMAIL = 10


def resolve_identities(
    orders: DataFrame,
    history: DataFrame,
    customers: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Map each email to an identity: the connected component of emails linked by shared subscriptions.

    An order links its email to the billing email of every past or present owner of its subscription.
    """
    has_email = col("email") != ""
    buyers = orders.withColumn("email", rules.email_rule(col("email"))).filter(
        has_email
    )
    accounts = get_customer_emails(customers, rules).filter(has_email)
    subscription_id = prevent_inlining(col("subscription_id")).alias("subscription_id")
    purchases = (
        parse_order_json(buyers).select(subscription_id, "email").dropna().distinct()
    )
    owners = (
        lookup_join(history, accounts, "customer_id", "inner")
        .selectExpr("id", "email")
        .distinct()
    )
    subscription_emails = materialize(
        purchases.withColumn("is_owner", lit(False)).union(
            owners.select("*", lit(True))
        )
    )

    # Linking every email to one owner yields the same components as linking all buyer-owner pairs.
    hubs = (
        subscription_emails.groupBy("subscription_id")
        .agg(
            F.min(when(col("is_owner"), col("email"))).alias("hub"),
            bool_or(~col("is_owner")).alias("was_ordered"),
        )
        .filter("was_ordered AND hub IS NOT NULL")
    )
    edges = lookup_join(subscription_emails, hubs, "subscription_id", "inner").select(
        "email", "hub"
    )
    emails = buyers.select("email").union(accounts.select("email")).distinct()
    return emails.join(
        connected_components(edges), col("email") == col("node"), "left"
    ).select(
        "email",
        coalesce("component", "email").alias("identity_email"),
        coalesce("size", lit(1)).alias("identity_size"),
    )


def find_returning_members(
    priced_verdicts: DataFrame,
    subscriptions: DataFrame,
    identities: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return trials that pass the lookback rule by email but would be blocked by resolved identity."""
    multi_email_identities = materialize(identities.filter(col("identity_size") > 1))

    def key_by_identity(df: DataFrame) -> DataFrame:
        matched = lookup_join(
            df, multi_email_identities, "email", "inner"
        ).withColumnRenamed("email", "own_email")
        return matched.withColumn("email", col("identity_email"))

    unblocked_trials = priced_verdicts.filter("NOT is_blocked")
    return (
        with_subscription_calendar(
            key_by_identity(unblocked_trials), key_by_identity(subscriptions)
        )
        .filter(
            is_blocked(utc_day(col("dt")), lit(rules.lookback_months), rules.lookback)
        )
        .selectExpr(
            "id_tracking_order",
            "referrer_id",
            "own_email AS email",
            "identity_email",
            "rejection_reason",
            "points",
        )
    )


def find_referrer_rings(
    referred_orders: DataFrame, max_referrers: int = MAX_REFERRERS_PER_EMAIL
) -> DataFrame:
    """Group referrers who are connected, directly or transitively, by claiming the same emails."""
    claims = (
        referred_orders.filter(col("email") != "")
        .select("email", "referrer_id")
        .distinct()
    )
    shared_emails = (
        claims.groupBy("email")
        .agg(F.min("referrer_id").alias("hub"), count("*").alias("claimants"))
        .filter(col("claimants").between(2, max_referrers))
    )
    edges = materialize(
        lookup_join(claims, shared_emails, "email", "inner").select(
            "referrer_id", "hub"
        )
    )
    rings = connected_components(edges).toDF("referrer_id", "ring_id", "ring_size")

    # Each shared email produces exactly one self-loop on its hub, so counting self-loops counts emails.
    self_loop_counts = (
        edges.filter(col("referrer_id") == col("hub")).groupBy("referrer_id").count()
    )
    counts_by_ring = rings.join(self_loop_counts, "referrer_id").groupBy("ring_id")
    return lookup_join(
        rings,
        counts_by_ring.agg(F.sum("count").alias("ring_emails")),
        "ring_id",
        "inner",
    )


def resolve_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve every email to a person or household."""
    sources = Sources(spark, source_dir)
    return resolve_identities(sources.orders, sources.history, sources.customers)


def returning_member_trials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report former members who bypassed the lookback rule with a new email, and the points awarded."""
    program = Program.open(spark, source_dir)
    identities = resolve_customer_identities(spark, source_dir)
    return find_returning_members(
        program.priced_verdicts, program.subscriptions, identities
    )


def referrer_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report groups of referrers who claim the same people."""
    return find_referrer_rings(Program.open(spark, source_dir).referred_orders)
