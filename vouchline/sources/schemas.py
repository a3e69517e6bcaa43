"""Explicit schemas for every table that is read or written. Schema inference is never used."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LOCAL_TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable columns."""
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select the columns of ``target_schema`` in order and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in target_schema
        )
    )


def empty_dataframe(spark: SparkSession, target_schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns_df = spark.range(0).select(
        *(lit(None).alias(name) for name in target_schema.names)
    )
    return conform_to_schema(null_columns_df, target_schema).limit(0)


def dataframe_from_rows(
    spark: SparkSession, target_schema: StructType, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(target_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(target_schema)), target_schema
    )


ORDERS = schema(
    id=BIGINT,
    email=STRING,
    dt=LOCAL_TIME,
    funnel_id=STRING,
    json=STRING,
    synced_at=TIMESTAMP,
)
CUSTOMERS = schema(id=STRING, email=STRING, synced_at=TIMESTAMP)
HISTORY = schema(
    id=STRING,
    customer_id=STRING,
    created=TIMESTAMP,
    cancel_at=TIMESTAMP,
    canceled_at=TIMESTAMP,
    synced_at=TIMESTAMP,
)
ITEMS = schema(
    id=STRING,
    subscription_id=STRING,
    plan_id=STRING,
    created=TIMESTAMP,
    synced_at=TIMESTAMP,
)
INVOICES = schema(
    id=STRING,
    subscription_id=STRING,
    status=STRING,
    subtotal=MONEY,
    due_date=TIMESTAMP,
    synced_at=TIMESTAMP,
)
PRODUCTS = schema(product=STRING, sub_category=STRING, subscription_type=STRING)
POINT_RULES = schema(sub_category=STRING, points=BIGINT)
TIERS = schema(level=BIGINT, points=BIGINT, credits=BIGINT)

TRIALS = schema(
    id_tracking_order=BIGINT,
    email=STRING,
    email_orig=STRING,
    dt=TIMESTAMP,
    uq_email_created=STRING,
    subscription_id=STRING,
    referrer_id=STRING,
    json=STRING,
)
VERDICTS = schema(
    *TRIALS,
    customer_id=STRING,
    billing_subscription_id=STRING,
    subscription_created=TIMESTAMP,
    product=STRING,
    sub_category=STRING,
    first_paid=TIMESTAMP,
    is_blocked=BOOLEAN,
    is_paid=BOOLEAN,
    is_good_referral=INT,
    rejection_reason=STRING,
)
REFERRERS = schema(referrer_id=STRING, row_load_date_time=TIMESTAMP)
REFERRALS = schema(*VERDICTS, points=BIGINT, row_load_date_time=TIMESTAMP)
STORED_AWARDS = schema(
    id_tracking_order=BIGINT,
    email=STRING,
    dt=TIMESTAMP,
    referrer_id=STRING,
    sub_category=STRING,
    points=BIGINT,
    row_load_date_time=TIMESTAMP,
)
CREDITS = schema(
    pk=STRING,
    referrer_id=STRING,
    level=BIGINT,
    points=BIGINT,
    credits=BIGINT,
    row_load_date_time=TIMESTAMP,
)
LEDGER = schema(
    pk=STRING,
    referrer_id=STRING,
    credits_agg_new=BIGINT,
    credits_agg_old=BIGINT,
    credits=BIGINT,
    points_agg_new=BIGINT,
    points_agg_old=BIGINT,
    points=BIGINT,
    row_load_date_time=TIMESTAMP,
)

OUTBOX = schema(
    delivery=INT,
    batch_id=BIGINT,
    is_repeat=BOOLEAN,
    pk=STRING,
    referrer_id=STRING,
    credits=BIGINT,
    points=BIGINT,
    points_agg_new=BIGINT,
)
RESPONSES = schema(
    delivery=INT,
    batch_id=BIGINT,
    record_count=BIGINT,
    idempotency_key=STRING,
    status_code=INT,
    response=STRING,
)
ACKNOWLEDGEMENTS = schema(pk=STRING, row_load_date_time=TIMESTAMP)
PAYOUT_RECORD = schema(
    affiliate_code=STRING, credits=BIGINT, points=BIGINT, cumulative_points=BIGINT
)

RUNS = schema(run_id=STRING, started_at=TIMESTAMP, success=BOOLEAN, elapsed_time=DOUBLE)
RUN_RESULTS = schema(
    run_id=STRING,
    seq=INT,
    node_name=STRING,
    status=STRING,
    message=STRING,
    bytes_billed=BIGINT,
)
LOGGED_STEPS = schema(*RUN_RESULTS, input_rows=BIGINT, output_rows=BIGINT)
FAILED_KEYS = schema(
    run_at=TIMESTAMP,
    table_name=STRING,
    check_name=STRING,
    key_value=STRING,
    copies=BIGINT,
)

SOURCE_SCHEMAS = {
    "tracking_orders": ORDERS,
    "billing_customer": CUSTOMERS,
    "subscription_history": HISTORY,
    "subscription_item": ITEMS,
    "invoice": INVOICES,
    "dim_products": PRODUCTS,
    "dim_points": POINT_RULES,
    "dim_credit": TIERS,
    "reward_referrers": REFERRERS,
    "reward_awards": STORED_AWARDS,
    "reward_credits": CREDITS,
    "reward_ledger": LEDGER,
    "reward_ledger_applied": ACKNOWLEDGEMENTS,
    "runs": RUNS,
    "run_results": RUN_RESULTS,
}
