"""Helpers for writing test rows to Parquet, creating DataFrames and collecting results."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vouchline.sources.schemas import SOURCE_SCHEMAS, dataframe_from_rows


def utc(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_order_event(affiliate_tag: object, subscription_id: str | None = None) -> str:
    """Build a JSON order event with the given affiliate tag."""
    purchase = {
        "subscription_id": subscription_id,
        "contact": {"cart_affiliate_id": affiliate_tag},
    }
    return json.dumps({"purchase": purchase})


def make_referral_event(code: str, subscription_id: str | None = None) -> str:
    """Build a standard referral order event, whose affiliate tag is double-encoded JSON."""
    return make_order_event(
        json.dumps({"affiliate_id": code}, ensure_ascii=False), subscription_id
    )


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    schema = SOURCE_SCHEMAS[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_sources(source_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every source table to ``source_dir``; those not in ``tables`` are written empty."""
    for name in SOURCE_SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def create_df(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    return dataframe_from_rows(spark, StructType.fromDDL(schema_ddl), rows)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    rows = [tuple(record.values()) for record in records]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]
