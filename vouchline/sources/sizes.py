"""File sizes and row counts of DataFrames, computed without reading column data."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from vouchline.operators.relational import union_all
from vouchline.sources.warehouse import Warehouse

_V1_SOURCES = "spark.sql.sources.useV1SourceList"


def file_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the files a DataFrame scans, from Spark's file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    relations = (
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    )
    return sum(relation.sizeInBytes() for relation in relations)


def create_count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown enabled, so counts come from Parquet footers.

    Pushdown requires Spark's V2 reader. Enabling it in a clone does not affect other threads'
    reads, and unlike a new session, a clone keeps the caller's settings and temporary views.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    v1_sources = [
        name
        for name in session.conf.get(_V1_SOURCES).split(",")
        if name.strip() != "parquet"
    ]
    session.conf.set(_V1_SOURCES, ",".join(v1_sources))
    session.conf.set("spark.sql.parquet.aggregatePushdown", True)
    return session


def count_rows(dataframes: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each named DataFrame, using a single query.

    Each DataFrame is aggregated separately, so a session from
    :func:`create_count_pushdown_session` can push the count down into the scan.
    """
    if not dataframes:
        return {}
    counts_df = union_all(
        df.agg(lit(name).alias("name"), F.count("*")) for name, df in dataframes.items()
    )
    # A pushed-down count is null if no file has rows.
    return {name: count or 0 for name, count in counts_df.collect()}


def count_rows_by_load(
    warehouse: Warehouse, table_names: Collection[str]
) -> dict[str, dict[str, int]]:
    """Return row counts by table and load, using a single scan.

    The tables must exist, and load names must be unique across them.
    """
    if not table_names:
        return {}
    tables = {name: warehouse.table(name) for name in table_names}
    # Without this option, Spark rejects partitions under different base paths.
    reader = warehouse.spark.read.schema("load STRING").option(
        "ignoreInvalidPartitionPaths", True
    )
    df = reader.parquet(*(table.folder.path for table in tables.values()))
    counts = dict(df.groupBy("load").count().collect())
    return {
        name: {load: counts.get(load, 0) for load in table.loads()}
        for name, table in tables.items()
    }
