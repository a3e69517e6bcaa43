"""Helpers for querying source tables with DuckDB and comparing DataFrames with the results."""

import duckdb
from pyspark.sql import DataFrame

from vouchline.definitions import expand_placeholders
from vouchline.sources.schemas import SOURCE_SCHEMAS


def connect(source_dir: str):
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for name in SOURCE_SCHEMAS:
        conn.sql(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
    return conn


def run_query(source_dir: str, sql: str) -> list[tuple]:
    """Expand any ``{name}`` placeholders with their SQL definitions and run the query."""
    with connect(source_dir) as conn:
        return conn.sql(expand_placeholders(sql)).fetchall()


def assert_matches_sql(actual_df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that columns and rows match the query, counting duplicates but ignoring row order."""
    with connect(source_dir) as conn:
        expected = conn.sql(expand_placeholders(sql)).to_arrow_table()
        assert actual_df.columns == expected.column_names
        conn.register("expected", expected)
        conn.register("actual", actual_df.toArrow())
        columns = ", ".join(
            f'round("{name}", 9)' if dtype == "double" else f'"{name}"'
            for name, dtype in actual_df.dtypes
        )

        def except_all(left: str, right: str) -> list[tuple]:
            diff_sql = (
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            return conn.sql(f"{diff_sql} ORDER BY ALL").fetchall()

        unexpected = except_all("actual", "expected")
        missing = except_all("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"
