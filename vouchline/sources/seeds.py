"""Reader for the manually maintained CSV seed files that define the reward rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType

# RFC 4180 quoting. Fail the read on a header or type mismatch with the schema, because a silently
# nulled or swapped number would change payout amounts.
_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\0",
}


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file with a header row and LF or CRLF line endings, preserving strings verbatim.

    A blank value in a non-string column raises an error.
    """
    df = spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)
    required_columns = {
        name: coalesce(name, raise_error(f"{path} has a row without {name}"))
        for name, dtype in df.dtypes
        if dtype != "string"
    }
    return df.withColumns(required_columns)
