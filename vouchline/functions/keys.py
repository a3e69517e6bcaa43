"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

# The separator and null placeholder must match the key format of existing tables.
# Changing either would make every stored key look new.
KEY_SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """Return the MD5 of the columns, cast to strings, as 32 lowercase hex digits. Never null."""
    string_cols = [coalesce(col.cast("string"), lit(NULL_PLACEHOLDER)) for col in cols]
    return md5(concat_ws(KEY_SEPARATOR, *string_cols))
