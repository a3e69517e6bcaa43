"""Arithmetic on amounts, where null means that nothing was earned."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def zero_if_null(amount: Column | str) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def total_if(condition: Column, amount_col: str) -> Column:
    """Compute :func:`total` over the rows that match ``condition``."""
    return total(when(condition, col(amount_col)))


def change(new: str, old: Column | str) -> Column:
    """Return ``new - old``. A null ``old`` is treated as 0; a null ``new`` returns null."""
    return col(new) - zero_if_null(old)
