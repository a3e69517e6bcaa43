"""Email normalization and validation, used to match addresses that belong to the same person."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, trim


def normalize_email(email: Column) -> Column:
    """Trim surrounding spaces and lowercase. Tabs, inner spaces and nulls are preserved."""
    return lower(trim(email))


def drop_plus_tag(email: Column) -> Column:
    """Convert ``name+tag@host`` to ``name@host``. Strings without ``@`` are unchanged."""
    return regexp_replace(email, r"^([^+@]*+)\+[^@]*+@", "$1@")


def normalize_mailbox(email: Column) -> Column:
    """Normalize the email and drop its plus tag, so that aliases map to the same address."""
    return drop_plus_tag(normalize_email(email))


def is_plausible_email(email: Column) -> Column:
    """Check that there is exactly one ``@`` with text on both sides. Never returns null."""
    return coalesce(email.rlike(r"\A[^@]++@[^@]++\z"), lit(False))
