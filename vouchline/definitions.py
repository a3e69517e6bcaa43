"""Reference SQL definitions of each job's output, in the DuckDB dialect.

The queries favor clarity over scalability, and tests compare job output against them. The files
live in a ``sql`` folder next to the code they describe and reference source tables by name. An
``{other}`` placeholder in a file expands to the query in ``other.sql``.
"""

import re
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def definition(name: str) -> str:
    """Load the query in ``<name>.sql`` with all placeholders expanded."""
    matches = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise LookupError(f"Expected one definition named {name}, found {len(matches)}")
    return expand_placeholders(matches[0].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each placeholder in ``sql`` with the referenced definition, as a subquery."""
    return _PLACEHOLDER_PATTERN.sub(
        lambda placeholder: f"(\n{definition(placeholder[1])})", sql
    )
