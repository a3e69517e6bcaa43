"""Warehouse maintenance: bootstrapping from existing tables and compacting small files."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from vouchline.parallel import run_concurrently
from vouchline.sources.schemas import REFERRALS, STORED_AWARDS
from vouchline.sources.warehouse import TABLE_LAYOUT, Warehouse

logger = logging.getLogger(__name__)

# State tables that cannot be recomputed from the sources, mapped to their export names.
IMPORTABLE_TABLES = {
    "referrers": "reward_referrers",
    "referrals": "reward_awards",
    "credits": "reward_credits",
    "acknowledgements": "reward_ledger_applied",
    "ledger": "reward_ledger",
}

# Verdict values implied by the existence of an award.
_AWARDED_VERDICT_DEFAULTS = {
    "is_blocked": False,
    "is_paid": True,
    "is_good_referral": 1,
}


def import_existing_tables(
    warehouse: Warehouse, exports: Mapping[str, DataFrame]
) -> bool:
    """Bootstrap a warehouse from the :data:`IMPORTABLE_TABLES` of an existing referral program.

    The next run then awards and pays only what that program has not. Verdict columns that are
    missing from the export and have no default are stored as null. If the warehouse already has a
    ledger, it is left unchanged and False is returned.
    """
    if exports.keys() != IMPORTABLE_TABLES.keys():
        raise ValueError(
            f"Adopt exactly these tables together: {', '.join(IMPORTABLE_TABLES)}"
        )
    if warehouse.table("ledger").exists():
        logger.warning("Nothing is adopted: %s already has a ledger", warehouse.root)
        return False
    awards = exports["referrals"]
    missing_cols = set(REFERRALS.names) - {*STORED_AWARDS.names, *awards.columns}
    awards = awards.withColumns(
        {name: lit(_AWARDED_VERDICT_DEFAULTS.get(name)) for name in missing_cols}
    )
    copy_tasks = {
        name: partial(warehouse.table(name).replace, df)
        for name, df in {**exports, "referrals": awards}.items()
    }
    # Write the ledger last: without its acknowledgements, every row would appear unpaid.
    copy_ledger = copy_tasks.pop("ledger")
    run_concurrently(warehouse.spark, *copy_tasks.values())
    copy_ledger()
    return True


def compact_warehouse(warehouse: Warehouse) -> None:
    """Compact each mart and log table into a single load. Run this between daily runs.

    Delivery tables are skipped because they are read one load at a time.
    """
    for name, (area, _) in TABLE_LAYOUT.items():
        if area in ("marts", "log") and (table := warehouse.table(name)).exists():
            table.replace(table.read())
