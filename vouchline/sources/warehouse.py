"""Locations and schemas of the tables written by the rewards jobs."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from vouchline.sources import schemas
from vouchline.sources.folders import Folder
from vouchline.sources.scratch import create_scratch_folder
from vouchline.sources.tables import Table

# Maps each table name to its layer (a folder under the warehouse root) and its schema.
TABLE_LAYOUT = {
    "dim_points": ("rules", schemas.POINT_RULES),
    "dim_credit": ("rules", schemas.TIERS),
    "trials": ("stage", schemas.TRIALS),
    "verdicts": ("stage", schemas.VERDICTS),
    "referrers": ("marts", schemas.REFERRERS),
    "referrals": ("marts", schemas.REFERRALS),
    "credits": ("marts", schemas.CREDITS),
    "ledger": ("marts", schemas.LEDGER),
    "outbox": ("delivery", schemas.OUTBOX),
    "answers": ("delivery", schemas.RESPONSES),
    "acknowledgements": ("delivery", schemas.ACKNOWLEDGEMENTS),
    "runs": ("log", schemas.RUNS),
    "run_results": ("log", schemas.LOGGED_STEPS),
    "failed_keys": ("log", schemas.FAILED_KEYS),
}


@dataclass(frozen=True)
class Warehouse:
    """The persisted state of one deployment, stored under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty, temporary warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def table(self, name: str) -> Table:
        """Return the named table from :data:`TABLE_LAYOUT`."""
        layer, schema = TABLE_LAYOUT[name]
        return Table(Folder(self.spark, self.root) / layer / name, schema)

    def read(self, name: str) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written."""
        return self.table(name).read()
