"""Readers for the source tables, with locations configurable per deployment."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vouchline.config import PRODUCTION, DeploymentTarget
from vouchline.functions.times import instant
from vouchline.sources.schemas import SOURCE_SCHEMAS, conform_to_schema
from vouchline.sources.seeds import read_seed

CATALOG_PREFIX = "table:"
SUBSCRIPTION_TYPE = "subscription"


@dataclass(frozen=True)
class Sources:
    """The source tables, each read with its declared schema.

    Attributes:
        spark: The SparkSession used for reads.
        root: The directory containing a ``<name>.parquet`` file or directory for each table.
        locations: Location overrides by table name. Each is a Parquet path, a path ending in
            ``.csv``, ``table:<catalog name>`` or a DataFrame.
        target: The deployment target, which selects the product list and whether it is filtered.
        cutoff: If set, only rows synced to the warehouse before this time are read.
    """

    spark: SparkSession
    root: str
    locations: Mapping[str, str | DataFrame] = field(default_factory=dict)
    target: DeploymentTarget = PRODUCTION
    cutoff: datetime | None = None

    def __post_init__(self) -> None:
        if unknown_tables := sorted(self.locations.keys() - SOURCE_SCHEMAS.keys()):
            raise ValueError(f"Unknown source tables: {', '.join(unknown_tables)}")

    def as_of(self, cutoff: datetime | None) -> Self:
        """Return a point-in-time view as of ``cutoff``. Rule tables are always read in full."""
        return replace(self, cutoff=cutoff)

    def using(self, **locations: str | DataFrame) -> Self:
        """Return a copy with the given table locations overridden."""
        return replace(self, locations={**self.locations, **locations})

    def table(self, name: str) -> DataFrame:
        """Read one table by name."""
        df = self._read(name)
        if self.cutoff is not None and "synced_at" in SOURCE_SCHEMAS[name].names:
            return df.filter(col("synced_at") < instant(self.cutoff))
        return df

    @property
    def orders(self) -> DataFrame:
        """Orders from all sales funnels."""
        return self.table("tracking_orders")

    @property
    def customers(self) -> DataFrame:
        """Billing accounts."""
        return self.table("billing_customer")

    @property
    def history(self) -> DataFrame:
        """The full version history of each subscription."""
        return self.table("subscription_history")

    @property
    def items(self) -> DataFrame:
        """Subscription items, which link plans to subscriptions."""
        return self.table("subscription_item")

    @property
    def invoices(self) -> DataFrame:
        """Invoices in their final state."""
        return self.table("invoice")

    @property
    def products(self) -> DataFrame:
        """The plans that are eligible for a reward in this deployment target."""
        products = self.table("dim_products")
        if self.target.subscription_products_only:
            return products.filter(col("subscription_type") == SUBSCRIPTION_TYPE)
        return products

    @property
    def point_rules(self) -> DataFrame:
        """The points awarded per qualifying referral, by product category."""
        return self.table("dim_points")

    @property
    def tiers(self) -> DataFrame:
        """Each tier's lifetime points threshold and the credits it grants."""
        return self.table("dim_credit")

    @property
    def ledger(self) -> DataFrame:
        """The reward ledger written by previous runs."""
        return self.table("reward_ledger")

    @property
    def applied(self) -> DataFrame:
        """Delivery acknowledgements for :attr:`ledger` rows."""
        return self.table("reward_ledger_applied")

    @property
    def runs(self) -> DataFrame:
        """One row per logged build."""
        return self.table("runs")

    @property
    def run_results(self) -> DataFrame:
        """One row per step of a logged build."""
        return self.table("run_results")

    def _location(self, name: str) -> str | DataFrame:
        if name in self.locations:
            return self.locations[name]
        if name == "dim_products" and self.target.products_location:
            return self.target.products_location
        return f"{self.root}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        table_schema = SOURCE_SCHEMAS[name]
        location = self._location(name)
        if isinstance(location, DataFrame):
            return conform_to_schema(location, table_schema)
        if location.startswith(CATALOG_PREFIX):
            return conform_to_schema(
                self.spark.table(location.removeprefix(CATALOG_PREFIX)), table_schema
            )
        if location.endswith(".csv"):
            return read_seed(self.spark, location, table_schema)
        return self.spark.read.schema(table_schema).parquet(location)
