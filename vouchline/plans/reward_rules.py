"""Load the point and tier rules without a full build, e.g. after editing their CSV files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from vouchline.operators.relational import union_all
from vouchline.plans.build import Build
from vouchline.plans.steps import require_success
from vouchline.sources.inputs import Sources
from vouchline.sources.warehouse import Warehouse


def load_reward_rules(sources: Sources, warehouse: Warehouse) -> None:
    """Overwrite both rule tables. A table is left unchanged if its source file cannot be read."""
    require_success(
        Build(sources, warehouse, datetime.now(UTC)).run(("dim_points", "dim_credit"))
    )


def list_reward_rules(warehouse: Warehouse) -> DataFrame:
    """Return the union of the stored point and tier rules, keyed by category or tier level."""
    point_rules = warehouse.read("dim_points").selectExpr(
        "'dim_points' AS seed", "sub_category AS rule_key", "points"
    )
    tiers = warehouse.read("dim_credit").selectExpr(
        "'dim_credit' AS seed", "CAST(level AS STRING) AS rule_key", "points", "credits"
    )
    return union_all([point_rules, tiers])
