"""Maintain a table of each subscription's current version through incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from vouchline.functions.times import instant
from vouchline.operators.subscriptions import VERSION_ORDER
from vouchline.plans.program import EARLIER_RUN
from vouchline.sources.folders import Folder
from vouchline.sources.inputs import Sources
from vouchline.sources.schemas import HISTORY, INT, schema
from vouchline.sources.scratch import create_scratch_folder
from vouchline.sources.tables import Table

CURRENT_SUBSCRIPTIONS = schema(*HISTORY, first_load=INT, last_load=INT)


def merge_subscriptions(
    history: DataFrame, existing: DataFrame, load: int
) -> DataFrame:
    """Upsert a load into the existing rows, keeping the latest version of each subscription.

    Updates replace the entire row, so a reverted cancellation is reset to null.
    """
    incoming = history.withColumns({"first_load": lit(load), "last_load": lit(load)})
    version = struct(*VERSION_ORDER, -col("last_load"), "last_load")
    return (
        existing.unionByName(incoming)
        .groupBy("id")
        .agg(F.max(version).alias("current"), F.min("first_load").alias("first_load"))
        .select("id", "current.*", "first_load")
        .select(*CURRENT_SUBSCRIPTIONS.names)
    )


def apply_load(history: DataFrame, folder: Folder, load: int) -> Table:
    """Idempotently merge a load of history rows into the table in ``folder``."""
    table = Table(folder, CURRENT_SUBSCRIPTIONS)
    table.replace(merge_subscriptions(history, table.read(), load))
    return table


def upsert_current_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each subscription's current version after upserting two yearly loads of history."""
    history = Sources(spark, source_dir).history
    folder = create_scratch_folder(spark, "loads") / "current"
    in_first_load = col("synced_at") < instant(EARLIER_RUN)
    apply_load(history.filter(in_first_load), folder, load=1)
    return apply_load(history.filter(~in_first_load), folder, load=2).read()
