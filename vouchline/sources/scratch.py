"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vouchline.parallel import run_concurrently
from vouchline.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty scratch directory that is deleted when the application exits."""
    return _get_shared_checkpoint_root(spark).make_temporary(f"vouchline-{label}")


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[Folder]:
    """Create an empty scratch directory that is deleted when the context exits."""
    return _get_shared_checkpoint_root(spark).temporary(f"vouchline-{label}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage. Unlike a checkpoint, the table also has size statistics and
    supports column pruning, which benefits downstream joins.
    """
    return _round_trip_parquet(rows, create_scratch_folder(rows.sparkSession, "rows"))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so long-running jobs do not leak files.

    The result is bound to ``spark``, even if ``rows`` is a micro-batch from a streaming query's
    own session.
    """
    with _get_shared_checkpoint_root(spark).temporary("vouchline-rows") as folder:
        yield _round_trip_parquet(rows, folder)


def _round_trip_parquet(df: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "data").path
    df.write.parquet(path)
    return folder.spark.read.schema(df.schema).parquet(path)


def _get_shared_checkpoint_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return Folder(spark, checkpoint_dir)
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return Folder(spark, tempfile.gettempdir())
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )
