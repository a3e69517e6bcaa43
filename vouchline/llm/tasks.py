"""Helpers for running vectorized text processing in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Vectorized code uses many bytes of memory per byte of text, so input is sliced to this size.
SLICE_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_DISTRIBUTION_LOCK = Lock()


def map_texts(
    text: Column | str, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one ``return_type`` value per UTF-8 text."""
    _distribute_package(SparkSession.active())

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    return text_udf(text)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing batches that match ``schema``."""
    _distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield row slices and their texts. Texts are never split, and nulls become empty bytes."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_limit = (end_offsets[start - 1] if start else 0) + SLICE_BYTES
        rows = slice(
            start,
            max(start + 1, int(np.searchsorted(end_offsets, byte_limit, "right"))),
        )
        yield rows, [
            text or b"" for text in texts[rows].cast(pa.large_binary()).to_pylist()
        ]
        start = rows.stop


def decoded(text: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return text.decode(errors="replace")


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is not installed."""
    archive_path = Path(
        SparkFiles.getRootDirectory(), "library", f"{_PACKAGE_DIR.name}-modules.zip"
    )
    with _DISTRIBUTION_LOCK:
        # A package imported from an archive was already shipped with the application's files.
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with ZipFile(archive_path, "w") as zip_file:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.write(
                    module_path, module_path.relative_to(_PACKAGE_DIR.parent)
                )
        spark.sparkContext.addPyFile(str(archive_path))
