"""Read and write a tokenized corpus as flat binary files with Elias-Fano encoded document offsets.

A corpus directory contains:

``shards/<name>.bin``
    The raw token ids of consecutive documents, as little-endian unsigned 16-bit integers, or 32-bit
    for larger vocabularies. A trainer can memory-map the file.
``shards/<name>.idx``
    A header followed by two Elias-Fano sequences: the document offsets into the token array, and
    each ``doc_id`` relative to the first. Together they take about two bytes per document.
``manifest``
    A Parquet table of the shards: ``name``, ``first_doc_id``, ``last_doc_id``, ``n_documents``,
    ``n_tokens`` and ``first_token``, the number of tokens in all preceding shards.

Each task attempt writes shards under unique names, and the manifest lists only those from
successful attempts, so a lost executor leaves at most some orphaned files. The directory must be
on a file system that Arrow supports: a shared mount, HDFS, S3 or GCS.
"""

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vouchline.llm.arrays import sizes_to_offsets
from vouchline.llm.elias_fano import EliasFano
from vouchline.llm.tasks import Batches, map_batches, iter_text_slices
from vouchline.llm.tokenizing import Vocabulary, token_ids_to_binary
from vouchline.operators.sequences import with_running_totals
from vouchline.sources.folders import Folder
from vouchline.sources.scratch import materialize

# Magic bytes, bytes per token id, and the first doc_id.
_HEADER = struct.Struct("<4sIq")
_MAGIC_BYTES = b"TEF1"
_SHARDS_SCHEMA = (
    "name string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, shard_tokens: int = 1 << 28
) -> None:
    """Tokenize every text and write the token ids to a new directory in ascending ``doc_id`` order.

    The texts are range-partitioned by ``doc_id`` in a single shuffle. Each task streams its partition
    into shards of about ``shard_tokens`` tokens, never splitting a document. A null or empty text
    yields only the end-of-document token. Rows with duplicate ``doc_id`` values are all written,
    ordered by text, and rows with a null ``doc_id`` are dropped. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    folder = Folder(docs.sparkSession, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{path} already holds token files")
    (folder / "shards").create()
    texts_df = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_partition = partial(
        _write_partition, (folder / "shards").uri(), vocabulary, shard_tokens
    )
    shards_df = materialize(map_batches(sorted_df, write_partition, _SHARDS_SCHEMA))
    end_offsets_df = with_running_totals(
        shards_df, [], ["name"], {"end": col("n_tokens")}
    )
    manifest_df = end_offsets_df.select(
        *shards_df.columns, expr("end - n_tokens").alias("first_token")
    )
    manifest_df.write.parquet((folder / "manifest").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every document in a corpus directory.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and
    ``ids``, a binary value of little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, path)
    manifest_df = spark.read.parquet((folder / "manifest").path).select(
        "name", "first_token"
    )
    return map_batches(
        manifest_df.repartitionByRange(max(manifest_df.count(), 1), "name"),
        partial(_read_shards, (folder / "shards").uri()),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenShard:
    """Random-access reader for the documents in one shard, for use in training data loaders."""

    def __init__(self, shards_uri: str, name: str) -> None:
        self._files = _open_filesystem(shards_uri)
        self._name = name
        with self._files.open_input_stream(f"{name}.idx") as index_file:
            magic, bytes_per_token, self._first_doc_id = _HEADER.unpack(
                index_file.read(_HEADER.size)
            )
            if magic != _MAGIC_BYTES:
                raise ValueError(f"{name}.idx is not an index of token files")
            self._bounds = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)
        self._id_type = np.dtype(f"<u{bytes_per_token}")

    def __len__(self) -> int:
        return self._doc_ids.count

    def doc_ids(self, positions) -> np.ndarray:
        """Return the ``doc_id`` of the documents at ``positions``."""
        return self._doc_ids.select(positions).view(np.int64) + self._first_doc_id

    def offsets(self, positions) -> np.ndarray:
        """Return the start offsets of documents at ``positions``; ``len(self)`` gives the end offset."""
        return self._bounds.select(positions).view(np.int64)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids between two offsets."""
        bytes_per_token = self._id_type.itemsize
        with self._files.open_input_file(f"{self._name}.bin") as data_file:
            raw_bytes = data_file.read_at(
                (end - start) * bytes_per_token, start * bytes_per_token
            )
        return np.frombuffer(raw_bytes, self._id_type, count=end - start)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of one document."""
        position = bisect_left(
            range(len(self)), doc_id, key=lambda i: self.doc_ids([i])[0]
        )
        if position == len(self) or self.doc_ids([position])[0] != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self.offsets([position, position + 1]))


class _EncodedBatch(NamedTuple):
    """A batch of consecutive tokenized documents and the index of their shard within the task."""

    shard: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def _write_partition(
    uri: str, vocabulary: Vocabulary, shard_tokens: int, batches: Batches
) -> Batches:
    def encode_batches() -> Iterator[_EncodedBatch]:
        tokens_written = 0
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                token_ids, offsets = vocabulary.encode(texts)
                doc_ids = batch["doc_id"][rows].to_numpy().copy()
                yield _EncodedBatch(
                    tokens_written // shard_tokens, doc_ids, np.diff(offsets), token_ids
                )
                tokens_written += len(token_ids)

    for shard_index, shard_batches in groupby(encode_batches(), attrgetter("shard")):
        name = f"{TaskContext.get().partitionId():07d}-{shard_index:010d}-{uuid.uuid4().hex[:12]}"
        dtype = np.dtype("<u2" if vocabulary.largest_id < 2**16 else "<u4")
        yield pa.RecordBatch.from_pylist(
            [_write_shard(_open_filesystem(uri), name, dtype, shard_batches)]
        )


def _write_shard(
    fs: FileSystem, name: str, dtype: np.dtype, shard_batches: Iterable[_EncodedBatch]
) -> dict:
    doc_ids, lengths = [], []
    with fs.open_output_stream(f"{name}.bin") as data_file:
        for batch in shard_batches:
            data_file.write(batch.ids.astype(dtype))
            doc_ids.append(batch.doc_ids)
            lengths.append(batch.lengths)
    doc_ids = np.concatenate(doc_ids)
    offsets = sizes_to_offsets(np.concatenate(lengths))
    with fs.open_output_stream(f"{name}.idx") as index_file:
        index_file.write(_HEADER.pack(_MAGIC_BYTES, dtype.itemsize, doc_ids[0]))
        index_file.write(EliasFano.encode(offsets).to_bytes())
        index_file.write(
            EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes()
        )
    return {
        "name": name,
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_documents": len(doc_ids),
        "n_tokens": offsets[-1],
    }


def _read_shards(uri: str, batches: Batches) -> Batches:
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        shard = TokenShard(uri, manifest_row["name"])
        shard_offsets = shard.offsets(np.arange(len(shard) + 1))
        _, chunk_starts = np.unique(
            shard_offsets[:-1] // _TOKENS_PER_READ, return_index=True
        )
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(shard)]):
            offsets = shard_offsets[start : stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(np.arange(start, stop)),
                    "start": manifest_row["first_token"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": token_ids_to_binary(
                        shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )


def _open_filesystem(uri: str) -> FileSystem:
    """Open an Arrow file system rooted at a Hadoop URI, translating ``s3a://`` to ``s3://``."""
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return SubTreeFileSystem(path, fs)
