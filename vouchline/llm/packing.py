"""Pack documents into training sequences with the minimum bin slack heuristic.

A document is split only if it exceeds the sequence capacity. Sequences are then built one at a
time from the longest remaining piece, plus the pieces that fill it closest to capacity, found by a
subset-sum search (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

The search only needs a histogram of piece lengths, so its cost depends on the capacity rather than
the corpus size. Spark ranks the pieces within each length and assigns them to the planned slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
)

from vouchline.llm.arrays import sizes_to_offsets, enumerate_runs
from vouchline.llm.tasks import Batches, map_batches, iter_text_slices
from vouchline.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary, token_ids_to_binary
from vouchline.operators.sequences import with_row_number
from vouchline.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "offset",
    "copies",
)


@dataclass(frozen=True)
class PackedCorpus:
    """Materialized corpus ``pieces`` and the ``layout`` mapping each to a sequence and offset."""

    pieces: DataFrame
    layout: DataFrame
    capacity: int

    def placed(self, *columns: Column | str) -> DataFrame:
        """Return ``columns`` for every piece, with its ``sequence_id`` and ``offset`` in that sequence.

        Available columns are ``doc_id``, ``start`` (token offset within the document), ``length``,
        ``doc_tokens`` and ``ids``, a binary value of little-endian unsigned 32-bit integers. Only
        the selected columns are shuffled.
        """
        selected = self.pieces.select("piece_id", *columns)
        return selected.join(self.layout, "piece_id").drop("piece_id")

    def sequences(self, pad_id: int) -> DataFrame:
        """Return each ``sequence_id`` with its padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

        Sequences are padded to capacity unless their length is a power of two, in which case they
        can be batched unpadded with others of the same length.
        """
        piece = struct("offset", "doc_id", "length", "ids")
        grouped = (
            self.placed("doc_id", "length", "ids")
            .groupBy("sequence_id")
            .agg(
                array_sort(collect_list(piece)).alias("pieces"),
                F.sum("length").alias("used"),
            )
        )
        ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
        padded_length = when(bit_count("used") == 1, col("used")).otherwise(
            self.capacity
        )
        padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
        return grouped.select(
            "sequence_id",
            rpad(
                ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> PackedCorpus:
    """Tokenize each text and assign every token to exactly one sequence of at most ``capacity`` tokens.

    A null or empty text produces only the end token. Duplicate rows and null ids are packed like
    any other row. Pieces of equal length are assigned to slots in ``doc_id``, ``start`` order.
    Texts are never truncated, other columns are ignored, and empty input produces no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), "text")
    tokenized = map_batches(
        texts, partial(_tokenize_and_split, vocabulary, capacity), _PIECES_SCHEMA
    )
    pieces = materialize(
        tokenized.withColumn("piece_id", monotonically_increasing_id())
    )

    # The sizes of the histogram and the plan are bounded by the capacity, regardless of corpus size.
    length_counts = dict(pieces.groupBy("length").count().collect())
    slot_rows = np.array(
        list(_assign_slots(length_counts, capacity)), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, slot_rows.T))))

    order_by = ["doc_id", "start", "piece_id"]
    ranked = with_row_number(
        pieces.select("length", *order_by), ["length"], order_by, "rank"
    )
    join_condition = expr(
        "length = slot_length AND rank BETWEEN first_rank AND last_rank"
    )
    layout = ranked.join(broadcast(slots), join_condition).selectExpr(
        "piece_id",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "offset + (rank - first_rank) % copies * length AS offset",
    )
    return PackedCorpus(pieces, layout, capacity)


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns that cover all pieces, as (piece counts by length, number of sequences)."""
    remaining = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    while remaining:
        longest = next(iter(remaining))
        pattern = find_best_fill(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        yield pattern, repeats
        for length, copies in pattern.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                del remaining[length]


def find_best_fill(length_counts: Mapping[int, int], max_total: int) -> Counter:
    """Select the pieces with the largest total length that does not exceed ``max_total``.

    ``reachable`` is a subset-sum bitset: bit ``n`` is set if the lengths seen so far can sum to
    ``n``. Earlier entries in ``length_counts`` are preferred, so listing long pieces first saves
    the short ones for small gaps.
    """
    mask = (2 << max_total) - 1
    reachable, history = 1, []
    for length, count in length_counts.items():
        if reachable >> max_total:
            break
        if length <= max_total:
            history.append((length, reachable))
            for _ in range(min(count, max_total // length)):
                reachable |= reachable << length & mask

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _assign_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a slot for each length in each pattern, covering a rank range of pieces of that length."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, repeats in plan_sequences(length_counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += copies * repeats
            yield length, first_rank, assigned_counts[
                length
            ], first_sequence, offset, copies
            offset += copies * length
        first_sequence += repeats


def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, batches: Batches
) -> Batches:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            ids, doc_offsets = vocabulary.encode(texts)
            doc_tokens = np.diff(doc_offsets)
            doc_indices, piece_indices = enumerate_runs(-(-doc_tokens // capacity))
            lengths = np.minimum(
                doc_tokens[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": token_ids_to_binary(ids, sizes_to_offsets(lengths)),
                }
            )
