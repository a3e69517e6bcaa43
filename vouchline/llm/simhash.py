"""Near-duplicate detection with SimHash and a hierarchical index sorted by Gray code rank.

Fingerprints are deduplicated first. The distinct fingerprints are then indexed under several bit
permutations, chosen so that any two within the Hamming radius share their leading bits, the *key*,
in at least one permutation. Spark sorts each permutation by Gray rank and splits it into fixed-size
*pages*, so no search involves more than two pages, however skewed the keys are.

Pages are the top level of the index. Each page is searched against itself, and against another page
only if they have a key in common and the bits that are constant within each page do not already
differ by more than the radius. A search returns at most one edge per fingerprint, never all pairs.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, struct
from xxhash import xxh64_intdigest

from vouchline.llm.gray_index import GrayIndex, compute_spanning_edges
from vouchline.llm.tasks import Batches, map_batches, map_texts
from vouchline.operators.components import connected_components
from vouchline.operators.relational import first_per_key, lookup_join
from vouchline.sources.scratch import materialize

SEED = 42
EDGES_PER_TASK = 500_000

# Keys are sized so that at most about this many unrelated fingerprints collide on one key.
FINGERPRINTS_PER_KEY = 256

_HASH_BATCH_SIZE = 2**16 - 1
_ENTRIES_SCHEMA = "bit_order int, gray_rank long, fingerprint long"
_PAGES_SCHEMA = """bit_order long, page long, end_keys array<long>, shared_mask long, shared_bits long,
            fingerprints array<long>"""
_EDGES_SCHEMA = "left long, right long"


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than
    ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, page_size: int = 4096
) -> DataFrame:
    """Return ``doc_id``, its 64-bit ``fingerprint`` and its ``component_id`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. Null and empty texts have fingerprint 0 and so
    form one group. Duplicate rows are preserved. Rows with a null id are grouped like any other but
    never supply the ``component_id``, which is null if a group has only such rows. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        unsigned = pa.array(
            [simhash(text, shingle_words) for text in texts], pa.uint64()
        )
        return unsigned.view(pa.int64())

    node_col = map_texts("text", compute_fingerprints, "long").alias("node")
    fingerprints_df = materialize(docs.select("doc_id", node_col))
    edges_df = build_fingerprint_edges(
        fingerprints_df.select("node").distinct(), radius, page_size
    )
    labelled_df = lookup_join(fingerprints_df, connected_components(edges_df), "node")
    components_df = labelled_df.withColumn("component", coalesce("component", "node"))
    component_ids_df = components_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    result_df = lookup_join(components_df, component_ids_df, "component")
    return result_df.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each group, with all of its columns.

    Ties on ``doc_id`` are broken by ascending text. Rows with a null id are dropped.
    """
    groups_df = group_near_duplicates(docs, shingle_words, radius)
    canonical_ids_df = groups_df.filter("doc_id = component_id").select("doc_id")
    # The text is already carried as the sort key, so blank it in the struct to avoid shuffling it twice.
    packed_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped_df = first_per_key(
        packed_df.join(canonical_ids_df, "doc_id", "left_semi"), ["doc_id"], ["text"]
    )
    return deduped_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def build_fingerprint_edges(
    fingerprints_df: DataFrame, radius: int, page_size: int
) -> DataFrame:
    """Build edges over a column of distinct fingerprints so that all within ``radius`` are connected."""
    materialized_df = materialize(fingerprints_df)
    orders = plan_bit_permutations(radius, materialized_df.count())
    entries_df = map_batches(
        materialized_df, partial(_compute_gray_ranks, orders), _ENTRIES_SCHEMA
    )
    sorted_df = entries_df.repartitionByRange("bit_order", "gray_rank")
    sorted_df = sorted_df.sortWithinPartitions("bit_order", "gray_rank")
    pages_df = materialize(
        map_batches(sorted_df, partial(_build_pages, orders, page_size), _PAGES_SCHEMA)
    )

    contents_df = pages_df.select("bit_order", "page", "fingerprints")
    queries_df = contents_df.toDF("bit_order", "other_page", "queries")
    pairs_df = lookup_join(
        _find_candidate_page_pairs(pages_df, radius),
        contents_df,
        ["bit_order", "page"],
        "inner",
    )
    pairs_df = lookup_join(pairs_df, queries_df, ["bit_order", "other_page"], "inner")
    searches_df = pairs_df.select("bit_order", "fingerprints", "queries").union(
        pages_df.select("bit_order", "fingerprints", "fingerprints")
    )
    edges_df = materialize(
        map_batches(
            searches_df, partial(_search_pages, orders, radius), _EDGES_SCHEMA
        ).distinct()
    )

    # Contracting bounded partitions of edges in memory saves distributed connected components iterations.
    partitioned_df = edges_df.repartitionByRange(
        edges_df.count() // EDGES_PER_TASK + 1, "left", "right"
    )
    return map_batches(partitioned_df, _contract_edges, _EDGES_SCHEMA)


@dataclass(frozen=True)
class BitPermutation:
    """A permutation of a fingerprint's blocks (bit ranges), with the key blocks first."""

    key: tuple[range, ...]
    rest: tuple[range, ...]

    @property
    def key_mask(self) -> int:
        """The bitmask that selects the key, the leading bits of a permuted fingerprint."""
        return (1 << 64) - (1 << sum(map(len, self.rest)))

    def arrange(self, fingerprints: np.ndarray) -> np.ndarray:
        """Permute the blocks of each fingerprint. Hamming distances are preserved."""

        def append_block(acc: np.ndarray, block: range) -> np.ndarray:
            bits = fingerprints.view(np.uint64) >> block.start & (1 << len(block)) - 1
            return acc << len(block) | bits

        return reduce(
            append_block, self.key + self.rest, np.zeros(len(fingerprints), np.uint64)
        )


def plan_bit_permutations(radius: int, num_fingerprints: int) -> list[BitPermutation]:
    """Return one permutation for each way to exclude ``radius`` bit blocks from the key.

    More blocks give longer keys but also more permutations, so this uses the fewest blocks that
    ``num_fingerprints`` allows. The choice only affects cost: any block count finds every pair.
    """
    key_bits = (num_fingerprints // FINGERPRINTS_PER_KEY).bit_length()
    num_blocks = next(
        n for n in range(radius + 1, 65) if 64 * (n - radius) >= n * key_bits
    )
    blocks = [
        range(*bounds)
        for bounds in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    return [
        BitPermutation(
            tuple(block for block in blocks if block not in non_key_blocks),
            non_key_blocks,
        )
        for non_key_blocks in combinations(blocks, radius)
    ]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected Gray code."""
    return reduce(
        lambda ranks, shift: ranks ^ ranks >> shift, (1, 2, 4, 8, 16, 32), codes
    )


def _find_candidate_page_pairs(pages_df: DataFrame, radius: int) -> DataFrame:
    """Self-join pages on their boundary keys, pruning pairs whose shared bits rule out a match."""
    left_df = pages_df.select(
        "bit_order", explode("end_keys"), "page", "shared_mask", "shared_bits"
    )
    right_df = left_df.toDF(
        "bit_order", "key", "other_page", "other_mask", "other_bits"
    )
    min_distance = expr(
        "bit_count((shared_bits ^ other_bits) & shared_mask & other_mask)"
    )
    pairs_df = left_df.withColumnRenamed("col", "key").join(
        right_df, ["bit_order", "key"]
    )
    candidates_df = pairs_df.filter(
        (col("page") < col("other_page")) & (min_distance <= radius)
    )
    return candidates_df.select("bit_order", "page", "other_page")


def _compute_gray_ranks(orders: list[BitPermutation], batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = batch[0].to_numpy()
        for order_id, order in enumerate(orders):
            # Flip the sign bit so the signed values sort in the same order as the unsigned ranks.
            ranks = (gray_rank(order.arrange(fingerprints)) ^ 1 << 63).view(np.int64)
            order_ids = np.full(len(ranks), order_id, np.int32)
            yield pa.record_batch(
                {
                    "bit_order": order_ids,
                    "gray_rank": ranks,
                    "fingerprint": fingerprints,
                }
            )


def _build_pages(
    orders: list[BitPermutation], page_size: int, batches: Batches
) -> Batches:
    for batch in batches:
        order_ids, ranks, fingerprints = (column.to_numpy() for column in batch.columns)
        page_offsets = {
            *range(0, len(batch), page_size),
            *np.flatnonzero(np.diff(order_ids)) + 1,
            len(batch),
        }
        pages = []
        for start, stop in pairwise(sorted(page_offsets)):
            order = orders[order_ids[start]]
            permuted = order.arrange(fingerprints[start:stop])
            and_bits = np.bitwise_and.reduce(permuted)
            or_bits = np.bitwise_or.reduce(permuted)
            pages.append(
                {
                    "bit_order": int(order_ids[start]),
                    "page": ranks[start],
                    "end_keys": np.unique(permuted[[0, -1]] & order.key_mask).view(
                        np.int64
                    ),
                    "shared_mask": (~(and_bits ^ or_bits)).view(np.int64),
                    "shared_bits": and_bits.view(np.int64),
                    "fingerprints": fingerprints[start:stop],
                }
            )
        yield pa.RecordBatch.from_pylist(pages)


def _search_pages(
    orders: list[BitPermutation], radius: int, batches: Batches
) -> Batches:
    for order_id, indexed_page, query_page in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        order = orders[order_id.as_py()]
        indexed, queries = indexed_page.values.to_numpy(), query_page.values.to_numpy()
        nodes, node_indices = np.unique(
            np.concatenate([queries, indexed]), return_inverse=True
        )
        index = GrayIndex(order.arrange(indexed))
        matches = index.search(order.arrange(queries), radius, order.key_mask)
        edges = (
            (node_indices[query], node_indices[len(queries) + neighbor])
            for query, neighbor in matches
        )
        left, right = compute_spanning_edges(len(nodes), edges)
        yield pa.record_batch({"left": nodes[left], "right": nodes[right]})


def _contract_edges(batches: Batches) -> Batches:
    endpoints = [np.stack([batch["left"], batch["right"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        left, right = compute_spanning_edges(
            len(nodes), [tuple(node_indices.reshape(2, -1))]
        )
        yield pa.record_batch({"left": nodes[left], "right": nodes[right]})
