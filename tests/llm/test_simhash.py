"""Test SimHash grouping and the Gray-order index against brute-force pairwise comparison."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
)
from tests.support.rows import create_df, collect_rows
from vouchline.llm import gray_index
from vouchline.llm.queries import find_near_duplicate_groups, read_documents
from vouchline.llm.simhash import (
    plan_bit_permutations,
    drop_near_duplicates,
    gray_rank,
    group_near_duplicates,
    build_fingerprint_edges,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_groups(rows) -> list[tuple]:
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if (hashes[a] ^ hashes[b]).bit_count() <= 4
    ]
    group_ids = reference_components(hashes, edges)
    return sorted((doc_id, hashes[doc_id], group_ids[doc_id]) for doc_id, _ in rows)


def generate_clustered_fingerprints() -> list[int]:
    """Generate fingerprint chains with steps of up to six bits, a third around one centre."""
    rng, fingerprints = Random(7), [0, 2**64 - 1]
    for i in range(900):
        origin = rng.choice(
            [fingerprints[1], rng.choice(fingerprints), rng.getrandbits(64)]
        )
        fingerprints.append(
            origin ^ sum(1 << bit for bit in rng.sample(range(64), i % 7))
        )
    return sorted(set(fingerprints))


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    ordered = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("size", [1, 2, 5, 700])
def test_index_search_returns_exact_pairs_within_radius(monkeypatch, size):
    monkeypatch.setattr(gray_index, "_PATHS_AT_ONCE", 100)
    hashes = np.array(generate_clustered_fingerprints(), np.uint64)
    indexed = hashes[np.argsort(gray_rank(hashes))][:size]
    batches = gray_index.GrayIndex(indexed).search(hashes, 4)
    pairs = [pair for batch in batches for pair in zip(*batch)]
    assert sorted(pairs) == list(
        zip(*np.nonzero(np.bitwise_count(hashes[:, None] ^ indexed) <= 4))
    )


@pytest.mark.parametrize(
    ("size", "order_count"), [(10**5, 5), (10**8, 15), (5 * 10**10, 70)]
)
def test_similar_fingerprints_share_key_at_any_corpus_size(size, order_count):
    rng = Random(0)
    permutations = plan_bit_permutations(4, size)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(5000)
    ]
    permuted = [perm.arrange(np.array(flip_masks, np.uint64)) for perm in permutations]
    flipped_key_bits = [
        bits & perm.key_mask for bits, perm in zip(permuted, permutations)
    ]
    assert len(permutations) == order_count and (np.bitwise_count(permuted) == 4).all()
    assert not np.all(flipped_key_bits, axis=0).any()


@pytest.mark.parametrize(
    ("radius", "page_size"), [(4, 16), (4, 4096), (2, 50), (0, 50)]
)
def test_edges_match_brute_force_components_across_pages(spark, radius, page_size):
    unsigned = generate_clustered_fingerprints()
    signed = np.array(unsigned, np.uint64).view(np.int64).tolist()
    edges_df = build_fingerprint_edges(
        create_df(spark, "print long", list(zip(signed))), radius, page_size
    )
    edges = [(left % 2**64, right % 2**64) for left, right in collect_rows(edges_df)]
    all_edges = [
        (a, b) for a in unsigned for b in unsigned if (a ^ b).bit_count() <= radius
    ]
    assert reference_components(unsigned, edges) == reference_components(
        unsigned, all_edges
    )
    assert len(edges) < len(unsigned)


def test_groups_near_duplicates_and_edge_case_rows(spark):
    words = prose("original", 600).split()
    near_duplicates = [(i, " ".join(words[: 600 - 4 * i]).title()) for i in range(40)]
    rows = near_duplicates + [(100 + i, prose(i, i)) for i in range(8)] + EDGE_CASE_ROWS
    groups = collect_rows(group_near_duplicates(documents(spark, rows)))
    expected = reference_groups(rows)
    assert [
        (doc_id, simhash % 2**64, group_id) for doc_id, simhash, group_id in groups
    ] == expected
    assert len({simhash for _, simhash, group_id in expected if group_id == 0}) > 5


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (None, "a b"),
        (None, "alone"),
        (5, "A B"),
        *[(4, "a  b")] * 2,
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*rows, (7, "second"), (7, "first")])
    ).cache()
    assert collect_rows(deduped_df, "doc_id", "text") == [
        (4, "a  b"),
        (7, "first"),
        (8, None),
    ]
    assert_extra_columns_preserved(deduped_df)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_groups_match_reference(spark, small_dir):
    expected = reference_groups(
        collect_rows(read_documents(spark, small_dir), "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{simhash:016x}", group_id) for doc_id, simhash, group_id in expected
    ]
    assert collect_rows(find_near_duplicate_groups(spark, small_dir)) == expected_hex
