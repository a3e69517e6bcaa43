"""Tests that decontamination detects benchmark leaks at any offset and retains clean documents."""

import re
from itertools import product
from math import ceil, log1p
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
)
from tests.support.rows import create_df, collect_rows, collect_values
from vouchline.llm import decontamination
from vouchline.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    plan_window_sizes,
    with_simhash,
)
from vouchline.llm.queries import find_benchmark_leaks, read_benchmark, read_documents
from vouchline.sources.scratch import materialize

BENCHMARK_ITEMS = {
    length: prose(("item", length), length) for length in (4, 14, 20, 37, 59, 300)
}


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows).coalesce(1)


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def build_shingles(words: list[str]) -> set[str]:
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def reference_similarity(item_words: list[str], doc_words: list[str]) -> float:
    return sum(map(len, build_shingles(item_words) & build_shingles(doc_words))) / sum(
        map(len, build_shingles(item_words))
    )


def test_simhash_computes_bitwise_majority(spark):
    rng = Random(0)
    windows = [[rng.getrandbits(64) for _ in range(size)] for size in range(1, 64)]
    rows = [(i, list(map(signed, window))) for i, window in enumerate(windows)]
    expected_hashes = [
        signed(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(h >> bit & 1 for h in w) > len(w)
            )
        )
        for w in windows
    ]
    for max_size in (1, 21, 39, 63):
        windows_df = create_df(spark, "number int, window array<long>", rows[:max_size])
        assert (
            collect_rows(with_simhash(windows_df, max_size))
            == [*enumerate(expected_hashes)][:max_size]
        )


@pytest.mark.parametrize("radius", [3, 7])
def test_block_index_finds_all_fingerprints_within_radius(spark, radius):
    rng = Random(radius)
    item_fingerprint = rng.getrandbits(64)
    masks = [sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(500)]
    fingerprints = [(5, signed(item_fingerprint ^ mask)) for mask in masks]
    neighbours = create_df(spark, "window_words int, fingerprint long", fingerprints)
    probes = decontamination._with_block_keys(neighbours)
    schema = "item int, item_words int, offset int, window_words int, fingerprint long"
    windows = create_df(spark, schema, [(0, 5, 0, 5, signed(item_fingerprint))])
    index = decontamination._build_block_index(
        windows, decontamination._bit_flip_masks(radius // 4)
    )
    assert set(
        collect_rows(probes.join(index, "key"), "window_words", "fingerprint")
    ) == set(fingerprints)


def test_window_fits_in_seven_eighths_of_item_at_any_offset():
    for length in range(1, 85):
        [size] = plan_window_sizes([length])
        assert size.window_words % 2 == 1 and size.window_words <= 63
        assert size.window_words + size.stride - 1 <= length - length // 8


@pytest.mark.parametrize("max_broadcast_rows", [2_000_000, 12_000])
def test_detects_leaks_at_every_offset(spark, written_plans, max_broadcast_rows):
    cases = [(length, offset) for length in BENCHMARK_ITEMS for offset in range(24)]
    rows = [
        (
            n,
            f'{prose(n, offset)} "{BENCHMARK_ITEMS[length].upper()}",\n{prose(-n, offset % 3)}',
        )
        for n, (length, offset) in enumerate(cases)
    ]
    benchmark = create_benchmark_df(
        spark,
        [*BENCHMARK_ITEMS.items(), *BENCHMARK_ITEMS.items(), (1, None), (2, "?!")],
    )
    docs = documents(spark, rows + rows[:3] + EDGE_CASE_ROWS)
    leaks = materialize(
        find_leaks(docs, benchmark, max_broadcast_rows=max_broadcast_rows)
    )
    assert collect_rows(leaks) == [
        (n, length, 1.0, offset) for n, (length, offset) in enumerate(cases)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_matches_small_edits_but_not_fragments_or_reordered_words(spark):
    words = BENCHMARK_ITEMS[59].split()
    variants = [
        [*words[:30], "changed", *words[31:]],
        [*words[:10], "two", "more", *words[10:]],
        words[3:],
        words[:35],
        words[::-1],
    ]
    docs = documents(
        spark, [(doc_id, " ".join(variant)) for doc_id, variant in enumerate(variants)]
    )
    leaks = find_leaks(docs, create_benchmark_df(spark, list(BENCHMARK_ITEMS.items())))
    expected = [
        (n, pytest.approx(reference_similarity(words, variants[n]), abs=0.003))
        for n in range(3)
    ]
    assert collect_rows(leaks, "doc_id", "similarity") == expected


def test_recall_on_edited_copies_against_brute_force(spark):
    rng = Random(0)
    items = {
        length: prose(("edited", length), length).split() for length in range(15, 75)
    }
    rows, similarities = [], {}
    for doc_id, item_id in enumerate([*items] * 30):
        edited = list(items[item_id])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(edited))
            inserted = prose(rng.random(), rng.randint(0, 1))
            edited[pos : pos + rng.randint(0, 2)] = inserted.split()
        rows.append(
            (
                doc_id,
                " ".join([prose(doc_id, rng.randrange(20)), *edited, prose("", 9)]),
            )
        )
        similarities[doc_id, item_id] = reference_similarity(items[item_id], edited)
    benchmark = create_benchmark_df(
        spark, [(item_id, " ".join(words)) for item_id, words in items.items()]
    )
    actual = set(
        collect_rows(find_leaks(documents(spark, rows), benchmark), "doc_id", "item_id")
    )
    # Weights are rounded up, which may move a similarity across the threshold.
    expected = {
        pair for pair, similarity in similarities.items() if similarity >= 0.803
    }
    assert len(expected) > 700 and len(actual & expected) >= 0.995 * len(expected)
    assert min(similarities[pair] for pair in actual) >= 0.797


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_detects_all_phrase_edits_that_meet_threshold(spark, threshold):
    def total_weight(shingles: set[str]) -> int:
        return sum(ceil(len(shingle) * log1p(len(items))) for shingle in shingles)

    rng = Random(0)
    items = {
        length: prose(("phrase", length), length).split() for length in range(15, 100)
    }
    rows, expected = [], []
    for item_id, size in product(items, range(3, 11)):
        for num_removed, num_inserted in ((0, size), (size, size), (size, 0)):
            doc_id, edited = len(rows), list(items[item_id])
            pos = rng.randrange(len(edited) // 3, 2 * len(edited) // 3)
            edited[pos : pos + num_removed] = prose(
                ("new", doc_id), num_inserted
            ).split()
            rows.append(
                (doc_id, " ".join([prose(doc_id, doc_id % 20), *edited, prose("", 9)]))
            )
            item_shingles = build_shingles(items[item_id])
            if (
                similarity := total_weight(item_shingles & build_shingles(edited))
                / total_weight(item_shingles)
            ) >= threshold:
                expected.append((doc_id, item_id, similarity, doc_id % 20))
    benchmark = create_benchmark_df(
        spark, [(item_id, " ".join(words)) for item_id, words in items.items()]
    )
    actual = collect_rows(
        find_leaks(documents(spark, rows), benchmark, threshold=threshold)
    )
    assert len(actual) == len(expected) > 1000
    assert actual == expected


def test_matches_across_long_insertion_but_not_across_rows(spark):
    words = BENCHMARK_ITEMS[59].split()
    head = " ".join(words[:30])
    tail = " ".join(words[30:])
    rows = [
        (1, f"{prose(1, 7)} {head} {prose('between', 500)} {tail}"),
        (2, f"{head} {prose('between', 500)} {BENCHMARK_ITEMS[59]}"),
        (3, head),
        (3, tail),
    ]
    leaks = find_leaks(
        documents(spark, rows),
        create_benchmark_df(spark, list(BENCHMARK_ITEMS.items())),
    )
    assert collect_rows(leaks, "doc_id", "item_id", "first_word") == [
        (1, 59, 7),
        (2, 59, 530),
    ]


def test_ignores_boilerplate_shared_by_all_items(spark):
    instructions = prose("instructions", 70)
    items = [(item_id, f"{instructions} {prose(item_id, 8)}") for item_id in range(20)]
    unrelated = f"{instructions} {prose('own', 8)}"
    rows = [(1, unrelated), (2, items[7][1]), (None, items[8][1]), (3, None)]
    clean_docs = drop_contaminated(
        documents(spark, rows), create_benchmark_df(spark, items)
    ).cache()
    assert collect_values(clean_docs, "doc_id") == [1, 3]
    assert_extra_columns_preserved(clean_docs)


def test_dropping_few_leaks_does_not_shuffle_text(spark, written_plans):
    docs = materialize(
        documents(spark, [(1, BENCHMARK_ITEMS[20]), (2, prose("clean", 30))])
    )
    clean_docs = materialize(
        drop_contaminated(docs, create_benchmark_df(spark, [(1, BENCHMARK_ITEMS[20])]))
    )
    assert collect_values(clean_docs, "doc_id") == [2]
    assert "hashpartitioning" not in written_plans[-1]


def test_handles_empty_input(spark):
    assert find_leaks(
        documents(spark, []), create_benchmark_df(spark, [(1, "an item")])
    ).isEmpty()
    assert find_leaks(
        documents(spark, [(1, "a text")]), create_benchmark_df(spark, [])
    ).isEmpty()


def test_detects_leaks_in_sample_corpus(spark, medium_dir):
    items = collect_rows(read_benchmark(spark, medium_dir), "item_id", "text")
    docs = collect_rows(read_documents(spark, medium_dir), "doc_id", "text")
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert (
        expected
        and collect_rows(find_benchmark_leaks(spark, medium_dir), "doc_id", "item_id")
        == expected
    )
