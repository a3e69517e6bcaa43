"""Detect benchmark contamination in a corpus with sliding-window SimHash, using DataFrame functions.

1. Items are bucketed by length. Each bucket has a window nearly as long as its shortest item, and a
   stride such that any span covering seven eighths of an item contains a full document window.
   Items are fingerprinted at every offset, so a copy is detected at any start position, and an
   edited copy has several windows that may remain within the Hamming radius.
2. Fingerprints are split into four blocks. If two differ in at most ``r`` bits, some block differs
   in at most ``r // 4``. Each item block is therefore indexed with all variants within that
   distance, and an equi-join finds every pair within the radius (Norouzi, Punjani and Fleet, "Fast
   Search in Hamming Space with Multi-Index Hashing", 2012).
3. Each candidate passage is verified against the full item using exact weighted shingles.
4. Edits can push every window outside the radius, or extend a copy beyond its passage. Prefix
   filtering covers these cases: an item's *anchors* are just enough of its rarest shingles that the
   rest cannot reach the threshold. Any text that reaches the threshold must contain an anchor, and
   any text with an anchor is scored in full against the item (Chaudhuri, Ganti and Kaushik, "A
   Primitive Operator for Similarity Joins in Data Cleaning", 2006). Windows locate a match; anchors
   prevent false negatives.

The corpus is never shuffled; only candidate passages and shingles shared with items are.
"""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    log1p,
    max_by,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from vouchline.llm.expressions import (
    split_for_broadcast,
    extract_passage,
    position_range,
    word_shingles,
    split_words,
)
from vouchline.operators.relational import lookup_join, union_all
from vouchline.sources.scratch import materialize

NUM_BLOCKS = 4
BLOCK_BITS = 64 // NUM_BLOCKS

# Items with at least this many words all use the largest window size, 63 words.
LONG_ITEM_WORDS = 84

# The JVM does not JIT-compile methods over 8 KB. A one-row generator makes Spark start a new method.
_VOTES_PER_METHOD = 21

# SQL expressions grouped by the place value of their bits in the vote count.
TermsByWeight = dict[int, list[str]]


class WindowConfig(NamedTuple):
    """Sliding-window settings for the item length bucket that starts at ``shortest_item`` words."""

    shortest_item: int
    window_words: int
    stride: int


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = 7,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) where the document contains the benchmark item.

    ``similarity`` is the weighted fraction of the item's shingles present in the text; every text
    that reaches ``threshold`` is returned. ``first_word`` is the position of the first matching
    shingle in the earliest candidate passage that contains all matching shingles, or otherwise in
    the full text. Case, punctuation and whitespace are ignored. Longer and rarer shingles have
    higher weights, so boilerplate shared by many items contributes little. An item shorter than a
    shingle must appear in full.

    Texts and items without words never match. Duplicate rows do not affect the result, and null ids
    are treated as a single id. If the benchmark index exceeds ``max_broadcast_rows``, it is split
    into batches with one corpus scan each. A ``radius`` of 3 fits 17 times as many items per batch.
    Texts are never truncated, extra columns are ignored, and empty input returns no rows.
    """
    tokenized = benchmark.select(
        "item_id", split_words("text").alias("words")
    ).distinct()
    tokenized = tokenized.select("*", F.size("words").alias("item_words")).filter(
        "item_words > 0"
    )
    items = materialize(tokenized.withColumn("item", monotonically_increasing_id()))
    length_counts = dict(
        items.groupBy(least("item_words", lit(LONG_ITEM_WORDS))).count().collect()
    )
    sizes = plan_window_sizes(length_counts or [LONG_ITEM_WORDS])

    flip_masks = _bit_flip_masks(radius // NUM_BLOCKS)
    max_windows = max(max_broadcast_rows // (NUM_BLOCKS * len(flip_masks)), 1)
    probes = _with_block_keys(_build_document_windows(docs, sizes))
    passages = union_all(
        materialize(
            _find_candidate_passages(
                probes, _build_block_index(batch, flip_masks), radius, threshold
            )
        )
        for batch in split_for_broadcast(
            _build_item_windows(items, sizes), ["item", "offset"], max_windows
        )
    )

    weights = materialize(
        _compute_shingle_weights(items, sum(length_counts.values()), shingle_words)
    )
    shared_shingles = _find_shared_shingles(
        docs, weights, shingle_words, max_broadcast_rows
    )
    passage_scores = _score_passages(passages, weights, shingle_words).withColumn(
        "at_hit", lit(True)
    )
    text_scores = _score_full_texts(shared_shingles, weights, threshold).withColumn(
        "at_hit", lit(False)
    )
    scores = union_all([passage_scores.select(*text_scores.columns), text_scores])
    best_position = max_by(
        "first_word", expr("struct(similarity, at_hit, -first_word)")
    )
    return (
        scores.filter(col("similarity") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), best_position.alias("first_word"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns.

    Rows with the same ``doc_id``, including null, are kept or dropped together. The leaked ids are
    materialized first, so Spark knows their size and shuffles the corpus only if they are too large
    to broadcast.
    """
    leaked_ids = materialize(
        find_leaks(docs, benchmark, **kwargs).select("doc_id").distinct()
    )
    packed_docs = docs.select("doc_id", struct("*").alias("row"))
    return lookup_join(
        packed_docs, leaked_ids, "doc_id", "left_anti", nulls_match=True
    ).select("row.*")


def plan_window_sizes(item_lengths: Iterable[int]) -> list[WindowConfig]:
    """Bucket item lengths within a factor of 1.5, using odd window sizes to make SimHash ties rare."""
    sizes = []
    for length in sorted(item_lengths):
        if not sizes or length >= 1.5 * sizes[-1].shortest_item:
            window_words = (length - length // 4 - 1) | 1
            sizes.append(
                WindowConfig(
                    length, window_words, stride=(length - window_words) // 2 + 1
                )
            )
    return sizes


def with_simhash(windows: DataFrame, max_window_words: int) -> DataFrame:
    """Replace the ``window`` hash array with ``fingerprint``, the bits set in over half its hashes.

    All 64 bit positions are counted in parallel by a tree of bitwise full adders. The window is
    padded to ``2**n - 1`` votes with alternating zeros and ones, so the most significant bit of the
    count is the majority vote.
    """
    passthrough_cols = [name for name in windows.columns if name != "window"]
    votes = [
        (
            f"coalesce(get(window, {i}), {-(i % 2)}L)"
            if i < max_window_words
            else f"{-(i % 2)}L"
        )
        for i in range(2 ** max_window_words.bit_length() - 1)
    ]
    terms = {1: []}
    for batch_start in range(0, len(votes), _VOTES_PER_METHOD):
        terms[1] += votes[batch_start : batch_start + _VOTES_PER_METHOD]
        windows, terms = _apply_full_adders(
            windows, [*passthrough_cols, "window"], terms
        )
        windows = windows.withColumn("boundary", explode(lit([0]))).drop("boundary")
    return windows.selectExpr(
        *passthrough_cols, f"{terms[max(terms)][0]} AS fingerprint"
    )


def _apply_full_adders(
    df: DataFrame, passthrough_cols: list[str], terms: TermsByWeight
) -> tuple[DataFrame, TermsByWeight]:
    """Repeatedly reduce three terms of equal weight to a sum and a carry of twice the weight."""
    while any(len(exprs) >= 3 for exprs in terms.values()):
        aliased_exprs = []
        reduced_terms = defaultdict(list)
        for weight, exprs in terms.items():
            names = [f"votes_{weight}_{i}" for i in range(len(exprs))]
            aliased_exprs += [f"{term} AS {name}" for term, name in zip(exprs, names)]
            while len(names) >= 3:
                a, b, c, *names = names
                reduced_terms[weight].append(f"{a} ^ {b} ^ {c}")
                reduced_terms[2 * weight].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
            reduced_terms[weight] += names
        df, terms = df.selectExpr(*passthrough_cols, *aliased_exprs), reduced_terms
    return df, terms


def _build_document_windows(docs: DataFrame, sizes: list[WindowConfig]) -> DataFrame:
    hashed_docs = _with_word_hashes(
        docs.select("doc_id", split_words("text").alias("words"))
    )
    docs_with_sizes = hashed_docs.select(
        "*", inline(array(*map(_window_config_literal, sizes)))
    )
    return _fingerprint_windows(docs_with_sizes, col("stride"), sizes)


def _build_item_windows(items: DataFrame, sizes: list[WindowConfig]) -> DataFrame:
    def select_window_size(fallback: Column, size: WindowConfig) -> Column:
        is_long_enough = col("item_words") >= size.shortest_item
        return when(is_long_enough, size.window_words).otherwise(fallback)

    items_with_sizes = _with_word_hashes(items).withColumn(
        "window_words", reduce(select_window_size, sizes, lit(1))
    )
    windows = _fingerprint_windows(items_with_sizes, lit(1), sizes).withColumnRenamed(
        "start", "offset"
    )
    return windows.select("item", "item_words", "offset", "window_words", "fingerprint")


def _window_config_literal(size: WindowConfig) -> Column:
    return expr(f"struct({size.window_words} AS window_words, {size.stride} AS stride)")


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))


def _fingerprint_windows(
    df: DataFrame, stride: Column, sizes: list[WindowConfig]
) -> DataFrame:
    """Compute the SimHash of each sliding window over its distinct words.

    Without deduplication, all windows that repeat a common word would have similar fingerprints.
    """
    starts = explode(position_range(F.size("hashes") - col("window_words"), stride))
    window = expr("array_distinct(slice(hashes, start + 1, window_words))")
    windows = df.withColumn("start", starts).withColumn("window", window)
    return with_simhash(windows.drop("hashes", "stride"), sizes[-1].window_words)


def _with_block_keys(windows: DataFrame) -> DataFrame:
    """Explode windows by block, packing window size, block index and block bits into a join ``key``."""
    block_value = (
        f"shiftrightunsigned(fingerprint, block * {BLOCK_BITS}) & {2**BLOCK_BITS - 1}"
    )
    join_key = expr(
        f"shiftleft(window_words * {NUM_BLOCKS} + block, {BLOCK_BITS}) | ({block_value})"
    )
    return windows.withColumn(
        "block", explode(lit(list(range(NUM_BLOCKS))))
    ).withColumn("key", join_key)


def _bit_flip_masks(max_flips: int) -> list[int]:
    """Return all XOR masks that flip at most ``max_flips`` bits of a block."""
    bit_combinations = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _build_block_index(item_windows: DataFrame, flip_masks: list[int]) -> DataFrame:
    variants = _with_block_keys(item_windows).withColumn(
        "flip", explode(lit(flip_masks))
    )
    return variants.selectExpr(
        "key ^ flip AS key",
        "fingerprint AS item_fingerprint",
        "item",
        "item_words",
        "offset",
    )


def _find_candidate_passages(
    probes: DataFrame, index: DataFrame, radius: int, threshold: float
) -> DataFrame:
    within_radius = expr("bit_count(fingerprint ^ item_fingerprint)") <= radius
    passage = extract_passage(
        "words", expr("start - offset"), col("item_words"), threshold
    )
    candidates = (
        probes.join(broadcast(index), "key")
        .filter(within_radius)
        .withColumn("passage", passage)
    )
    return candidates.select("doc_id", "item", "item_words", "passage.*").distinct()


def _build_shingles(shingle_words: int) -> Column:
    return word_shingles(col("words"), least("item_words", lit(shingle_words)))


def _compute_shingle_weights(
    items: DataFrame, item_count: int, shingle_words: int
) -> DataFrame:
    """Compute each shingle's ``weight`` and the per-item ``total``, as integers so sums are exact."""
    shingle = explode(array_distinct(_build_shingles(shingle_words))).alias("shingle")
    shingles = items.select("item", "item_id", shingle)
    idf = log1p(item_count / col("count"))
    weighted = lookup_join(
        shingles, shingles.groupBy("shingle").count(), "shingle", "inner"
    ).select(
        *shingles.columns, "count", ceil(F.length("shingle") * idf).alias("weight")
    )
    return weighted.withColumn("total", expr("sum(weight) OVER (PARTITION BY item)"))


def _score_passages(
    passages: DataFrame, weights: DataFrame, shingle_words: int
) -> DataFrame:
    shingles = passages.select(
        *("doc_id", "item", "start"),
        xxhash64("words").alias("digest"),
        posexplode(_build_shingles(shingle_words)).alias("position", "shingle"),
    )
    passage_keys = "doc_id", "item", "item_id", "start", "digest", "total"
    return (
        lookup_join(shingles, weights, ["item", "shingle"], "inner")
        .groupBy(*passage_keys, "shingle", "weight")
        .agg(F.min("position").alias("position"))
        .groupBy(*passage_keys)
        .agg(
            expr("sum(weight) / total AS similarity"),
            expr("start + min(position) AS first_word"),
        )
    )


def _find_shared_shingles(
    docs: DataFrame, weights: DataFrame, shingle_words: int, max_broadcast_rows: int
) -> DataFrame:
    """Return each text's shingles that also occur in a benchmark item, with their first ``position``."""

    def hash_shingle(words: Column, position: Column | int) -> Column:
        return xxhash64(
            *(get(words, position + offset) for offset in range(shingle_words))
        )

    shingle_keys = weights.select(
        hash_shingle(split("shingle", " "), 0).alias("key")
    ).distinct()
    # Include the text hash in the document key, since doc_id may be null or duplicated.
    document_key = concat_ws(":", "doc_id", xxhash64("text")).alias("document")
    probes = (
        docs.select("doc_id", document_key, split_words("text").alias("words"))
        .withColumn(
            "position", explode(position_range(F.size("words") - shingle_words))
        )
        .withColumn("key", hash_shingle(col("words"), col("position")))
    )
    shingle = array_join(F.slice("words", col("position") + 1, shingle_words), " ")
    return union_all(
        materialize(
            probes.join(broadcast(batch), "key")
            .groupBy("doc_id", "document", shingle.alias("shingle"))
            .agg(F.min("position").alias("position"))
        )
        for batch in split_for_broadcast(shingle_keys, ["key"], max_broadcast_rows)
    )


def _select_anchor_shingles(weights: DataFrame, threshold: float) -> DataFrame:
    """Select just enough of each item's rarest shingles that the rest cannot reach ``threshold``."""
    cumulative_weight = expr(
        "sum(weight) OVER (PARTITION BY item ORDER BY count DESC, weight, shingle)"
    )
    cumulative_shares = weights.withColumn("share", cumulative_weight / col("total"))
    return cumulative_shares.filter(col("share") >= threshold).select("item", "shingle")


def _score_full_texts(
    shared_shingles: DataFrame, weights: DataFrame, threshold: float
) -> DataFrame:
    """Score each full text against the items for which it contains an anchor shingle."""
    anchor_matches = lookup_join(
        shared_shingles, _select_anchor_shingles(weights, threshold), "shingle", "inner"
    )
    candidate_shingles = lookup_join(
        anchor_matches.select("document", "item").distinct(), weights, "item", "inner"
    )
    return (
        candidate_shingles.join(shared_shingles, ["document", "shingle"])
        .groupBy("doc_id", "document", "item", "item_id", "total")
        .agg(
            expr("sum(weight) / total AS similarity"),
            F.min("position").alias("first_word"),
        )
        .select("doc_id", "item_id", "similarity", "first_word")
    )
