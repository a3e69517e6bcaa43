"""License notice detection using sliding-window MinHash LSH and native DataFrame functions.

Templates are split into short *segments* of shingles, and documents into windows that overlap
enough for any segment to fit entirely within one. A notice that retains most of its template's
shingles contains an intact segment, whose Jaccard similarity to that window has a known lower
bound. The LSH bands are chosen so that such a pair collides with high probability. Each candidate
template is then verified against the passage around the window using exact shingle overlap.

The corpus is never shuffled; only the candidate passages are.
"""

import math
from random import Random
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    transform,
    xxhash64,
)

from vouchline.llm.expressions import (
    split_for_broadcast,
    extract_passage,
    position_range,
    word_shingles,
    split_words,
)
from vouchline.llm.license_notices import NOTICES
from vouchline.operators.relational import lookup_join, union_all
from vouchline.sources.scratch import materialize

# Notices can be as short as three words, so shingles and windows are short as well.
SHINGLE_WORDS = 2
SEGMENT_SHINGLES = 3
WINDOW_SHINGLES = 6


class BandingConfig(NamedTuple):
    """LSH banding parameters: ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int

    def collision_probability(self, jaccard: float) -> float:
        """Return the probability that two sets with this similarity collide in at least one band."""
        return 1 - (1 - jaccard**self.rows) ** self.bands


def plan_bands(
    jaccard: float, probability: float, max_hashes: int = 128
) -> BandingConfig:
    """Choose the most selective banding within ``max_hashes`` that meets the collision probability.

    Falls back to single-row bands if none fits, even though that exceeds ``max_hashes``.
    """
    configs = [
        BandingConfig(
            math.ceil(math.log1p(-probability) / math.log1p(-(jaccard**rows))), rows
        )
        for rows in range(1, 9)
    ]
    return [
        config
        for config in configs
        if config.rows == 1 or config.bands * config.rows <= max_hashes
    ][-1]


def get_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in notice templates, with ``license`` and ``text`` columns."""
    license_ids, texts = map(list, zip(*NOTICES))
    notices = inline(arrays_zip(lit(license_ids), lit(texts)))
    return spark.range(1, numPartitions=1).select(notices).toDF("license", "text")


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    threshold: float = 0.8,
    probability: float = 0.999,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``license`` where the document contains a matching notice.

    ``containment`` is the fraction of the template's shingles found in the best passage, and is at
    least ``threshold``. ``first_word`` is the start of that passage, with ties going to the
    earliest. A match is dropped if a higher-scoring one overlaps it, e.g. version 2 of a license
    matching a version 3 notice. Case, punctuation and whitespace are ignored. Each intact segment
    makes its notice a candidate with at least the given ``probability``.

    Documents and templates with fewer than two words never match. Duplicate rows do not affect the
    result, and null ids are treated as a single id. If the template band index exceeds
    ``max_broadcast_rows``, the corpus is scanned in multiple passes. Texts are never truncated,
    extra columns are ignored, and empty input returns no rows.
    """
    tokenized = templates.select(
        "license", split_words("text").alias("words")
    ).distinct()
    templates_with_ids = materialize(
        tokenized.withColumn("template", monotonically_increasing_id())
    )
    segments = _split_template_segments(templates_with_ids)
    min_segment_size = segments.select(F.min(size(array_distinct("window")))).first()[0]
    banding = plan_bands(
        (min_segment_size or SEGMENT_SHINGLES) / WINDOW_SHINGLES, probability
    )

    probes = _with_band_keys(_build_document_windows(docs), banding)
    max_segments = max(max_broadcast_rows // banding.bands, 1)
    passages = union_all(
        materialize(
            _find_candidate_passages(probes, _with_band_keys(chunk, banding), threshold)
        )
        for chunk in split_for_broadcast(segments, ["template", "start"], max_segments)
    )

    template_shingles = templates_with_ids.select(
        "template", "license", _distinct_shingles("words").alias("shingles")
    )
    overlap_size = size(array_intersect("shingles", _distinct_shingles("passage")))
    scores = lookup_join(passages, template_shingles, "template", "inner").withColumn(
        "containment", overlap_size / size("shingles")
    )
    return _select_best_matches(scores.filter(col("containment") >= threshold))


def _distinct_shingles(words_col: str) -> Column:
    return array_distinct(word_shingles(col(words_col), SHINGLE_WORDS))


def _with_shingle_hashes(df: DataFrame) -> DataFrame:
    """Add a ``hashes`` column with the hash of each shingle of ``words``, in text order."""

    def hash_shingle(start: Column) -> Column:
        return xxhash64(
            *(get("words", start + offset) for offset in range(SHINGLE_WORDS))
        )

    starts = position_range(size("words") - SHINGLE_WORDS)
    return df.withColumn("hashes", transform(starts, hash_shingle))


def _build_document_windows(docs: DataFrame) -> DataFrame:
    hashed_docs = _with_shingle_hashes(
        docs.select("doc_id", split_words("text").alias("words"))
    )
    starts = position_range(size("hashes") - 1, WINDOW_SHINGLES - SEGMENT_SHINGLES + 1)
    window = F.slice("hashes", col("start") + 1, WINDOW_SHINGLES)
    return hashed_docs.withColumn("start", explode(starts)).withColumn("window", window)


def _split_template_segments(templates: DataFrame) -> DataFrame:
    """Split templates into segments. The last overlaps the previous one if needed to be full length."""
    starts = position_range(size("hashes") - 1, SEGMENT_SHINGLES)
    start = greatest(least("cut", size("hashes") - SEGMENT_SHINGLES), lit(0))
    return (
        _with_shingle_hashes(templates)
        .withColumn("cut", explode(starts))
        .select(
            "template",
            size("words").alias("template_words"),
            start.alias("start"),
            F.slice("hashes", start + 1, SEGMENT_SHINGLES).alias("window"),
        )
    )


def _with_band_keys(windows: DataFrame, banding: BandingConfig) -> DataFrame:
    """Emit one row per LSH band of each ``window``, with the band's hash as the join ``key``."""
    rng = Random(0)
    member_cols = {
        f"member_{slot}": expr(f"coalesce(get(window, {slot}), get(window, 0), 0L)")
        for slot in range(WINDOW_SHINGLES)
    }

    def build_minhash_sql(row_seed: int) -> str:
        return f"least({', '.join(f'xxhash64({name} ^ band ^ {row_seed}L)' for name in member_cols)})"

    signature = [
        expr(build_minhash_sql(rng.getrandbits(63))) for _ in range(banding.rows)
    ]
    band_seeds = explode(lit([rng.getrandbits(63) for _ in range(banding.bands)]))
    banded = windows.withColumns(member_cols).withColumn("band", band_seeds)
    return banded.select(*windows.columns, xxhash64(*signature).alias("key"))


def _find_candidate_passages(
    probes: DataFrame, banded_segments: DataFrame, threshold: float
) -> DataFrame:
    """Extract the passage around each window that shares a band key with a segment and contains it."""
    index = banded_segments.withColumnsRenamed({"start": "offset", "window": "segment"})
    hits = probes.join(broadcast(index), "key").filter(
        "size(array_except(segment, window)) = 0"
    )
    first_word = expr("int(start + array_position(window, segment[0]) - 1 - offset)")
    passage = extract_passage("words", first_word, col("template_words"), threshold)
    return hits.select(
        *("doc_id", "template", "template_words"),
        first_word.alias("first_word"),
        passage["words"].alias("passage"),
    ).distinct()


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match per document and license, unless a higher-scoring license overlaps it."""
    match = expr(
        "struct(license, containment, first_word, first_word + template_words AS end)"
    )
    ranking_key = expr("struct(containment, template_words, -first_word)")
    best_matches = matches.groupBy("doc_id", "license").agg(
        max_by(match, ranking_key).alias("match")
    )
    overlap_filter_sql = """inline(filter(matches, own -> NOT exists(matches, other ->
        other.containment > own.containment
        AND other.first_word < own.end AND own.first_word < other.end
    )))"""
    return (
        best_matches.groupBy("doc_id")
        .agg(collect_list("match").alias("matches"))
        .selectExpr("doc_id", overlap_filter_sql)
        .selectExpr(
            "doc_id", "license", "containment", "greatest(first_word, 0) AS first_word"
        )
    )
