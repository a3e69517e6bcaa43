"""Line-level deduplication with content-defined chunking, using only DataFrame functions.

A rolling hash over the line hashes assigns a value to each pair of adjacent lines. These pair
hashes alone determine the chunk boundaries. A text is split:

- at a pair whose hash has no earlier occurrence, since no duplicate chunk can span it. This aligns
  boundaries exactly with the ends of a repeated passage, however short it is (see Lu, Jin and Du,
  "Frequency Based Chunking for Data De-Duplication", 2010);
- between two pairs whose first occurrences (*origins*) are not consecutive. This gives every chunk
  an earlier counterpart to compare against, regardless of the lines surrounding either one;
- within a passage, before each local minimum of the hash. These boundaries depend only on nearby
  lines, so shifted or partially overlapping passages still share chunks.

In the last two cases the chunks overlap by the line the two pairs share, so every pair is covered.
A line long enough to count as a passage also forms its own chunk, keyed by its own hash.

Counting the pair hashes shuffles no text. Only the resulting candidate chunks are grouped by their
bytes. Both steps are aggregations, so even a very common passage costs only a few rows per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    inline_outer,
    lit,
    rtrim,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from vouchline.llm.expressions import let, position_range
from vouchline.operators.relational import lookup_join
from vouchline.sources.scratch import materialize

# Lines with at most this many words, such as headings, are only removed along with an adjacent line.
SHORT_LINE_WORDS = 50


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Remove chunks from each ``text`` that already occur earlier in the corpus.

    A chunk is two or more non-blank lines, or a single line of over ``SHORT_LINE_WORDS`` words.

    The corpus is ordered by ``doc_id``, nulls first. A line is only removed as part of a chunk with
    an earlier occurrence, so at least one copy of every line remains. Blank lines belong to the
    preceding line, and a chunk's trailing blank lines are ignored in comparisons. All rows and
    columns are returned. Texts without duplicates, including nulls, are unchanged, and fully
    duplicated texts become empty. Rows with the same id and text count as one document. Texts may
    have any length and other columns any name. Empty input produces empty output.
    """
    # Include the text hash in the document key, since ids may be null or duplicated.
    document_key = concat_ws(":", "doc_id", xxhash64("text")).alias("document")
    repeated_spans = _find_repeated_spans(docs.select("doc_id", document_key, "text"))
    candidate_chunks = materialize(
        repeated_spans.select(inline(_build_chunks_with_origins(col("joints"))))
        .groupBy("document")
        .agg(collect_set("chunk").alias("chunks"))
    )

    # Both joins reuse a single shuffle of the corpus, which requires them to read the same columns.
    # The text is therefore accessed through a lambda, which is opaque to column pruning.
    keyed_docs = docs.select(document_key, struct("*").alias("row")).repartition(
        "document"
    )
    text = let(col("row"), lambda row: row["text"])

    def attach_chunk_bytes(lines: Column) -> Column:
        def serialize_chunk(chunk: Column) -> Column:
            leading_lines = F.slice(lines, chunk[0] + 1, size(chunk) - 1)
            content = concat_ws(
                "\n", leading_lines, _strip_line_ending(lines[array_max(chunk)])
            ).cast("binary")
            return struct(chunk.alias("chunk"), content.alias("bytes"))

        return transform("chunks", serialize_chunk)

    def drop_duplicate_lines(lines: Column) -> Column:
        return _join_lines(
            lines, array_except(position_range(size(lines) - 1), "repeats")
        )

    first_occurrences = (
        keyed_docs.join(candidate_chunks, "document")
        .select(
            "row.doc_id",
            "document",
            inline_outer(let(_split_lines(text), attach_chunk_bytes)),
        )
        .groupBy("bytes")
        .agg(F.min(struct("doc_id", "document", "chunk")).alias("first"))
        .groupBy("first.document")
        .agg(collect_list("first.chunk").alias("kept"))
    )
    duplicate_lines = candidate_chunks.join(
        first_occurrences, "document", "left"
    ).selectExpr(
        "document", "flatten(array_except(chunks, coalesce(kept, array()))) AS repeats"
    )

    deduped_text = when(
        size("repeats") > 0, let(_split_lines(text), drop_duplicate_lines)
    )
    updated_row = let(
        col("row"), lambda row: row.withField("text", deduped_text.otherwise(text))
    )
    return keyed_docs.join(duplicate_lines, "document", "left").select(
        inline(array(updated_row))
    )


def _split_lines(text: Column | str) -> Column:
    """Split the text before each non-blank line, so only the first element can be blank."""
    return split(text, r"\n(?=[^\S\n]*+\S)")


def _strip_line_ending(line: Column) -> Column:
    """Strip the line terminator and any trailing blank lines."""
    return rtrim(substring_index(line, "\n", 1), lit("\r"))


def _join_lines(lines: Column, indices: Column) -> Column:
    return array_join(transform(indices, lambda i: lines[i]), "\n")


def _rolling_hashes(lines: Column) -> Column:
    """Hash each adjacent line pair: rotate the first line's hash one bit and XOR with the second's."""

    def hash_pair(hashes: Column, index: Column) -> Column:
        rotated = shiftleft(hashes[index], 1).bitwiseOR(
            shiftrightunsigned(hashes[index], 63)
        )
        return rotated.bitwiseXOR(xxhash64(_strip_line_ending(lines[index + 1])))

    return let(
        transform(lines, lambda line: when(line.rlike(r"\S"), xxhash64(line))),
        lambda hashes: transform(
            position_range(size(hashes) - 2), lambda i: hash_pair(hashes, i)
        ),
    )


def _build_line_spans(lines: Column) -> Column:
    """Build hashed spans for adjacent line pairs (``reach`` 1) and single long lines (``reach`` 0)."""

    def to_spans(hashes: Column, reach: int) -> Column:
        def build_span(hash_value: Column, index: Column) -> Column:
            return struct(
                lit(reach).alias("reach"), index.alias("line"), hash_value.alias("hash")
            )

        return transform(coalesce(hashes, array()), build_span)

    long_line_pattern = rf"^\s*+(?:\S++\s++){{{SHORT_LINE_WORDS}}}\S"
    long_line_hashes = transform(
        lines,
        lambda line: when(
            line.rlike(long_line_pattern), xxhash64(_strip_line_ending(line))
        ),
    )
    return concat(to_spans(_rolling_hashes(lines), 1), to_spans(long_line_hashes, 0))


def _find_repeated_spans(texts: DataFrame) -> DataFrame:
    """Collect each document's spans whose ``hash`` has an earlier ``origin``, sorted, as ``joints``."""
    exploded_spans = inline_outer(let(_split_lines("text"), _build_line_spans))
    spans = materialize(
        texts.select("doc_id", "document", exploded_spans).dropna(subset="hash")
    )
    join_keys = ["reach", "hash"]
    position = struct("doc_id", "document", "line")
    span_counts = spans.groupBy(join_keys).agg(
        F.min(position).alias("origin"), count("*").alias("count")
    )
    span = struct("reach", "line", "hash", "origin")
    return (
        lookup_join(spans, span_counts.filter("count > 1"), join_keys, "inner")
        .filter(position != col("origin"))
        .groupBy("document")
        .agg(sort_array(collect_set(span)).alias("joints"))
    )


def _build_chunks_with_origins(spans: Column) -> Column:
    """Group repeated spans into chunks, listing each and its origin by ``document`` and line numbers."""

    def continues_previous(index: Column) -> Column:
        current = get(spans, index)
        previous = get(spans, index - 1)
        return (
            (previous.reach == 1)
            & (current.line == previous.line + 1)
            & (current.origin.line == previous.origin.line + 1)
            & (current.origin.document == previous.origin.document)
        ).eqNullSafe(True)

    def is_chunk_boundary(index: Column) -> Column:
        prev_hash, curr_hash, next_hash = (
            get(spans, index + offset).hash for offset in (-1, 0, 1)
        )
        return ~continues_previous(index) | (
            continues_previous(index + 1)
            & (curr_hash < prev_hash)
            & (curr_hash < next_hash)
        )

    def build_chunk_and_origin(start: Column, stop: Column) -> Column:
        def build_chunk(document: Column, first_line: Column) -> Column:
            chunk = sequence(
                first_line, first_line + (stop - start) * spans[start].reach
            )
            return struct(document.alias("document"), chunk.alias("chunk"))

        line = spans[start].line
        origin = spans[start].origin
        return array(
            build_chunk(col("document"), line),
            build_chunk(origin.document, origin.line),
        )

    def split_at_boundaries(boundaries: Column) -> Column:
        indices = position_range(size(boundaries) - 2)
        return flatten(
            transform(
                indices,
                lambda i: build_chunk_and_origin(boundaries[i], boundaries[i + 1]),
            )
        )

    return let(
        F.filter(position_range(size(spans)), is_chunk_boundary), split_at_boundaries
    )
