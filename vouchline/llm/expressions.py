"""Shared helpers for operators implemented with native DataFrame functions only."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
)

from vouchline.operators.sequences import with_row_number
from vouchline.sources.scratch import materialize


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so lambdas don't recompute it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words. Null text returns an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def position_range(last: Column, step: Column | int = 1) -> Column:
    """Return positions from 0 to ``last`` inclusive by ``step``, or null if ``last`` is negative."""
    return when(last >= 0, sequence(lit(0), last, lit(step)))


def word_shingles(words: Column, size: Column | int) -> Column:
    """Return space-joined shingles of ``size`` words, or null if there are too few words."""

    def build_shingles(tokens: Column) -> Column:
        starts = position_range(F.size(tokens) - size)
        return transform(
            starts, lambda start: array_join(F.slice(tokens, start + 1, size), " ")
        )

    return let(words, build_shingles)


def extract_passage(
    words: Column | str, start: Column, length: Column, threshold: float
) -> Column:
    """Extract ``length`` words from ``start``, padded on both sides to allow for inserted words.

    Returns a struct with the padded passage's ``start`` and ``words``.
    """
    padding = ceil(length * (1 - threshold)).cast("int")
    passage_start = greatest(start - padding, lit(0))
    passage_words = F.slice(
        words, passage_start + 1, start + length + padding - passage_start
    )
    return struct(passage_start.alias("start"), passage_words.alias("words"))


def split_for_broadcast(
    df: DataFrame, sort_cols: Sequence[str], max_rows: int
) -> Iterator[DataFrame]:
    """Split a DataFrame into one or more chunks, each small enough to broadcast."""
    materialized = materialize(df)
    row_count = materialized.count()
    if row_count <= max_rows:
        yield materialized
        return
    numbered = materialize(with_row_number(materialized, [], sort_cols, "_row"))
    for start in range(1, row_count + 1, max_rows):
        yield numbered.filter(col("_row").between(start, start + max_rows - 1)).drop(
            "_row"
        )
