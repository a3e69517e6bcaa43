"""Language identification using rank-order n-gram profiles.

A profile lists a text's most frequent character n-grams in descending order of frequency. A
document is assigned the language whose profile has the smallest out-of-place distance: the sum of
the differences between each n-gram's rank in the document and its rank in that language (Cavnar and
Trenkle, "N-Gram-Based Text Categorization", 1994).
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from vouchline.llm.arrays import to_code_points, is_letter
from vouchline.llm.tasks import (
    Batches,
    decoded,
    map_batches,
    map_texts,
    iter_text_slices,
)

UNDETERMINED = "und"

# An n-gram of one to three code points is packed into one integer, using 21 bits per code point.
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_BLOCK_CHARS = 1 << 20
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """The ranked n-grams of each language.

    Attributes:
        languages: The languages, in alphabetical order.
        grams: The sorted union of n-grams across all profiles.
        ranks: Each n-gram's rank in each language, or -1 if it is missing from that profile.
        size: The maximum number of n-grams per profile, also the penalty for a missing n-gram.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / max_distance``."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        row_idx = np.searchsorted(self.grams, profile).clip(max=len(self.grams) - 1)
        ranks = self.ranks[row_idx]
        in_language = (self.grams[row_idx] == profile)[:, None] & (ranks >= 0)
        out_of_place = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(in_language, out_of_place, self.size).sum(axis=0)
        best_idx = distances.argmin()
        return self.languages[best_idx], 1 - distances[best_idx] / (
            self.size * len(profile)
        )


def train_language_profiles(
    labelled_docs: DataFrame, size: int = 1000
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams in ``text`` for each ``lang``.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram length, then code point order. Only the profiles are
    collected to the driver.
    """
    texts = labelled_docs.filter(col("lang").isNotNull()).select("lang", "text")
    partial_counts = map_batches(
        texts, _count_ngrams_by_language, "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_ngrams = counts.withColumn("rank", rank).filter(col("rank") <= size).toArrow()

    languages, col_idx = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    ngrams, row_idx = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
    ranks[row_idx, col_idx] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for every row, in one scan.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if ``profiles``
    is empty. Ties between languages are broken alphabetically. Duplicate rows and null ids are
    preserved. Texts are never truncated, extra columns are ignored, and empty input returns no
    rows.
    """

    def predict(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [profiles.nearest(decoded(text)) for text in texts], _PREDICTION_TYPE
        )

    prediction = map_texts("text", predict, "lang_pred string, score double")
    return docs.select("doc_id", prediction.alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def count_ngrams(text: str) -> NgramCounts:
    """Count the character n-grams of a text's lowercased words, each padded with a space on both sides.

    A word is a run of letters. Returns the sorted distinct n-grams and their counts.
    """
    points = to_code_points(f" {text.lower()}  ")
    starts = range(0, len(points) - 2, _BLOCK_CHARS)
    block_counts = [
        _count_block_ngrams(points[start : start + _BLOCK_CHARS + 2])
        for start in starts
    ]
    return block_counts[0] if len(block_counts) == 1 else _merge_counts(block_counts)


def _count_block_ngrams(points: np.ndarray) -> NgramCounts:
    """Count the n-grams that start before the last two code points."""
    letter_mask = is_letter().take(points)
    symbols = np.where(letter_mask, points, _SPACE_CODE_POINT).astype(np.int64)
    unigrams = symbols[:-2]
    bigrams = unigrams << _CODE_POINT_BITS | symbols[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | symbols[2:]
    first_is_letter = letter_mask[:-2]
    second_is_letter = letter_mask[1:-1]
    ngrams = np.concatenate(
        [
            unigrams[first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            trigrams[second_is_letter],
        ]
    )
    return np.unique(ngrams, return_counts=True)


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    grouped = pa.table({"gram": ngrams, "count": counts}).group_by(
        "gram", use_threads=False
    )
    merged = grouped.aggregate([("count", "sum")]).sort_by("gram")
    return merged["gram"].to_numpy(), merged["count_sum"].to_numpy()


def _count_ngrams_by_language(batches: Batches) -> Batches:
    for batch in batches:
        counts_by_language = defaultdict(list)
        for row_slice, texts in iter_text_slices(batch["text"]):
            texts_by_language = defaultdict(list)
            for language, text in zip(batch["lang"][row_slice].to_pylist(), texts):
                texts_by_language[language].append(text)
            for language, language_texts in texts_by_language.items():
                counts_by_language[language].append(
                    count_ngrams(decoded(b" ".join(language_texts)))
                )
        for language, partial_counts in counts_by_language.items():
            ngrams, counts = _merge_counts(partial_counts)
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "gram": ngrams, "count": counts})
