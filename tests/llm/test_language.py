"""Tests for language identification against a reference implementation and held-out documents."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import count, expr

from tests.llm.support import EDGE_CASE_ROWS, SYLLABLES, documents, prose
from tests.support.rows import create_df, collect_rows
from vouchline.llm import language
from vouchline.llm.queries import predict_document_languages, read_documents

PROFILE_SIZE = 60
LABELLED_ROWS = [
    (lang, prose(seed, 80, lang)) for lang in SYLLABLES for seed in range(4)
]


def reference_profile(texts: list[str]) -> list[str]:
    letters = "".join(c if c.isalpha() else " " for c in " ".join(texts).lower())
    padded = [f" {word} " for word in re.findall(r"[^ ]+", letters)]
    ngram_counts = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:PROFILE_SIZE]


def nearest(text: str | None) -> tuple[str, float]:
    doc_profile = reference_profile([text or ""])
    if not doc_profile:
        return "und", 0.0

    def distance(lang: str) -> int:
        lang_profile = reference_profile(
            [text for label, text in LABELLED_ROWS if label == lang]
        )
        return sum(
            abs(lang_profile.index(g) - rank) if g in lang_profile else PROFILE_SIZE
            for rank, g in enumerate(doc_profile)
        )

    best_lang = min(sorted(SYLLABLES), key=distance)
    return best_lang, pytest.approx(
        1 - distance(best_lang) / (PROFILE_SIZE * len(doc_profile))
    )


def train_profiles(spark, rows) -> language.LanguageProfiles:
    return language.train_language_profiles(
        create_df(spark, "lang string, text string", rows).coalesce(2), PROFILE_SIZE
    )


def test_predictions_and_scores_match_reference(spark):
    profiles = train_profiles(
        spark, [*LABELLED_ROWS, (None, "zzz zzz"), ("xx", None), ("yy", "123")]
    )
    rows = [
        (doc_id, prose("new", 15, lang)) for doc_id, lang in enumerate(SYLLABLES)
    ] + EDGE_CASE_ROWS
    predictions = collect_rows(
        language.identify_languages(documents(spark, rows), profiles)
    )
    assert predictions == [(doc_id, *nearest(text)) for doc_id, text in sorted(rows)]
    assert [row[1] for row in predictions[1:4]] == list(SYLLABLES)


def test_ngram_counts_are_independent_of_block_size(monkeypatch):
    expected = language.count_ngrams(prose(1, 300, "fr"))
    monkeypatch.setattr(language, "_BLOCK_CHARS", 7)
    assert list(map(list, language.count_ngrams(prose(1, 300, "fr")))) == list(
        map(list, expected)
    )


def test_breaks_ties_alphabetically_and_keeps_null_ids(spark):
    profiles = train_profiles(spark, [("b", "same words"), ("a", "same words")])
    predictions = language.identify_languages(
        documents(spark, [(None, "same words")]), profiles
    )
    assert collect_rows(predictions) == [(None, "a", 1.0)]


def test_handles_empty_input(spark):
    profiles = train_profiles(spark, [])
    assert profiles.nearest("words") == ("und", 0.0)
    assert language.identify_languages(documents(spark, []), profiles).isEmpty()


def test_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = predict_document_languages(spark, medium_dir).join(
        read_documents(spark, medium_dir), "doc_id"
    )
    aggregations = expr("count_if(lang = lang_pred)"), count("*")
    correct, total = predictions.filter("held_out").agg(*aggregations).first()
    assert total > 200 and correct >= 0.98 * total
