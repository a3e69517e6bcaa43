"""Test the string kernel against a reference, and the classifier on unseen and obfuscated text."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
)
from tests.support.rows import create_df, collect_rows, collect_values
from vouchline.llm.queries import read_labels, compute_toxicity_scores
from vouchline.llm.string_kernel import DECAY, NystromMap, encode_words
from vouchline.llm.toxicity import drop_toxic, fit_svm, score_toxicity, train_toxicity

# The insults and their surrounding sentences are synthetic test data.
INSULTS = ("dimwit", "blockhead", "numskull", "buffoon")


def make_sentence(seed: object, word: str = "") -> str:
    return f"{prose(seed, 5)} {word} {prose((seed, 'end'), 4)}."


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, toxic int", rows).coalesce(1)


def reference_kernel(left_word: str, right_word: str) -> float:
    def compute_subsequence_weights(word: str) -> Counter:
        weights = Counter()
        for (i, a), (_, b), (k, c) in combinations(enumerate(f"^{word}$"), 3):
            weights[a, b, c] += DECAY ** (k - i - 2)
        return weights

    left = compute_subsequence_weights(left_word)
    right = compute_subsequence_weights(right_word)
    dot_product = sum(weight * right[key] for key, weight in left.items())
    return dot_product / math.hypot(*left.values()) / math.hypot(*right.values())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_sentence(n, INSULTS[n // 5 % 4] if n % 5 == 0 else ""))
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)]
    labels += [(None, 1), (9001, 1), (9002, 1), (1, None)]
    return train_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        create_labels_df(spark, labels + labels[:9]),
    )


def test_kernel_and_nystrom_approximation_match_reference():
    landmarks = "dimwit banana a".split()
    words = "dimmwit dmwt bandana aaaaaaa z a".split()
    nystrom = NystromMap(encode_words(landmarks)[0])
    encoded = encode_words(words)[0]
    exact = np.array(
        [[reference_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    assert nystrom.kernel(encoded) == pytest.approx(exact, abs=1e-5)
    assert nystrom(encoded) @ nystrom(encode_words(landmarks)[0]).T == pytest.approx(
        exact, abs=1e-5
    )
    weights = np.array([1.0, -2.0, 0.5])
    kernel_sum = nystrom.as_kernel_sum(weights)
    assert kernel_sum(encoded) == pytest.approx(nystrom(encoded) @ weights, abs=1e-5)


def test_encode_words_normalizes_separators_and_letter_spacing():
    words, offsets = encode_words(
        ["D.i.m-w*i​t", "", "so d i m w i t,ok", "1 2", "x", "y" * 45]
    )
    assert words[0] == words[2] and offsets.tolist() == [0, 1, 1, 4, 4, 5, 8]
    assert [len(word) for word in words.to_pylist()] == [6, 2, 6, 2, 1, 20, 20, 5]


def test_svm_maximizes_margin():
    features = np.array([[0.0], [1.0], [3.0], [9.0]])
    labels = np.array([-1.0, -1, 1, 1])
    weights, bias = fit_svm(features, labels, np.full(4, 1e6))
    assert (weights[0], bias) == pytest.approx((1, -2), abs=0.01)


def test_flags_obfuscated_insults_without_false_positives(spark, model):
    obfuscated = [
        "DIMWIT",
        "d.i.m.w.i.t",
        "b u f f o o n",
        "blockkhead",
        "nummskuull",
        "buf4foon",
    ]
    rows = [(i, make_sentence("new", word)) for i, word in enumerate(obfuscated)]
    rows += [(100 + i, make_sentence(("clean", i))) for i in range(50)]
    scored = collect_rows(
        score_toxicity(documents(spark, [*rows, *EDGE_CASE_ROWS, (None, "")]), model)
    )
    assert len(scored) == len(rows) + len(EDGE_CASE_ROWS) + 1
    assert [doc_id for doc_id, _, predicted in scored if predicted] == list(
        range(len(obfuscated))
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    assert [score for doc_id, score, _ in scored if doc_id in range(9001, 9005)] == [
        0
    ] * 4


def test_drops_toxic_documents(spark, model):
    rows = [(1, make_sentence(1, "dimwit")), (2, make_sentence(2)), (3, None)]
    filtered_df = drop_toxic(documents(spark, rows), model)
    assert collect_values(filtered_df, "doc_id") == [2, 3]
    assert_extra_columns_preserved(filtered_df)


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, marks):
    docs_df = documents(spark, [(1, "you dimwit")])
    untrained_model = train_toxicity(docs_df, create_labels_df(spark, marks))
    assert collect_values(score_toxicity(docs_df, untrained_model), "predicted") == [0]
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_classifies_held_out_documents(spark, medium_dir):
    labeled_df = compute_toxicity_scores(spark, medium_dir).join(
        read_labels(spark, medium_dir), "doc_id"
    )
    confusion = Counter(
        collect_rows(labeled_df.filter("held_out"), "toxic", "predicted")
    )
    assert (
        confusion[1, 1] >= 4 * (confusion[1, 0] + confusion[0, 1])
        and confusion[1, 1] > 0
    )
