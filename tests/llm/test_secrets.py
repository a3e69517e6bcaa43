"""Secret scans. Every credential in this file is made up for the test."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support.rows import collect_rows
from vouchline.llm.calibration import (
    LogisticCalibration,
    find_recall_threshold,
    sigmoid,
)
from vouchline.llm.char_cnn import CharCNN, encode
from vouchline.llm.queries import read_documents, detect_secret_spans
from vouchline.llm.secret_examples import (
    generate_synthetic_lines,
    build_synthetic_findings,
)
from vouchline.llm.secret_patterns import HIGH_CONFIDENCE_KINDS, find_secret_candidates
from vouchline.llm.secret_scan import list_findings, scan_secrets, train_secret_model

ASSIGNMENT_PATTERN = (
    r"(?ai)(password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
TEXT_FRAGMENTS = [
    *"token ſecret API_key = AKIA QW3RT7 0123456789abcdef 🙂".split(),
    ": ",
    '"',
    "\n",
]


def find_high_confidence_spans(text: str) -> list[tuple]:
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(build_synthetic_findings(spark))


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_high_confidence_patterns_match_reference(text):
    (findings,) = find_secret_candidates([text.encode()])
    actual = [
        finding[:3] for finding in findings if finding.kind in HIGH_CONFIDENCE_KINDS
    ]
    assert actual == find_high_confidence_spans(text)


def test_gradients_match_finite_differences():
    inputs, _ = encode([("key = ", "Zx81Qp0", " and"), ("see ", "handbook", "")])
    labels = np.array([1, 0])
    network = CharCNN(
        *(weights.astype(float) for weights in CharCNN.fit(inputs, labels, steps=1))
    )

    def loss() -> float:
        margins = network.margins(
            [("key = ", "Zx81Qp0", " and"), ("see ", "handbook", "")]
        )
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    for weights, gradient in zip(network, network.gradients(inputs, labels)):
        max_index = np.abs(gradient).argmax()
        base_loss = loss()
        weights.flat[max_index] += 1e-7
        assert (loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_calibration_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    calibration = LogisticCalibration.fit(
        margins, rng.random(20_000) < sigmoid(3 * margins - 1)
    )
    assert calibration == pytest.approx((3, -1), abs=0.15)


def test_recall_threshold_accounts_for_positive_sample_size():
    assert find_recall_threshold(np.arange(1, 200) / 200, 0.99) == 2 / 200
    assert find_recall_threshold(np.arange(1, 50) / 50, 0.99) == 0


def test_recall_and_false_positive_rate_on_unseen_lines(model):
    examples = list(generate_synthetic_lines(2000, seed=99))
    spans = model.spans([line.encode() for line, *_ in examples])
    detected = [
        bool(line_spans)
        for (*_, is_secret), line_spans in zip(examples, spans)
        if is_secret
    ]
    false_positives = [
        any(kind not in HIGH_CONFIDENCE_KINDS for kind, *_ in line_spans)
        for (*_, is_secret), line_spans in zip(examples, spans)
        if not is_secret
    ]
    assert np.mean(detected) >= 0.98 and np.mean(false_positives) <= 0.03


def test_classifies_by_context_and_keeps_high_confidence_findings(spark, model):
    value = "q7Zr2LmX9vB4nT1kWc8YpD3sHf6JgA0e"
    texts = [
        f"Authorization: Bearer {value}",
        f'<img src="data:image/png;base64,{value}">',
        "🙂 redis://admin:Tr0ub4dXq9Lw@cache.example",
        "pwd = ${DB_PASSWORD}",
        'token = "' + "5f" * 20 + '"',
        "commit " + "0123456789abcdef" * 2,
    ]
    scanned = scan_secrets(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS, (None, None)]), model
    )
    spans = [
        (n, [(s["kind"], s["start"], s["end"]) for s in doc_spans])
        for n, doc_spans in scanned.collect()
    ]
    assert len(spans) == len(texts) + len(EDGE_CASE_ROWS) + 1
    assert {doc_id: doc_spans for doc_id, doc_spans in spans if doc_spans} == {
        0: [("opaque", 22, 54)],
        2: [("url", 16, 28)],
        4: [("assign", 0, 49), ("hex", 9, 49)],
        5: [("hex", 7, 39)],
    }


def test_lists_findings_for_labelling(spark):
    findings = list_findings(
        documents(spark, [(1, "the author: Someone, 2020"), (2, None)])
    )
    assert collect_rows(findings) == [
        (1, "named", 12, 19, "the author: ", "Someone", ", 2020")
    ]


def test_empty_input_scans_to_empty_result_and_fails_training(spark, model):
    assert scan_secrets(documents(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="too few"):
        train_secret_model(build_synthetic_findings(spark, lines=10).limit(0))


def test_detects_secrets_in_sample_corpus(spark, medium_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = find_high_confidence_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_KINDS
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    docs = collect_rows(read_documents(spark, medium_dir), "doc_id", "text")
    expected = [build_expected_row(*row) for row in docs]
    assert collect_rows(detect_secret_spans(spark, medium_dir)) == expected
