"""Tests for text quality metrics and the ordering and results of the rule cascade."""

import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, documents, lines, prose
from tests.support.rows import collect_rows
from vouchline.llm.quality import (
    QUALITY_RULES,
    TextMetrics,
    QualityRule,
    apply_rules,
    greedy_rule_order,
    order_rules,
)
from vouchline.llm.queries import evaluate_document_quality, read_documents, read_labels

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic low-quality texts, keyed by the first rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 19),
    "repeated_passages": f"{prose(1, 20)} {prose(2, 50)} {prose(1, 20)}",
    "repeated_lines": "\n".join(
        line for unique_line in lines(1, 10) for line in (unique_line, "Share", "Like")
    ),
    "repeated_word": " buy ".join(prose(1, 30).split()),
    "stutter": " ".join(f"{word} {word}" for word in prose(1, 15).split()),
    "symbols": "## ".join(prose(1, 30).split()),
    "word_length": " ".join(prose(seed, 4).replace(" ", "") for seed in range(30)),
    "few_letters": " ".join(map(str, range(1000, 1030))),
    "shouting": prose(1, 30).upper(),
    "teasers": " ...\n".join(lines(1, 6)),
}


def reference_counts(text: str | None) -> tuple[int, ...]:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    nonblank_lines = [
        line for line in text.split("\n") if re.search(word_pattern, line)
    ]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_starts = [
        i for i, window in enumerate(windows) if window_counts[window] > 1
    ]
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from(["a ", "a ", "a ", "é\n", "\n", "#\x1c ", " \r"]), max_size=80
    )
)
def test_counts_match_reference(fragments):
    metrics = TextMetrics("".join(fragments).encode())
    counts = tuple(getattr(metrics, name) for name in COUNT_COLUMNS)
    assert counts == reference_counts("".join(fragments))


def test_rules_reject_low_quality_text_and_keep_prose(spark):
    rows = [
        *enumerate(
            [*LOW_QUALITY_TEXTS.values(), prose(1, 20), "\n".join(lines(1, 30))]
        ),
        (None, None),
    ]
    results = collect_rows(
        apply_rules(documents(spark, rows), QUALITY_RULES),
        "doc_id",
        "rejected_by",
        "kept",
    )
    assert [row[1] for row in results] == ["too_short", *LOW_QUALITY_TEXTS, None, None]
    assert all(kept == (rule is None) for _, rule, kept in results)


def test_edge_case_counts_match_reference_and_results_ignore_rule_order(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(LOW_QUALITY_TEXTS.values())]
    docs = documents(spark, rows)
    results = collect_rows(
        apply_rules(docs, order_rules(docs), COUNT_COLUMNS),
        "doc_id",
        *COUNT_COLUMNS,
        "kept",
    )
    assert [row[:-1] for row in results] == [
        (n, *reference_counts(t)) for n, t in sorted(rows)
    ]
    assert results == collect_rows(
        apply_rules(docs, QUALITY_RULES[::-1], COUNT_COLUMNS),
        "doc_id",
        *COUNT_COLUMNS,
        "kept",
    )


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        QualityRule("empty", lambda m: not m.text),
        QualityRule("needs words", lambda m: 1 / m.n_words > 1),
    ]
    assert collect_rows(
        apply_rules(documents(spark, [(1, "")]), rules), "rejected_by"
    ) == [("empty",)]


def test_orders_rules_by_measured_cost_and_rejection_rate(spark):
    rules = [
        QualityRule("never", lambda m: False),
        QualityRule("slow", lambda m: sum(range(300_000)) and len(m.text) > 2),
        QualityRule("quick", lambda m: len(m.text) <= 2),
    ]
    docs = documents(spark, [(doc_id, "x" * (doc_id % 8)) for doc_id in range(40)])
    assert [rule.name for rule in order_rules(docs, rules)] == [
        "quick",
        "slow",
        "never",
    ]


@pytest.mark.parametrize(
    ("costs", "order"), [((1, 2, 3), [0, 2, 1]), ((90, 90, 1), [2, 0, 1])]
)
def test_orders_redundant_rule_last(costs, order):
    assert (
        greedy_rule_order({(True, True, False): 50, (False, False, True): 5}, costs)
        == order
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        order_rules(docs) == list(QUALITY_RULES)
        and apply_rules(docs, QUALITY_RULES).isEmpty()
    )


def test_rules_agree_with_quality_labels(spark, medium_dir):
    results = evaluate_document_quality(spark, medium_dir).join(
        read_documents(spark, medium_dir), "doc_id"
    )
    labelled = results.join(read_labels(spark, medium_dir), "doc_id")
    rows = collect_rows(
        labelled, "text", "quality", "kept", "base_failed", *COUNT_COLUMNS
    )
    assert all(row[4:] == reference_counts(row[0]) for row in rows)
    assert all(row[3] == (row[4] < 20 or 100 * row[8] > 30 * row[4]) for row in rows)
    confusion_matrix = Counter(
        (quality, kept) for _, quality, kept, failed, *_ in rows if not failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
