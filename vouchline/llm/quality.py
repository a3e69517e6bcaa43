"""Document quality rules, applied as a short-circuit cascade.

A document is rejected by the first rule it fails, so metrics needed only by later rules are never
computed. The cheapest rule order depends on the corpus, so each rule's cost and selectivity are
estimated on a sample. The order affects the runtime and which rule is reported as the rejection
reason, but never whether a document is kept.
"""

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from operator import eq
from time import thread_time_ns

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull

from vouchline.llm.arrays import to_code_points, is_letter
from vouchline.llm.tasks import decoded, map_texts

WINDOW_WORDS = 8

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_SYMBOL_BYTES = b"#*$%&|<>"
_TRAILING_ELLIPSIS_PATTERN = re.compile(r"(?:\.\.\.|…)[ \t\r]*$".encode(), re.MULTILINE)


class TextMetrics:
    """Lazily computed metrics for a single text.

    Words are split on ASCII whitespace, and lines on line feeds.
    """

    def __init__(self, text: bytes) -> None:
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """The whitespace-separated words."""
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def characters(self) -> str:
        """The decoded text."""
        return decoded(self.text)

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in all words."""
        return len(self.characters) - self._count_of(_WHITESPACE_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbols typical of markup or noise."""
        return self._count_of(_SYMBOL_BYTES)

    @cached_property
    def n_letters(self) -> int:
        """The number of letters in any script."""
        return np.count_nonzero(is_letter().take(to_code_points(self.characters)))

    @cached_property
    def n_capital_words(self) -> int:
        """The number of words whose ASCII letters are all uppercase."""
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_top_word(self) -> int:
        """The number of occurrences of the most frequent word."""
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def n_echoed_words(self) -> int:
        """The number of words identical to the preceding word."""
        return sum(map(eq, self.words, islice(self.words, 1, None)))

    @cached_property
    def n_cut_lines(self) -> int:
        """The number of lines ending in an ellipsis, typical of truncated previews."""
        return len(_TRAILING_ELLIPSIS_PATTERN.findall(self.text))

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a repeated 8-gram, including its first occurrence."""
        ngrams = zip(
            *(islice(self.words, offset, None) for offset in range(WINDOW_WORDS))
        )
        hashes = np.fromiter(map(hash, ngrams), np.int64)
        sorted_hashes = np.sort(hashes)
        duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(duplicate_hashes):
            return 0
        first_seen = {}
        is_repeated = np.zeros(len(hashes), bool)
        for start in np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist():
            first_start = first_seen.setdefault(
                tuple(self.words[start : start + WINDOW_WORDS]), start
            )
            if first_start != start:
                is_repeated[first_start] = is_repeated[start] = True
        gaps = np.diff(np.flatnonzero(is_repeated), append=self.n_words)
        return int(np.minimum(gaps, WINDOW_WORDS).sum())

    def _count_of(self, ascii_characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, ascii_characters))


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that returns true for texts to reject. It must handle any input text."""

    name: str
    rejects: Callable[[TextMetrics], bool]


MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

QUALITY_RULES = (
    QualityRule("too_short", lambda m: m.n_words < MIN_WORDS),
    QualityRule(
        "repeated_passages",
        lambda m: 100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words,
    ),
    QualityRule("repeated_lines", lambda m: m.n_dup_lines > 0.4 * len(m.lines)),
    QualityRule("repeated_word", lambda m: m.n_top_word > 0.3 * m.n_words),
    QualityRule("stutter", lambda m: m.n_echoed_words > 0.3 * m.n_words),
    QualityRule("symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    QualityRule(
        "word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 12 * m.n_words
    ),
    QualityRule("few_letters", lambda m: m.n_letters < 0.5 * m.word_chars),
    QualityRule("shouting", lambda m: m.n_capital_words > 0.5 * m.n_words),
    QualityRule("teasers", lambda m: m.n_cut_lines > max(0.3 * len(m.lines), 1)),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    sample_rows: int = 2000,
) -> list[QualityRule]:
    """Profile the rules on about ``sample_rows`` documents and order them by rejections per unit cost.

    Each rule is timed independently on the executors. Only the totals for each combination of rule
    outcomes are collected to the driver. Empty input leaves the order unchanged.
    """

    def profile_rules(texts: list[bytes]) -> pa.Array:
        outcome_type = pa.struct({"rejects": pa.bool_(), "cost": pa.int64()})
        outcomes = [[_time_rule(rule, text) for rule in rules] for text in texts]
        return pa.array(outcomes, pa.list_(outcome_type))

    sample = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    outcomes = map_texts(
        "text", profile_rules, "array<struct<rejects: boolean, cost: long>>"
    )
    rule_times = array(*(F.sum(col("outcomes.cost")[i]) for i in range(len(rules))))
    totals = (
        sample.select(outcomes.alias("outcomes"))
        .groupBy(col("outcomes.rejects").alias("verdicts"))
        .agg(F.count("*").alias("documents"), rule_times.alias("times"))
        .collect()
    )
    outcome_counts = {tuple(row.verdicts): row.documents for row in totals}
    costs = [1 + sum(row.times[i] for row in totals) for i in range(len(rules))]
    return [rules[i] for i in greedy_rule_order(outcome_counts, costs)]


def greedy_rule_order(
    outcome_counts: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Return rule indices in greedy order, given document counts per combination of rule outcomes.

    Each step picks the rule with the most rejections per unit cost among the documents that passed
    all earlier rules, so redundant rules sort last. Ties are broken in favor of the cheaper rule.
    """
    passing_counts, remaining, order = dict(outcome_counts), list(range(len(costs))), []

    def score_rule(rule_index: int) -> tuple[float, float]:
        n_rejected = sum(
            count for outcomes, count in passing_counts.items() if outcomes[rule_index]
        )
        return n_rejected / costs[rule_index], -costs[rule_index]

    while remaining:
        best = max(remaining, key=score_rule)
        remaining.remove(best)
        order.append(best)
        passing_counts = {
            outcomes: count
            for outcomes, count in passing_counts.items()
            if not outcomes[best]
        }
    return order


def apply_rules(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``kept`` and ``rejected_by``, the name of the first rule the text fails.

    ``report`` lists :class:`TextMetrics` counts to include as extra columns for every document. A
    null text has no words. Duplicate rows and null ids are preserved. No shuffle is required. Texts
    are never truncated, other columns are ignored, and empty input produces no rows.
    """
    arrow_type = pa.struct(
        {"rejected_by": pa.string(), **dict.fromkeys(report, pa.int64())}
    )

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        rejected_by = next((rule.name for rule in rules if rule.rejects(metrics)), None)
        return rejected_by, *(getattr(metrics, name) for name in report)

    schema = ", ".join(["rejected_by string", *(f"{name} long" for name in report)])
    result = map_texts(
        "text", lambda texts: pa.array(map(evaluate_text, texts), arrow_type), schema
    )
    evaluated = docs.select("doc_id", result.alias("verdict"))
    return evaluated.select(
        "doc_id", isnull("verdict.rejected_by").alias("kept"), "verdict.*"
    )


def _time_rule(rule: QualityRule, text: bytes) -> tuple[bool, int]:
    start_ns = thread_time_ns()
    is_rejected = bool(rule.rejects(TextMetrics(text)))
    return is_rejected, thread_time_ns() - start_ns
