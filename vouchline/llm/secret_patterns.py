"""Secret detection regexes: high-confidence matches are always reported, others are model candidates."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vouchline.llm.char_cnn import AFTER_CHARS, BEFORE_CHARS
from vouchline.llm.tasks import decoded


class Finding(NamedTuple):
    """A matched span (code point offsets, end exclusive) with its value and surrounding context."""

    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str

    @property
    def in_context(self) -> tuple[str, str, str]:
        """The ``(before, value, after)`` tuple used as model input."""
        return self.before, self.value, self.after


class SecretPattern(NamedTuple):
    """A regex for one kind of finding. It must define a ``value`` group and work in Python and RE2.

    High-confidence (``certain``) patterns report the span of the full match. Other patterns report
    only the span of the value.
    """

    kind: str
    expression: str
    certain: bool
    min_chars: int = 1

    def find(self, text: str) -> Iterator[Finding]:
        """Yield leftmost non-overlapping matches, skipping values shorter than ``min_chars``."""
        for match in re.finditer(self.expression, text, re.ASCII):
            start, end = match.span("value")
            if end - start >= self.min_chars:
                before = text[max(start - BEFORE_CHARS, 0) : start]
                after = text[end : end + AFTER_CHARS]
                span = match.span() if self.certain else (start, end)
                yield Finding(self.kind, *span, before, match["value"], after)


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""

PATTERNS = (
    SecretPattern(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}(?P<value>[A-Za-z0-9+/_.=-]+)",
        certain=True,
        min_chars=8,
    ),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]{12,})", certain=True),
    SecretPattern("hex", r"(?P<value>[0-9a-f]{32,})", certain=True),
    SecretPattern(
        "named",
        r"(?i:pass|pwd|secret|token|key|credential|auth)\w{0,12}"
        rf"""{_ASSIGNMENT_PATTERN}(?P<value>[^\s"',;]{{6,}})""",
        certain=False,
    ),
    SecretPattern("url", r"://[^\s/:@]+:(?P<value>[^\s/@]+)@", certain=False),
    SecretPattern(
        "opaque",
        r"(?P<value>[A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{16,})*={0,2})",
        certain=False,
    ),
)

HIGH_CONFIDENCE_KINDS = tuple(pattern.kind for pattern in PATTERNS if pattern.certain)


def find_secret_candidates(texts: Sequence[bytes]) -> list[list[Finding]]:
    """Return each text's findings, sorted by start offset and then by :data:`PATTERNS` order.

    Texts are prefiltered for each pattern with RE2, which is many times faster than Python's ``re``.
    """
    decoded_texts = list(map(decoded, texts))
    text_array = pa.array(decoded_texts, pa.large_string())
    findings_per_text = [[] for _ in texts]
    for pattern in PATTERNS:
        for i in np.flatnonzero(
            pc.match_substring_regex(text_array, pattern.expression)
        ):
            findings_per_text[i] += pattern.find(decoded_texts[i])
    return [
        sorted(findings, key=lambda finding: finding.start)
        for findings in findings_per_text
    ]
