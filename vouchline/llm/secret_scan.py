"""Detect credentials with a character-level CNN and recall-constrained thresholds.

The network scores every finding from :mod:`vouchline.llm.secret_patterns` together with its
context. High-confidence kinds are reported regardless of score. Other findings are reported if
their calibrated probability meets the threshold for their kind.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, pmod, xxhash64

from vouchline.llm.calibration import LogisticCalibration, find_recall_threshold
from vouchline.llm.char_cnn import CharCNN, encode
from vouchline.llm.secret_patterns import (
    HIGH_CONFIDENCE_KINDS,
    PATTERNS,
    Finding,
    find_secret_candidates,
)
from vouchline.llm.tasks import map_texts

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_CONTEXT_COLUMNS = ("before", "value", "after")


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its calibration and per-kind probability thresholds."""

    network: CharCNN
    calibration: LogisticCalibration
    thresholds: Mapping[str, float]

    def spans(self, texts: list[bytes]) -> list[list[tuple[str, int, int, float]]]:
        """Return the kind, start, end and probability of each text's secrets."""
        findings_per_text = find_secret_candidates(texts)
        margins = self.network.margins(
            [
                finding.in_context
                for findings in findings_per_text
                for finding in findings
            ]
        )
        probabilities = iter(self.calibration(margins).tolist())
        return [
            list(self._report(findings, list(islice(probabilities, len(findings)))))
            for findings in findings_per_text
        ]

    def _report(
        self, findings: list[Finding], probabilities: list[float]
    ) -> Iterator[tuple]:
        max_reported_end = 0
        for (kind, start, end, *_), probability in zip(findings, probabilities):
            if (
                kind in HIGH_CONFIDENCE_KINDS
                or end > max_reported_end
                and probability >= self.thresholds[kind]
            ):
                max_reported_end = max(max_reported_end, end)
                yield kind, start, end, probability


def train_secret_model(
    findings: DataFrame, recall: float = 0.99, max_findings: int = 50_000
) -> SecretModel:
    """Train a model on the output of :func:`list_findings`, labelled with a boolean ``is_secret``.

    The network is fitted on the driver using at most ``max_findings`` distinct findings, sampled by
    hash. A third of the values are held out for calibration and for lowering each kind's threshold
    from 0.5 until it achieves the target ``recall``. A kind with too few secrets to establish that
    recall is always reported. Rows containing nulls are dropped. Raises ``ValueError`` if the
    training or held-out split is empty.
    """
    labelled = (
        findings.select("kind", *_CONTEXT_COLUMNS, "is_secret").dropna().distinct()
    )
    labelled = labelled.withColumn("held_out", pmod(xxhash64("value"), 3) == 0)
    sample = (
        labelled.orderBy(xxhash64(*labelled.columns)).limit(max_findings).toPandas()
    )
    train = sample[~sample.held_out]
    held_out = sample[sample.held_out]
    if train.empty or held_out.empty:
        raise ValueError(
            "There are too few labelled findings to train and calibrate on"
        )

    encoded_chars, finding_indices = encode(train[list(_CONTEXT_COLUMNS)].to_numpy())
    network = CharCNN.fit(encoded_chars, train.is_secret.to_numpy()[finding_indices])
    margins = network.margins(held_out[list(_CONTEXT_COLUMNS)].to_numpy())
    calibration = LogisticCalibration.fit(margins, held_out.is_secret.to_numpy())

    def compute_threshold(kind: str) -> float:
        positive_margins = margins[held_out.is_secret & (held_out.kind == kind)]
        return min(find_recall_threshold(calibration(positive_margins), recall), 0.5)

    return SecretModel(
        network, calibration, {kind: compute_threshold(kind) for kind, *_ in PATTERNS}
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for every row, in a single scan.

    ``secrets`` is an array of ``kind``, ``start``, ``end`` and ``probability`` structs, ordered by
    start and then by kind. Offsets are in code points, with an exclusive end. A finding that is not
    high-confidence is dropped if an earlier reported span contains it. A null text produces an
    empty array. Duplicate rows and null ids are preserved. Texts are never truncated, other columns
    are ignored, and empty input produces no rows.
    """
    arrow_type = pa.list_(pa.struct({**_SPAN_FIELDS, "probability": pa.float64()}))
    schema = "array<struct<kind: string, start: long, end: long, probability: double>>"
    secrets = map_texts(
        "text", lambda texts: pa.array(model.spans(texts), arrow_type), schema
    )
    return docs.select("doc_id", secrets.alias("secrets"))


def list_findings(docs: DataFrame) -> DataFrame:
    """Return one row per finding with its ``doc_id``, value and context, for manual labelling."""
    arrow_type = pa.list_(
        pa.struct({**_SPAN_FIELDS, **dict.fromkeys(_CONTEXT_COLUMNS, pa.string())})
    )
    fields = "kind: string, start: long, end: long, before: string, value: string, after: string"
    schema = f"array<struct<{fields}>>"
    findings = map_texts(
        "text",
        lambda texts: pa.array(find_secret_candidates(texts), arrow_type),
        schema,
    )
    return docs.select("doc_id", inline(findings))
