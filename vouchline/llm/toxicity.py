"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The SVM is trained with multiple-instance learning, treating each labelled sentence as a bag of
words: every word in a clean sentence is negative, and the most indicative word in a toxic sentence
(its witness) is positive (Andrews, Tsochantaridis and Hofmann, "Support Vector Machines for
Multiple-Instance Learning", 2002). No blocklist is used.

Labels may be given at document level. All sentences in a clean document are then labelled clean,
and a toxic document's label is assigned to the sentences containing the words most strongly
associated with toxic documents.

A text's margin is the mean of its two highest word margins, so long texts do not dilute toxic words
and a single false match has less effect. The margin is calibrated on the labelled documents.
"""

import pickle
import re
import uuid
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, octet_length, xxhash64

from vouchline.llm.arrays import WordCache, sizes_to_offsets
from vouchline.llm.calibration import LogisticCalibration
from vouchline.llm.string_kernel import (
    KernelSum,
    NystromMap,
    batch_by_length,
    encode_words,
)
from vouchline.llm.tasks import (
    Batches,
    decoded,
    map_batches,
    map_texts,
    iter_text_slices,
)
from vouchline.operators.relational import union_all
from vouchline.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.5

_SAMPLE_SCHEMA = pa.schema({"text": pa.string(), "toxic": pa.int32()})
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+|\n")
_CUE_SYMBOLS = 5
_CUES_PER_DOCUMENT = 4
_STRONG_CUE_THRESHOLD = 5
_TOP_K_WORDS = 2
_NUM_PASSES = 4
_NEGATIVES_PER_PASS = 400
_NUM_MISSPELLINGS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A trained SVM with a word-level decision function and a calibration for text margins."""

    decision: KernelSum = field(compare=False)
    bias: float
    calibration: LogisticCalibration
    identity: uuid.UUID = field(default_factory=uuid.uuid4)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, or 0 if it is null or has no letters."""
        return map_texts(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Compute :meth:`score` for a batch of UTF-8 texts in the current process."""
        words, offsets = encode_words(list(map(decoded, texts)))
        margins = _compute_text_margins(
            _get_word_margin_cache(self)(words).to_numpy(), offsets
        )
        scores = np.zeros(len(texts))
        scores[np.diff(offsets) > 0] = self.calibration(margins)
        return scores


_UNTRAINED_MODEL = ToxicityModel(
    KernelSum(np.empty(0, int), np.empty(0)), 0.0, LogisticCalibration(0.0, -10.0)
)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 2500,
    bytes_per_label: int = 10 << 20,
    num_landmarks: int = 512,
    cost: float = 30.0,
) -> ToxicityModel:
    """Train a model on the documents that have a ``toxic`` value of 0 or 1 in ``labels``.

    A single task fits the SVM on a hash-based sample of at most ``rows_per_label`` documents and
    ``bytes_per_label`` bytes per label. ``cost`` is the penalty on margin violations. Null labels
    and ids are ignored, and texts are deduplicated. If no word separates the classes, or one class
    has no words, the model predicts every text as non-toxic.
    """

    def train_partition(batches: Batches) -> Batches:
        sample = pa.Table.from_batches(
            (batch.cast(_SAMPLE_SCHEMA) for batch in batches), _SAMPLE_SCHEMA
        )
        yield pa.record_batch(
            {"model": [pickle.dumps(_train_model(sample, num_landmarks, cost))]}
        )

    sample = _collect_sample(docs, labels, rows_per_label, bytes_per_label)
    model_rows = map_batches(sample, train_partition, "model binary").collect()
    return pickle.loads(model_rows[0].model) if model_rows else _UNTRAINED_MODEL


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (0 or 1) for every row, in one scan.

    Duplicate rows and null ids are preserved. Null texts and texts without letters score 0, and a
    score of exactly 0.5 counts as toxic. Texts are never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, preserving all columns."""
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def fit_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the squared hinge loss with Newton's method and return the weights and bias."""
    inputs = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([1.0] * features.shape[1] + [1e-6])

    def loss(candidate: np.ndarray) -> float:
        errors = np.maximum(1 - signs * (inputs @ candidate), 0)
        return costs @ errors**2 + candidate[:-1] @ candidate[:-1]

    solution = np.zeros(inputs.shape[1])
    for _ in range(50):
        is_support = signs * (inputs @ solution) < 1
        weighted = inputs[is_support].T * costs[is_support]
        target = np.linalg.solve(
            weighted @ inputs[is_support] + ridge, weighted @ signs[is_support]
        )
        candidates = (
            solution + (target - solution) / 2**halvings for halvings in range(6)
        )
        previous_loss, solution = loss(solution), min(candidates, key=loss)
        if loss(solution) > 0.999 * previous_loss:
            break
    return solution[:-1], float(solution[-1])


class _LabelledSentences:
    """Sentences from a sample of labelled documents, with dictionary-encoded words.

    Attributes:
        vocabulary: The distinct words.
        clean_documents: The number of clean documents containing each word.
        witnesses: The most indicative word id of each toxic sentence, by descending evidence.
        evidence: The weight of each witness, which increases with its document count and is
            reduced if its toxicity ratio is low.
    """

    def __init__(self, sample: pa.Table) -> None:
        word_chunks = [pa.array([], pa.large_binary())]
        sizes = [np.empty(0, int)]
        sentence_counts = []
        for _, texts in iter_text_slices(sample["text"].combine_chunks()):
            split_docs = [_SENTENCE_END_PATTERN.split(decoded(text)) for text in texts]
            words, offsets = encode_words(
                [sentence for doc in split_docs for sentence in doc]
            )
            word_chunks.append(words)
            sizes.append(np.diff(offsets))
            sentence_counts += map(len, split_docs)
        encoded = pa.concat_arrays(word_chunks).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self._sentence_bounds = sizes_to_offsets(np.concatenate(sizes))
        self._document_bounds = self._sentence_bounds[sizes_to_offsets(sentence_counts)]
        self._labels = sample["toxic"].to_numpy() == 1

        doc_counts = np.zeros((2, len(self.vocabulary)), int)
        for label, (start, stop) in zip(self._labels, pairwise(self._document_bounds)):
            doc_counts[int(label), self._words[start:stop]] += 1
        self.clean_documents = doc_counts[0]
        ratios = _word_toxicity_ratios(self.vocabulary, *doc_counts)
        witness_counts = np.zeros(len(self.vocabulary))
        for doc_index in np.flatnonzero(
            self._labels & (np.diff(self._document_bounds) > 0)
        ):
            bags = self._toxic_sentences(doc_index, ratios)
            witness_counts[[bag[ratios[bag].argmax()] for bag in bags]] += 1
        evidence = (
            np.sqrt(witness_counts) * np.minimum(ratios / _STRONG_CUE_THRESHOLD, 1) ** 2
        )
        self.witnesses = np.argsort(-evidence, kind="stable")[
            : np.count_nonzero(evidence)
        ]
        self.evidence = evidence[self.witnesses]

    def document_margins(
        self, word_margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the margin and label of each document that contains words."""
        labels = self._labels[np.diff(self._document_bounds) > 0]
        return (
            _compute_text_margins(word_margins[self._words], self._document_bounds),
            labels,
        )

    def _toxic_sentences(self, doc_index: int, ratios: np.ndarray) -> list[np.ndarray]:
        """Return the sentences containing the document's top words by toxicity ratio.

        Words with a ratio below 1, or below half the document's maximum, are skipped.
        """
        start, stop = self._document_bounds[doc_index : doc_index + 2]
        word_ids, positions = np.unique(self._words[start:stop], return_index=True)
        top_indices = np.argsort(-ratios[word_ids], kind="stable")[:_CUES_PER_DOCUMENT]
        top_indices = top_indices[
            ratios[word_ids[top_indices]] >= max(0.5 * ratios[word_ids].max(), 1)
        ]
        sentence_ids = (
            np.searchsorted(
                self._sentence_bounds, start + positions[top_indices], "right"
            )
            - 1
        )
        return [
            self._words[slice(*self._sentence_bounds[i : i + 2])] for i in sentence_ids
        ]


def _compute_text_margins(word_margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the mean of the top-k word margins for each text that contains words."""
    per_text = (
        word_margins[start:stop]
        for start, stop in pairwise(offsets.tolist())
        if stop > start
    )
    return np.array(
        [fmean(np.sort(margins)[-_TOP_K_WORDS:].tolist()) for margins in per_text]
    )


def _collect_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a size-limited training sample as a single, deterministically sorted partition."""
    sampled_labels = union_all(
        labels.filter(col("toxic") == label).orderBy(xxhash64("doc_id")).limit(max_rows)
        for label in (0, 1)
    ).select("doc_id", "toxic")
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = labelled.drop("doc_id").dropna()
    texts = materialize(texts.withColumn("digest", xxhash64("text")))
    sizes = texts.select(
        "toxic", "digest", octet_length("text").alias("size")
    ).distinct()
    cumulative_bytes = expr("sum(size) OVER (PARTITION BY toxic ORDER BY digest)")
    within_limit = sizes.filter(col("size") <= max_bytes).withColumn(
        "so_far", cumulative_bytes
    )
    within_limit = within_limit.filter(col("so_far") <= max_bytes)
    sample = (
        texts.join(within_limit, ["toxic", "digest"], "left_semi")
        .distinct()
        .repartition(1)
    )
    return sample.sortWithinPartitions("digest", "toxic").select(*_SAMPLE_SCHEMA.names)


def _train_model(sample: pa.Table, num_landmarks: int, cost: float) -> ToxicityModel:
    sentences = _LabelledSentences(sample)
    clean_ids = np.flatnonzero(sentences.clean_documents)
    if not len(clean_ids) or not len(sentences.witnesses):
        return _UNTRAINED_MODEL

    rng = np.random.default_rng(0)
    negatives = rng.permutation(clean_ids)[: 2 * _NEGATIVES_PER_PASS]
    # Hard negative mining: each pass adds the highest-scoring clean words. The first pass uses
    # document frequency as the score.
    margins = sentences.clean_documents
    for _ in range(_NUM_PASSES):
        negatives = np.union1d(
            negatives, clean_ids[np.argsort(-margins[clean_ids])[:_NEGATIVES_PER_PASS]]
        )
        negatives = negatives[np.argsort(-margins[negatives])]
        decision, bias = _fit_kernel_classifier(
            sentences, negatives, num_landmarks, cost, rng
        )
        margins = decision(sentences.vocabulary) + bias
    return ToxicityModel(
        decision, bias, LogisticCalibration.fit(*sentences.document_margins(margins))
    )


def _word_toxicity_ratios(
    vocabulary: pa.Array, clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return each word's highest toxic-to-clean frequency ratio among its character n-grams."""
    word_ids = [np.empty(0, np.int32)]
    ngrams = [np.empty(0, int)]
    for rows, symbols in batch_by_length(vocabulary):
        width = min(_CUE_SYMBOLS, symbols.shape[1])
        windows = np.lib.stride_tricks.sliding_window_view(symbols, width, axis=1)
        word_ids.append(np.repeat(rows.astype(np.int32), windows.shape[1]))
        ngrams.append((windows @ (1 << 8 * np.arange(width))).ravel())
    word_ids = np.concatenate(word_ids)
    ngrams = pa.array(np.concatenate(ngrams)).dictionary_encode().indices.to_numpy()
    ratios = np.bincount(ngrams, toxic_counts[word_ids]) / (
        np.bincount(ngrams, clean_counts[word_ids]) + 1
    )
    max_ratios = np.zeros(len(vocabulary))
    np.maximum.at(max_ratios, word_ids, ratios[ngrams])
    return max_ratios


def _fit_kernel_classifier(
    sentences: _LabelledSentences,
    negatives: np.ndarray,
    num_landmarks: int,
    cost: float,
    rng: np.random.Generator,
) -> tuple[KernelSum, float]:
    """Fit an SVM that separates witnesses, augmented with misspellings, from ``negatives``."""
    toxic_words = sentences.vocabulary.take(sentences.witnesses)
    landmark_ids = np.concatenate(
        [sentences.witnesses[: num_landmarks // 2], negatives]
    )[:num_landmarks]
    nystrom = NystromMap(sentences.vocabulary.take(landmark_ids))

    misspellings = [
        _insert_random_letters(toxic_words, rng) for _ in range(_NUM_MISSPELLINGS)
    ]
    words = pa.concat_arrays(
        [sentences.vocabulary.take(negatives), toxic_words, *misspellings]
    )
    sample_weights = [np.sqrt(sentences.clean_documents[negatives]), sentences.evidence]
    sample_weights += [sentences.evidence / 10] * _NUM_MISSPELLINGS
    signs = np.where(np.arange(len(words)) < len(negatives), -1.0, 1.0)
    coefficients, bias = fit_svm(
        nystrom(words), signs, cost * np.concatenate(sample_weights)
    )
    return nystrom.as_kernel_sum(coefficients), bias


def _insert_random_letters(words: pa.Array, rng: np.random.Generator) -> pa.Array:
    """Insert one letter, sampled from all the words, at a random position in each word."""
    word_list = words.to_pylist()
    letters = rng.choice(list(b"".join(word_list)), len(word_list))
    positions = rng.integers(1, [len(word) + 1 for word in word_list])
    edits = zip(word_list, letters, positions)
    misspellings = (
        word[:pos] + bytes([letter]) + word[pos:] for word, letter, pos in edits
    )
    return pa.array(misspellings, pa.large_binary())


@lru_cache(maxsize=1)
def _get_word_margin_cache(model: ToxicityModel) -> WordCache:
    """Return a cache of margins for common words, reused across tasks on the same worker."""
    return WordCache(
        lambda words: pa.array(model.decision(words) + model.bias), max_bytes=16 << 20
    )
