"""Quality filtering: two heuristic rules, then a calibrated logistic regression on hashed n-grams.

The features are the relative frequencies of a text's word and character n-grams, so scoring averages weights without
materialising a feature vector. The model is trained only on texts that pass the rules, since all others are rejected
regardless of their score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from cupel.llm.arrays import (
    GOLDEN,
    GroupIndex,
    covered,
    group_hashes_by_parent,
    segment_sum,
    concat_ranges,
    sigmoid,
)
from cupel.llm.texts import (
    NOT_SPACE,
    TextBatch,
    WordSpans,
    annotate,
    make_byte_class,
    iter_chunk_slices,
)
from cupel.llm.training import (
    PlattCalibrator,
    TrainingSample,
    SampleLimits,
    sample_labelled_rows,
)
from cupel.llm.workers import MemoryReleasingTask

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5

_SYMBOLS = make_byte_class(b"#*$%&|<>")
_WORD_CHARACTER_STARTS = make_byte_class(
    value for value in range(256) if NOT_SPACE[value] and value & 0xC0 != 0x80
)

_WORD_NGRAM_SIZES = (1, 2)
# Measured in UTF-8 bytes.
_CHARACTER_NGRAM_SIZES = (2, 4)
_FEATURE_BITS = 18
_FOLDS, _EPOCHS, _STEP = 3, 6, 2.0

_FOLD_FIT_SCHEMA = "fold long, weights binary, scores array<double>, labels array<long>"
_OUTPUT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, quality_score double
"""


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram weights and the calibrator that converts raw scores to probabilities."""

    weights: np.ndarray
    calibration: PlattCalibrator

    def probabilities(self, texts: TextBatch, words: WordSpans) -> np.ndarray:
        """Return the probability that each text is high quality."""
        scores = np.zeros(len(texts))
        for features, offsets in _extract_ngram_features(texts, words):
            scores += segment_sum(
                self.weights.take(features), offsets, np.float64
            ) / np.maximum(np.diff(offsets), 1)
        return self.calibration.probabilities(scores)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Fit the model on a bounded sample of ``labels`` (``doc_id``, ``quality``), where 1 means high quality.

    The weights are averaged over three cross-validation folds, each fitted in its own task, and the model is
    calibrated on the out-of-fold scores. Rows with a null id, label or text are ignored. With no training rows, every
    text gets probability 0.5.
    """
    rows, log_odds_shift = sample_labelled_rows(docs, labels, "quality", limits)
    replicated = rows.withColumn("fold", explode(sequence(lit(0), lit(_FOLDS - 1))))
    by_fold = replicated.repartitionById(_FOLDS, "fold").groupBy("fold")
    fit_fold = MemoryReleasingTask(_fit_fold)
    fits = sorted(
        by_fold.applyInArrow(
            lambda sample: fit_fold(sample), _FOLD_FIT_SCHEMA
        ).collect()
    )
    weights = sum(
        (np.frombuffer(fit.weights, np.float32) for fit in fits),
        np.zeros(1 << _FEATURE_BITS, np.float32),
    )
    scores, targets = (
        np.array([value for fit in fits for value in fit[name]])
        for name in ("scores", "labels")
    )
    return QualityModel(
        weights / _FOLDS, PlattCalibrator.fit(scores, targets, log_odds_shift)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add text statistics, a ``quality_score`` and a ``kept`` flag to each row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by a repeated word trigram. ``base_failed`` is set if a text has fewer than 50 words or more than half of
    them are repeated. A text is kept if it passes both rules and scores at least ``min_probability``.

    Each row is scored on its text alone. A null text has no words, so it fails the rules.
    """

    def score_batch(column: pa.Array) -> list[np.ndarray]:
        texts = TextBatch(column)
        words = WordSpans(texts)
        repeats = _count_repeated_words(words)
        scores = model.probabilities(texts, words)
        counts = [
            segment_sum(texts.marks(charset), texts.offsets)
            for charset in (_WORD_CHARACTER_STARTS, _SYMBOLS)
        ]
        failed_rules = _fails_rules(words.counts, repeats)
        keep_mask = ~failed_rules & (scores >= min_probability)
        return [
            words.counts,
            *counts,
            _count_duplicate_lines(texts, words),
            repeats,
            failed_rules,
            keep_mask,
            scores,
        ]

    return annotate(docs, score_batch, _OUTPUT_SCHEMA)


def _fails_rules(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    starts = words.window_starts(3)
    trigram_groups = group_hashes_by_parent(
        words.owners[starts], words.window_hashes(3)[starts]
    )
    repeat_starts = starts[trigram_groups.spread(trigram_groups.sizes > 1)]
    return segment_sum(
        covered(repeat_starts, repeat_starts + 3, len(words)), words.offsets
    )


def _count_duplicate_lines(texts: TextBatch, words: WordSpans) -> np.ndarray:
    ends = np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord("\n"))
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts = np.append(0, ends[:-1] + 1)[has_words]
    ends = ends[has_words]
    text_idx = texts.owners(starts)
    return np.bincount(
        text_idx[
            ~group_hashes_by_parent(text_idx, texts.hash_spans(starts, ends)).is_first()
        ],
        minlength=len(texts),
    )


def _extract_ngram_features(
    texts: TextBatch, words: WordSpans
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature index at every position and the per-text offsets."""

    def mask_incomplete(
        features: np.ndarray, offsets: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        n_incomplete = np.minimum(np.diff(offsets), size - 1)
        features[concat_ranges(offsets[1:] - n_incomplete, n_incomplete)] = 0
        return features, offsets

    for size in _WORD_NGRAM_SIZES:
        yield mask_incomplete(
            (words.window_hashes(size) >> 64 - _FEATURE_BITS).view(np.int64),
            words.offsets,
            size,
        )
    four_grams = texts.numbers("<u4").copy()
    for size in _CHARACTER_NGRAM_SIZES:
        hashes = (four_grams & np.uint32(256**size - 1)) * np.uint32(GOLDEN >> 32)
        yield mask_incomplete(hashes >> 32 - _FEATURE_BITS, texts.offsets, size)


def _iter_training_examples(
    column: pa.Array, labels: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the distinct features, their relative frequencies and the label of each text that passes the rules."""
    texts = TextBatch(column)
    words = WordSpans(texts)
    features_by_type = list(_extract_ngram_features(texts, words))
    for text_idx in np.flatnonzero(
        ~_fails_rules(words.counts, _count_repeated_words(words))
    ):
        parts = [
            features[offsets[text_idx] : offsets[text_idx + 1]]
            for features, offsets in features_by_type
        ]
        features = np.concatenate(parts)
        freqs = np.concatenate(
            [np.full(len(part), 1 / len(part), np.float32) for part in parts]
        )
        groups = GroupIndex(features)
        yield groups.pick(features).astype(np.int32), groups.reduce(
            np.add, freqs
        ), labels[text_idx]


def _fit_fold(rows: pa.Table) -> pa.Table:
    """Fit weights with one fold held out, then score the held-out fold."""
    sample = TrainingSample.of(rows)
    fold = rows["fold"][0].as_py()
    examples = [
        example
        for chunk in iter_chunk_slices(sample.texts)
        for example in _iter_training_examples(
            sample.texts[chunk], sample.labels[chunk]
        )
    ]
    rng = np.random.default_rng(0)
    is_holdout = rng.permutation(len(examples)) % _FOLDS == fold
    weights = _fit_sgd(list(compress(examples, ~is_holdout)), rng)
    holdout = list(compress(examples, is_holdout))
    scores = np.array(
        [weights[features] @ freqs for features, freqs, _ in holdout], np.float64
    )
    labels = np.array([label for *_, label in holdout], np.int64)
    return pa.table(
        {
            "fold": [fold],
            "weights": [weights.tobytes()],
            "scores": [scores],
            "labels": [labels],
        }
    )


def _fit_sgd(examples: list[tuple], rng: np.random.Generator) -> np.ndarray:
    """Minimise log loss with SGD, using a decaying learning rate normalised by each example's squared feature norm."""
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    for epoch in range(1, _EPOCHS + 1):
        for idx in rng.permutation(len(examples)):
            features, freqs, label = examples[idx]
            active_weights = weights.take(features)
            error = float(label - sigmoid(active_weights @ freqs))
            weights.put(
                features,
                active_weights + _STEP / epoch * error / (freqs @ freqs) * freqs,
            )
    return weights
