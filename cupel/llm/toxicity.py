"""Toxicity scoring by a bidirectional gated recurrent network over all overlapping windows of a text.

Each word enters the network as a vector with a channel for the word itself and one for each of several character
n-grams at its start and end. A channel holds the learned log-odds that a text with this word or n-gram is toxic.
Learning these by counting, and hiding each training text's own label from them, keeps the network from memorising
rare words, which free embeddings do when labels are few.

Attention pools a window's words to one score, and a soft maximum pools a text's windows, so that a few words decide
even in a very long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cupel.llm.arrays import (
    GOLDEN,
    group_hashes_by_parent,
    sizes_to_offsets,
    concat_ranges,
    sigmoid,
)
from cupel.llm.recurrent import ForwardPass, Weights, initialise_weights, optimise
from cupel.llm.texts import (
    ALPHANUMERIC,
    PREFIX_BYTE_MASKS,
    TextBatch,
    WordSpans,
    annotate,
    iter_chunk_slices,
)
from cupel.llm.training import PlattCalibrator, SampleLimits, collect_labelled_sample

WINDOW_WORDS, WINDOW_STRIDE = 32, 24

# Sizes of the character n-grams, in bytes of UTF-8.
_WORD_STARTS, _WORD_ENDS = (4, 5, 6, 7, 8), (4, 6)
_NUM_CHANNELS = 2 + len(_WORD_STARTS) + len(_WORD_ENDS)
_SLOT_BITS = 22
# Every word and n-gram is taken to have been seen in this many further texts of average toxicity.
_PRIOR_PSEUDOCOUNT = 8
_HIDDEN, _STEPS, _TEXTS_PER_LABEL = 6, 150, 12
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class ToxicityModel:
    """The log-odds of hashed words and n-grams, the network, and the curve from its scores to probabilities."""

    log_odds: np.ndarray
    network: Weights
    calibration: PlattCalibrator

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Tell how likely each text is to be toxic. One without words is not."""
        slots, counts = _hash_features(column)
        worded = np.flatnonzero(counts)
        scores = _SlidingWindows(sizes_to_offsets(counts), worded).text_scores(
            self.network, _build_input_vectors(self.log_odds.take(slots))
        )
        probabilities = np.zeros(len(column))
        probabilities[worded] = self.calibration.probabilities(scores)
        return probabilities


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit the model on a bounded sample of ``labels`` (``doc_id``, ``toxic``), where 1 is toxic.

    Rows with a null id or label and texts without words are ignored. Unless both labels occur, all texts get one
    probability: about the share of toxic labels, or 0 if there are no labels at all.
    """
    sample = collect_labelled_sample(docs, labels, "toxic", bound)
    random = np.random.default_rng(0)
    network = initialise_weights(_NUM_CHANNELS, _HIDDEN, random)
    parts = [
        (*_hash_features(sample.texts[piece]), sample.labels[piece])
        for piece in iter_chunk_slices(sample.texts)
    ]
    if not any(counts.any() for _, counts, _ in parts):
        return ToxicityModel(
            np.zeros(1 << _SLOT_BITS, np.float32),
            network,
            PlattCalibrator(0.0, -np.inf),
        )

    holders = np.zeros((2, 1 << _SLOT_BITS), np.float32)
    for part in parts:
        _update_document_frequencies(holders, *part)
    usual = (holders.sum(axis=1) + 1) / (holders.sum() + 2)
    inputs = _build_input_vectors(
        *(_compute_leave_one_out_log_odds(holders, usual, *part) for part in parts)
    )
    offsets = sizes_to_offsets(np.concatenate([counts for _, counts, _ in parts]))
    worded = np.flatnonzero(np.diff(offsets))

    def gradients(weights: Weights, texts: np.ndarray) -> Weights:
        windows = _SlidingWindows(offsets, texts)
        run = ForwardPass(weights, windows.gather(inputs))
        scores, influence = windows.pool(run.scores)
        return run.gradients(
            np.repeat(sigmoid(scores) - sample.labels[texts], windows.counts)
            * influence
        )

    by_label = [worded[sample.labels[worded] == label] for label in (0, 1)]
    if all(map(len, by_label)):
        batches = np.hstack(
            [random.choice(texts, (_STEPS, _TEXTS_PER_LABEL)) for texts in by_label]
        )
        network = optimise(network, gradients, batches)
    scores = _SlidingWindows(offsets, worded).text_scores(network, inputs)
    calibration = PlattCalibrator.fit(
        scores, sample.labels[worded], sample.log_odds_shift
    )
    return ToxicityModel(_compute_log_odds(*holders, usual), network, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the text is toxic.

    Every row is scored by its whole text alone. A text that is null or has no words scores 0.
    """
    return annotate(
        docs, lambda column: [model.probabilities(column)], "toxicity double"
    )


def _hash_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word and its n-grams to table slots, by channel and word, and count each text's words."""
    texts = TextBatch(pc.utf8_lower(column))
    words = WordSpans(texts, ALPHANUMERIC)
    eights = texts.numbers()
    sizes = np.minimum(words.ends - words.starts, 8)
    first = eights[words.starts] & PREFIX_BYTE_MASKS[sizes]
    last = (eights[words.ends - sizes] << (64 - 8 * sizes).view(np.uint64)).byteswap()
    ngrams = [first & PREFIX_BYTE_MASKS[size] for size in _WORD_STARTS] + [
        last & PREFIX_BYTE_MASKS[size] for size in _WORD_ENDS
    ]
    slots = np.empty((_NUM_CHANNELS - 1, len(words)), np.int32)
    for channel, values in enumerate([words.hashes, *ngrams]):
        slots[channel] = (
            values * np.uint64(pow(GOLDEN, channel + 1, 1 << 64)) >> 64 - _SLOT_BITS
        )
    return slots, words.counts


def _update_document_frequencies(
    holders: np.ndarray, slots: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> None:
    """Add, by label and slot, how many of these texts have the slot."""
    owners = np.repeat(np.arange(len(counts)), counts)
    for channel in slots:
        once = group_hashes_by_parent(owners, channel.astype(np.uint64)).is_first()
        np.add.at(
            holders.ravel(),
            (labels[owners[once]] << _SLOT_BITS) + channel[once],
            np.float32(1),
        )


def _compute_log_odds(
    clean: np.ndarray, toxic: np.ndarray, usual: np.ndarray
) -> np.ndarray:
    return np.log(
        (toxic / usual[1] + _PRIOR_PSEUDOCOUNT)
        / (clean / usual[0] + _PRIOR_PSEUDOCOUNT)
    )


def _compute_leave_one_out_log_odds(
    holders: np.ndarray,
    usual: np.ndarray,
    slots: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Give training texts the log-odds that they would meet had they not been in the sample."""
    toxic = np.repeat(labels == 1, counts)
    return _compute_log_odds(
        holders[0].take(slots) - ~toxic, holders[1].take(slots) - toxic, usual
    )


def _build_input_vectors(*log_odds: np.ndarray) -> np.ndarray:
    """Lay out one vector per word, and a last one of zeros for padding."""
    inputs = np.zeros(
        (_NUM_CHANNELS, sum(part.shape[1] for part in log_odds) + 1), np.float32
    )
    inputs[0, :-1] = 1
    np.concatenate(log_odds, axis=1, out=inputs[1:, :-1])
    return inputs


class _SlidingWindows:
    """All overlapping windows of some texts, each of which has a word."""

    def __init__(self, word_offsets: np.ndarray, texts: np.ndarray):
        first = word_offsets[texts]
        end = word_offsets[texts + 1]
        self.counts = (
            1
            + (np.maximum(end - first - WINDOW_WORDS, 0) + WINDOW_STRIDE - 1)
            // WINDOW_STRIDE
        )
        self.starts = np.repeat(first, self.counts) + WINDOW_STRIDE * concat_ranges(
            0, self.counts
        )
        self.limits = np.repeat(end, self.counts)

    def gather(self, inputs: np.ndarray, some: slice = slice(None)) -> np.ndarray:
        """Give the network's input for the windows."""
        words = self.starts[some] + np.arange(WINDOW_WORDS)[:, None]
        return inputs.take(
            np.where(words < self.limits[some], words, -1), axis=1
        ).swapaxes(0, 1)

    def pool(self, window_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Give each text's soft maximum, and its derivative by each window's score."""
        firsts = sizes_to_offsets(self.counts)[:-1]
        scores = np.logaddexp.reduceat(window_scores.astype(np.float64), firsts)
        return scores, np.exp(window_scores - np.repeat(scores, self.counts))

    def text_scores(self, network: Weights, inputs: np.ndarray) -> np.ndarray:
        """Run the network over all windows, a few hundred at a time, and pool them."""
        scores = np.empty(len(self.starts))
        for first in range(0, len(scores), _WINDOW_BATCH_SIZE):
            some = slice(first, first + _WINDOW_BATCH_SIZE)
            scores[some] = ForwardPass(network, self.gather(inputs, some)).scores
        return self.pool(scores)[0]
