"""Shared training utilities for the text classifiers: bounded sampling of labelled texts and score calibration."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from cupel.llm.arrays import sigmoid


@dataclass(frozen=True)
class SampleLimits:
    """Limits a sample to ``per_label`` texts per class. Texts over ``text_bytes`` are excluded, not truncated."""

    per_label: int = 2000
    text_bytes: int = 16 << 10


@dataclass(frozen=True)
class TrainingSample:
    """Distinct labelled texts. ``log_odds_shift`` corrects for the different sampling rates of the two classes."""

    texts: pa.Array
    labels: np.ndarray
    log_odds_shift: float

    @classmethod
    def of(cls, rows: pa.Table, log_odds_shift: float = 0.0) -> TrainingSample:
        """Build a sample from ``label`` and ``text`` rows, sorted so that it does not depend on input order."""
        rows = rows.sort_by([("text", "ascending"), ("label", "ascending")])
        return cls(
            rows["text"].combine_chunks(), rows["label"].to_numpy(), log_odds_shift
        )


def sample_labelled_rows(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[DataFrame, float]:
    """Draw a deterministic stratified sample of the ``labels`` rows whose ``label_col`` is 0 or 1.

    Returns the distinct (``label``, ``text``) rows and the ``log_odds_shift`` for a ``TrainingSample``. The ids are
    sampled first and broadcast, so the corpus is scanned once and not shuffled. If an id has several texts, the
    lexicographically smallest is used.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .dropna()
    )
    label_counts = {
        row.label: row["count"]
        for row in valid_labels.groupBy("label").count().collect()
    }
    negatives, positives = (
        valid_labels.where(col("label") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limits.per_label)
        for label in (0, 1)
    )
    eligible_docs = docs.select("doc_id", "text").where(
        octet_length("text") <= limits.text_bytes
    )
    sampled_docs = (
        eligible_docs.join(broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text"))
    )
    downsampling_factors = [
        max(label_counts.get(label, 0) / limits.per_label, 1) for label in (0, 1)
    ]
    return sampled_docs.toDF("doc_id", "label", "text").drop(
        "doc_id"
    ).distinct(), math.log(downsampling_factors[1] / downsampling_factors[0])


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> TrainingSample:
    """Collect the rows from ``sample_labelled_rows`` to the driver."""
    rows, log_odds_shift = sample_labelled_rows(docs, labels, label_col, limits)
    return TrainingSample.of(rows.toArrow(), log_odds_shift)


@dataclass(frozen=True)
class PlattCalibrator:
    """Maps a classifier's raw scores to probabilities with a fitted logistic curve (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, log_odds_shift: float = 0.0
    ) -> PlattCalibrator:
        """Fit with Newton's method. Targets are smoothed so that separable scores do not saturate at 0 and 1."""
        num_positives = labels.sum()
        num_negatives = len(labels) - labels.sum()
        targets = np.where(
            labels == 1,
            (num_positives + 1) / (num_positives + 2),
            1 / (num_negatives + 2),
        )
        inputs = np.column_stack(
            (scores * bool(num_positives and num_negatives), np.ones(len(scores)))
        )
        coefficients, l2_penalty = np.zeros(2), 1e-3
        for _ in range(50):
            predicted = sigmoid(inputs @ coefficients)
            hessian = (
                inputs.T * (predicted * (1 - predicted) + 1e-4)
            ) @ inputs + l2_penalty * np.eye(2)
            coefficients += np.linalg.solve(
                hessian, inputs.T @ (targets - predicted) - l2_penalty * coefficients
            )
        return cls(float(coefficients[0]), float(coefficients[1]) + log_odds_shift)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each score."""
        return sigmoid(self.slope * scores.astype(np.float64) + self.intercept)
