"""Test the quality, language and toxicity models on held-out texts. Languages, spam and slurs are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm.language import (
    LanguageFilters,
    identify_language,
    train_language_filters,
)
from cupel.llm.quality import score_quality, train_quality_model
from cupel.llm.recurrent import ForwardPass, initialise_weights
from cupel.llm.toxicity import score_toxicity, train_toxicity_model
from cupel.llm.training import PlattCalibrator, SampleLimits, collect_labelled_sample
from cupel.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_overlapping_documents,
    generate_words,
    split_words,
)


def make_labelled_documents(spark, texts, label_column, label_values):
    """Create document and label DataFrames, with the first two thirds of the documents labelled."""
    labels = [
        *list(enumerate(label_values))[: 2 * len(texts) // 3],
        (None, 1),
        (len(texts) - 1, None),
    ]
    return documents(spark, list(enumerate(texts))), create_local_dataframe(
        spark, labels, f"doc_id long, {label_column} int"
    )


def compute_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_quality_statistics_are_exact_and_only_heuristics_apply_without_labels(spark):
    unique_words = [f"w{i}" for i in range(50)]
    edge_cases = [
        unique_words,
        unique_words[1:],
        unique_words[:30] + ["x"] * 30,
        unique_words[:29] + ["x"] * 30,
    ]
    edge_cases.append(["<a|b>", "#*$%&"] * 200_000)
    docs = documents(
        spark,
        [
            *generate_overlapping_documents(3),
            *((None, " ".join(words)) for words in edge_cases),
        ],
    )
    model = train_quality_model(
        docs, create_local_dataframe(spark, [], "doc_id long, quality int")
    )
    for row in score_quality(docs, model).collect():
        assert row[2:] == (*compute_text_statistics(row.text), not row.base_failed, 0.5)


def test_quality_model_rejects_held_out_spam(spark):
    rng = Random(0)
    quality_labels = [int(i % 5 > 0) for i in range(300)]
    texts = [
        (" " if is_good else rng.choice([" | ", "!!! ", " buy "])).join(
            generate_words(rng, 90)
        )
        for is_good in quality_labels
    ]
    docs, labels = make_labelled_documents(spark, texts, "quality", quality_labels)
    scored = score_quality(
        docs.selectExpr("*", "'old' AS kept"), train_quality_model(docs, labels)
    )
    for row in scored.where("doc_id >= 200").collect():
        assert (
            row.kept == quality_labels[row.doc_id]
            and abs(row.quality_score - quality_labels[row.doc_id]) < 0.25
        )


def test_sample_is_capped_per_label_and_reports_log_odds_shift(spark):
    docs, labels = make_labelled_documents(
        spark, list(map(str, range(165))), "toxic", [1] * 10 + [0] * 155
    )
    sample = collect_labelled_sample(docs, labels, "toxic", SampleLimits(per_label=20))
    assert Counter(sample.labels) == {0: 20, 1: 10}
    assert np.exp(sample.log_odds_shift) == pytest.approx(1 / 5)


def test_calibration_recovers_the_true_probabilities():
    rng = np.random.default_rng(0)
    scores = rng.normal(3, 2, 20_000)
    calibrator = PlattCalibrator.fit(
        scores,
        (rng.random(len(scores)) < 1 / (1 + np.exp(2 - 0.5 * scores))).astype(int),
    )
    assert (calibrator.slope, calibrator.intercept) == pytest.approx((0.5, -2), abs=0.1)


def test_identifies_more_than_eight_languages_despite_label_noise(spark):
    rng = Random(0)
    syllable_sets = [
        tuple("".join(rng.choices("abcdefghiklmnoprstuéñжя", k=3)) for _ in range(15))
        for _ in range(11)
    ]
    rows = [
        (
            doc_id,
            " ".join(generate_words(rng, 60, syllable_sets[doc_id % 11])),
            f"l{doc_id % 11}",
        )
        for doc_id in range(440)
    ]
    train_rows = [
        (doc_id, text, "l0" if doc_id % 40 == 1 else lang)
        for doc_id, text, lang in rows[:330]
    ]
    schema = "doc_id long, text string, lang string"
    filters = train_language_filters(
        create_local_dataframe(
            spark, [*train_rows, (1, None, "none"), (2, "abc", None)], schema
        )
    )
    held_out_rows = [
        (doc_id, text[:60].upper(), lang) for doc_id, text, lang in rows[330:]
    ]
    held_out_rows += [(None, text, "und") for text in (None, "", "12 + 3 — 😀")]
    for row in identify_language(
        create_local_dataframe(spark, held_out_rows, schema), filters
    ).collect():
        assert row.lang_pred == row.lang
        assert row.lang_score == 0 if row.lang == "und" else 0.5 < row.lang_score <= 1


def test_language_shares_are_corrected_for_filter_false_positives():
    noise = np.random.default_rng(0).integers(0, 2, (1, 1 << 22), np.uint8)
    text = "".join(Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    assert (
        LanguageFilters(["noise"], noise, np.array([0.25])).shares(pa.array([text]))
        < 0.03
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.6, values.shape)
        for name, values in initialise_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    score_gradients = rng.normal(size=4)
    inputs[:, 0], inputs[3:, :, 0] = 1, 0
    for name, gradient in (
        ForwardPass(weights, inputs).gradients(score_gradients).items()
    ):
        direction = rng.normal(size=gradient.shape)
        scores_plus, scores_minus = (
            ForwardPass(
                weights | {name: weights[name] + step * direction}, inputs
            ).scores
            for step in (1e-6, -1e-6)
        )
        assert (gradient * direction).sum() == pytest.approx(
            (scores_plus - scores_minus) @ score_gradients / 2e-6, rel=1e-5
        )


def test_detects_held_out_toxic_texts_regardless_of_slur_position(spark):
    rng = Random(0)
    toxic_labels = [int(i % 6 == 0) for i in range(600)]

    def generate_text(num_slurs: int, num_words: int) -> str:
        words = generate_words(rng, num_words)
        for suffix in generate_words(rng, num_slurs):
            words.insert(
                rng.randrange(num_words), rng.choice(["grubnik", "Snarfle" + suffix])
            )
        return " ".join(words)

    docs, labels = make_labelled_documents(
        spark,
        [
            generate_text(3 * is_toxic, rng.randint(10, 300))
            for is_toxic in toxic_labels
        ],
        "toxic",
        toxic_labels,
    )
    model = train_toxicity_model(docs, labels)
    held_out_rows = score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert (
        sum((row.toxicity >= 0.3) != toxic_labels[row.doc_id] for row in held_out_rows)
        <= 2
    )

    long_text = generate_text(0, 30_000)
    texts = [long_text, f"{long_text} {generate_text(4, 20)}", *EDGE_CASE_TEXTS]
    batch_probs = model.probabilities(pa.array(texts))
    assert (
        batch_probs[0] < 0.3 <= batch_probs[1] and batch_probs[2] == batch_probs[3] == 0
    )
    assert batch_probs == pytest.approx(
        [model.probabilities(pa.array([text], pa.string()))[0] for text in texts],
        abs=1e-5,
    )
