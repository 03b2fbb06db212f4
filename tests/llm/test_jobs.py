"""Test the jobs against their reference SQL and on empty tables, and the pipeline on synthetic test cases."""

from __future__ import annotations

import os
import subprocess
import sys
from hashlib import sha256
from random import Random
from struct import pack

import duckdb
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from cupel.llm import definitions, jobs
from cupel.llm.decontamination import best_match
from cupel.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    edited,
    generate_words,
    write_corpus,
)
from tests.support import to_multiset, get_sample_dir

EXACT_JOBS = {
    jobs.near_duplicate_groups: definitions.NEAR_DUPLICATE_GROUPS_SQL,
    jobs.archive_round_trip: definitions.ARCHIVE_ROUND_TRIP_SQL,
    jobs.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
}
OTHER_JOBS = (
    jobs.token_digests,
    jobs.repeated_bytes,
    jobs.quality_verdicts,
    jobs.license_findings,
    jobs.predicted_languages,
    jobs.toxicity_scores,
    jobs.benchmark_leaks,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(spark, job):
    data_dir = get_sample_dir("sf0.001")
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    actual = job(spark, data_dir)
    expected = connection.sql(EXACT_JOBS[job])
    assert (actual.columns, to_multiset(actual)) == (
        expected.columns,
        to_multiset(expected.fetchall()),
    )


@pytest.mark.parametrize("job", [*EXACT_JOBS, *OTHER_JOBS])
def test_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_models_return_defaults_without_training_data(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[(1, "some words", None, None, None)],
        labels=[(1, None, None)],
    )
    assert to_multiset(
        jobs.predicted_languages(spark, data_dir).drop("held_out")
    ) == to_multiset([(1, "und", 0.0)])
    assert to_multiset(
        jobs.toxicity_scores(spark, data_dir).drop("held_out")
    ) == to_multiset([(1, 0.0, 0)])


def test_held_out_language_accuracy_and_toxicity_f1_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    languages = jobs.predicted_languages(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        languages.where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        >= 0.97
    )
    scores = jobs.toxicity_scores(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        scores.where("held_out")
        .selectExpr("2 * sum(toxic * predicted) / sum(toxic + predicted)")
        .first()[0]
        >= 0.8
    )


def test_pickled_task_code_runs_without_the_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('abc', 'xabdc'), 'cupel' in sys.modules)"
    options = {
        "cwd": tmp_path,
        "env": os.environ | {"PYTHONPATH": ""},
        "input": cloudpickle.dumps(best_match),
    }
    assert (
        subprocess.check_output([sys.executable, "-c", script], **options).strip()
        == b"(1, 3) False"
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(0)
    first, second, third, benchmark_item = (
        generate_words(rng, count) for count in (200, 200, 80, 25)
    )
    texts = {
        1: first,
        2: first[:30],
        3: edited(rng, first, 1),
        4: second + first[50:110],
        5: first[:60],
        6: generate_words(rng, 70) + benchmark_item,
        7: third,
    }
    rows = [
        (doc_id, " ".join(words), "xx", "test", None) for doc_id, words in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*rows, rows[0]], benchmark=[(1, " ".join(benchmark_item))]
    )
    actual = corpus_pipeline.run(spark, data_dir).collect()
    expected_texts = {1: " ".join(first), 4: " ".join(second) + " ", 7: " ".join(third)}
    assert sorted((row.doc_id, row.decoded_sha256) for row in actual) == [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]
    assert all(
        row.ids_sha256 == sha256(pack(f"<{row.n_tokens}I", *row.token_ids)).hexdigest()
        for row in actual
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_clean_rows_and_schema(spark, tmp_path, name, stage):
    rng = Random(1)
    clean_rows = [
        (doc_id, " ".join(generate_words(rng, 60)), None, "clean", None)
        for doc_id in (-1, -2, None)
    ]
    edge_case_rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    colliding_columns = [
        f"'own' AS {column}"
        for column in (
            "kept",
            "row",
            "leaks",
            "n_words",
            "component_id",
            "copy",
            "shard",
        )
    ]
    docs = create_local_dataframe(
        spark, clean_rows + edge_case_rows + edge_case_rows, SCHEMAS["documents"]
    ).selectExpr(*colliding_columns, "*")
    result = stage(spark, docs, write_corpus(tmp_path))
    assert result.dtypes == docs.dtypes
    assert to_multiset([row for row in result.collect() if row.source]) == to_multiset(
        docs.where("source = 'clean'")
    )
