"""Jobs that run each corpus operator with its production parameters on a directory of ``<name>.parquet`` tables."""

from __future__ import annotations

import os
from datetime import UTC
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from cupel.llm import byte_bpe, language, licenses, quality, toxicity, warc
from cupel.llm.decontamination import find_benchmark_leaks
from cupel.llm.jaccard_join import find_jaccard_components
from cupel.llm.substring_dedup import remove_repeated_passages
from cupel.llm.suffix_dedup import remove_repeated_bytes
from cupel.sources.snapshot import SNAPSHOT_TIME
from cupel.storage.scratch import new_scratch_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
TOXIC_FROM = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Read the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return byte_bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the labelled documents in ``data_dir``."""
    return quality.train_quality_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def tokenize_with_digests(
    docs: DataFrame, vocabulary: byte_bpe.Vocabulary
) -> DataFrame:
    """Tokenize the texts and add SHA-256 digests of the token ids (as little-endian uint32) and the decoded bytes."""
    return byte_bpe.encode_texts(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("token_ids", vocabulary.tokens), 256).alias(
            "decoded_sha256"
        ),
        "token_ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and number of direct matches."""
    return find_jaccard_components(read_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_with_digests(
        read_table(spark, data_dir, "documents"), read_vocabulary()
    ).drop("token_ids")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with duplicate payloads as revisit records, then read back and summarize each page."""
    archive_dir = new_scratch_folder(spark, "archives").location
    warc.write_warc(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        SNAPSHOT_TIME.replace(tzinfo=UTC),
    )
    return warc.resolve_page_payloads(warc.read_warc(spark, archive_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document; return counts and a digest of the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_spans = size("removed_spans").cast("long")
    digest = sha2("kept", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using the fixed rules and a model trained on the labels."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "quality_score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, restriction score, and the count and positions of the most common notices."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*licenses.BASE_PHRASES)
    )
    return scanned.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS long) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.license)), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "restriction AS score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language identification on 80% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    predictions = language.identify_language(
        docs, language.train_language_filters(docs.where("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model on the labels of 75% of the documents and score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    score = col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows seen earlier in the corpus; return counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    single_spaced = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and minimum edit distance."""
    with_leaks = find_benchmark_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return with_leaks.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "CAST(size(leaks) AS long) AS n_items",
        "array_min(leaks.distance) AS min_distance",
        "array_join(leaks.item_id, ',') AS items",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
