"""Corpus preprocessing: quality filtering, near-duplicate and substring deduplication, decontamination, tokenization.

Each stage consumes the previous stage's output. All stages except tokenization preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, struct

from cupel.llm.decontamination import find_benchmark_leaks
from cupel.llm.jaccard_join import find_jaccard_components
from cupel.llm.jobs import (
    quality_model,
    read_table,
    read_vocabulary,
    tokenize_with_digests,
)
from cupel.llm.quality import score_quality
from cupel.llm.steps import store
from cupel.llm.substring_dedup import remove_repeated_passages
from cupel.storage.scratch import new_scratch_folder, scratch_step


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents by the quality rules and a model trained on the labels in ``data_dir``. Null text is dropped."""
    return (
        score_quality(_wrap_rows_in_struct(docs), quality_model(spark, data_dir))
        .where("kept")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate cluster.

    Ties on ``doc_id`` are broken by text, ascending with nulls last. Rows with a null ``doc_id`` are all kept.
    """
    representatives = find_jaccard_components(docs, count_links=False).where(
        "doc_id = component_id"
    )
    wrapped = _wrap_rows_in_struct(docs).drop("text")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    deduped = (
        wrapped.join(representatives, "doc_id", "left_semi")
        .withColumn("copy", row_number)
        .where("copy = 1")
    )
    return deduped.select("row.*").union(docs.where("doc_id IS NULL"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and update ``n_chars``. Drop documents whose words are all removed."""
    deduped = remove_repeated_passages(
        _wrap_rows_in_struct(docs).withColumn(
            "row", col("row").withField("text", lit(""))
        )
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("IF(n_removed > 0, length(text), row.n_chars)")
        )
    return (
        deduped.where("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``data_dir``. Rows with null text are kept."""
    with_leaks = find_benchmark_leaks(
        _wrap_rows_in_struct(docs), read_table(spark, data_dir, "benchmark")
    )
    return with_leaks.where("size(leaks) = 0").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and decoded text. Null text has no tokens."""
    return tokenize_with_digests(docs, read_vocabulary())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each output and deleting the previous one."""
    docs = read_table(spark, data_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = new_scratch_folder(spark, name)
        with scratch_step(spark):
            docs = store(stage(spark, docs, data_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct to avoid name collisions with columns added by operators."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
