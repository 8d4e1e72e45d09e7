"""Clean, deduplicate and tokenize a corpus: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but the last return
the columns of ``documents``. Null text is treated as empty, and rows with a null ``doc_id`` pass unchanged through the
stages that compare documents. Every stage processes text without truncation, allows extra columns with any name, and
returns empty output for empty input. Each stage evaluates the text as modified by the previous stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillwise.llm import queries
from tillwise.llm.corpus import unused_column_name
from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.near_duplicates import drop_near_duplicates
from tillwise.llm.repeated_lines import remove_repeated_lines
from tillwise.llm.toxicity.classifier import drop_toxic
from tillwise.session import build_session
from tillwise.sources.scratch import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``docs`` and the ``labels`` table.

    A score equal to the threshold counts as toxic. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and update ``n_chars``. Documents left blank by the removal are dropped.

    Each sequence is kept in the document with the lowest id. Duplicate rows count as one occurrence and are all kept.
    """
    removed_count_col = unused_column_name(docs)
    deduped_df = remove_repeated_lines(docs, count_col=removed_count_col)
    is_modified = col(removed_count_col) > 0
    deduped_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return deduped_df.drop(removed_count_col)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id from each cluster of near-duplicates.

    Ties on id are broken by text and then by the remaining columns. Empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table.

    Rows that share an id are treated as one document, so all of them are dropped if any is contaminated.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with digests of the ids and of the decoded text.

    Returns one row per input row, including duplicates. ``doc_id`` is the only input column retained.
    """
    return queries.encode_and_decode(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the token ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
