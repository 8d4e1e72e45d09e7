"""Corpus operators applied to the standard tables. Each query takes ``(spark, data_dir)`` and returns a DataFrame.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored at ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    isnotnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from tillwise.llm import byte_pairs, neighbours
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.lexical.index import build_lexical_index
from tillwise.llm.lexical.search import search
from tillwise.llm.main_text.extraction import extract_main_text
from tillwise.llm.near_duplicates import near_duplicate_classes
from tillwise.llm.repeated_lines import remove_repeated_lines
from tillwise.llm.repeated_passages import remove_repeated_passages
from tillwise.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.toxicity.classifier import (
    THRESHOLD,
    ToxicityModel,
    train_toxicity,
    with_toxicity,
)
from tillwise.llm.warc.reading import read_warc
from tillwise.llm.warc.writing import PAGE_ID_FIELD, payload_digest, write_warc
from tillwise.operators.skew import repartition_for_skew_join
from tillwise.sources.scratch import materialize, temporary_folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096

# Reference DuckDB query for ``benchmark_search``: scores every item against every document.
BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT false, item_id, text FROM benchmark
),
terms AS (
    SELECT is_document, id, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
           count(*) AS tf
    FROM (SELECT *, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    WHERE id IS NOT NULL
    GROUP BY ALL
),
lengths AS (
    SELECT id, count(*) OVER () AS documents, 75 + 25 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM terms
    WHERE is_document
    GROUP BY id
),
postings AS (
    SELECT id, term, 1000000000 * tf // (1000 * tf + 12 * m) AS impact,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight
    FROM terms
    JOIN lengths USING (id)
    WHERE is_document
),
scores AS (
    SELECT q.id AS item_id, p.id AS doc_id, sum(q.tf * weight * impact)::BIGINT AS score
    FROM terms q
    JOIN postings p USING (term)
    WHERE NOT q.is_document
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """The path of a vocabulary in ``folder``, or else in the one that the environment variable TOKENIZER_DIR names."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def _is_holdout() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the toxicity model."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the holdout labels."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_holdout())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored = with_toxicity(docs, toxicity_model(docs, data_dir))
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence of each."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of those spans, and all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in SECRET_PATTERNS
        ),
        sha2(
            format_spans(filter_by_kind(*(rule.kind for rule in SECRET_PATTERNS))), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, its best-aligned benchmark item, and all matching item ids."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), every_id=True
    )
    best_match = F.min(struct(-col("score"), "item_id", "score")).alias("best")
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        best_match, sort_array(collect_list("item_id")).alias("item_ids")
    )
    joined = (
        docs.select("doc_id").dropna().distinct().join(leaks_by_doc, "doc_id", "left")
    )
    score = coalesce("best.score", lit(0.0)).alias("score")
    item_ids = coalesce("item_ids", array()).alias("item_ids")
    return joined.select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        "best.item_id",
        score,
        item_ids,
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, token count, and SHA-256 digests of the ids and the decoded text."""
    ranks = byte_pairs.read_ranks(
        resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir)
    )
    return byte_pairs.encode(docs, ranks, decode_again=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests for verifying each document's byte-level BPE encoding and that it decodes to the original text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def warc_round_trip(
    spark: SparkSession, data_dir: str, split_bytes: int = 2**22
) -> DataFrame:
    """Write all pages to WARC and read them back. Revisits take their size and digest from the referenced response."""
    with temporary_folder(spark) as temp_dir:
        write_warc(read_table(spark, data_dir, "pages"), f"{temp_dir}/archives")
        record_metadata = read_warc(spark, f"{temp_dir}/archives", split_bytes).select(
            col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            payload_digest(col("payload")).alias("payload_digest"),
            "record_type",
            coalesce(col("fields")["warc-refers-to"], "record_id").alias("stored_in"),
        )
        records = materialize(record_metadata)
    responses = (
        records.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "response")
    )
    resolved = records.select("page_id", "record_type", "stored_in").join(
        repartition_for_skew_join(responses.distinct()), "stored_in"
    )
    refers_to = when(col("record_type") == "revisit", col("response")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in earlier documents, returning word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding the embedding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, with its length in code points."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = build_lexical_index(read_table(spark, data_dir, "documents"))
    return search(index, read_table(spark, data_dir, "benchmark"), k=20)
