"""Tests for the built-in corpus queries and the corpus pipeline on the sample tables."""

import html
import re
import zlib

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_docs_df,
    random_words,
    read_parquet_rows,
)
from tests.support import assert_same_rows, physical_plan, rows, run_sql
from tillwise.llm import queries
from tillwise.sources.scratch import materialize

PAGE_COLUMNS = ("page_id", "url", "html")


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[tuple]:
    return sorted(read_parquet_rows(sample_dir, "documents", "doc_id", "text"))


def test_secret_spans(spark, sample_dir, docs):
    def compute_expected(text):
        spans = brute_force.shaped_secrets(text, whole_matches=True)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, sha256(",".join(":".join(map(str, span)) for span in spans))

    result_df = queries.secret_spans(spark, sample_dir)
    assert rows(result_df.drop("spans")) == [
        (doc_id, *compute_expected(text)) for doc_id, text in docs
    ]
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_token_counts_and_bpe_round_trip(spark, sample_dir, docs, pieces, encoding):
    counts = [(doc_id, len(pieces.encode(text))) for doc_id, text in docs]
    result_df = queries.token_counts(spark, sample_dir)
    assert rows(result_df.drop("n_bytes")) == [
        (doc_id, count, count > 4096) for doc_id, count in counts
    ]
    encoded = [(doc_id, encoding.encode_ordinary(text), text) for doc_id, text in docs]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert rows(queries.byte_pair_round_trip(spark, sample_dir)) == expected


def test_near_duplicates(spark, sample_dir, docs):
    expected = [
        (doc_id, root, root != doc_id)
        for doc_id, root in brute_force.near_duplicate_classes(docs).items()
    ]
    assert rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_line_dedup(spark, sample_dir, docs):
    assert rows(
        queries.line_dedup(spark, sample_dir)
    ) == brute_force.without_repeated_lines(docs)


def test_passage_dedup(spark, sample_dir, docs):
    expected = [
        (*counts, sha256(" ".join(kept_words)))
        for *counts, kept_words in brute_force.without_repeated_passages(docs, 50)
    ]
    assert rows(queries.passage_dedup(spark, sample_dir)) == expected


def test_benchmark_leaks(spark, sample_dir, docs):
    items = [
        " ".join(text.split())
        for (text,) in read_parquet_rows(sample_dir, "benchmark", "text")
    ]
    exact_match_ids = {
        doc_id
        for doc_id, text in docs
        if any(map(" ".join(text.split()).__contains__, items))
    }
    actual = rows(queries.benchmark_leaks(spark, sample_dir))
    assert exact_match_ids and exact_match_ids <= {
        doc_id for doc_id, _, _, score, _ in actual if score == 1
    }
    assert len(actual) == len(docs) and sum(
        has_leak for _, has_leak, _, _, _ in actual
    ) <= 1.2 * len(exact_match_ids)


def test_toxicity_on_held_out_labels(spark, sample_dir, docs):
    labels = dict(read_parquet_rows(sample_dir, "labels", "doc_id", "toxic"))
    actual = rows(queries.toxicity_scores(spark, sample_dir))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id, _ in docs
    ]
    eval_pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in labels
    ]
    assert sum(label == predicted for label, predicted in eval_pairs) > 0.9 * len(
        eval_pairs
    )
    assert eval_pairs.count((1, 1)) > eval_pairs.count((1, 0))


def test_nearest_neighbours(spark, sample_dir):
    vectors = dict(read_parquet_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    expected = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 20 == 0
        for vec_id in brute_force.nearest(vectors, query_id, 20)
    }
    actual = rows(queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id")
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_page_texts(spark, sample_dir):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:h1|p|b|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = sorted(
        (page_id, url, extract_article(page))
        for page_id, url, page in read_parquet_rows(sample_dir, "pages", *PAGE_COLUMNS)
    )
    result_df = queries.page_texts(spark, sample_dir)
    assert rows(result_df) == [(*page, len(page[2])) for page in pages]
    assert "Exchange" not in physical_plan(result_df)


def test_benchmark_search(spark, sample_dir):
    assert_same_rows(
        queries.benchmark_search(spark, sample_dir),
        run_sql(queries.BENCHMARK_SEARCH_SQL, sample_dir),
    )


def write_corpus(spark, data_dir, docs, benchmark_items):
    docs_df = make_docs_df(spark, docs).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_docs_df(spark, benchmark_items, "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    labels = [(doc_id, int(doc_id >= 900)) for doc_id, _ in docs if doc_id is not None]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_benchmark_leaks_lists_all_matching_items_per_document(spark, tmp_path):
    first_item = random_words("first", 20)
    second_item = random_words("second", 20)
    docs = [
        (
            1,
            first_item
            + random_words("between", 200)
            + replace_words(second_item, [10]),
        ),
        (2, second_item),
        (3, random_words("clean", 40)),
    ]
    write_corpus(
        spark,
        tmp_path,
        docs,
        [
            (12, first_item),
            (9, first_item),
            (4, second_item),
            (5, random_words("unseen", 20)),
        ],
    )
    expected = [
        (1, True, 9, 1.0, [4, 9, 12]),
        (2, True, 4, 1.0, [4]),
        (3, False, None, 0.0, []),
    ]
    assert rows(queries.benchmark_leaks(spark, str(tmp_path))) == expected


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    words = random_words("original", 150)
    item = random_words("item", 25)
    footer = "\nhome\nabout\ncontact"
    docs = [
        (1, words),
        (2, replace_words(words, [70])),
        (3, f"first{footer}"),
        (4, f"second{footer}"),
        (5, footer),
    ]
    docs += [
        (6, random_words("host", 90) + item),
        (7, "twice"),
        (7, "twice"),
        (None, words),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    docs += [(doc_id, random_words(doc_id, 30)) for doc_id in range(100, 300)]
    # Synthetic toxic documents, written for this test.
    docs += [
        (doc_id, [*random_words(doc_id, 30), "stupid", "idiot"])
        for doc_id in range(900, 930)
    ]
    write_corpus(spark, tmp_path, docs, [(1, item)])

    current_df, dropped_ids = queries.read_table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, current_df = current_df, materialize(
            stage(spark, current_df, str(tmp_path))
        )
        assert current_df.dtypes == previous_df.dtypes
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in set(rows(previous_df, "doc_id"))
                - set(rows(current_df, "doc_id"))
            )
        )
    assert dropped_ids == [list(range(900, 930)), [5], [2, 21, 22, 23], [6]]
    assert rows(current_df.filter("doc_id IN (4, 7)"), "text", "n_chars") == [
        ("second", 6),
        ("twice", 5),
    ]
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, current_df, str(tmp_path))
    expected = [
        (doc_id, sha256(text or ""))
        for doc_id, text in rows(current_df, "doc_id", "text")
    ]
    assert rows(encoded_df, "doc_id", "decoded_sha256") == expected


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
