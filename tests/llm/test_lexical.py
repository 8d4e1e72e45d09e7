import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, make_docs_df, random_words
from tests.support import rows
from tillwise.llm.lexical.index import build_lexical_index, open_lexical_index
from tillwise.llm.lexical.postings import (
    PostingList,
    compress,
    compute_impacts,
    encode_varints,
    decode_varints,
)
from tillwise.llm.lexical.search import top_k_documents, search


def make_posting_list(docs, term_freqs, norms) -> PostingList:
    compressed = compress(
        np.zeros(len(docs), np.int32),
        np.array(docs, np.int32),
        np.array(term_freqs, np.int32),
        norms,
    )
    return PostingList(*(column[0].as_py() for column in compressed.values()), norms)


def test_varint_encoding_round_trips():
    numbers = np.array(
        [0, 1, 127, 128, 2**14 - 1, 2**14, 2**21, 2**28 - 1, 2**28, 2**31 - 1], np.int32
    )
    encoded, sizes = encode_varints(numbers)
    assert (
        sizes.tolist() == [1, 1, 1, 2, 2, 3, 4, 4, 5, 5]
        and decode_varints(encoded).tolist() == numbers.tolist()
    )


def test_impacts_are_independent_of_decode_order_and_bounded_by_block_maxima():
    rng = np.random.default_rng(1)
    docs = np.sort(rng.choice(90_000, 700, replace=False))
    norms = rng.integers(900, 5000, 100_000)
    term_freqs = rng.integers(1, 400, 700)
    expected = np.zeros(100_000, np.int64)
    expected[docs] = compute_impacts(term_freqs, norms[docs])
    postings = make_posting_list(docs, term_freqs, norms)
    all_docs = np.arange(100_000)
    assert (
        postings.bounds_at(all_docs) >= expected
    ).all() and postings.is_packed.sum() == 6
    assert postings.between(docs[300], docs[390])[0].tolist() == docs[300:390].tolist()
    assert postings.is_packed.sum() == 4
    assert (postings.impacts_at(all_docs) == expected).all()


def test_block_maxima_prune_candidates_without_decoding_non_essential_list():
    norms = np.full(20_000, 1200)
    common_term_freqs = np.ones(20_000)
    common_term_freqs[:100] = 50
    common = make_posting_list(range(20_000), common_term_freqs, norms)
    rare = make_posting_list(range(0, 20_000, 10), np.ones(2000), norms)
    assert top_k_documents([(100, common), (5000, rare)], np.arange(20_000), k=3)[
        0
    ].tolist() == [0, 10, 20]
    assert (
        common.is_packed.sum() == 157 - 4
    ), "only the first window, which sets the threshold, needs the common term"


@pytest.mark.parametrize(("shard_postings", "k"), [(2**21, 5), (1, 20)])
def test_search_matches_brute_force(spark, monkeypatch, shard_postings, k):
    monkeypatch.setattr("tillwise.llm.lexical.index.SHARD_POSTINGS", shard_postings)
    monkeypatch.setattr("tillwise.llm.lexical.index._POSTINGS_AT_ONCE", 1000)
    monkeypatch.setattr("tillwise.llm.lexical.search.BLOCK_TERMS", 60)
    rng = random.Random(k)
    vocabulary = random_words("terms", 400)

    def random_text(max_words: int) -> str:
        return " ".join(
            rng.choices(
                vocabulary,
                [1 / rank for rank in range(1, 401)],
                k=rng.randint(1, max_words),
            )
        )

    duplicate_text = random_text(30)
    docs = [
        (key, duplicate_text if key % 3 == 0 else random_text(30))
        for key in rng.sample(range(-7000, 7000), 14_000)
    ]
    queries = [
        *enumerate(
            [
                duplicate_text,
                vocabulary[0],
                vocabulary[-1],
                *(random_text(12) for _ in range(12)),
            ]
        )
    ]
    results_df = search(
        build_lexical_index(make_docs_df(spark, docs)),
        make_docs_df(spark, queries, "item_id"),
        k,
    )
    assert rows(results_df) == brute_force.rank_documents(docs, queries, k)


def test_reopened_index_handles_edge_case_rows(spark, tmp_path):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "Éa éa ÉA K_k"),
        (51, "twice"),
        (51, "twice"),
        (None, "twice"),
    ]
    docs.append(
        (52, " ".join([*random_words("long", 100_000), *["often"] * 20_000, "last"]))
    )
    queries = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "ÉA k"),
        (51, "TWICE twice unknown"),
        (52, "often last"),
    ]
    build_lexical_index(make_docs_df(spark, docs), str(tmp_path / "index"))
    queries_df = make_docs_df(
        spark,
        [*queries[:-1] * 2, (52, "often"), (52, "last"), (None, "twice")],
        "item_id",
    )
    results_df = search(open_lexical_index(spark, str(tmp_path / "index")), queries_df)
    assert rows(results_df) == brute_force.rank_documents(docs, queries, 20)


@pytest.mark.parametrize(
    ("docs", "queries"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, "!")], [(1, "a")]),
        ([(key, "a") for key in range(600)], [(1, "a")]),
    ],
)
def test_returns_no_rows_for_empty_inputs_or_zero_idf_terms(spark, docs, queries):
    assert (
        rows(
            search(
                build_lexical_index(make_docs_df(spark, docs)),
                make_docs_df(spark, queries, "item_id"),
            )
        )
        == []
    )
