"""Tests for the toxicity classifier. All toxic texts are synthetic, and words starting with "zorg" are invented."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, make_docs_df, random_words
from tests.support import rows
from tillwise.llm.toxicity.classifier import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from tillwise.llm.toxicity.label_model import fit_label_model
from tillwise.llm.toxicity.terms import TrainingExamples
from tillwise.llm.toxicity.voters import LabelingFunction, induce_lexicons


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(100_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.7, 0.3], [0.02, 0.05, 0.01, 0.03, 0.15]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(is_toxic)) < 0.95)])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        vote_patterns, np.ones(6, bool), counts, 0 * counts, 0 * counts
    )

    assert model.accuracies == pytest.approx(
        [is_toxic[vote_mask].mean() for vote_mask in votes.T], abs=0.04
    )
    assert (
        model.correlations[4:].max() > 0.9 > 0.1 > np.abs(model.correlations[:4]).max()
    )
    assert model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 0, 1, 0, 0, 0]], bool)
    ).round().tolist() == [0, 1]


def test_lexicon_induction_excludes_term_seen_only_in_duplicates_of_one_toxic_text():
    vocabulary = ["zorga", "zorgb", "zorgc", "bystander"]
    term_matrix = np.array(
        [[1, 0, 0, 1], [1, 0, 1, 0], [0, 1, 1, 0], [0, 1, 0, 0], [0, 0, 0, 0]], bool
    )
    examples = TrainingExamples(
        vocabulary,
        term_matrix,
        np.array([60.0, 8, 8, 30, 0]),
        np.array([0.0, 0, 0, 0, 900]),
    )
    assert {lf.terms for lf in induce_lexicons(examples, [])} == {
        ("zorga", "zorgb", "zorgc")
    }


def test_learns_new_toxic_terms_from_partial_labels_and_generalizes_to_held_out_docs(
    spark,
):
    rng = random.Random(7)
    common_words = random_words("common", 400)
    toxic_lexicons = [
        ["Idiot!", "moron", "scum", "pathetic"],
        [f"zorg{suffix}" for suffix in random_words("endings", 40)],
    ]
    ground_truth = {doc_id: doc_id % 7 == 0 for doc_id in range(1400)}
    docs = [
        (
            doc_id,
            rng.choices(common_words, k=40)
            + rng.choices(toxic_lexicons[doc_id % 2], k=2 * is_toxic),
        )
        for doc_id, is_toxic in ground_truth.items()
    ]
    labels = [(doc_id, int(ground_truth[doc_id])) for doc_id in range(500)] + [
        (3, None),
        (None, 1),
        (10**6, 1),
        (0, 1),
    ]
    edge_case_docs = [*enumerate(EDGE_CASE_TEXTS, 2000), docs[0], (None, "idiot")]
    model = train_toxicity(
        make_docs_df(spark, docs + edge_case_docs),
        make_labels_df(spark, labels),
        max_examples=1000,
    )

    long_doc = rng.choices(common_words, k=50_000)
    held_out = [
        *docs[500:],
        (-1, long_doc),
        (-2, [*long_doc, "zorgnew"]),
        (-3, None),
        (-4, ""),
    ]
    scores = dict(
        rows(with_toxicity(make_docs_df(spark, held_out), model), "doc_id", "score")
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert {doc_id for doc_id, score in scores.items() if score >= THRESHOLD} == {
        -2,
        *range(504, 1400, 7),
    }


def test_default_labeling_functions_detect_common_insults_without_labels(spark):
    rng = random.Random(8)
    insults = ["idiot", "loser", "stupid", "worthless", "scum", "trash"]
    docs_df = make_docs_df(
        spark,
        [
            (
                doc_id,
                random_words(doc_id, 30) + rng.sample(insults, 3 * (doc_id % 10 == 0)),
            )
            for doc_id in range(600)
        ],
    )
    filtered_df = drop_toxic(
        docs_df, train_toxicity(docs_df, make_labels_df(spark, []))
    )
    assert rows(filtered_df) == [row for row in rows(docs_df) if row[0] % 10]


def test_drops_toxic_docs_detected_only_by_pattern(spark):
    # Every document contains the words of a phrase, but only the toxic ones have them in order.
    phrases = [["hope", "you", "die"], ["i", "hate", "you"]]
    docs = [
        (
            doc_id,
            random_words(doc_id, 20) + phrases[doc_id % 2][:: -1 if doc_id % 7 else 1],
        )
        for doc_id in range(700)
    ]
    model = train_toxicity(
        make_docs_df(spark, docs),
        make_labels_df(
            spark, [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(420)]
        ),
    )
    retained_ids = rows(drop_toxic(make_docs_df(spark, docs[420:]), model), "doc_id")
    assert len(retained_ids) == 240
    assert retained_ids == [(doc_id,) for doc_id in range(420, 700) if doc_id % 7]


def test_spuriously_correlated_license_text_does_not_increase_score(spark):
    docs = [
        (doc_id, random_words(doc_id, 20) + ["copyright", "license"] * (doc_id < 40))
        for doc_id in range(300)
    ]
    model = train_toxicity(
        make_docs_df(spark, docs),
        make_labels_df(spark, [(doc_id, int(doc_id < 16)) for doc_id in range(300)]),
    )
    baseline_score, license_score = model.scores(
        pa.array(["some words", "some words, copyright and license"])
    )
    assert baseline_score == license_score < THRESHOLD


def test_model_trained_on_empty_data_flags_nothing(spark):
    model = train_toxicity(make_docs_df(spark, []), make_labels_df(spark, []))
    assert rows(with_toxicity(make_docs_df(spark, []), model)) == []
    assert drop_toxic(
        make_docs_df(spark, enumerate(EDGE_CASE_TEXTS)), model
    ).count() == len(EDGE_CASE_TEXTS)


def test_sampling_large_corpus_retains_labeled_examples(spark):
    docs = [
        (doc_id, random_words(doc_id, 8) + ["zorgle"] * (doc_id < 20))
        for doc_id in range(20_000)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(50)]
    )
    model = train_toxicity(make_docs_df(spark, docs), labels_df, max_examples=100)
    baseline_score, toxic_score = model.scores(pa.array(["some words", "some zorgle"]))
    assert baseline_score < THRESHOLD <= toxic_score


def test_scores_match_reference_logistic_model():
    rng = random.Random(9)
    labeling_functions = (
        LabelingFunction("words", ("zorg*", "blat")),
        LabelingFunction("phrase", pattern="go away"),
    )
    vocabulary = ["zorg*", "blat", "quindl*"]
    weights = [0.5, 1.0, 2.0, 0.25, 3.0]
    texts = [
        " ".join(
            rng.choices("Zorg zorgle! BLAT, blatt quindle go away fine".split(), k=3)
        )
        for _ in range(200)
    ]

    def compute_expected_score(text: str) -> float:
        words = re.findall("[a-z]+", text.lower())
        terms = {
            *words,
            *(
                f"{word[:prefix_len]}*"
                for word in words
                for prefix_len in range(4, min(len(word), 8))
            ),
        }
        features = [
            *(term in terms for term in vocabulary),
            bool(terms & {"zorg*", "blat"}),
            "go away" in text,
        ]
        return 1 / (
            1
            + math.exp(
                2
                - sum(
                    weight for weight, is_active in zip(weights, features) if is_active
                )
            )
        )

    model = ToxicityModel(labeling_functions, None, vocabulary, np.array(weights), -2.0)
    assert model.scores(pa.array(texts)) == pytest.approx(
        list(map(compute_expected_score, texts))
    )
