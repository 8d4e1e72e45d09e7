"""Train a toxicity classifier from labeling functions (LFs) and a small labelled set, and score texts with it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    isnull,
    xxhash64,
)

from tillwise.llm.arrays import split_batches
from tillwise.llm.corpus import (
    bounded_sample,
    column,
    sanitize_text,
    select_id_and_text,
)
from tillwise.llm.toxicity.label_model import LabelModel, fit_label_model, sigmoid
from tillwise.llm.toxicity.terms import Terms, collect_examples, match_patterns
from tillwise.llm.toxicity.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
    induce_lexicons,
    filter_toxic_functions,
    get_patterns,
    get_vocabulary,
    compute_votes,
)
from tillwise.sources.scratch import materialize

THRESHOLD = 0.3
# Together with the induced lexicons, this bounds the distinct vote vectors collected to fit the label model.
MAX_LABELING_FUNCTIONS = 16

_SPARSITY, _SHRINKAGE, _SWEEPS = 1.0, 0.01, 30


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with one weight per ``vocabulary`` term, followed by one per toxic LF.

    LFs that vote clean are only used by the label model. They have no weight here, since weights are non-negative and
    can only raise a score.
    """

    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    vocabulary: list[str]
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        batch_scores = [np.zeros(0)]
        patterns = get_patterns(filter_toxic_functions(self.voters))
        for batch in split_batches([pa.record_batch({"text": texts})]):
            term_presence = Terms(batch["text"]).presence(self.vocabulary)
            pattern_matches = match_patterns(batch["text"], patterns)
            features = _build_features(
                self.voters, self.vocabulary, term_presence, pattern_matches
            )
            text_indices, feature_indices = np.nonzero(features)
            batch_scores.append(
                sigmoid(
                    self.intercept
                    + np.bincount(
                        text_indices, self.weights[feature_indices], len(batch)
                    )
                )
            )
        return np.concatenate(batch_scores)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    lfs: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    max_examples: int = 50_000,
    max_terms: int = 1024,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``. ``labels`` assigns 0 or 1 to a subset of the ids, and may be empty.

    1. Induce additional lexicons from at most ``max_examples`` labelled texts.
    2. Apply every labeling function to every text, and fit the label model to the vote counts.
    3. Fit the classifier to the label model's posteriors for at most ``max_examples`` texts. Up to half of them are
       sampled from the labelled texts first, and use their known label as the target. The features are the votes of
       the toxic LFs (lexicon or pattern), their terms, and at most ``max_terms`` other terms.

    Texts are deduplicated, and null text is treated as empty. Null labels, labels for unknown ids and rows with a null
    id are ignored. Conflicting labels for a text are averaged. With no training signal, all scores are low.
    """
    if not 0 < len(lfs) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"There must be 1 to {MAX_LABELING_FUNCTIONS} voters.")
    texts = (
        select_id_and_text(docs, id_col, text_col)
        .filter("id IS NOT NULL")
        .withColumn("version", xxhash64("text"))
    )
    labels = labels.select(
        column(id_col).cast("long").alias("id"),
        column(label_col).cast("double").alias("label"),
    )
    labels_by_text = (
        texts.select("id", "version")
        .join(labels.dropna().distinct(), "id")
        .groupBy("version")
    )
    labelled = materialize(
        labels_by_text.agg(F.min("id").alias("id"), avg("label").alias("toxicity"))
    )

    seed_terms = get_vocabulary(filter_toxic_functions(lfs))
    examples = collect_examples(
        texts, bounded_sample(labelled, "version", max_examples), max_terms, seed_terms
    )
    lfs = (*lfs, *induce_lexicons(examples, seed_terms))
    votes_df = materialize(
        _compute_vote_masks(texts, lfs).join(labelled.drop("id"), "version", "left")
    )
    label_model, posteriors = _fit_label_model_to_votes(votes_df, lfs)

    labelled_sample = materialize(
        bounded_sample(
            votes_df.filter("toxicity IS NOT NULL"), "version", max_examples // 2
        )
    )
    unlabelled_sample = bounded_sample(
        votes_df.filter("toxicity IS NULL"),
        "version",
        max_examples - labelled_sample.count(),
    )
    targets = labelled_sample.union(unlabelled_sample).join(
        broadcast(posteriors), "votes"
    )
    targets = targets.select(
        "id", "version", coalesce("toxicity", "posterior").alias("toxicity")
    )
    toxic_lfs = filter_toxic_functions(lfs)
    examples = collect_examples(
        texts, targets, max_terms, get_vocabulary(toxic_lfs), get_patterns(toxic_lfs)
    )
    features = _build_features(
        lfs, examples.vocabulary, examples.present, examples.matched
    )
    weights, intercept = _fit_logistic(features, examples.toxic, examples.clean)
    return ToxicityModel(lfs, label_model, examples.vocabulary, weights, intercept)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed only from each row's full text.

    Null or empty text gets the model's minimum score. Duplicate rows are preserved, empty input produces an empty
    DataFrame, and an existing ``score`` column is replaced. No shuffle is required.
    """
    return docs.withColumn("score", _score(model, text_col))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``."""
    return docs.filter(_score(model, text_col) < threshold)


def _score(model: ToxicityModel, text_col: str) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(sanitize_text(text_col))


def _build_features(
    lfs: Sequence[LabelingFunction],
    vocabulary: Sequence[str],
    term_presence: np.ndarray,
    pattern_matches: np.ndarray,
) -> np.ndarray:
    return np.hstack(
        [
            term_presence,
            compute_votes(
                filter_toxic_functions(lfs), vocabulary, term_presence, pattern_matches
            ),
        ]
    )


def _compute_vote_masks(texts: DataFrame, lfs: Sequence[LabelingFunction]) -> DataFrame:
    """Return ``(version, id, votes)`` for each distinct text, where ``votes`` is a bitmask with one bit per LF."""

    def apply_lfs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vote_masks = apply_labeling_functions(lfs, batch["text"]) @ (
                1 << np.arange(len(lfs))
            )
            yield batch.select(["id", "version"]).append_column(
                "votes", pa.array(vote_masks)
            )

    votes_df = texts.mapInArrow(apply_lfs, "id long, version long, votes long")
    return votes_df.groupBy("version", "votes").agg(F.min("id").alias("id"))


def _fit_label_model_to_votes(
    votes_df: DataFrame, lfs: Sequence[LabelingFunction]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it along with its ``posterior`` for each distinct ``votes`` bitmask."""
    counts_df = votes_df.groupBy("votes").agg(
        count_if(isnull("toxicity")), F.sum("toxicity"), F.sum(1 - col("toxicity"))
    )
    vote_masks, *counts = (
        values.fill_null(0).to_numpy()
        for values in counts_df.toArrow().sort_by("votes").columns
    )
    votes = (vote_masks[:, None] >> np.arange(len(lfs))) & 1 == 1
    model = fit_label_model(votes, np.array([lf.toxic for lf in lfs]), *counts)
    return model, votes_df.sparkSession.createDataFrame(
        pa.table({"votes": vote_masks, "posterior": model.posterior(votes)})
    )


def _fit_logistic(
    features: np.ndarray, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression by coordinate descent, and return its weights and intercept.

    Weights are constrained to be non-negative, so padding abusive text with harmless words cannot lower its score.
    """
    total_counts = toxic_counts + clean_counts
    rows_by_feature = [np.flatnonzero(feature) for feature in features.T]
    weights = np.zeros(len(rows_by_feature))
    intercept = -3.0
    log_odds = np.full(len(total_counts), intercept)

    def newton_step(rows: np.ndarray | slice, penalty_gradient: float) -> float:
        probs = sigmoid(log_odds[rows])
        gradient = (
            toxic_counts[rows].sum() - total_counts[rows] @ probs - penalty_gradient
        )
        return float(
            np.clip(
                gradient / (total_counts[rows] @ (probs * (1 - probs)) + _SHRINKAGE),
                -1,
                1,
            )
        )

    for _ in range(_SWEEPS):
        for feature in reversed(range(len(rows_by_feature))):
            step = newton_step(
                rows_by_feature[feature], _SPARSITY + _SHRINKAGE * weights[feature]
            )
            step = max(step, -weights[feature])
            weights[feature] += step
            log_odds[rows_by_feature[feature]] += step
        step = newton_step(slice(None), _SHRINKAGE * (intercept + 3))
        intercept += step
        log_odds += step
    return weights, intercept
