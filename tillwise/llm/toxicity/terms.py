"""Extract word and prefix stem features from text. The stem ``idio*`` matches all longer words with that prefix."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, sqrt

from tillwise.llm.arrays import parent_indices, run_starts, split_batches
from tillwise.llm.words import Words
from tillwise.sources.scratch import materialized

STEM_LENGTHS = (4, 5, 6, 7)

# Standard deviations by which a term's toxic rate is discounted, to penalize estimates based on few texts.
_WILSON_Z_SCORE = 2.5


class Terms:
    """The words and stems in a batch of texts. Stems are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, plain=True)
        encoded = words.strings().dictionary_encode()
        self._texts = len(texts)
        self._text = parent_indices(words.counts)
        self._word = encoded.indices.to_numpy()
        self._forms = [encoded.dictionary]
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(encoded.dictionary, 0, length), "*", ""
            )
            self._forms.append(
                pc.if_else(
                    pc.greater(pc.utf8_length(encoded.dictionary), length), stems, None
                )
            )

    def presence(self, vocabulary: Sequence[str]) -> np.ndarray:
        """Return a boolean document-term matrix. ``vocabulary`` must not contain duplicates."""
        term_presence = np.zeros((self._texts, len(vocabulary)), bool)
        vocabulary_array = pa.array(vocabulary, pa.string())
        for forms in self._forms:
            term_indices = (
                pc.index_in(forms, vocabulary_array)
                .fill_null(-1)
                .to_numpy()[self._word]
            )
            hits = np.flatnonzero(term_indices >= 0)
            term_presence[self._text[hits], term_indices[hits]] = True
        return term_presence

    def totals(self, toxicity: np.ndarray) -> pa.RecordBatch:
        """Return each term's document frequency and the total toxicity of the texts that contain it."""
        terms = pa.concat_arrays(self._forms).dictionary_encode()
        term_indices = (
            terms.indices.fill_null(-1)
            .to_numpy()
            .reshape(len(self._forms), -1)[:, self._word]
        )
        pairs = np.sort(
            (term_indices.astype(np.int64) * self._texts + self._text)[
                term_indices >= 0
            ]
        )
        term_indices, text_indices = np.divmod(pairs[run_starts(pairs)], self._texts)
        toxic_counts = np.bincount(term_indices, toxicity[text_indices]).astype(
            np.float64
        )
        return pa.record_batch(
            {
                "term": terms.dictionary,
                "texts": np.bincount(term_indices),
                "toxic": toxic_counts,
            }
        )


def match_patterns(texts: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    """Return a boolean matrix of which texts match which patterns (RE2 syntax). Null text is treated as empty."""
    matches = np.zeros((len(texts), len(patterns)), bool)
    for i, pattern in enumerate(patterns):
        matches[:, i] = pc.match_substring_regex(texts.fill_null(""), pattern).to_numpy(
            zero_copy_only=False
        )
    return matches


class TrainingExamples(NamedTuple):
    """Training texts grouped by the terms they contain and the patterns they match.

    Each group has one row in ``present`` and in ``matched``, and a ``toxic`` and a ``clean`` sample weight.
    """

    vocabulary: list[str]
    present: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    matched: np.ndarray | None = None


def collect_examples(
    texts: DataFrame,
    targets: DataFrame,
    max_terms: int,
    seed_terms: Sequence[str] = (),
    patterns: Sequence[str] = (),
) -> TrainingExamples:
    """Featurize the texts in ``targets`` using ``seed_terms`` and the ``max_terms`` terms most predictive of toxicity.

    ``targets`` has a ``toxicity`` between 0 and 1 for each of a bounded number of distinct ``(id, version)`` keys.
    Each text is also matched against ``patterns``.
    """
    target_texts = (
        texts.join(broadcast(targets), ["id", "version"])
        .select("text", "toxicity")
        .distinct()
    )
    with materialized(texts.sparkSession, target_texts) as sample:
        vocabulary = list(
            dict.fromkeys([*seed_terms, *_select_predictive_terms(sample, max_terms)])
        )

        def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                features = [
                    Terms(batch["text"]).presence(vocabulary),
                    match_patterns(batch["text"], patterns),
                ]
                bits = np.packbits(np.hstack(features), axis=1)
                yield pa.record_batch(
                    {
                        "bits": [row.tobytes() for row in bits],
                        "toxicity": batch["toxicity"],
                    }
                )

        grouped = sample.mapInArrow(featurize, "bits binary, toxicity double").groupBy(
            "bits"
        )
        totals = (
            grouped.agg(F.sum("toxicity").alias("toxic"), count("*").alias("texts"))
            .toArrow()
            .sort_by("bits")
        )

    num_features = len(vocabulary) + len(patterns)
    bits = np.frombuffer(b"".join(totals["bits"].to_pylist()), np.uint8).reshape(
        len(totals), (num_features + 7) // 8
    )
    term_presence, pattern_matches = np.hsplit(
        np.unpackbits(bits, axis=1, count=num_features).view(bool), [len(vocabulary)]
    )
    toxic_counts = totals["toxic"].to_numpy()
    return TrainingExamples(
        vocabulary,
        term_presence,
        toxic_counts,
        totals["texts"].to_numpy() - toxic_counts,
        pattern_matches,
    )


def _select_predictive_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select terms that occur mostly in toxic texts, keeping the top ones by Wilson lower bound of their toxic rate."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield Terms(batch["text"]).totals(batch["toxicity"].to_numpy())

    grouped = sample.mapInArrow(
        count_terms, "term string, texts long, toxic double"
    ).groupBy("term")
    totals = grouped.agg(
        F.sum("texts").alias("texts"), F.round(F.sum("toxic"), 6).alias("toxic")
    )
    text_count = col("texts")
    toxic_count = col("toxic")
    margin = _WILSON_Z_SCORE * sqrt(
        toxic_count * (1 - toxic_count / text_count) + _WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (toxic_count + _WILSON_Z_SCORE**2 / 2 - margin) / (
        text_count + _WILSON_Z_SCORE**2
    )
    top_terms = (
        totals.filter((text_count > 1) & (toxic_count > text_count / 2))
        .orderBy(lower_bound.desc(), "term")
        .limit(max_terms)
    )
    with materialized(sample.sparkSession, top_terms) as materialized_terms:
        return sorted(row.term for row in materialized_terms.collect())
