"""Detect benchmark contamination in training texts, including edited copies of benchmark items.

1. *Seed.* One pass over the corpus determines which of the items' n-grams are rare; see ``seeds``.
2. *Join.* Tasks extract the passages around n-grams that pass a Bloom filter of the seeds, and a join on the seeds
   pairs them with items. Only those passages are shuffled, and the benchmark can be any size.
3. *Align.* Word-level Smith-Waterman finds the best local alignment for each pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode_outer,
    first,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches,
    to_list_array,
)
from tillwise.llm.corpus import select_id_and_text, anti_join_ids
from tillwise.llm.seeds import (
    NgramFinder,
    select_seeds,
    explode_item_positions,
    tokenize_normalized,
)
from tillwise.operators.skew import deterministic_salt
from tillwise.sources.scratch import materialize

# Alignment scores for a matching word, a mismatched word, and a gap on either side.
MATCH, MISMATCH, GAP = 2, -1, -1
# Maximum number of words an alignment can span per item word before its gap penalties cancel out its matches.
_CONTEXT_FACTOR = (MATCH - GAP) // -GAP

_PASSAGE_KEY = ["id", "version", "start"]
_ALIGNMENT_BATCH_SIZE = 64


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that define contamination. Words are compared ignoring case and punctuation.

    An alignment must reach ``min_score`` times the score of a verbatim copy, and at least the score of ``few_words``
    matching words; shorter items must match verbatim. The score of ``many_words`` matching words suffices for any item.

    Boilerplate ("stock" wording) shared by many items is weaker evidence. The item's non-boilerplate words must
    therefore reach ``min_score`` or ``many_words`` on their own, unless the alignment reaches the score of
    ``passage_words`` matching words or ``nearly_whole`` times the score of a verbatim copy.
    """

    min_score: float = 0.5
    few_words: int = 8
    many_words: int = 13
    passage_words: int = 32
    nearly_whole: float = 0.8

    def points_needed(self, item_length: int) -> float:
        return MATCH * min(
            item_length,
            self.many_words,
            max(self.few_words, self.min_score * item_length),
        )

    def own_points_needed(
        self, raw_score: int, item_length: int, non_boilerplate_length: int
    ) -> float:
        if raw_score >= MATCH * min(
            self.passage_words, self.nearly_whole * item_length
        ):
            return 0
        return MATCH * min(self.many_words, self.min_score * non_boilerplate_length)

    def stock_suffices(self, boilerplate_length: Column, item_length: Column) -> Column:
        return boilerplate_length >= least(
            lit(self.passage_words), self.nearly_whole * item_length
        )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: ContaminationRule = ContaminationRule(),
    every_id: bool = False,
) -> DataFrame:
    """Return one row per document and benchmark item found in it. ``items`` must have ``item_id`` and ``text``.

    The output has both ids, ``score`` (1 for a verbatim copy), and the ``first_word`` and ``end_word`` (exclusive) of
    the best alignment in the document. Ties go to the earliest alignment.

    Items with identical words are reported once under the lowest ``item_id``, or under each of their ids if
    ``every_id`` is set. Texts and items that are null or have no words never match, and a one- or two-word item matches
    only if it is rare. Documents with a null id are skipped, and rows that share an id count as one document. Other
    columns are ignored. The result is empty if either input is. Texts are never truncated, and searching one takes
    about 40 times its size in memory.
    """
    texts = select_id_and_text(docs, id_col, text_col).filter("id IS NOT NULL")
    items = materialize(
        _deduplicate_items(select_id_and_text(items, "item_id", "text"))
    )
    positions = materialize(explode_item_positions(items))
    seeds = materialize(select_seeds(texts, positions, rule.stock_suffices))
    max_item_length = items.agg(F.max(size("item_words"))).first()[0] or 0
    passages = materialize(
        _extract_candidate_passages(
            texts, NgramFinder(seeds), max_item_length * _CONTEXT_FACTOR
        )
    )

    boilerplate = positions.groupBy("item").agg(
        collect_list(when(col("is_stock"), col("at"))).alias("stock")
    )
    pairs = _find_candidate_pairs(passages, seeds).join(
        materialize(items.drop("item_ids").join(boilerplate, "item")), "item"
    )
    pairs = pairs.join(passages.select(*_PASSAGE_KEY, "words"), _PASSAGE_KEY)
    context_size = size("item_words") * _CONTEXT_FACTOR
    context_start = greatest(col("first_hit") - context_size, lit(0))
    context_words = F.slice(
        "words",
        (context_start + 1).cast("int"),
        (col("last_hit") + context_size - context_start).cast("int"),
    )
    start = (col("start") + context_start).alias("start")
    pairs = pairs.select(
        "id", "item_id", "item_words", "stock", start, context_words.alias("words")
    )
    schema = "id long, item_id long, score double, first_word long, end_word long"
    alignments = pairs.mapInArrow(
        lambda batches: (_align_pairs(batch, rule) for batch in batches), schema
    )
    best_alignment = F.min(
        struct(-col("score"), "first_word", "end_word", "score")
    ).alias("best")
    matches = alignments.groupBy("id", "item_id").agg(best_alignment)
    if every_id:
        matches = matches.join(items.select("item_id", "item_ids"), "item_id", "left")
        matches = matches.withColumn("item_id", explode_outer("item_ids"))
    return matches.select(
        col("id").alias(id_col),
        "item_id",
        "best.score",
        "best.first_word",
        "best.end_word",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop all rows of the documents flagged by ``find_contamination``. Rows with a null id are kept."""
    return anti_join_ids(
        docs,
        id_col,
        materialize(
            find_contamination(docs, items, id_col, text_col, rule).select(id_col)
        ),
    )


def align_local(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the raw score of the best local alignment and its start and end offsets in ``passage``.

    The DP matrix is filled row by row. Each cell packs its score in the high bits and its alignment start in the low
    bits, so a single maximum propagates both. Gaps along a row are computed with a running maximum.
    """
    score_unit = 2**32
    columns = np.arange(len(passage) + 1)
    gap_penalties = columns * (GAP * score_unit)
    row, best_score, start, end = columns, 0, 0, 0
    for word in item:
        cells = np.maximum(row + GAP * score_unit, columns)
        np.maximum(
            cells[1:],
            row[:-1]
            + np.where(passage == word, MATCH * score_unit, MISMATCH * score_unit),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        best_col = (row // score_unit).argmax()
        if row[best_col] // score_unit > best_score:
            (best_score, start), end = divmod(int(row[best_col]), score_unit), int(
                best_col
            )
    return best_score, start, end


def batch_alignment_scores(items: pa.ListArray, passages: pa.ListArray) -> np.ndarray:
    """Return the ``align_local`` score of each pair. Items must be sorted longest first, and no list may be empty.

    The DP matrices are concatenated horizontally, so each step fills one row of every unfinished matrix. The gap
    penalty between adjacent matrices exceeds any alignment score, which stops the running maximum from carrying over.
    """
    (item_words, item_offsets), (passage_words, passage_offsets) = from_list_array(
        items
    ), from_list_array(passages)
    item_lengths = np.diff(item_offsets)
    passage_lengths = np.diff(passage_offsets)
    gap_penalties = np.arange(len(passage_words)) * GAP - parent_indices(
        passage_lengths
    ) * (MATCH * item_lengths[0])
    row = np.zeros(len(passage_words), np.int64)
    best_scores = np.zeros(len(passage_lengths), np.int64)
    for i in range(item_lengths[0]):
        num_active = np.count_nonzero(item_lengths > i)
        starts = passage_offsets[:num_active]
        end = passage_offsets[num_active]
        is_match = passage_words[:end] == np.repeat(
            item_words[item_offsets[:num_active] + i], passage_lengths[:num_active]
        )
        cells = np.roll(row[:end], 1)
        cells[starts] = 0
        cells += np.where(is_match, MATCH, MISMATCH)
        np.maximum(cells, np.maximum(row[:end] + GAP, 0), out=cells)
        row = np.maximum.accumulate(cells - gap_penalties[:end]) + gap_penalties[:end]
        best_scores[:num_active] = np.maximum(
            best_scores[:num_active], np.maximum.reduceat(row, starts)
        )
    return best_scores


def _deduplicate_items(items: DataFrame) -> DataFrame:
    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "words": to_list_array(
                        words.hashes().view(np.int64), words.offsets
                    ),
                }
            )

    tokenized = items.mapInArrow(tokenize_batches, "id long, words array<long>").filter(
        size("words") > 0
    )
    deduplicated = tokenized.groupBy(xxhash64("words")).agg(
        F.min("id"), collect_set("id"), first("words")
    )
    return deduplicated.toDF("item", "item_id", "item_ids", "item_words")


def _extract_candidate_passages(
    texts: DataFrame, seed_finder: NgramFinder, context_size: int
) -> DataFrame:
    """Return the word hashes within ``context_size`` of candidate seeds, merging overlaps, and the seed positions."""

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_normalized(batch["text"])
            hashes = words.hashes()
            ngrams, _, hits, text_idx = seed_finder.find(words, hashes)
            if not len(hits):
                continue
            starts = np.maximum(hits - context_size, words.offsets[text_idx])
            ends = np.minimum(hits + context_size, words.offsets[text_idx + 1])
            hit_offsets = np.flatnonzero(np.r_[True, starts[1:] >= ends[:-1], True])
            text_idx = text_idx[hit_offsets[:-1]]
            starts = starts[hit_offsets[:-1]]
            ends = ends[hit_offsets[1:] - 1]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(text_idx),
                    "version": batch["version"].take(text_idx),
                    "start": starts - words.offsets[text_idx],
                    "words": to_list_array(
                        hashes[concat_ranges(starts, ends - starts)].view(np.int64),
                        sizes_to_offsets(ends - starts),
                    ),
                    "gram": to_list_array(ngrams, hit_offsets),
                    "at": to_list_array(
                        hits - np.repeat(starts, np.diff(hit_offsets)), hit_offsets
                    ),
                }
            )

    schema = "id long, version long, start long, words array<long>, gram array<long>, at array<long>"
    return texts.withColumn("version", xxhash64("text")).mapInArrow(
        extract_passages, schema
    )


def _find_candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each passage and ``item`` that share a seed, with the ``first_hit`` and ``last_hit`` of the shared seeds.

    The join is salted to avoid skew from seeds that occur in many texts and many items.
    """
    hits = passages.select(
        *_PASSAGE_KEY,
        deterministic_salt(*_PASSAGE_KEY).alias("salt"),
        inline(arrays_zip("gram", "at")),
    )
    salted_seeds = hits.select("gram", "salt").distinct().join(seeds, "gram")
    pairs = hits.join(salted_seeds, ["gram", "salt"]).groupBy(*_PASSAGE_KEY, "item")
    return pairs.agg(F.min("at").alias("first_hit"), F.max("at").alias("last_hit"))


def _align_pairs(pairs: pa.RecordBatch, rule: ContaminationRule) -> pa.RecordBatch:
    """Score all pairs in batches and compute spans only for contaminated ones, since most pairs share only a seed."""
    item_lengths = pairs["item_words"].value_lengths().to_numpy()
    order = np.argsort(-item_lengths)
    raw_scores = np.zeros(len(pairs), np.int64)
    for offset in range(0, len(pairs), _ALIGNMENT_BATCH_SIZE):
        batch_idx = order[offset : offset + _ALIGNMENT_BATCH_SIZE]
        raw_scores[batch_idx] = batch_alignment_scores(
            pairs["item_words"].take(batch_idx), pairs["words"].take(batch_idx)
        )
    is_contaminated = raw_scores >= np.array(
        [rule.points_needed(length) for length in item_lengths.tolist()]
    )

    scores = raw_scores / (MATCH * item_lengths)
    spans = np.tile(pairs["start"].to_numpy(), (2, 1))
    for row in np.flatnonzero(is_contaminated):
        item, boilerplate_idx, passage = (
            pairs[name][row].values.to_numpy()
            for name in ("item_words", "stock", "words")
        )
        spans[:, row] += align_local(item, passage)[1:]
        if len(boilerplate_idx) and (
            threshold := rule.own_points_needed(
                raw_scores[row], len(item), len(item) - len(boilerplate_idx)
            )
        ):
            masked_item = np.where(
                np.isin(np.arange(len(item)), boilerplate_idx), 0, item
            )
            is_contaminated[row] = align_local(masked_item, passage)[0] >= threshold
    ids = {"id": pairs["id"], "item_id": pairs["item_id"]}
    return pa.record_batch(
        {**ids, "score": scores, "first_word": spans[0], "end_word": spans[1]}
    ).filter(is_contaminated)
