"""Select the rare n-grams (seeds) used to search a corpus for benchmark items.

An n-gram's *cost* estimates how many unnecessary alignments it would trigger: its number of distinct contexts in the
corpus times the number of items that contain it. Counting contexts rather than occurrences keeps a heavily duplicated
leak from making its own n-grams look common.

Every low-cost bigram and trigram is a seed, which catches heavily edited copies. The lowest-cost trigram in every
window of ``PHRASE_WORDS`` words is also a seed, which catches any copy that preserves that many consecutive words,
regardless of corpus size.

Boilerplate (``stock`` in column names) is text shared by many items, such as an instruction. It produces no seeds
unless an item has enough of it to count as a leak on its own, such as a passage shared by many questions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    struct,
    when,
)

from tillwise.llm.arrays import (
    mix64,
    parent_indices,
    concat_ranges,
    split_batches,
    rolling_hashes,
)
from tillwise.llm.bloom import BloomFilter
from tillwise.llm.words import Words
from tillwise.operators.skew import repartition_for_skew_join
from tillwise.sources.scratch import materialize

RARE_COST, RARE_OCCURRENCES = 8, 32
# Boilerplate is text covered by phrases of PHRASE_WORDS words that occur in more than FEW_ITEMS distinct items.
PHRASE_WORDS, FEW_ITEMS = 5, 4

# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}])"
)
_CONTEXT_WORDS = 2


class NgramMatches(NamedTuple):
    """N-gram matches as parallel arrays, ordered by position: hash, width, word offset in the batch and text index."""

    grams: np.ndarray
    width: np.ndarray
    at: np.ndarray
    text: np.ndarray


def tokenize_normalized(texts: pa.Array) -> Words:
    """Tokenize into lowercase words without punctuation. In scripts without spaces, each character is a word."""
    return Words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 "), plain=True
    )


class NgramFinder:
    """Searches texts for the n-grams in a ``(gram, width)`` table. Uses a Bloom filter, so false positives can occur."""

    def __init__(self, grams: DataFrame):
        self._filter = BloomFilter(grams.select("gram"))
        self._widths = sorted(
            width for (width,) in grams.select("width").distinct().collect()
        ) or [1]

    def find(self, words: Words, hashes: np.ndarray) -> NgramMatches:
        matches = []
        for width in self._widths:
            grams = rolling_hashes(hashes, width)
            starts = self._filter.may_hold(grams)
            matches.append(
                (grams[starts].view(np.int64), np.full(len(starts), width), starts)
            )
        grams, width, starts = map(np.concatenate, zip(*matches))
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        in_bounds = np.flatnonzero(starts + width <= words.offsets[text_indices + 1])
        order = in_bounds[np.argsort(starts[in_bounds], kind="stable")]
        return NgramMatches(
            grams[order], width[order], starts[order], text_indices[order]
        )


def explode_item_positions(items: DataFrame) -> DataFrame:
    """Explode ``item_words`` to one row per word with its position ``at``, the n-grams starting there and ``is_stock``."""
    widths = {"unigram": 1, "bigram": 2, "trigram": 3, "phrase": PHRASE_WORDS}

    def explode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = batch["item_words"].flatten().to_numpy()
        sizes = batch["item_words"].value_lengths().to_numpy()
        padded_hashes = np.append(hashes, np.zeros(PHRASE_WORDS, np.int64)).view(
            np.uint64
        )
        starts = concat_ranges(0, sizes)
        item_sizes = np.repeat(sizes, sizes)
        grams = {
            name: pa.array(
                rolling_hashes(padded_hashes, width)[: len(hashes)].view(np.int64),
                mask=starts + width > item_sizes,
            )
            for name, width in widths.items()
        }
        return pa.record_batch(
            {
                "item": batch["item"].take(parent_indices(sizes)),
                "at": starts,
                "size": item_sizes,
                **grams,
            }
        )

    schema = ", ".join(
        ["item long, at long, size int", *(f"{name} long" for name in widths)]
    )
    positions = items.select("item", "item_words").mapInArrow(
        lambda batches: map(explode_batch, batches), schema
    )
    boilerplate = _count_items_per_ngram(positions, "phrase").filter(
        col("holders") > FEW_ITEMS
    )
    flagged = (
        positions.join(boilerplate, "phrase", "left")
        .withColumn("starts_stock", isnotnull("holders"))
        .drop("holders")
    )
    trailing_window = (
        Window.partitionBy("item").orderBy("at").rowsBetween(1 - PHRASE_WORDS, 0)
    )
    return flagged.withColumn("is_stock", F.max("starts_stock").over(trailing_window))


def select_seeds(
    texts: DataFrame,
    positions: DataFrame,
    is_boilerplate_sufficient: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return ``(gram, width, item)`` for the seeds that occur in ``texts``.

    ``positions`` is the output of ``explode_item_positions``. ``is_boilerplate_sufficient`` takes an item's boilerplate
    and total word counts and returns whether the boilerplate alone could count as a leak. An item of one or two words
    is its own seed if it occurs at most ``RARE_OCCURRENCES`` times in the corpus.
    """
    item_window = Window.partitionBy("item")
    flagged = positions.withColumn(
        "suffices",
        is_boilerplate_sufficient(count_if("is_stock").over(item_window), col("size")),
    )
    unpivot_expr = "stack(3, if(size = 1, unigram, NULL), 1, bigram, 2, trigram, 3) AS (gram, width)"
    grams = flagged.selectExpr(
        "item", "at", "size", "starts_stock", "is_stock", "suffices", unpivot_expr
    )
    grams = materialize(grams.dropna(subset="gram"))

    # A leaked passage contaminates every item that shares it, so none of those alignments is unnecessary.
    cost = expr("zeroifnull(contexts) * if(is_stock AND suffices, 1, holders)")
    is_rare = when(col("size") < 3, col("occurrences") <= RARE_OCCURRENCES).otherwise(
        cost <= RARE_COST
    )
    gram_stats = grams.join(_count_items_per_ngram(grams, "gram"), "gram").join(
        _count_corpus_ngrams(texts, NgramFinder(grams)), "gram", "left"
    )
    phrase_window = (
        Window.partitionBy("item", "width")
        .orderBy("at")
        .rowsBetween(0, PHRASE_WORDS - 3)
    )
    candidate = struct(cost.alias("cost"), "gram")
    needs_seed = expr(
        f"width = 3 AND (at = 0 OR at + {PHRASE_WORDS} <= size) AND (suffices OR NOT starts_stock)"
    )
    selected = array(
        when(is_rare, candidate), when(needs_seed, F.min(candidate).over(phrase_window))
    ).alias("chosen")
    seeds = gram_stats.select("width", "item", selected).select(
        inline("chosen"), "width", "item"
    )
    return seeds.filter("cost > 0").drop("cost").distinct()


def _count_items_per_ngram(df: DataFrame, gram_col: str) -> DataFrame:
    return repartition_for_skew_join(
        df.select(gram_col, "item")
        .dropna()
        .distinct()
        .groupBy(gram_col)
        .agg(count("*").alias("holders"))
    )


def _count_corpus_ngrams(texts: DataFrame, finder: NgramFinder) -> DataFrame:
    """Return each ``gram`` with its total ``occurrences`` and approximate number of distinct ``contexts``."""

    def hash_contexts(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_normalized(batch["text"])
        hashes = words.hashes()
        hits = finder.find(words, hashes)
        first_word = words.offsets[hits.text]
        last_word = words.offsets[hits.text + 1] - 1
        context = np.uint64(0)
        for distance in range(_CONTEXT_WORDS):
            for neighbour_indices in (
                hits.at - 1 - distance,
                hits.at + hits.width + distance,
            ):
                context = mix64(
                    context ^ hashes[np.clip(neighbour_indices, first_word, last_word)]
                )
        return pa.record_batch({"gram": hits.grams, "context": context.view(np.int64)})

    matches = texts.select("text").mapInArrow(
        lambda batches: map(hash_contexts, split_batches(batches)),
        "gram long, context long",
    )
    aggregations = count("*").alias("occurrences"), approx_count_distinct(
        "context", 0.15
    ).alias("contexts")
    return repartition_for_skew_join(matches.groupBy("gram").agg(*aggregations))
