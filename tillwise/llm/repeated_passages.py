"""Cross-document deduplication of long passages, using Aho-Corasick automata built from repeated phrases.

1. *Find candidates.* A window's *anchor* is the minimum hash of its half-windows (a minimizer). Identical windows have
   the same anchor and adjacent windows usually share one, so a few anchors per text identify every *stretch* (a run of
   windows with the same anchor) that could be a duplicate.
2. *Select phrases.* The windows in those stretches are aggregated, and a subset of the repeated ones is kept as
   *phrases*: those whose context differs between occurrences, those at a text boundary, and enough in between to leave
   no gaps. In any text, the phrases cover the same words as the repeated windows. A phrase's *owner* is the smallest id
   that contains it.
3. *Match.* Phrases and stretches are sharded by anchor. Each shard compiles its phrases into automata and scans its
   stretches, so a text is only sent to shards that can match it. Hot anchors are salted across several shards
   (*lanes*) to limit skew.
4. *Verify and remove.* Each word is encoded as two characters to keep the automata small. Every match is verified
   against the hash of that window in the text before its words are removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    size,
    struct,
)

from tillwise.llm import arrays
from tillwise.llm.corpus import TextRewrite
from tillwise.llm.words import Words
from tillwise.operators.skew import get_shuffle_partitions, repartition_for_skew_join
from tillwise.sources.scratch import materialize, materialized

STRETCHES_PER_SHARD = 4096
PHRASES_PER_AUTOMATON = 4096

_FIRST_LETTER, _LETTERS = ord("!"), 94


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """Return every row of ``docs`` with duplicate passages removed, plus ``n_words`` (original) and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalization. A word and its trailing whitespace are
    removed if it is part of ``window`` consecutive words that also occur in a document with a smaller id. Duplicates
    are detected on the original input. Repeats within a document, or between rows with the same id, are ignored.

    Null texts stay null and have zero words. Rows with a null id are excluded from deduplication and returned
    unchanged. Texts are never truncated. Other columns pass through regardless of name, and empty input produces empty
    output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rewrite = TextRewrite(docs, id_col, text_col)
    candidates = _find_candidate_texts(
        rewrite.rows.select("id", "version", "text").filter("id IS NOT NULL"), window
    )
    hits = _locate_phrases(
        candidates, materialize(_find_repeated_phrases(candidates, window)), window
    )
    hits_by_text = materialize(
        hits.groupBy("id", "version").agg(
            collect_set(struct("start", "phrase")).alias("hits")
        )
    )

    joined = rewrite.rows.join(hits_by_text, ["id", "version"], "left")
    schema = (
        joined.drop("hits")
        .withColumns(dict.fromkeys(["n_words", "n_removed"], lit(0).cast("long")))
        .schema
    )
    deduplicated = joined.mapInArrow(
        lambda batches: (
            _remove_passages(batch, window) for batch in arrays.split_batches(batches)
        ),
        schema,
    )
    return rewrite.finish(deduplicated, "n_words", "n_removed")


class _Windows:
    """Sliding word windows over a batch of texts, filtered to the batch's ``anchors`` if that column is present."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.batch = batch
        self.width = width
        self.words = Words(batch["text"])
        self.word_hashes = self.words.hashes()
        self.text, self.first = self.words.windows(width)
        half_width = (width + 1) // 2
        min_hashes = arrays.sliding_extreme(
            np.minimum,
            arrays.rolling_hashes(self.word_hashes, half_width),
            width - half_width + 1,
        )
        self.anchor = arrays.mix64(min_hashes[self.first]).view(np.int64)
        if "anchors" in batch.schema.names:
            anchors, lanes = batch["anchors"].flatten().flatten()
            lanes = (
                lanes.take(pc.index_in(self.anchor, anchors)).fill_null(0).to_numpy()
            )
            self.text, self.first, self.anchor, self.lanes = (
                values[lanes > 0]
                for values in (self.text, self.first, self.anchor, lanes)
            )
            self.phrase = arrays.rolling_hashes(self.word_hashes, width)[
                self.first
            ].view(np.int64)
        self.id = batch["id"].to_numpy()[self.text]

    def _shards(self, num_shards: int) -> np.ndarray:
        salt = arrays.mix64(self.id.view(np.uint64)).view(np.int64) % self.lanes
        return (self.anchor % num_shards + salt) % num_shards

    def _spelled(self, first: np.ndarray, words: np.ndarray) -> pa.StringArray:
        word_codes = (
            (self.word_hashes.view(np.uint32) % _LETTERS + _FIRST_LETTER)
            .astype(np.uint8)
            .view(np.uint16)
        )
        return arrays.to_string_array(
            word_codes[arrays.concat_ranges(first, words)],
            2 * arrays.sizes_to_offsets(words),
        )

    def anchors(self) -> dict:
        run_starts = arrays.run_starts(self.text, self.anchor)
        return {"anchor": self.anchor[run_starts], "id": self.id[run_starts]}

    def occurrences(self) -> dict:
        """Return each window with a hash of its adjacent words. ``needed`` flags text boundaries and local hash minima."""
        padded_hashes = np.pad(self.word_hashes, 1)
        context = (
            arrays.mix64(padded_hashes[self.first])
            ^ padded_hashes[self.first + self.width + 1]
        )
        needed = self.first == self.words.offsets[self.text]
        needed |= self.first + self.width == self.words.offsets[self.text + 1]
        if len(self.phrase) >= self.width:
            minima = arrays.sliding_extreme(np.minimum, self.phrase, self.width)
            needed |= (
                arrays.sliding_extreme(
                    np.maximum, np.pad(minima, self.width - 1, "edge"), self.width
                )
                == self.phrase
            )
        context = context.view(np.int64)
        return {
            "anchor": self.anchor,
            "phrase": self.phrase,
            "id": self.id,
            "context": context,
            "needed": needed,
        }

    def owned_phrases(self, num_shards: int) -> dict:
        owned_hashes, offsets = arrays.from_list_array(self.batch["owned"])
        owner_ids = (
            self.batch["id"]
            .take(arrays.parent_indices(np.diff(offsets)))
            .take(pc.index_in(self.phrase, pa.array(owned_hashes)))
        )
        indices = np.flatnonzero(pc.equal(owner_ids, self.id).fill_null(False))
        indices = indices[np.unique(self.phrase[indices], return_index=True)[1]]
        encoded = self._spelled(self.first[indices], np.full(len(indices), self.width))
        return {
            "shard": self._shards(num_shards)[indices],
            "id": self.id[indices],
            "phrase": self.phrase[indices],
            "letters": encoded,
        }

    def lanes_of_hot_windows(self, num_shards: int) -> dict:
        return {
            "phrase": self.phrase[self.lanes > 1],
            "lane": self._shards(num_shards)[self.lanes > 1],
        }

    def stretches(self, num_shards: int) -> dict:
        """Return the encoded words of each run of consecutive windows that share an anchor."""
        run_starts = arrays.run_starts(
            self.text, self.anchor, self.first - np.arange(len(self.first))
        )
        text_indices = self.text[run_starts]
        first_words = self.first[run_starts]
        return {
            "shard": self._shards(num_shards)[run_starts],
            "id": self.id[run_starts],
            "version": self.batch["version"].take(text_indices),
            "start": first_words - self.words.offsets[text_indices],
            "letters": self._spelled(
                first_words,
                np.diff(run_starts, append=len(self.first)) + self.width - 1,
            ),
        }


def _map_windows(
    texts: DataFrame, width: int, columns: Callable[[_Windows], dict], schema: str
) -> DataFrame:
    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            yield pa.record_batch(columns(_Windows(batch, width)))

    return texts.mapInArrow(process_batches, schema)


def _find_candidate_texts(texts: DataFrame, width: int) -> DataFrame:
    """Return the distinct texts that share anchors with another document, with those anchors and their lane counts."""
    anchor_rows = _map_windows(texts, width, _Windows.anchors, "anchor long, id long")
    with materialized(texts.sparkSession, anchor_rows) as anchors:
        num_lanes = ceil(count("*") / STRETCHES_PER_SHARD).alias("lanes")
        shared_anchors = (
            anchors.groupBy("anchor")
            .agg(num_lanes, (F.min("id") < F.max("id")).alias("recurs"))
            .filter("recurs")
        )
        anchor_set = collect_set(struct("anchor", "lanes")).alias("anchors")
        anchors_by_id = materialize(
            anchors.join(repartition_for_skew_join(shared_anchors), "anchor")
            .groupBy("id")
            .agg(anchor_set)
        )
    return materialize(
        texts.join(anchors_by_id, "id").dropDuplicates(["id", "version"])
    )


def _find_repeated_phrases(candidates: DataFrame, width: int) -> DataFrame:
    """Return ``(phrase, owner)`` for the repeated windows selected as phrases.

    If every occurrence of a window is followed by the same word, the next window occurs in the same documents and is
    removed wherever this one is. A run of removed windows can therefore only start or end where contexts differ or at
    a text boundary.
    """
    schema = "anchor long, phrase long, id long, context long, needed boolean"
    grouped = _map_windows(candidates, width, _Windows.occurrences, schema).groupBy(
        "anchor", "phrase"
    )
    is_phrase = expr(
        "min(id) < max(id) AND (bool_or(needed) OR min(context) < max(context))"
    ).alias("is_phrase")
    return (
        grouped.agg(F.min("id").alias("owner"), is_phrase)
        .filter("is_phrase")
        .select("phrase", "owner")
    )


def _locate_phrases(candidates: DataFrame, phrases: DataFrame, width: int) -> DataFrame:
    """Return ``(id, version, start, phrase)`` for each match of an encoded phrase in a document later than its owner."""
    total_anchors = candidates.agg(F.sum(size("anchors.lanes"))).first()[0] or 0
    num_shards = max(
        total_anchors // STRETCHES_PER_SHARD, 4 * get_shuffle_partitions(candidates)
    )

    owners = candidates.join(
        phrases.groupBy("owner").agg(collect_list("phrase")).toDF("id", "owned"), "id"
    )
    encoded_phrases = _map_windows(
        owners,
        width,
        lambda windows: windows.owned_phrases(num_shards),
        "shard long, id long, phrase long, letters string",
    )
    hot_anchor_texts = candidates.filter(array_max("anchors.lanes") > 1)
    lanes = _map_windows(
        hot_anchor_texts,
        width,
        lambda windows: windows.lanes_of_hot_windows(num_shards),
        "phrase long, lane long",
    )
    sharded_phrases = encoded_phrases.join(
        lanes.distinct(), "phrase", "left"
    ).withColumn("shard", coalesce("lane", "shard"))

    schema = "shard long, id long, version long, start long, letters string"
    stretches = _map_windows(
        candidates, width, lambda windows: windows.stretches(num_shards), schema
    )
    partitioned = stretches.unionByName(
        sharded_phrases.drop("lane"), allowMissingColumns=True
    ).repartition("shard")
    return partitioned.sortWithinPartitions("shard").mapInArrow(
        lambda batches: (
            hits
            for shard in arrays.groups(batches, "shard")
            for hits in _search_shard(shard, width)
        ),
        "id long, version long, start long, phrase long",
    )


def _search_shard(shard: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    phrases = shard.filter(shard["phrase"].is_valid())
    stretches = shard.filter(shard["phrase"].is_null())
    haystack = " ".join(stretches["letters"].to_pylist())
    offsets = arrays.sizes_to_offsets(
        pc.binary_length(stretches["letters"]).to_numpy() + 1
    )
    for start in range(0, len(phrases), PHRASES_PER_AUTOMATON):
        automaton = ahocorasick.Automaton()
        for index, encoded in enumerate(
            phrases["letters"].slice(start, PHRASES_PER_AUTOMATON).to_pylist(), start
        ):
            automaton.add_word(encoded, (*automaton.get(encoded, ()), index))
        automaton.make_automaton()

        matches = [
            (end + 1 - 2 * width, index)
            for end, indices in automaton.iter(haystack)
            for index in indices
        ]
        positions, phrase_indices = np.array(matches, np.int64).reshape(-1, 2).T
        stretch_indices = np.searchsorted(offsets, positions, "right") - 1
        hits = pa.record_batch(
            {
                "id": stretches["id"].take(stretch_indices),
                "version": stretches["version"].take(stretch_indices),
                "start": stretches["start"].to_numpy()[stretch_indices]
                + (positions - offsets[stretch_indices]) // 2,
                "phrase": phrases["phrase"].take(phrase_indices),
            }
        )
        yield hits.filter(pc.less(phrases["id"].take(phrase_indices), hits["id"]))


def _remove_passages(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words, texts = Words(batch["text"]), batch["text"]
    n_removed = np.zeros(len(batch), np.int64)
    has_hits = batch["hits"].is_valid()
    if has_hits.true_count:
        deduplicated, n_removed[np.flatnonzero(has_hits)] = _remove_matched_words(
            batch.filter(has_hits), width
        )
        texts = pc.replace_with_mask(texts, has_hits, deduplicated.cast(texts.type))
    columns = {name: batch[name] for name in batch.schema.names if name != "hits"}
    return pa.record_batch(
        {**columns, "text": texts, "n_words": words.counts, "n_removed": n_removed}
    )


def _remove_matched_words(
    batch: pa.RecordBatch, width: int
) -> tuple[pa.StringArray, np.ndarray]:
    """Remove the words covered by hash-verified matches. Return the texts and the removed word count for each."""
    words = Words(batch["text"])
    starts, phrases = (field.to_numpy() for field in batch["hits"].flatten().flatten())
    first_words = (
        words.offsets[pc.list_parent_indices(batch["hits"]).to_numpy()] + starts
    )
    first_words = first_words[
        arrays.rolling_hashes(words.hashes(), width).view(np.int64)[first_words]
        == phrases
    ]
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(words.starts) + 1)
        for bounds in (first_words, first_words + width)
    )
    removed_words = np.flatnonzero(np.cumsum(start_counts - end_counts))

    text_indices = arrays.parent_indices(words.counts)[removed_words]
    end_offsets = np.minimum(
        np.append(words.starts, len(words.data))[removed_words + 1],
        words.text_offsets[text_indices + 1],
    )
    keep_mask = np.ones(words.text_offsets[-1], bool)
    keep_mask[words.text_offsets[:-1]] = False
    keep_mask[
        arrays.concat_ranges(
            words.starts[removed_words], end_offsets - words.starts[removed_words]
        )
    ] = False
    data = np.frombuffer(words.data, np.uint8, len(keep_mask))[keep_mask]
    return arrays.to_string_array(
        data, arrays.sizes_to_offsets(keep_mask)[words.text_offsets]
    ), np.bincount(text_indices, minlength=len(batch))
