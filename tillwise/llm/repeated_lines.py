"""Corpus-wide line deduplication, for removing boilerplate such as menus, footers and licence headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.corpus import TextRewrite, bind_once
from tillwise.llm.words import WHITESPACE
from tillwise.operators.skew import repartition_for_skew_join
from tillwise.sources.scratch import materialize


def remove_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 3,
    count_col: str = "n_removed_lines",
) -> DataFrame:
    """Return every row of ``docs`` with duplicate lines removed and the number of removed lines in ``count_col``.

    A window is ``window`` consecutive non-blank lines, compared after trimming whitespace. The first occurrence,
    ordered by id and then position, is kept. Later occurrences, including those in the same text, are removed along
    with any blank lines inside them. Duplicates are detected on the original input, and all other text is unchanged.

    Null and empty texts are unchanged. Rows with a null id are excluded from deduplication and returned unchanged.
    Duplicate rows count as one occurrence, and different texts with the same id are ordered by hash. Texts are never
    truncated. Other columns pass through regardless of name, and empty input produces empty output.

    Duplicate detection shuffles only hashes and positions. The table of lines to remove grows with the corpus, so it is
    never broadcast: a shuffle hash join is always used, which shuffles the texts once without sorting them.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rewrite = TextRewrite(docs, id_col, text_col)
    windows = materialize(
        rewrite.rows.filter("id IS NOT NULL").select(
            "id", "version", inline(_hash_line_windows(window))
        )
    )
    joined = rewrite.rows.join(
        materialize(_find_duplicate_lines(windows)).hint("shuffle_hash"),
        ["id", "version"],
        "left",
    )
    output_columns = {
        "text": when(isnull("covered"), col("text")).otherwise(
            bind_once(_split_lines(), _join_remaining_lines)
        ),
        count_col: coalesce(array_size("covered"), lit(0)).cast("long"),
    }
    return rewrite.finish(joined.withColumns(output_columns), count_col)


def _split_lines() -> Column:
    return split("text", "\n")


def _hash_line_windows(width: int) -> Column:
    """Return a text's sliding windows, each as a 128-bit hash (``high``, ``low``) with its first and last line number."""

    def hash_line(line: Column, line_number: Column) -> Column:
        def hash_content(content: Column) -> Column:
            high = xxhash64(content)
            low = xxhash64(lit(1), content)
            return when(
                content != "",
                struct(
                    high.alias("high"), low.alias("low"), line_number.alias("number")
                ),
            )

        return bind_once(btrim(line, lit(WHITESPACE.decode())), hash_content)

    def hash_window(lines: Column) -> Column:
        return struct(
            xxhash64(lines["high"]).alias("high"),
            xxhash64(lines["low"]).alias("low"),
            lines[0]["number"].alias("first"),
            lines[width - 1]["number"].alias("last"),
        )

    def build_windows(lines: Column) -> Column:
        start_lines = F.slice(lines, 1, greatest(size(lines) - width + 1, lit(0)))
        return transform(
            start_lines,
            lambda _, i: bind_once(F.slice(lines, i + 1, width), hash_window),
        )

    return bind_once(array_compact(transform(_split_lines(), hash_line)), build_windows)


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return the line numbers covered by duplicate windows, per text. Texts without duplicates are omitted."""
    position = struct("id", "version", "first")
    window_stats = windows.groupBy("high", "low").agg(
        F.min(position).alias("earliest"), count("*").alias("times")
    )
    duplicates = windows.join(
        repartition_for_skew_join(window_stats.filter("times > 1")), ["high", "low"]
    ).filter(position > col("earliest"))
    spans = transform(
        collect_set(struct("first", "last")),
        lambda span: sequence(span["first"], span["last"]),
    )
    return duplicates.groupBy("id", "version").agg(
        array_distinct(flatten(spans)).alias("covered")
    )


def _join_remaining_lines(lines: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), col("covered"))
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")
