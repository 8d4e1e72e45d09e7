"""Parallel reader for multiline CSV files.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell whether it is inside
a quoted field. This module reads the files as plain text instead, and each task finds its *quote toggles*: lines that
start outside a quoted field and end inside one, or vice versa (``odd`` in column names). Counting quotes is not enough,
because a quote in an unquoted field, as in ``5" disk``, is a literal. Each task therefore evaluates its lines for both
possible initial quote states, and the preceding splits of the file determine which result applies.

A line that starts and ends outside quotes is a complete record and is parsed in place. Only the lines of multiline
records are shuffled for reassembly.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    from_csv,
    isnull,
    last,
    lit,
    lower,
    raise_error,
    replace,
    shiftright,
    sort_array,
    struct,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.sources.scratch import materialize

# Pickle this module by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPLIT_KEY = ["file", "split"]
_FIELD_PATTERN = '(?:(?:"[^"]*+")++|(?!")[^,]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_CORRUPT_RECORD_COLUMN = "malformed record"

# Match lines that end inside a quoted field, when starting outside and inside quotes respectively (RE2 syntax).
_CONTENT = '(?:[^"]|"")*'
_UNQUOTED = '(?:[^",][^,]*)?'
_OPEN_FIELD_PATTERN = f'(?:(?:"{_CONTENT}")?{_UNQUOTED},)*"{_CONTENT}'
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_OPEN_FIELD_PATTERN}$",
    f'^{_CONTENT}(?:"{_UNQUOTED},{_OPEN_FIELD_PATTERN})?$',
)


def read_split_csv(
    spark: SparkSession, path: str, schema: StructType, options: Mapping[str, object]
) -> DataFrame:
    """Read the CSV files at ``path``, each of which must have a header. ``options`` are passed to ``from_csv``.

    The files are read once, eagerly, and their lines are materialized in the shared folder. Both LF and CRLF line
    endings are accepted, and blank lines between records are skipped. A mismatched header, a stray or unclosed quote,
    or a record that does not match ``schema`` raises an error that names the file.
    """
    text_df = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    ).text(path, lineSep="\n")
    lines = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    records = _assemble_records(materialize(_add_line_numbers(lines)))
    header_matches = (
        lower(translate("record", '"', "")) == ",".join(schema.names).lower()
    )
    header_check = when(header_matches, False).otherwise(
        _raise_csv_error(f"does not start with the header {','.join(schema.names)}")
    )
    return _parse_records(
        records.filter(
            when(col("is_header"), header_check).otherwise(col("record") != "")
        ),
        schema,
        options,
    )


def _raise_csv_error(reason: str) -> Column:
    return raise_error(concat(lit("The CSV file "), "file", lit(f" {reason}.")))


def _ends_in_quotes(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside a quoted field. Row 0 assumes it starts outside quotes, row 1 inside."""
    lines = lines.cast(pa.large_binary())
    end_states = np.repeat([[False], [True]], len(lines), axis=1)
    has_quote = pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    for end_state, pattern in zip(end_states, _ENDS_IN_QUOTES_PATTERNS):
        end_state[has_quote] = pc.match_substring_regex(
            lines.filter(has_quote), pattern
        ).to_numpy(zero_copy_only=False)
    return end_states


def _find_quote_toggles(end_states: np.ndarray, starts_in_quotes: bool) -> np.ndarray:
    """Flag the quote toggles among consecutive lines, given the ``_ends_in_quotes`` result and the initial state.

    Each line preserves the quote state, inverts it, or resets it to a fixed value. The state after a line is therefore
    the value set by the most recent reset, flipped once for each inversion since.
    """
    inversion_parity = (
        np.cumsum(np.append(False, end_states[0] & ~end_states[1])) % 2 == 1
    )
    is_reset = np.append(True, end_states[0] == end_states[1])
    last_reset_idx = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
    return np.diff(
        (np.append(starts_in_quotes, end_states[0]) ^ inversion_parity)[last_reset_idx]
        ^ inversion_parity
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's ``number``, toggle flag (``is_odd``) and prior toggle count (``odd_before``) within its split.

    The last two have one column per initial state: suffix 0 if the split starts outside quotes, 1 if inside. A task
    reads each of its splits in order, which avoids the shuffle that a window function would require.
    """
    added_types = {"number": "long"}
    for start_state in (0, 1):
        added_types |= {
            f"is_odd_{start_state}": "boolean",
            f"odd_before_{start_state}": "long",
        }

    def annotate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split = None
        line_offset = 0
        toggle_counts = [0, 0]
        for batch in _slice_batches_by_split(batches):
            if (
                split := (batch["file"][0].as_py(), batch["split"][0].as_py())
            ) != last_split:
                last_split = split
                line_offset = 0
                toggle_counts = [0, 0]
            end_states = _ends_in_quotes(batch["line"])
            columns = [np.arange(len(batch)) + line_offset]
            for start_state in (0, 1):
                toggles = _find_quote_toggles(
                    end_states, (start_state + toggle_counts[start_state]) % 2 == 1
                )
                columns += [
                    toggles,
                    np.cumsum(toggles) - toggles + toggle_counts[start_state],
                ]
                toggle_counts[start_state] += toggles.sum()
            line_offset += len(batch)
            yield pa.record_batch(
                [*batch.columns, *columns], [*batch.schema.names, *added_types]
            )

    return lines.mapInArrow(
        annotate_batches,
        ", ".join(map(" ".join, [*lines.dtypes, *added_types.items()])),
    )


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice the batches at split boundaries so that each output batch belongs to a single split."""
    for batch in filter(len, batches):
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _SPLIT_KEY
        ]
        boundaries = (
            pc.indices_nonzero(pc.or_(*key_changes)).to_numpy().astype(np.int64) + 1
        )
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """For each split, count the quote toggles in the preceding splits of its file. The windows have one row per split.

    Quote state propagates across splits the same way ``_find_quote_toggles`` propagates it across lines.
    """
    splits = lines.groupBy(_SPLIT_KEY).agg(
        *(count_if(f"is_odd_{state}").alias(f"odd_{state}") for state in (0, 1))
    )
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn(
        "swaps",
        count_if(expr("odd_0 % 2 = 1 AND odd_1 % 2 = 1")).over(preceding_window),
    )
    last_reset = last(
        expr("if((odd_0 + odd_1) % 2 = 1, odd_0 + swaps, NULL)"), ignorenulls=True
    ).over(preceding_window)
    starts_in_quotes = (zeroifnull(last_reset) + col("swaps")) % 2 == 1
    splits = splits.withColumn(
        "odd", when(starts_in_quotes, col("odd_1")).otherwise(col("odd_0"))
    )
    offset = zeroifnull(F.sum("odd").over(preceding_window))
    validated_offset = when(F.sum("odd").over(file_window) % 2 == 0, offset).otherwise(
        _raise_csv_error("has a stray or unclosed quote")
    )
    return splits.select(*_SPLIT_KEY, validated_offset.alias("carry"))


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return ``(file, is_header, record)`` rows. Each pair of quote toggles in a file delimits one multiline record."""
    is_toggle, prior_toggles = (
        expr(f"if(carry % 2 = 0, {name}_0, {name}_1)")
        for name in ("is_odd", "odd_before")
    )
    lines = lines.join(materialize(_compute_split_offsets(lines)), _SPLIT_KEY)
    lines = lines.withColumns(
        {"is_odd": is_toggle, "odd_before": col("carry") + prior_toggles}
    )
    is_single_line = expr("NOT is_odd AND odd_before % 2 = 0")
    single_line_df = lines.filter(is_single_line).selectExpr(
        "file", "split = 0 AND number = 0 AS is_header", "line AS record"
    )

    # Validate quoting: an unclosed quote would pair with an unrelated one and merge all the records between them.
    balanced_line = expr(
        """concat(if(odd_before % 2 = 1, '"', ''), line, if((odd_before % 2 = 1) = is_odd, '', '"'))"""
    )
    line = (
        when(balanced_line.rlike(_VALID_QUOTING_PATTERN), col("line"))
        .otherwise(_raise_csv_error("has a stray quote"))
        .alias("line")
    )
    sorted_lines = sort_array(collect_list(struct("split", "number", line)))["line"]
    grouped_lines = lines.filter(~is_single_line).groupBy(
        "file", shiftright("odd_before", 1)
    )
    multiline_df = grouped_lines.agg(
        array_join(sorted_lines, "\n").alias("record")
    ).selectExpr("file", "false AS is_header", "record")
    stripped_record = expr(
        r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    return single_line_df.union(multiline_df).withColumn("record", stripped_record)


def _parse_records(
    records: DataFrame, schema: StructType, options: Mapping[str, object]
) -> DataFrame:
    # from_csv treats U+FFFF as a line terminator, so replace it with a placeholder while parsing.
    reserved_char = lit(chr(0xFFFF))
    placeholder = lit(uuid.uuid4().hex)
    permissive_options = {
        **options,
        "header": False,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parse_schema = StructType(
        [*schema.toNullable(), StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed_row = from_csv(
        replace("record", reserved_char, placeholder),
        parse_schema.toDDL(),
        permissive_options,
    )
    # explode makes Spark parse each record only once, regardless of how many fields downstream filters reference.
    parsed_df = records.select("file", explode(array(parsed_row)).alias("row"))
    schema_check = when(isnull(col("row")[_CORRUPT_RECORD_COLUMN]), True).otherwise(
        _raise_csv_error("has a malformed record")
    )

    def restore_field(field: StructField) -> Column:
        value = col("row")[field.name]
        return (
            replace(value, placeholder, reserved_char)
            if field.dataType == StringType()
            else value
        ).alias(field.name)

    return parsed_df.filter(schema_check).select(*map(restore_field, schema))
