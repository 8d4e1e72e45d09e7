"""Streaming deduplication by id with compact state and no limit on how late duplicates can arrive.

``dropDuplicates`` keeps one state row per id indefinitely. Here each state row is a compressed bitmap of ``RANGE_IDS``
consecutive ids. Database-generated ids are dense, so this needs up to 2,048 times fewer rows, and a full range
compresses to a few bytes. Sparse ids are still deduplicated exactly, but need one state row each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    col,
    expr,
    isnull,
    lit,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DecimalType, StructField, TimestampType

# Ids in a micro-batch are clustered, so wider ranges would concentrate the work in a few tasks.
RANGE_BITS = 11
RANGE_IDS = 2**RANGE_BITS


def deduplicate_by_first_arrival(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each id. All columns must be integers, timestamps or decimals of up to 18 digits."""
    if not df.isStreaming:
        return df.dropDuplicates([id_column])

    def deduplicate_group(
        _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        packed_bitmap = (
            zlib.decompress(state.get[0]) if state.exists else bytes(RANGE_IDS // 8)
        )
        seen = np.unpackbits(np.frombuffer(packed_bitmap, np.uint8))
        for chunk in chunks:
            bit_positions, first_indices = np.unique(
                chunk[id_column].to_numpy() % RANGE_IDS, return_index=True
            )
            yield chunk.take(first_indices[seen[bit_positions] == 0])
            seen[bit_positions] = 1
        state.update((zlib.compress(np.packbits(seen).tobytes()),))

    # pandas would cast columns containing nulls to doubles and lose precision, so track nulls in a separate bitmask.
    fields = df.schema.fields
    null_mask = reduce(
        add, (isnull(field.name).cast("long") * 2**i for i, field in enumerate(fields))
    )
    id_range = shiftright(col(id_column).cast("long"), RANGE_BITS)
    encoded = df.select(
        *map(_encode_as_long, fields),
        null_mask.alias("null_bits"),
        id_range.alias("id_range"),
    )
    deduplicated = encoded.groupBy("id_range").applyInPandasWithState(
        deduplicate_group,
        encoded.schema.toNullable(),
        "bitmap binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    not_null_flags = (bit_get("null_bits", lit(i)) == 0 for i in range(len(fields)))
    return deduplicated.select(
        [
            when(is_not_null, _decode_from_long(field)).alias(field.name)
            for is_not_null, field in zip(not_null_flags, fields)
        ]
    )


def _encode_as_long(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    elif isinstance(field.dataType, DecimalType):
        value = value * 10**field.dataType.scale
    return zeroifnull(value.cast("long")).alias(field.name)


def _decode_from_long(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, TimestampType):
        value = timestamp_micros(value)
    elif isinstance(field.dataType, DecimalType):
        value = value * expr(f"1E-{field.dataType.scale}BD")
    return value.cast(field.dataType.simpleString())
