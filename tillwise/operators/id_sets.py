"""Filter a large table by ID, using a broadcast bitmap to avoid shuffling it."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, isnotnull

from tillwise.operators.skew import distinct_keys, add_match_flag

# Limits the broadcast bitmap to about 100 MB.
MAX_WORDS = 3_000_000


class IdSet(NamedTuple):
    """A single-column DataFrame of integer ``ids``, plus a bitmap of 64-bit ``words`` if small enough to broadcast.

    Without ``words``, filtering falls back to a regular join. Duplicates are ignored, and null is never a member.
    """

    ids: DataFrame
    words: DataFrame | None = None

    @classmethod
    def packed(cls, ids: DataFrame, max_id_count: int | None = None) -> IdSet:
        """Build a bitmap, count its words eagerly and keep it if within ``MAX_WORDS``. ``ids`` is re-read on each use.

        The count is skipped if ``max_id_count``, a known upper bound on the number of IDs, guarantees the bitmap fits.
        """
        bits = (
            ids.toDF("id")
            .dropna()
            .selectExpr("shiftright(id, 6) AS _word", f"{_bit_mask_sql('id')} AS _bits")
        )
        words = bits.groupBy("_word").agg(bit_or("_bits").alias("_bits"))
        can_broadcast = (
            max_id_count is not None and max_id_count <= MAX_WORDS
        ) or words.count() <= MAX_WORDS
        return cls(ids, words if can_broadcast else None)

    @property
    def is_broadcast(self) -> bool:
        """Whether filtering uses a broadcast join, which guarantees that the input is not shuffled."""
        return self.words is not None

    def among(self, df: DataFrame, column: str) -> DataFrame:
        return self._join(df, column, "left_semi")

    def not_among(self, df: DataFrame, column: str) -> DataFrame:
        return self._join(df, column, "left_anti")

    def with_flag(self, df: DataFrame, column: str, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether the value of ``column`` is in the set."""
        if not self.is_broadcast:
            return add_match_flag(df, column, distinct_keys(self.ids), flag_col)
        return self._join(df, column, "left").select(
            *df.columns, isnotnull("_word").alias(flag_col)
        )

    def _join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        if not self.is_broadcast:
            return df.join(self.ids.toDF(column), column, how).select(df.columns)
        is_member = expr(
            f"shiftright({column}, 6) = _word AND (_bits & {_bit_mask_sql(column)}) != 0"
        )
        return df.join(broadcast(self.words), is_member, how)


def _bit_mask_sql(column: str) -> str:
    return f"shiftleft(1L, int({column} & 63))"
