"""Co-partition join inputs by write task, so that rows are shuffled only once, before joins add columns."""

from __future__ import annotations

import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillwise.operators.skew import ROWS_PER_TASK, get_shuffle_partitions

TASK_COLUMN = "_task"
_MIN_ROWS_PER_TASK = 1000


class KeyPartitioner(NamedTuple):
    """Maps each key to one of ``tasks`` partitions.

    Co-partitioned tables join without another shuffle when the join keys include ``TASK_COLUMN``.
    """

    tasks: int
    task: Column

    @classmethod
    def fitting(cls, df: DataFrame, key: str, slice_sql: str) -> KeyPartitioner | None:
        """Build a partitioner that balances ``df`` without splitting small slices.

        Returns None if a single key exceeds the target partition size. ``slice_sql`` maps ``key`` to a small
        zero-based slice id, which bounds the data collected to the driver.
        """
        key_counts = df.groupBy(key).count()
        slice_stats = (
            key_counts.groupBy(expr(slice_sql))
            .agg(F.sum("count"), F.max("count"))
            .collect()
        )
        size_by_slice = {slice_id: size for slice_id, size, _ in slice_stats}
        sizes = [
            size_by_slice.get(slice_id, 1)
            for slice_id in range(max(size_by_slice, default=0) + 1)
        ]
        target_size = min(
            max(sum(sizes) // get_shuffle_partitions(df), _MIN_ROWS_PER_TASK),
            ROWS_PER_TASK,
        )
        if any(max_key_rows > target_size for _, _, max_key_rows in slice_stats):
            return None
        offsets = ", ".join(
            str(preceding_rows // target_size)
            for preceding_rows in accumulate(sizes[:-1], initial=0)
        )
        partition_counts = ", ".join(
            str(math.ceil(size / target_size)) for size in sizes
        )
        partition_sql = f"int(array({offsets})[{slice_sql}] + pmod(xxhash64({key}), array({partition_counts})[{slice_sql}]))"
        # Use at least two partitions, since Spark would reshuffle a single partition for each join.
        return cls(max(sum(sizes) // target_size + 1, 2), expr(partition_sql))

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's partition id as ``TASK_COLUMN`` and repartition by it."""
        return df.withColumn(TASK_COLUMN, self.task).repartitionById(
            self.tasks, TASK_COLUMN
        )

    def supply(self, lookup_df: DataFrame, df: DataFrame, column: str) -> DataFrame:
        """Replicate each row of ``lookup_df`` once to every partition where ``df`` references it by ``column``."""
        required_keys = df.select(self.task.alias(TASK_COLUMN), column).distinct()
        return required_keys.join(lookup_df, column).repartitionById(
            self.tasks, TASK_COLUMN
        )
