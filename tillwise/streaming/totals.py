"""Incremental tables of running totals, where each micro-batch reads and rewrites only a small part of the data."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.plans.layout import IdRanges
from tillwise.sources.warehouse import Snapshot, Transaction, merge_rows_by_key

# The number of hash partitions that a large table gets when it is created.
BUCKETS_SETTING = "spark.tillwise.totalsBuckets"
DEFAULT_BUCKETS = 16

_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class IncrementalTable:
    """A warehouse table with one row per ``key``, updated one batch of changes at a time.

    Changes are upserted by key, or added to the existing values if ``additive`` is set. ``merge_by`` overrides the SQL
    aggregate used to merge individual columns.

    Small tables are rewritten on every batch. With ``max_pending`` set, the table is partitioned by ``partition_by``,
    or by a hash of the key by default, and uses merge-on-read: batches append changes to their partitions and ``read``
    merges them. A partition is due for compaction after ``max_pending`` batches, but each batch compacts at most one
    in ``max_pending`` partitions. This spreads the cost evenly and limits each partition to about ``2 * max_pending``
    folders.

    A batch with many keys touches every hash partition. If the key includes an id that increases over time, set
    ``ranged_by`` to that column. The table is then range-partitioned on it, with ranges fitted to the initial rows, so
    a batch of any size touches only the newest ranges and those of its late-arriving rows.
    """

    name: str
    key: tuple[str, ...]
    additive: bool = False
    max_pending: int = 0
    merge_by: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    ranged_by: str | None = None

    def update(self, txn: Transaction, changes: DataFrame) -> None:
        """Merge ``changes``, which must not contain duplicate keys, into the table."""
        value_columns = [column for column in changes.columns if column not in self.key]
        default_agg = (
            "sum({0})" if self.additive else f"max_by({{0}}, {_VERSION_COLUMN})"
        )
        merge_by = {column: default_agg.format(column) for column in value_columns} | {
            **self.merge_by,
            _VERSION_COLUMN: f"max({_VERSION_COLUMN})",
        }
        rows = changes.withColumn(_VERSION_COLUMN, lit(txn.version).cast("long"))
        if self.name not in txn or not txn.folders(self.name):
            txn.drop(self.name)
            txn.create(
                self.name, rows.schema, self._partitioning(txn, changes), merge_by
            )
        if partitions_to_compact := self._due(txn):
            rows = merge_rows_by_key(
                txn.read(
                    self.name, partitions_to_compact, bookkeeping=True
                ).unionByName(rows),
                merge_by,
            )
        txn.replace_partitions(self.name, rows, partitions_to_compact)

    def read(self, snapshot: Snapshot, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``only`` on the key columns it contains."""
        if only is None:
            return snapshot.read(self.name)
        join_keys = [column for column in self.key if column in only.columns]
        candidates = snapshot.read_around(self.name, only)
        return candidates.join(
            only.select(join_keys).distinct(), join_keys, "left_semi"
        ).select(candidates.columns)

    def new_keys(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Return the distinct keys in ``df`` that are not yet in the table."""
        keys = df.select(*self.key).distinct()
        if self.name not in snapshot:
            return keys
        return keys.join(
            snapshot.read_around(self.name, df), list(self.key), "left_anti"
        )

    def _partitioning(self, snapshot: Snapshot, initial_rows: DataFrame) -> str | None:
        if self.ranged_by:
            return IdRanges.fitting(initial_rows, self.ranged_by).of(self.ranged_by)
        num_buckets = int(
            snapshot.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        )
        return self.partition_by or (
            f"pmod(xxhash64({', '.join(self.key)}), {num_buckets})"
            if self.max_pending
            else None
        )

    def _due(self, snapshot: Snapshot) -> list[str]:
        folder_counts = snapshot.partitions(self.name)
        compaction_candidates = folder_counts.most_common(
            math.ceil(len(folder_counts) / max(self.max_pending, 1))
        )
        return [
            partition
            for partition, count in compaction_candidates
            if count > self.max_pending
        ]
