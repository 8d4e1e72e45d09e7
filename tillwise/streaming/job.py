"""Write a stream to a warehouse with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.session import borrowing, recommended_settings
from tillwise.sources.files import TableError, empty_table
from tillwise.sources.filesystem import FileSystem
from tillwise.sources.scratch import materialized
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse

FOLDERS_PER_COMPACTION = 32

_INITIAL_PROGRESS = {"checkpoint": None, "batch": -1}


@dataclass(frozen=True)
class StreamJob:
    """A job that writes each batch of ``changes`` to the warehouse with ``apply`` and reads its output with ``result``.

    Each batch's writes are committed atomically with its batch id and checkpoint id, so a batch that Spark replays
    after a restart is not applied twice, and a lost checkpoint raises an error. The checkpoint is stored in the
    warehouse under the job's ``name``. ``appends_to`` lists the tables that gain a folder per batch and need compaction.
    ``prepare`` runs in a separate transaction before each batch to pick up changes committed by other jobs.
    """

    warehouse: Warehouse
    name: str
    changes: DataFrame
    apply: Callable[[Transaction, DataFrame], None]
    result: Callable[[Snapshot], DataFrame]
    appends_to: tuple[str, ...] = ()
    prepare: Callable[[Transaction], None] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``. If omitted, process available input and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.changes.writeStream.option("checkpointLocation", self._checkpoint)
        self._prepare()
        with borrowing(
            self.changes.sparkSession, recommended_settings(self.changes.sparkSession)
        ):
            return writer.foreachBatch(self._publish_batch).trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start().awaitTermination()
        with self.warehouse.transaction() as txn:
            if self.name not in txn.marks:
                # No batch ran because there was no input, so apply an empty one to create the output tables.
                self.apply(txn, empty_table(self.warehouse.spark, self.changes.schema))
                txn.marks[self.name] = _INITIAL_PROGRESS
        return self.result(txn)

    @property
    def _checkpoint(self) -> str:
        return f"{self.warehouse.root}/_streams/{self.name}"

    def _checkpoint_id(self) -> str:
        fs = FileSystem(self.warehouse.spark, self._checkpoint)
        return json.loads(fs.read_text(f"{self._checkpoint}/metadata"))["id"]

    def _prepare(self) -> None:
        if self.prepare:
            with self.warehouse.transaction() as txn:
                self.prepare(txn)

    def _publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators exactly once, even on replay. It also moves the rows to
        # the warehouse's session, where adaptive query execution is enabled and can split skewed keys.
        with materialized(self.warehouse.spark, batch_df) as materialized_df:
            self._prepare()
            with self.warehouse.transaction() as txn:
                self._apply_once(txn, materialized_df, batch_id)

    def _apply_once(self, txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        current_progress = {"checkpoint": self._checkpoint_id(), "batch": batch_id}
        previous_progress = (
            {**current_progress, "batch": batch_id - 1}
            if batch_id
            else _INITIAL_PROGRESS
        )
        committed_progress = txn.marks.get(self.name, _INITIAL_PROGRESS)
        if committed_progress == previous_progress:
            self.apply(txn, batch_df)
            self._compact(txn, batches=batch_id + 1)
            txn.marks[self.name] = current_progress
        elif committed_progress != current_progress:
            raise TableError(
                f"The stream {self.name} is at {current_progress}, but its tables are at {committed_progress}. "
                "The checkpoint or the tables were lost or replaced; start the stream in a new warehouse."
            )

    def _compact(self, txn: Transaction, batches: int) -> None:
        """Run tiered compaction so that folder count and rewrites per row grow logarithmically with ``batches``."""
        while batches % FOLDERS_PER_COMPACTION == 0:
            batches //= FOLDERS_PER_COMPACTION
            for table in self.appends_to:
                txn.compact(table, FOLDERS_PER_COMPACTION)
