"""Change streams: named, independent cursors over a table's change log."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from martwright.operators.changes import ACTION, DELETE, net_changes, net_totals
from martwright.operators.conform import create_empty_df
from martwright.schemas import BIGINT, TEXT, build_schema
from martwright.streaming.batches import BatchHandler, process_available_batches
from martwright.tables.change_log import CHANGE_SET, ChangeLog
from martwright.tables.table import Batch
from martwright.tables.warehouse import Warehouse

BACKLOG_SCHEMA = build_schema(
    stream_name=TEXT, source_table=TEXT, inserts=BIGINT, deletes=BIGINT
)


class ChangeStream:
    """Exposes the net changes since the stream was created or last consumed.

    Rows have the table's columns plus `change_action`. An update appears as a DELETE of its first
    pre-image and an INSERT of its last post-image; reverted changes are omitted.
    """

    def __init__(self, change_log: ChangeLog, name: str):
        self.log = change_log
        self.name = name
        self._journal = change_log.stream_state(name)

    @classmethod
    def create(cls, change_log: ChangeLog, name: str) -> ChangeStream:
        """Create or replace a stream. It starts at the head of the log, so earlier changes are excluded."""
        stream = cls(change_log, name)
        stream._journal.add(
            {"id": f"{name}-{uuid.uuid4().hex}", "position": change_log.head()}
        )
        return stream

    @classmethod
    def resume(cls, change_log: ChangeLog, name: str) -> ChangeStream:
        """Open a stream at its stored position, creating it if it does not exist."""
        return (
            cls(change_log, name)
            if change_log.stream_state(name).latest()
            else cls.create(change_log, name)
        )

    @classmethod
    def all_on(cls, change_log: ChangeLog) -> list[ChangeStream]:
        return [cls(change_log, name) for name in change_log.stream_names()]

    def drop(self) -> None:
        """Drop the stream and discard its pending changes."""
        self._journal.add({})

    @property
    def position(self) -> int:
        """The stream's offset: only change sets after this number are pending."""
        return self._state()["position"]

    def peek(self) -> DataFrame:
        """Return the pending changes without consuming them."""
        return net_changes(self.log.read(after=self.position))

    def pending_totals(self) -> DataFrame:
        """Return one row with the counts of `inserts` and `deletes` that `peek` would return."""
        return net_totals(self.log.read(after=self.position))

    def consume(self, handler: BatchHandler) -> None:
        """Pass the pending changes to `handler` and advance the position once it returns.

        Changes that the handler ignores are also consumed. If it raises, nothing is consumed, and the next
        call retries the same changes with the same `Batch`.
        """
        stream_id = self._state()["id"]

        def consume_batch(batch_df: DataFrame, _: Batch) -> None:
            last_set, delete_count = batch_df.agg(
                F.max(CHANGE_SET), count_if(col(ACTION) == DELETE)
            ).first()
            if last_set is not None and last_set > self.position:
                batch_df = batch_df.drop(CHANGE_SET)
                # Insert-only batches have nothing to net out, so skip the shuffle.
                handler(
                    net_changes(batch_df) if delete_count else batch_df,
                    Batch(stream_id, last_set),
                )
                self._journal.add({"id": stream_id, "position": last_set})

        if self.log.head() > self.position:
            process_available_batches(
                self.log.read_stream(after=self.position),
                self.log.folder / "checkpoints" / stream_id,
                consume_batch,
            )

    def _state(self) -> dict:
        if state := self._journal.latest():
            return state
        raise LookupError(f"{self.log.table_name} has no stream called {self.name}")


def list_streams(warehouse: Warehouse) -> list[ChangeStream]:
    return [
        stream
        for table in warehouse.tables()
        for stream in ChangeStream.all_on(table.changes)
    ]


def get_backlog(spark: SparkSession, streams: Sequence[ChangeStream]) -> DataFrame:
    """Return each stream's name, source table and pending net `inserts` and `deletes`, without consuming them."""
    backlog_dfs = [
        stream.pending_totals().select(
            lit(stream.name), lit(stream.log.table_name), "*"
        )
        for stream in streams
    ]
    return reduce(DataFrame.union, backlog_dfs, create_empty_df(spark, BACKLOG_SCHEMA))
