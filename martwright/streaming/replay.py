"""Replay an exported change log to change streams in its original write order."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from martwright.locations import Location, scratch_folder
from martwright.operators.changes import net_changes
from martwright.operators.membership import rows_among, rows_not_among
from martwright.schemas import CHANGE_METADATA_SCHEMA
from martwright.session import run_concurrently
from martwright.streaming.change_stream import ChangeStream
from martwright.tables.change_log import CHANGE_SET, ChangeLog
from martwright.tables.edits import AMBIGUOUS_MERGE_ROWS, replace_keys
from martwright.tables.intake import list_rounds
from martwright.tables.table import Batch, Table
from martwright.tables.warehouse import Warehouse


class Consumer(NamedTuple):
    """A replay's target tables and a callback that applies a round's net changes to them, given the round number."""

    tables: Sequence[Table]
    apply: Callable[[DataFrame, int, Batch], None]


# Selects the source table rows used to initialize a consumer.
RowFilter = Callable[[DataFrame], DataFrame]
ConsumerFactory = Callable[[Warehouse, RowFilter], Consumer]


class ChangeReplay:
    """Publishes the row images of each `round_no` as one change set, using the round number where possible.

    Published sets retain each image's `change_seq`, so a replay can resume after an interruption or when the export
    grows. Images that arrive after their round was published are grouped into one additional, late change set.

    Unpublished images are partitioned in a single pass, so publishing a set only requires a rename.
    """

    def __init__(
        self, exported_df: DataFrame, warehouse: Warehouse, name: str, table_name: str
    ):
        row_schema = StructType(
            [
                field
                for field in exported_df.schema
                if field.name not in CHANGE_METADATA_SCHEMA.names
            ]
        )
        self.exported = exported_df
        self.warehouse = warehouse
        self.log = ChangeLog(warehouse.folder / name, table_name, row_schema)
        self._rounds: dict[int, int] = {}  # latest round in each published change set
        if self.log.head():
            self._rounds = dict(
                self._published().groupBy(CHANGE_SET).max("round_no").collect()
            )

    def publish(self, through: int | None = None) -> None:
        """Publish the remaining changes for rounds up to and including `through`, or for all rounds by default."""
        for round_no in self._unpublished():
            if through is None or round_no <= through:
                set_number = max(round_no, self.log.head() + 1)
                self.log.publish(set_number, self._waiting / f"round={round_no}")
                self._rounds[set_number] = round_no

    def one_by_one(self, stream: ChangeStream) -> Iterator[int]:
        """Publish change sets one at a time, yielding each number so the caller can consume `stream`.

        A set that was published but not consumed before an interruption is yielded first.
        """
        if self.log.head() > stream.position:
            yield self.log.head()
        for round_no in self._unpublished():
            self.publish(through=round_no)
            yield self.log.head()

    def follow(
        self,
        stream_name: str,
        consumer_factory: ConsumerFactory,
        key: str,
        target_key: str = "",
    ) -> Sequence[Table]:
        """Create a consumer, replay every round to it through the named stream, and return its tables.

        The consumer must process each value of `key` (optionally named `target_key` in its tables) independently.
        A late change set cannot be applied directly, since its images may cancel or precede ones already applied.
        Instead, its keys are recomputed from their full history, giving the same result as in-order delivery.
        """
        consumer, _ = run_concurrently(
            self.log.spark,
            partial(consumer_factory, self.warehouse, lambda df: df),
            self._unpublished,
        )

        def handle_batch(changes: DataFrame, batch: Batch) -> None:
            round_no = self._rounds[batch.number]
            if all(
                round_no > prior_round
                for set_number, prior_round in self._rounds.items()
                if set_number < batch.number
            ):
                consumer.apply(changes, round_no, batch)
            else:
                self._redo_late_keys(
                    consumer.tables, consumer_factory, key, target_key or key, batch
                )

        stream = ChangeStream.resume(self.log, stream_name)
        for _ in self.one_by_one(stream):
            stream.consume(handle_batch)
        return consumer.tables

    def _redo_late_keys(
        self,
        tables: Sequence[Table],
        consumer_factory: ConsumerFactory,
        key: str,
        target_key: str,
        batch: Batch,
    ) -> None:
        published_df = self._published()
        with scratch_folder(self.log.spark) as scratch:
            late_keys_df = scratch.keep(
                published_df.filter(col(CHANGE_SET) == batch.number)
                .select(key)
                .distinct()
            )
            history_df = scratch.keep(rows_among(published_df, late_keys_df))
            scratch_consumer = consumer_factory(
                Warehouse(self.log.spark, scratch.path),
                partial(rows_among, wanted=late_keys_df),
            )
            for round_no in list_rounds(published_df):
                round_df = history_df.filter(col("round_no") == round_no).select(
                    *self.log.schema.names
                )
                scratch_consumer.apply(
                    net_changes(round_df), round_no, Batch(batch.writer, round_no)
                )
            late_keys_df = late_keys_df.toDF(target_key)
            for table, recomputed_table in zip(tables, scratch_consumer.tables):
                old_conflicts_df, new_conflicts_df = (
                    source.side_table(AMBIGUOUS_MERGE_ROWS, table.schema)
                    for source in (table, recomputed_table)
                )
                conflicts_df = rows_not_among(old_conflicts_df, late_keys_df).union(
                    new_conflicts_df
                )
                replace_keys(
                    table,
                    late_keys_df,
                    recomputed_table.read(),
                    batch,
                    instead={AMBIGUOUS_MERGE_ROWS: conflicts_df},
                )

    def _published(self) -> DataFrame:
        return self.log.read_stored(self.exported.schema)

    @cached_property
    def _waiting(self) -> Location:
        """Staging directory of unpublished images, partitioned by round. Late images use round 0 to publish first."""
        pending_df = self.exported
        if self._rounds:
            pending_df = pending_df.join(
                self._published().select("change_seq"), "change_seq", "left_anti"
            )
        round_expr = f"IF(round_no > {max(self._rounds.values(), default=0)}, round_no, 0) AS round"
        return (self.log.folder / "waiting").store(
            pending_df.selectExpr("*", round_expr), partition_by="round"
        )

    def _unpublished(self) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in self._waiting.names())
