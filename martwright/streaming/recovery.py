"""A drill that shows a stream consumer to be safe against failures."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from martwright.streaming.batches import BatchHandler
from martwright.streaming.change_stream import ChangeStream
from martwright.tables.table import Batch


class DrillResult(NamedTuple):
    pending_before: int
    pending_after_failures: int
    pending_after_success: int


class PlannedStop(Exception):
    """Stops a consumer on purpose."""


def consume_with_injected_failures(
    stream: ChangeStream, handler: BatchHandler
) -> DrillResult:
    """Consume what is pending in three attempts: stopped before the write, stopped after it, and whole."""
    before = _count_pending(stream)
    _inject_failure_after(stream, lambda changes, batch: None)
    _inject_failure_after(stream, handler)
    after_failures = _count_pending(stream)
    stream.consume(handler)
    return DrillResult(before, after_failures, _count_pending(stream))


def _count_pending(stream: ChangeStream) -> int:
    return sum(stream.pending_totals().first())


def _inject_failure_after(
    stream: ChangeStream, work: Callable[[DataFrame, Batch], None]
) -> None:
    def interrupted(changes: DataFrame, batch: Batch) -> None:
        work(changes, batch)
        raise PlannedStop(stream.name)

    try:
        # A fresh handle knows only the stored position, as a restarted process would.
        ChangeStream(stream.log, stream.name).consume(interrupted)
    except StreamingQueryException as error:
        if f"{PlannedStop.__name__}: {stream.name}" not in str(error):
            raise
