"""Incrementally maintain an aggregate report from a stream."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.conform import create_empty_df
from martwright.streaming.batches import process_available_batches
from martwright.tables.table import Batch, Table
from martwright.tables.warehouse import Warehouse


def maintain_totals(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    maxima: Collection[str] = (),
    starting_rows: DataFrame | None = None,
) -> Table:
    """Merge each micro-batch's aggregates into the report table `name` until all available data is processed.

    `aggregate` groups rows by `keys`. Its other columns are summed across batches, except those in `maxima`,
    which keep their maximum. There is no watermark, so a state store could never evict a group. The report
    table holds the state instead, and only aggregates are shuffled.
    """
    report = warehouse.table(
        name, aggregate(create_empty_df(warehouse.spark, stream_df.schema)).schema
    )
    measures = [column for column in report.schema.names if column not in keys]

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        agg_exprs = [
            (F.max if column in maxima else F.sum)(column).alias(column)
            for column in measures
        ]
        report.overwrite(
            report.read().union(aggregate(batch_df)).groupBy(*keys).agg(*agg_exprs),
            batch,
        )

    if starting_rows is not None:
        merge_batch(starting_rows, Batch("starting_rows", 0))
    process_available_batches(stream_df, warehouse.checkpoint(name), merge_batch)
    return report
