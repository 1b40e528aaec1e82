"""The sales pipeline on live tables: a change stream propagates staging table writes to the final table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from martwright.plans.sales.enrichment import enrich_sales
from martwright.plans.sales.final_table import (
    FINAL_TABLE,
    MERGE_KEYS,
    ApplyChanges,
    append_images,
    merge_images,
)
from martwright.plans.sales.staging import SALES_STREAM, init_staging_table
from martwright.schemas import ENRICHED_SALE_SCHEMA
from martwright.sources.inputs import read_input
from martwright.streaming.change_stream import ChangeStream
from martwright.tables.edits import update_where
from martwright.tables.layout import sort_by_keys
from martwright.tables.table import INITIAL_LOAD, Batch, Table
from martwright.tables.warehouse import Warehouse


class StagingWrite(NamedTuple):
    """A write to staging, paired with the function that applies its changes to the final table."""

    write: Callable[[Table, Batch], None]
    carry: ApplyChanges

    @classmethod
    def insert(cls, sales: DataFrame) -> StagingWrite:
        """Create an insert that appends new sales, even if their ids already exist."""
        return cls(lambda staging, batch: staging.append(sales, batch), append_images)

    @classmethod
    def update(
        cls, condition: Column, assignments: Mapping[str, object]
    ) -> StagingWrite:
        """Create an update; only sales whose values change are merged into the final table by id."""
        return cls(
            lambda staging, batch: update_where(staging, condition, assignments, batch),
            merge_images,
        )


@dataclass(frozen=True)
class LiveSales:
    staging: Table
    final: Table
    stream: ChangeStream
    data_dir: str

    @classmethod
    def open(cls, warehouse: Warehouse, data_dir: str) -> LiveSales:
        """Open the pipeline. The first call loads staging, builds the final table and starts change capture."""
        staging = init_staging_table(warehouse, data_dir)
        final = warehouse.table(FINAL_TABLE, ENRICHED_SALE_SCHEMA)
        enriched = enrich_sales(
            staging.read(), read_input(warehouse.spark, data_dir, "store_table")
        )
        final.overwrite(sort_by_keys(enriched, MERGE_KEYS), INITIAL_LOAD)
        return cls(
            staging, final, ChangeStream.resume(staging.changes, SALES_STREAM), data_dir
        )

    def catch_up(self, apply_fn: ApplyChanges = merge_images) -> None:
        """Apply pending staging changes to the final table, enriched with the current store data."""
        stores = read_input(self.final.spark, self.data_dir, "store_table")
        self.stream.consume(
            lambda changes, batch: apply_fn(
                self.final, enrich_sales(changes, stores), batch
            )
        )

    def run(self, script_name: str, writes: Sequence[StagingWrite]) -> None:
        """Execute the writes in order, catching up after each. A rerun with the same `script_name` resumes."""
        for batch_no, (write, apply_fn) in enumerate(writes):
            # If the next write is already committed, any pending changes belong to it.
            if not self.staging.has_applied(Batch(script_name, batch_no + 1)):
                write(self.staging, Batch(script_name, batch_no))
                self.catch_up(apply_fn)


def sales_catch_up(spark: SparkSession, warehouse_dir: str, data_dir: str) -> DataFrame:
    """Merge staging changes written by any session into the final table. The first run initializes both tables."""
    sales = LiveSales.open(Warehouse(spark, warehouse_dir), data_dir)
    sales.catch_up()
    return sales.final.read()
