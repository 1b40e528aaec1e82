"""Propagate customer and item dimension updates to the stored mart.

Each update is a full-row upsert by key. Applied updates are recorded atomically with the mart write, so
rerunning a round is idempotent and late-arriving updates are still applied.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, nvl2, struct

from martwright.locations import OwnedLocation, scratch_folder
from martwright.operators.joins import fits_broadcast, lookup_join, star_join
from martwright.operators.ordering import latest_updates
from martwright.operators.sizing import bounded_tasks
from martwright.plans.retail.mart import MART_COLUMNS, StarSchema, with_mart_names
from martwright.plans.retail.stored import open_mart
from martwright.sources.inputs import read_inputs
from martwright.tables.edits import find_matching_files
from martwright.tables.intake import IngestionTracker, list_rounds
from martwright.tables.table import INITIAL_LOAD, Table
from martwright.tables.warehouse import Warehouse

# Broadcast changed dimension rows up to this multiple of Spark's threshold, to avoid two shuffles of the mart.
BROADCAST_THRESHOLD_FACTOR = 4


class DimensionDelta(NamedTuple):
    """Changes to a dimension from one round of updates, using the mart's column names."""

    key: str
    known: DataFrame  # current rows for keys that existed before this round
    changed: DataFrame  # subset of `known` whose values changed
    added: DataFrame
    receipt: dict[str, DataFrame]


class DimensionUpdateFeed(NamedTuple):
    key: str
    first_rows: DataFrame
    updates: DataFrame
    intake: IngestionTracker

    def pending(self) -> DataFrame:
        return self.intake.pending(self.updates)

    def take(self, round_no: int, scratch: OwnedLocation) -> DimensionDelta:
        applied_df = self.intake.applied(self.updates)
        pending_df = self.pending().filter(col("round_no") == round_no)
        before_df = self._after(applied_df)
        after_df = self._after(applied_df.union(pending_df))
        old_values_df = lookup_join(
            before_df, pending_df, [self.key], "left_semi"
        ).select(self.key, struct("*").alias("_old"))
        upserted_df = lookup_join(after_df, pending_df, [self.key], "left_semi").join(
            old_values_df, self.key, "left"
        )
        diff_df = scratch.keep(
            upserted_df.filter(~col("_old").eqNullSafe(struct(*after_df.columns)))
        )
        changed_df, added_df = (
            diff_df.filter(f"_old {null_check}").drop("_old")
            for null_check in ("IS NOT NULL", "IS NULL")
        )
        known_df = after_df.join(added_df, self.key, "left_anti")
        return DimensionDelta(
            self.key, known_df, changed_df, added_df, self.intake.receipt(pending_df)
        )

    def _after(self, updates_df: DataFrame) -> DataFrame:
        unchanged_df = lookup_join(self.first_rows, updates_df, [self.key], "left_anti")
        return unchanged_df.unionByName(latest_updates(updates_df, self.key))


def refresh_dimensions(
    mart: Table,
    star: StarSchema,
    customer_updates_df: DataFrame,
    item_updates_df: DataFrame,
) -> None:
    """Apply pending dimension updates to `mart`, which was built from `star`, with one write per round.

    Existing rows are updated using only the changed dimension rows, and only files with affected rows are rewritten.
    Sales lines are read only in rounds that add keys, to backfill previously unmatched sales.
    """
    feeds = [
        DimensionUpdateFeed(
            "id",
            star.customers,
            with_mart_names(customer_updates_df),
            IngestionTracker(mart, "customers", "update_seq"),
        ),
        DimensionUpdateFeed(
            "item_id",
            star.items,
            with_mart_names(item_updates_df),
            IngestionTracker(mart, "items", "update_seq"),
        ),
    ]
    for round_no in sorted(
        {
            pending_round
            for feed in feeds
            for pending_round in list_rounds(feed.pending())
        }
    ):
        with scratch_folder(mart.spark) as scratch:
            _apply_round(mart, star, *(feed.take(round_no, scratch) for feed in feeds))


def mart_dimension_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the mart's initial load once, then apply customer and item updates round by round."""
    star = StarSchema.read(spark, data_dir)
    mart = open_mart(Warehouse(spark, warehouse_dir), create=True)
    mart.overwrite(star.mart(), INITIAL_LOAD)
    refresh_dimensions(
        mart, star, *read_inputs(spark, data_dir, "customer_updates", "item_updates")
    )
    return mart.read()


def _apply_round(
    mart: Table,
    star: StarSchema,
    customer_delta: DimensionDelta,
    item_delta: DimensionDelta,
) -> None:
    changes = {delta.key: delta.changed for delta in (customer_delta, item_delta)}
    replacements = {
        key: df.select(key, struct("*").alias(f"new_{key}"))
        for key, df in changes.items()
    }
    can_broadcast = all(
        fits_broadcast(df, BROADCAST_THRESHOLD_FACTOR) for df in changes.values()
    )

    def join_replacements(df: DataFrame) -> DataFrame:
        if not can_broadcast:
            return star_join(df, replacements, "left")
        for key, replacement_df in replacements.items():
            df = df.join(broadcast(replacement_df), key, "left")
        return df

    def find_affected_rows(mart_df: DataFrame) -> DataFrame:
        keys_df = mart_df.select("id", "item_id", "_file")
        return join_replacements(keys_df).filter(
            "new_id IS NOT NULL OR new_item_id IS NOT NULL"
        )

    affected_files = find_matching_files(mart, find_affected_rows)
    update_exprs = {
        name: nvl2(f"new_{key}", f"new_{key}.{name}", name)
        for key in changes
        for name in changes[key].columns
    }
    existing_df = mart.read_files(affected_files)
    updated_df = (
        join_replacements(existing_df).withColumns(update_exprs).select(*MART_COLUMNS)
    )
    # Broadcast joins do not shuffle, so their output is still clustered by partition.
    partitioned_dfs, unpartitioned_dfs = (
        ([updated_df], []) if can_broadcast else ([], [updated_df])
    )
    if not customer_delta.added.isEmpty():
        unpartitioned_dfs.append(
            replace(
                star,
                customers=customer_delta.added,
                items=item_delta.known.union(item_delta.added),
            ).mart()
        )
    if not item_delta.added.isEmpty():
        new_item_sales_df = lookup_join(
            star.till_lines, item_delta.added, ["item_id"], "left_semi"
        )
        unpartitioned_dfs.append(
            StarSchema(
                new_item_sales_df, customer_delta.known, star.dates, item_delta.added
            ).mart()
        )
    if unpartitioned_dfs:
        partitioned_dfs.append(
            mart.by_partition(reduce(DataFrame.union, unpartitioned_dfs))
        )
    with bounded_tasks(existing_df, existing_df.count()):
        mart.write(
            reduce(DataFrame.union, partitioned_dfs),
            replacing=affected_files,
            beside=customer_delta.receipt | item_delta.receipt,
        )
