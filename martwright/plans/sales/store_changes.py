"""Jobs that handle updates to the store dimension while sales are being ingested.

A store update takes effect just before the sales change set with the same `round_no` is consumed. A job
restarted on the same `warehouse_dir` resumes without data loss or duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.locations import scratch_folder
from martwright.operators.changes import inserted
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import latest_updates
from martwright.plans.sales.enrichment import enrich_sales, stores_as_of
from martwright.plans.sales.final_table import init_final_table
from martwright.plans.sales.staging import SALES_STREAM, replay_sales_changes
from martwright.schemas import (
    ENRICHED_SALE_SCHEMA,
    INT,
    SALE_SCHEMA,
    STORE_SCHEMA,
    build_schema,
)
from martwright.sources.inputs import read_input, read_inputs
from martwright.streaming.replay import Consumer, RowFilter
from martwright.tables.edits import replace_keys
from martwright.tables.intake import IngestionTracker, list_rounds
from martwright.tables.table import Batch, Table
from martwright.tables.warehouse import Warehouse

ARRIVAL_SCHEMA = build_schema(round_no=INT)


def stream_join_current_stores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new sales enriched with store attributes as of arrival. Sales with no matching store are dropped."""

    def create_consumer(warehouse: Warehouse, _: RowFilter) -> Consumer:
        table = warehouse.table(
            "sales_as_arrived", build_schema(ARRIVAL_SCHEMA, ENRICHED_SALE_SCHEMA)
        )

        def append_batch(changes_df: DataFrame, round_no: int, batch: Batch) -> None:
            stores_df = _update_stores(warehouse, data_dir, round_no, batch)
            table.append(
                enrich_sales(_get_inserted_sales(changes_df, round_no), stores_df),
                batch,
            )

        return Consumer([table], append_batch)

    (sink,) = replay_sales_changes(Warehouse(spark, warehouse_dir), data_dir).follow(
        SALES_STREAM, create_consumer, "id"
    )
    return sink.read()


def sales_late_store_retry(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Handle late-arriving stores by deferring unmatched sales and loading them once their store exists.

    Returns the loaded sales with their `loaded_round`, plus the still-deferred sales with null store
    attributes and a null `loaded_round`.
    """

    def create_consumer(warehouse: Warehouse, _: RowFilter) -> Consumer:
        loaded = warehouse.table(
            "sales_loaded",
            build_schema(ARRIVAL_SCHEMA, ENRICHED_SALE_SCHEMA, loaded_round=INT),
        )
        deferred = warehouse.table(
            "sales_parked", build_schema(ARRIVAL_SCHEMA, SALE_SCHEMA)
        )

        def load_or_defer(changes_df: DataFrame, round_no: int, batch: Batch) -> None:
            stores_df = _update_stores(warehouse, data_dir, round_no, batch)
            # Write the deferred table last so that a retry reads the same pending sales.
            pending_df = deferred.read().union(
                _get_inserted_sales(changes_df, round_no)
            )
            loaded.append(
                enrich_sales(pending_df, stores_df).withColumn(
                    "loaded_round", lit(round_no)
                ),
                batch,
            )
            deferred.overwrite(
                lookup_join(pending_df, stores_df, ["store_id"], "left_anti"), batch
            )

        return Consumer([loaded, deferred], load_or_defer)

    sinks = replay_sales_changes(Warehouse(spark, warehouse_dir), data_dir).follow(
        SALES_STREAM, create_consumer, "id"
    )
    loaded_df, deferred_df = map(Table.read, sinks)
    return loaded_df.unionByName(deferred_df, allowMissingColumns=True)


def store_change_propagation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propagate each round of store updates to the final table by re-enriching the affected sales.

    The table is clustered by `store_id`, so an update rewrites only the files containing its stores.
    A late-arriving update does not overwrite a newer one for the same store.
    """
    target = init_final_table(
        Warehouse(spark, warehouse_dir), data_dir, keys=["store_id"]
    )
    sales = read_input(spark, data_dir, "sales_raw_staging")
    updates = read_input(spark, data_dir, "store_updates")
    tracker = IngestionTracker(target, "store_updates", "update_seq")
    pending_updates = tracker.pending(updates)
    for round_no in list_rounds(pending_updates):
        batch = pending_updates.filter(col("round_no") == round_no)
        with scratch_folder(spark) as scratch:
            latest_stores = latest_updates(
                tracker.applied(updates).union(batch), "store_id"
            )
            stores = scratch.keep(
                lookup_join(latest_stores, batch, ["store_id"], "left_semi")
            )
            replace_keys(
                target,
                stores.select("store_id"),
                enrich_sales(sales, stores),
                beside=tracker.receipt(batch),
            )
    return target.read()


def _update_stores(
    warehouse: Warehouse, data_dir: str, round_no: int, batch: Batch
) -> DataFrame:
    """Overwrite the store table with its snapshot as of `round_no` and return its rows."""
    store_table = warehouse.table("store_table", STORE_SCHEMA)
    initial_df, updates_df = read_inputs(
        warehouse.spark, data_dir, "store_table", "store_updates"
    )
    store_table.overwrite(stores_as_of(initial_df, updates_df, round_no), batch)
    return store_table.read()


def _get_inserted_sales(changes_df: DataFrame, round_no: int) -> DataFrame:
    return inserted(changes_df).select(lit(round_no).alias("round_no"), "*")
