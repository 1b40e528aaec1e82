"""Jobs for the sales staging table and its change streams."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from martwright.operators.changes import as_inserts, change_sign
from martwright.schemas import SALE_SCHEMA
from martwright.sources.inputs import read_input
from martwright.streaming.batches import stream_input
from martwright.streaming.change_stream import ChangeStream
from martwright.streaming.replay import ChangeReplay
from martwright.streaming.totals import maintain_totals
from martwright.tables.edits import delete_where, update_where
from martwright.tables.table import INITIAL_LOAD, Table
from martwright.tables.warehouse import Warehouse

STAGING_TABLE = "sales_raw_staging"
SALES_STREAM = "sales_stream"

# Default product corrections, keyed by sale id.
PRODUCT_CORRECTIONS = {1: "potato", 3: "green apple"}


def init_staging_table(warehouse: Warehouse, data_dir: str) -> Table:
    """Return the staging table, running the initial load unless a previous run already did."""
    staging_table = warehouse.table(STAGING_TABLE, SALE_SCHEMA)
    staging_table.overwrite(
        read_input(warehouse.spark, data_dir, STAGING_TABLE), INITIAL_LOAD
    )
    return staging_table


def replay_sales_changes(warehouse: Warehouse, data_dir: str) -> ChangeReplay:
    changes_df = read_input(warehouse.spark, data_dir, "sales_changes")
    return ChangeReplay(changes_df, warehouse, "sales_changes", STAGING_TABLE)


def staging_update_where(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    corrections: Mapping[int, str] = PRODUCT_CORRECTIONS,
) -> DataFrame:
    """Apply product corrections to the staging table, rewriting only the affected files."""
    staging_table = init_staging_table(Warehouse(spark, warehouse_dir), data_dir)
    for sale_id, product in corrections.items():
        update_where(staging_table, col("id") == sale_id, {"product": product})
    return staging_table.read()


def stream_capture_writes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean the staging table with change data capture enabled and return the pending net changes.

    Missing amounts default to 1 and missing products to 'unknown'. Returns (negative amounts) and sales
    with a null price are then deleted.
    """
    staging_table = init_staging_table(Warehouse(spark, warehouse_dir), data_dir)
    stream = ChangeStream.resume(staging_table.changes, SALES_STREAM)
    update_where(staging_table, expr("amount IS NULL"), {"amount": 1})
    update_where(
        staging_table, expr("product IS NULL OR product = ''"), {"product": "unknown"}
    )
    delete_where(staging_table, expr("amount < 0 OR price IS NULL"))
    return stream.peek()


def stream_create_and_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending changes of streams created at different offsets in the same change log.

    'early' is created before all change sets, 'late' after the second, and 'idle' after the last.
    'replaced' is created at the start and recreated after the third.
    """
    replay = replay_sales_changes(Warehouse(spark), data_dir)
    for created_after_round, name in [
        (0, "early"),
        (0, "replaced"),
        (2, "late"),
        (3, "replaced"),
        (None, "idle"),
    ]:
        replay.publish(through=created_after_round)
        ChangeStream.create(replay.log, name)
    streams = ChangeStream.all_on(replay.log)
    pending_dfs = [
        stream.peek().select(lit(stream.name).alias("stream_name"), "*")
        for stream in streams
    ]
    return reduce(DataFrame.union, pending_dfs)


def store_totals(changes: DataFrame) -> DataFrame:
    """Aggregate changes into sale count and revenue deltas per store.

    Revenue is summed as a decimal so that retracting a before image cancels it exactly. A sale value that is
    null, non-finite or at least 1e20 in magnitude counts as 0.
    """
    revenue = expr(
        "IF(abs(price * amount) < 1e20, CAST(price * amount AS decimal(26, 5)), 0)"
    )
    return changes.groupBy("store_id").agg(
        F.sum(change_sign()).alias("sale_rows"),
        F.sum(revenue * change_sign()).cast("decimal(38, 5)").alias("revenue"),
    )


def stream_store_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain each store's sale count and revenue from changes that may arrive out of order."""
    warehouse = Warehouse(spark, warehouse_dir)
    changes_df = stream_input(warehouse, data_dir, "sales_changes")
    seed_df = as_inserts(read_input(spark, data_dir, STAGING_TABLE))
    return maintain_totals(
        warehouse,
        "store_totals",
        changes_df,
        store_totals,
        ["store_id"],
        starting_rows=seed_df,
    ).read()
