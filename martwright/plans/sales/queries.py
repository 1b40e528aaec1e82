"""Reports and audits on the sales tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.changes import ACTION, apply_changes, inserted, net_changes
from martwright.operators.conform import create_local_df
from martwright.plans.sales import history
from martwright.plans.sales.enrichment import (
    enrich_sales,
    revenue_by_store,
    find_store_mismatches,
)
from martwright.plans.sales.final_table import sales_stream_merge
from martwright.plans.sales.staging import SALES_STREAM, replay_sales_changes
from martwright.schemas import (
    BIGINT,
    ENRICHED_SALE_SCHEMA,
    INT,
    SALE_SCHEMA,
    build_schema,
)
from martwright.sources.inputs import read_input, read_inputs
from martwright.streaming.change_stream import ChangeStream
from martwright.streaming.recovery import DrillResult, consume_with_injected_failures
from martwright.tables.table import Batch
from martwright.tables.warehouse import Warehouse


def sales_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sale count, distinct product count, revenue and revenue per employee."""
    return revenue_by_store(
        *read_inputs(spark, data_dir, "sales_raw_staging", "store_table")
    )


def sales_store_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store ids whose sales the enrichment join silently drops or duplicates."""
    return find_store_mismatches(
        *read_inputs(
            spark, data_dir, "sales_raw_staging", "sales_changes", "store_table"
        )
    )


def stream_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes per change set, as seen by a consumer that processes one set at a time."""
    return net_changes(
        read_input(spark, data_dir, "sales_changes").select(
            "round_no", *SALE_SCHEMA.names, ACTION
        )
    )


def staging_snapshot_as_of(
    spark: SparkSession, data_dir: str, change_set: int = 3
) -> DataFrame:
    """Return a snapshot of the staging table after the given change set."""
    return history.snapshot_as_of(
        *read_inputs(spark, data_dir, "sales_raw_staging", "sales_changes"), change_set
    )


def sales_version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store every version of each sale with the range of change sequence numbers in which it was valid."""
    versions = history.version_history(
        *read_inputs(spark, data_dir, "sales_raw_staging", "sales_changes")
    )
    return (
        Warehouse(spark, warehouse_dir)
        .create_table_as("sales_history", versions)
        .read()
    )


def sales_final_drift_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge pending changes into the final table and return the ids on which it differs from a full rebuild."""
    staging, changes, stores = read_inputs(
        spark, data_dir, "sales_raw_staging", "sales_changes", "store_table"
    )
    rebuilt = enrich_sales(apply_changes(staging, changes), stores)
    return history.drift_by_id(
        sales_stream_merge(spark, data_dir, warehouse_dir), rebuilt
    )


def stream_consume_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a recovery drill: append each change set's new sales with two injected consumer failures.

    Reports the stream's pending counts and the target's row counts at each step, showing that a failed
    attempt consumes nothing and that the retry appends each row exactly once.
    """
    warehouse = Warehouse(spark)
    stores = read_input(spark, data_dir, "store_table")
    target = warehouse.table("new_sales", ENRICHED_SALE_SCHEMA)
    replay = replay_sales_changes(warehouse, data_dir)
    stream = ChangeStream.create(replay.log, SALES_STREAM)

    def append_new_sales(changes: DataFrame, batch: Batch) -> None:
        target.append(enrich_sales(inserted(changes), stores), batch)

    report, rows_before = [], 0
    for round_no in replay.one_by_one(stream):
        drill_result = consume_with_injected_failures(stream, append_new_sales)
        rows_after = target.read().count()
        report.append((round_no, *drill_result, rows_after - rows_before, rows_after))
        rows_before = rows_after
    count_fields = dict.fromkeys(
        [*DrillResult._fields, "appended_rows", "target_rows"], BIGINT
    )
    return create_local_df(spark, report, build_schema(round_no=INT, **count_fields))
