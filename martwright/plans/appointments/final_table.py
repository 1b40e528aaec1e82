"""Jobs that maintain the curated final table from the raw table and its changes.

Each job stores its tables in `warehouse_dir`, or in a new scratch directory if none is given. When restarted
on the same directory, a job resumes without losing or duplicating data.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.dates import month_start
from martwright.locations import scratch_folder
from martwright.operators.changes import apply_changes, inserted
from martwright.operators.membership import prefilter_rows
from martwright.operators.ordering import latest_per_key
from martwright.plans.appointments.curation import (
    DASHBOARD_VIEW,
    FINAL_TABLE,
    HOSPITAL_STREAM,
    RAW_TABLE,
    append_inserts,
    curate,
    ingest_bookings,
    full_refresh,
    publish_dashboard,
)
from martwright.schemas import BIGINT, CURATED_APPOINTMENT_SCHEMA, build_schema
from martwright.sources.inputs import read_input, read_inputs
from martwright.streaming.batches import process_available_batches, stream_input
from martwright.streaming.change_stream import ChangeStream
from martwright.streaming.replay import ChangeReplay, Consumer, RowFilter
from martwright.tables.edits import replace_keys
from martwright.tables.intake import list_rounds
from martwright.tables.layout import cluster_by, sort_by_keys
from martwright.tables.table import INITIAL_LOAD, Batch, Table
from martwright.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

CHANGES_WITHOUT_ID = "changes_without_id"
APPLIED_CHANGES_SCHEMA = build_schema(appointmentid=BIGINT, change_seq=BIGINT)


def replay_appointment_changes(warehouse: Warehouse, data_dir: str) -> ChangeReplay:
    changes_df = read_input(warehouse.spark, data_dir, "appointment_changes")
    return ChangeReplay(changes_df, warehouse, "appointment_changes", RAW_TABLE)


def upsert_latest(
    final: Table, applied: Table, changes: DataFrame, batch: Batch
) -> None:
    """Apply each appointment's latest change by `change_seq`: upsert on INSERT, remove the row on DELETE.

    `applied` tracks the highest sequence number per appointment, including cancelled ones, so a late-arriving
    change cannot overwrite a newer one. It is written last so that a retry selects the same changes.
    """
    if applied.has_applied(batch):
        return
    keyed_df = changes.filter("appointmentid IS NOT NULL")
    applied_df = prefilter_rows(applied.read(), keyed_df.select("appointmentid"))
    # If the stored sequence number is the highest, the latest row has a null action and is skipped.
    latest_df = latest_per_key(
        keyed_df.unionByName(applied_df, allowMissingColumns=True),
        ["appointmentid"],
        "change_seq",
    )
    with scratch_folder(final.spark) as scratch:
        pending_df = scratch.keep(latest_df.filter("change_action IS NOT NULL"))
        changed_ids_df = pending_df.selectExpr("appointmentid AS appointment_id")
        quarantined = {CHANGES_WITHOUT_ID: changes.filter("appointmentid IS NULL")}
        replace_keys(
            final,
            changed_ids_df,
            curate(inserted(pending_df)),
            batch,
            beside=quarantined,
        )
        replace_keys(
            applied,
            pending_df.select("appointmentid"),
            pending_df.select(*APPLIED_CHANGES_SCHEMA.names),
            batch,
        )


def appointments_full_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Curate all raw appointments and overwrite the final table."""
    final = Warehouse(spark, warehouse_dir).table(
        FINAL_TABLE, CURATED_APPOINTMENT_SCHEMA
    )
    status = full_refresh(final, read_input(spark, data_dir, RAW_TABLE))
    logger.info(status)
    return final.read()


def appointments_stream_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Curate each change set's net inserts and append them to the final table. Rows are never deleted."""

    def create_consumer(warehouse: Warehouse, row_filter: RowFilter) -> Consumer:
        table = warehouse.table(FINAL_TABLE, CURATED_APPOINTMENT_SCHEMA)
        full_refresh(
            table, row_filter(read_input(spark, data_dir, RAW_TABLE)), INITIAL_LOAD
        )
        return Consumer(
            [table], lambda changes, _, batch: append_inserts(table, changes, batch)
        )

    replay = replay_appointment_changes(Warehouse(spark, warehouse_dir), data_dir)
    (final,) = replay.follow(
        HOSPITAL_STREAM, create_consumer, "appointmentid", "appointment_id"
    )
    return final.read()


def appointments_stream_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one current row per changed appointment by upserting corrections and deleting cancellations."""
    warehouse = Warehouse(spark, warehouse_dir)
    final = warehouse.table(FINAL_TABLE, CURATED_APPOINTMENT_SCHEMA)
    full_refresh(
        final,
        sort_by_keys(read_input(spark, data_dir, RAW_TABLE), ["appointmentid"]),
        INITIAL_LOAD,
    )
    applied = warehouse.table("applied_appointment_changes", APPLIED_CHANGES_SCHEMA)
    changes_df = stream_input(warehouse, data_dir, "appointment_changes")
    process_available_batches(
        changes_df,
        warehouse.checkpoint("appointment_upserts"),
        partial(upsert_latest, final, applied),
    )
    return final.read()


def appointments_dashboard_view(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    view: str = DASHBOARD_VIEW,
) -> DataFrame:
    """Publish the dashboard view, append all subsequent bookings to the underlying table, and read the view."""
    warehouse = Warehouse(spark, warehouse_dir)
    final = _init_final_table(warehouse, data_dir)
    publish_dashboard(warehouse, view)
    ingest_bookings(final, read_input(spark, data_dir, "appointment_changes"), curate)
    return spark.table(view)


def appointments_table_compaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each change set's bookings, then compact the final table, clustering by appointment month."""
    final = _init_final_table(Warehouse(spark, warehouse_dir), data_dir)
    changes_df = read_input(spark, data_dir, "appointment_changes")
    for round_no in list_rounds(changes_df):
        ingest_bookings(final, changes_df.filter(col("round_no") == round_no), curate)
    cluster_by(final, month_start("appointment_date"))
    return final.read()


def stream_capture_overwrite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully refresh the final table with change data capture enabled, and return only the net changes."""
    final = _init_final_table(Warehouse(spark, warehouse_dir), data_dir)
    stream = ChangeStream.resume(final.changes, "dashboard_feed")
    final.overwrite(
        curate(
            apply_changes(
                *read_inputs(spark, data_dir, RAW_TABLE, "appointment_changes")
            )
        )
    )
    return stream.peek()


def _init_final_table(warehouse: Warehouse, data_dir: str) -> Table:
    final = warehouse.table(FINAL_TABLE, CURATED_APPOINTMENT_SCHEMA)
    full_refresh(final, read_input(warehouse.spark, data_dir, RAW_TABLE), INITIAL_LOAD)
    return final
