"""Streaming jobs that maintain persisted aggregates over appointments or their changes, regardless of arrival order.

Late data is never dropped. A job restarted with the same `warehouse_dir` processes only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.changes import ACTION, as_inserts
from martwright.plans.appointments import dashboard, patients
from martwright.plans.appointments.curation import RAW_TABLE, curate
from martwright.sources.inputs import read_input
from martwright.streaming.batches import process_available_batches, stream_input
from martwright.streaming.totals import maintain_totals
from martwright.tables.warehouse import Warehouse


def stream_dashboard_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain attendance counts by month, neighborhood and age group, applying corrections and cancellations."""
    warehouse = Warehouse(spark, warehouse_dir)
    counts_table = maintain_totals(
        warehouse,
        "attendance_counts",
        stream_input(warehouse, data_dir, "appointment_changes"),
        lambda changes_df: dashboard.attendance_deltas(curate(changes_df, ACTION)),
        dashboard.MONTHLY_GROUPS,
        starting_rows=as_inserts(read_input(spark, data_dir, RAW_TABLE)),
    )
    # Empty groups stay in the table because a DELETE may arrive before its matching INSERT.
    return dashboard.with_miss_rate(counts_table.read().filter("appointments > 0"))


def stream_hourly_bookings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate booking volume by the hour in which bookings were made."""
    warehouse = Warehouse(spark, warehouse_dir)
    volume_table = maintain_totals(
        warehouse,
        "hourly_bookings",
        stream_input(warehouse, data_dir, RAW_TABLE),
        lambda raw_df: dashboard.hourly_bookings(curate(raw_df)),
        ["hour_start"],
        maxima=["max_waiting_days"],
    )
    return volume_table.read()


def stream_repeat_miss_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for patients who have missed appointments on three or more days."""
    warehouse = Warehouse(spark, warehouse_dir)
    missed_days_table = warehouse.table("missed_days", patients.MISSED_DAYS_SCHEMA)
    alerts_table = warehouse.table("repeat_miss_alerts", patients.ALERTS_SCHEMA)
    process_available_batches(
        stream_input(warehouse, data_dir, RAW_TABLE),
        warehouse.checkpoint("repeat_miss_alerts"),
        lambda raw_df, batch: patients.update_alerts(
            alerts_table, missed_days_table, curate(raw_df), batch
        ),
    )
    return alerts_table.read()
