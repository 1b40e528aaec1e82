"""Patient-level metrics.

All walk-ins share one patient ID, which skews that key, so rows are aggregated to one per patient and day
before any window function runs. This bounds each window partition by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lag, row_number

from martwright.locations import materialize, scratch_folder
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join
from martwright.operators.membership import prefilter_rows, rows_among, rows_not_among
from martwright.plans.appointments.dashboard import aggregate_attendance, is_missed
from martwright.schemas import BIGINT, DATE, TEXT, build_schema
from martwright.tables.edits import replace_keys
from martwright.tables.table import Batch, Table

MISSED_DAYS_ALERT_THRESHOLD = 3
MISSED_DAYS_SCHEMA = build_schema(patient_id=TEXT, appointment_date=DATE)
ALERTS_SCHEMA = build_schema(
    patient_id=TEXT, missed_days=BIGINT, alert_date=DATE, last_missed_date=DATE
)


def attendance_history(curated_df: DataFrame) -> DataFrame:
    """Return attendance per patient and day, with prior totals and the streak of fully missed days ending that day."""
    daily_df = aggregate_attendance(
        curated_df.dropna(subset=["patient_id", "appointment_date"]),
        "patient_id",
        "appointment_date",
    )
    patient_window = Window.partitionBy("patient_id").orderBy("appointment_date")
    cumulative_window = patient_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered_df = daily_df.withColumn("day_no", row_number().over(patient_window))
    last_attended_day_no = F.max(expr("IF(missed < appointments, day_no, 0)")).over(
        cumulative_window
    )
    days_since_previous = datediff(
        "appointment_date", lag("appointment_date").over(patient_window)
    )
    return numbered_df.select(
        *daily_df.columns,
        (F.sum("appointments").over(cumulative_window) - col("appointments")).alias(
            "earlier_appointments"
        ),
        (F.sum("missed").over(cumulative_window) - col("missed")).alias(
            "earlier_missed"
        ),
        days_since_previous.cast("bigint").alias("days_since_previous"),
        (col("day_no") - last_attended_day_no).cast("bigint").alias("missed_streak"),
    )


def identity_groups(bookings_df: DataFrame) -> DataFrame:
    """Group patient IDs into connected components, linked transitively by shared appointment IDs.

    Each patient ID is linked to the minimum ID on its appointment rather than to all the others, so the
    edge count never exceeds the row count.
    """
    pairs_df = bookings_df.filter("patientid IS NOT NULL").selectExpr(
        "patientid AS patient_id", "appointmentid"
    )
    keyed_df = pairs_df.filter("appointmentid IS NOT NULL")
    bounds_df = keyed_df.groupBy("appointmentid").agg(
        F.min("patient_id").alias("least"), F.max("patient_id").alias("greatest")
    )
    edges_df = lookup_join(
        keyed_df, bounds_df.filter("least != greatest"), ["appointmentid"]
    ).select("patient_id", "least")
    members_df = connected_components(edges_df).toDF("patient_id", "group_id")
    sizes_df = materialize(
        members_df.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    )
    linked_df = lookup_join(members_df, sizes_df, ["group_id"]).unionByName(
        sizes_df.withColumn("patient_id", col("group_id"))
    )
    all_patients_df = (
        pairs_df.select("patient_id").distinct().join(linked_df, "patient_id", "left")
    )
    return all_patients_df.selectExpr(
        "patient_id",
        "coalesce(group_id, patient_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def repeat_miss_alerts(missed_days_df: DataFrame) -> DataFrame:
    """Return patients whose distinct missed days reach the alert threshold, with the date it was reached."""
    day_no = row_number().over(
        Window.partitionBy("patient_id").orderBy("appointment_date")
    )
    per_patient_df = (
        missed_days_df.withColumn("day_no", day_no)
        .groupBy("patient_id")
        .agg(
            count("*").alias("missed_days"),
            expr(
                f"min(appointment_date) FILTER (WHERE day_no = {MISSED_DAYS_ALERT_THRESHOLD}) AS alert_date"
            ),
            F.max("appointment_date").alias("last_missed_date"),
        )
    )
    return per_patient_df.filter("alert_date IS NOT NULL")


def update_alerts(
    alerts: Table, missed_days: Table, curated_df: DataFrame, batch: Batch
) -> None:
    """Append new missed days from `curated_df` and recompute alerts for the affected patients only."""
    if alerts.has_applied(batch):
        return
    with scratch_folder(alerts.spark) as scratch:
        incoming_df = scratch.keep(
            curated_df.filter(is_missed())
            .select(*MISSED_DAYS_SCHEMA.names)
            .dropna()
            .distinct()
        )
        patient_ids_df = incoming_df.select("patient_id")
        missed_days.append(
            rows_not_among(
                incoming_df, prefilter_rows(missed_days.read(), incoming_df)
            ),
            batch,
        )
        replace_keys(
            alerts,
            patient_ids_df,
            repeat_miss_alerts(rows_among(missed_days.read(), patient_ids_df)),
            batch,
        )
