"""Appointment reports computed directly from the input tables in `data_dir`."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.changes import ACTION, INSERT, apply_changes
from martwright.plans.appointments import audits, dashboard, models, patients
from martwright.plans.appointments.curation import HOSPITAL_STREAM, RAW_TABLE, curate
from martwright.plans.appointments.final_table import replay_appointment_changes
from martwright.sources.inputs import read_input, read_inputs
from martwright.streaming.change_stream import ChangeStream
from martwright.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

# By default, models are trained on appointments before this date.
TRAINING_CUTOFF = "2024-02-01"


def _read_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate(read_input(spark, data_dir, RAW_TABLE))


def _read_raw_and_changes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, RAW_TABLE, "appointment_changes")


def dashboard_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Return up to `num_rows` arbitrary rows of dashboard data; the scan stops once the limit is reached."""
    return _read_curated(spark, data_dir).limit(num_rows)


def dashboard_attendance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance and wait time for every combination of the age group, gender and scholarship slicers."""
    return dashboard.attendance_cube(_read_curated(spark, data_dir))


def dashboard_neighborhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighborhoods by no-show rate within each month."""
    return dashboard.neighborhood_ranking(_read_curated(spark, data_dir))


def dashboard_wait_and_sms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the no-show rate by wait time, with and without an SMS reminder."""
    return dashboard.miss_rates_by_wait_and_sms(_read_curated(spark, data_dir))


def dashboard_condition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the no-show rate per age group, with and without each condition or support flag."""
    return dashboard.miss_rates_by_condition(_read_curated(spark, data_dir))


def dashboard_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily appointment and no-show counts, with a rolling seven-day no-show rate."""
    return dashboard.daily_trend(_read_curated(spark, data_dir))


def dashboard_waiting_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily waiting list size for each neighborhood."""
    return dashboard.waiting_list(_read_curated(spark, data_dir))


def approx_waiting_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile wait time for each neighborhood."""
    return dashboard.waiting_percentiles(_read_curated(spark, data_dir))


def patient_attendance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's appointment days with their prior attendance history, for use in reminders."""
    return patients.attendance_history(_read_curated(spark, data_dir))


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient IDs linked by re-entered or corrected bookings, as candidates for merging records."""
    raw_df, changes_df = _read_raw_and_changes(spark, data_dir)
    return patients.identity_groups(raw_df.union(changes_df.select(*raw_df.columns)))


def appointments_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that recoding would silently misclassify or double-count, by issue type."""
    return audits.quality_report(read_input(spark, data_dir, RAW_TABLE))


def appointments_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns changed by each appointment update."""
    return audits.update_audit(read_input(spark, data_dir, "appointment_changes"))


def appointments_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and final table row counts after all incremental loads; they diverge once a booking is changed."""
    return audits.table_row_counts(*_read_raw_and_changes(spark, data_dir))


def appointments_refresh_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly overcount of an append-only final table versus a full refresh, to decide when to refresh."""
    raw_df, changes_df = _read_raw_and_changes(spark, data_dir)
    return audits.drift_by_month(
        curate(audits.appended_raw_rows(raw_df, changes_df)),
        curate(apply_changes(raw_df, changes_df)),
    )


def stream_peek_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and update post-images pending in an unconsumed change stream.

    The stream is read twice, first to log the pending counts; neither read advances its offset.
    """
    replay = replay_appointment_changes(Warehouse(spark), data_dir)
    stream = ChangeStream.create(replay.log, HOSPITAL_STREAM)
    replay.publish()
    logger.info(
        "%s holds %d inserts and %d deletes",
        stream.name,
        *stream.pending_totals().first()
    )
    return stream.peek().filter(col(ACTION) == INSERT)


def noshow_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each curated factor's no-show odds ratio, controlling for the other factors."""
    return models.fit_odds_ratios(_read_curated(spark, data_dir))


def noshow_risk_model(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the no-show probability of each appointment on or after `cutoff`, training on earlier ones."""
    return models.score_miss_risk(
        _read_curated(spark, data_dir), date.fromisoformat(cutoff)
    )


def noshow_risk_calibration(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Check risk model calibration by comparing predicted and observed no-show rates on or after `cutoff`."""
    return models.calibration(noshow_risk_model(spark, data_dir, cutoff))


def noshow_overbooking_plan(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the safe overbooking capacity for each day on or after `cutoff` from predicted no-shows."""
    return models.estimate_overbooking_capacity(
        noshow_risk_model(spark, data_dir, cutoff)
    )


def waiting_days_model(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the wait for each booking made on or after `cutoff`, using features available at booking time."""
    return models.predict_waits(
        _read_curated(spark, data_dir), date.fromisoformat(cutoff)
    )
