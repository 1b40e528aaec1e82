"""Dashboard metrics. Each takes curated appointments and returns a lazily evaluated DataFrame.

Rows are always aggregated before any window function runs, so a window processes one row per day or per
neighbourhood, regardless of how many appointments the largest group has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    percentile_approx,
    rank,
    try_divide,
)

from martwright.functions.dates import hour_start, month_start
from martwright.functions.recode import MISSED, wait_band
from martwright.operators.changes import change_sign

CONDITIONS = (
    "scholarship",
    "hypertension",
    "diabetes",
    "alcoholism",
    "handicap",
    "sms_received",
)
MONTHLY_GROUPS = ("appointment_month", "neighborhood", "age_group")
TREND_DAYS = 7


def is_missed() -> Column:
    return col("attendance_status") == MISSED


def aggregate_attendance(curated_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count total `appointments` and `missed` appointments per group."""
    return curated_df.groupBy(*keys).agg(
        count("*").alias("appointments"), count_if(is_missed()).alias("missed")
    )


def with_miss_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr("*", "missed / appointments AS miss_rate")


def attendance_cube(curated_df: DataFrame) -> DataFrame:
    """Aggregate attendance for every combination and subtotal of age group, gender and scholarship.

    `totalled` is a grouping ID bitmask, with 4, 2 and 1 set when the respective column is rolled up.
    It distinguishes subtotals from null values.
    """
    dimensions = ("age_group", "gender", "scholarship")
    # Pre-aggregate to one row per patient and cell before expanding into eight grouping sets.
    per_patient_df = curated_df.groupBy(*dimensions, "patient_id").agg(
        count("*").alias("appointments"),
        count_if(is_missed()).alias("missed"),
        F.sum("waiting_days").alias("days_waited"),
        count("waiting_days").alias("waits"),
    )
    # Unlike `cube`, `explode` preserves the partitioning by patient, so counting patients needs no extra shuffle.
    expanded_df = per_patient_df.repartition("patient_id").withColumn(
        "totalled", expr("explode(sequence(0, 7))")
    )
    masked_cols = {
        name: expr(f"IF(totalled & {bit} = 0, {name}, NULL)")
        for name, bit in zip(dimensions, (4, 2, 1))
    }
    sum_exprs = _sum_columns("appointments", "missed", "days_waited", "waits")
    cube_df = (
        expanded_df.withColumns(masked_cols)
        .groupBy("totalled", *dimensions, "patient_id")
        .agg(*sum_exprs)
        .groupBy("totalled", *dimensions)
        .agg(*sum_exprs, count("patient_id").alias("patients"))
        .withColumn("avg_waiting_days", try_divide("days_waited", "waits"))
    )
    metrics = ("appointments", "missed", "miss_rate", "patients", "avg_waiting_days")
    return with_miss_rate(cube_df).select("totalled", *dimensions, *metrics)


def neighborhood_ranking(curated_df: DataFrame) -> DataFrame:
    """Rank neighbourhoods by descending miss rate within each month. Ties share a rank."""
    dated_df = curated_df.filter("appointment_date IS NOT NULL")
    month = month_start("appointment_date").alias("appointment_month")
    rates_df = with_miss_rate(aggregate_attendance(dated_df, month, "neighborhood"))
    rank_window = Window.partitionBy("appointment_month").orderBy(desc("miss_rate"))
    return rates_df.withColumn("miss_rank", rank().over(rank_window).cast("bigint"))


def miss_rates_by_wait_and_sms(curated_df: DataFrame) -> DataFrame:
    """Compute miss rates by waiting time band and whether an SMS reminder was sent."""
    return with_miss_rate(
        aggregate_attendance(
            curated_df,
            wait_band(col("waiting_days")).alias("wait_band"),
            "sms_received",
        )
    )


def miss_rates_by_condition(curated_df: DataFrame) -> DataFrame:
    """Compute miss rates with and without each condition, by age group."""
    counts_df = aggregate_attendance(curated_df, "age_group", *CONDITIONS)
    unpivoted_df = counts_df.unpivot(
        ["age_group", "appointments", "missed"], CONDITIONS, "factor", "factor_value"
    )
    totals_df = unpivoted_df.groupBy("factor", "factor_value", "age_group").agg(
        *_sum_columns("appointments", "missed")
    )
    return with_miss_rate(totals_df)


def daily_trend(curated_df: DataFrame) -> DataFrame:
    """Compute daily attendance and rolling metrics for the seven calendar days ending on each day."""
    daily_df = aggregate_attendance(
        curated_df.filter("appointment_date IS NOT NULL"), "appointment_date"
    )
    # Explode each day into the rolling periods it contributes to, avoiding an unpartitioned window.
    expanded_df = daily_df.selectExpr(
        "*", f"explode(sequence(0, {TREND_DAYS - 1})) AS ahead"
    )
    totals_df = expanded_df.groupBy(
        expr("date_add(appointment_date, ahead) AS appointment_date")
    ).agg(
        expr("sum(appointments) FILTER (WHERE ahead = 0) AS appointments"),
        expr("sum(missed) FILTER (WHERE ahead = 0) AS missed"),
        expr("sum(appointments) AS appointments_7d"),
        expr("sum(missed) AS missed_7d"),
    )
    return totals_df.filter("appointments IS NOT NULL").selectExpr(
        "*", "missed_7d / appointments_7d AS miss_rate_7d"
    )


def waiting_list(curated_df: DataFrame) -> DataFrame:
    """Count bookings `opened`, `closed` on their appointment date and still `waiting`, per neighbourhood and day."""
    events_df = curated_df.filter("waiting_days >= 0").selectExpr(
        "neighborhood",
        "stack(2, date(scheduled_date), 1, 0, appointment_date, 0, 1) AS (list_date, opened, closed)",
    )
    daily_df = events_df.groupBy("neighborhood", "list_date").agg(
        *_sum_columns("opened", "closed")
    )
    return daily_df.selectExpr(
        "*",
        "sum(opened - closed) OVER (PARTITION BY neighborhood ORDER BY list_date) AS waiting",
    )


def waiting_percentiles(curated_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 waiting days per neighbourhood, with a rank error of at most 0.1%."""
    summary_df = (
        curated_df.filter("waiting_days IS NOT NULL")
        .groupBy("neighborhood")
        .agg(
            count("*").alias("appointments"),
            percentile_approx("waiting_days", [0.5, 0.9, 0.99], 1000).alias("marks"),
        )
    )
    return summary_df.selectExpr(
        "neighborhood",
        "appointments",
        "marks[0] AS p50",
        "marks[1] AS p90",
        "marks[2] AS p99",
    )


def hourly_bookings(curated_df: DataFrame) -> DataFrame:
    """Compute total bookings, same-day bookings and the maximum wait for each booking hour."""
    return (
        curated_df.filter("scheduled_date IS NOT NULL")
        .groupBy(hour_start("scheduled_date").alias("hour_start"))
        .agg(
            count("*").alias("bookings"),
            expr("count_if(waiting_days = 0) AS same_day_bookings"),
            F.max("waiting_days").alias("max_waiting_days"),
        )
    )


def attendance_deltas(curated_changes_df: DataFrame) -> DataFrame:
    """Aggregate curated change records into signed attendance deltas, grouped by `MONTHLY_GROUPS`."""
    return (
        curated_changes_df.withColumn(
            "appointment_month", month_start("appointment_date")
        )
        .groupBy(*MONTHLY_GROUPS)
        .agg(
            F.sum(change_sign()).alias("appointments"),
            F.sum(change_sign() * is_missed().cast("int")).alias("missed"),
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
