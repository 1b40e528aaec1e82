"""Data quality checks and audits for the raw appointments and their downstream tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct

from martwright.functions.dates import month_start
from martwright.operators.changes import (
    ACTION,
    COPIES,
    DELETE,
    INSERT,
    as_inserts,
    inserted,
    net_changes,
    net_counts,
)
from martwright.operators.ordering import with_next_value
from martwright.plans.appointments.curation import (
    FINAL_TABLE,
    FLAG_COLUMN_MAPPING,
    RAW_TABLE,
)
from martwright.plans.appointments.dashboard import is_missed
from martwright.schemas import RAW_APPOINTMENT_SCHEMA

# Failure conditions for row-level checks. A row passes if the condition evaluates to null.
ROW_CHECKS = {
    "null_id": "patientid IS NULL OR appointmentid IS NULL",
    "null_age": "age IS NULL",
    "impossible_age": "age NOT BETWEEN 0 AND 120",
    "null_date": "scheduledday IS NULL OR appointmentday IS NULL",
    "negative_wait": "date(appointmentday) < date(scheduledday)",
    "odd_flag": f"({' AND '.join(f'{flag} IN (0, 1)' for flag in FLAG_COLUMN_MAPPING.values())} AND handcap >= 0) IS NOT TRUE",
    "odd_gender": "(gender IN ('F', 'M')) IS NOT TRUE",
    "odd_no_show": "(no_show IN ('Yes', 'No')) IS NOT TRUE",
}


def quality_report(raw_df: DataFrame) -> DataFrame:
    """Count the rows that fail each check. Row-level checks share one scan; only appointment IDs are shuffled."""
    failure_exprs = [
        f"count_if({condition}) AS {name}" for name, condition in ROW_CHECKS.items()
    ]
    check_counts_df = raw_df.selectExpr("count(*) AS total_rows", *failure_exprs)
    id_counts_df = (
        raw_df.filter("appointmentid IS NOT NULL").groupBy("appointmentid").count()
    )
    duplicate_count_df = id_counts_df.filter("count > 1").selectExpr(
        "coalesce(sum(count), 0) AS repeated_id"
    )
    combined_df = check_counts_df.unionByName(
        duplicate_count_df, allowMissingColumns=True
    )
    summary_df = combined_df.selectExpr(
        *[f"max({name}) AS {name}" for name in combined_df.columns]
    )
    report_df = summary_df.unpivot("total_rows", None, "check_name", "failing_rows")
    return report_df.select("check_name", "failing_rows", "total_rows")


def update_audit(changes_df: DataFrame) -> DataFrame:
    """List the columns changed by each update.

    An update is a DELETE where the next change to that appointment is an INSERT in the same change set.
    """
    keyed_df = changes_df.filter("appointmentid IS NOT NULL")
    paired_df = with_next_value(
        keyed_df, ["appointmentid"], "change_seq", struct(*changes_df.columns), "new"
    )
    updates_df = paired_df.filter(
        f"{ACTION} = '{DELETE}' AND new.{ACTION} = '{INSERT}' AND round_no = new.round_no"
    )
    diff_sql = ", ".join(
        f"IF({name} <=> new.{name}, NULL, '{name}')"
        for name in RAW_APPOINTMENT_SCHEMA.names
    )
    return updates_df.selectExpr(
        "new.change_seq",
        "round_no",
        "appointmentid AS appointment_id",
        f"array_compact(array({diff_sql})) AS changed_columns",
    )


def appended_raw_rows(raw_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the source rows of an append-only final table: the initial load plus each change set's net inserts."""
    net_changes_df = net_changes(changes_df.select("round_no", *raw_df.columns, ACTION))
    return raw_df.union(inserted(net_changes_df).drop("round_no"))


def table_row_counts(raw_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the row counts of the raw table and an append-only final table after all changes."""

    def count_rows(table_name: str, counts_df: DataFrame) -> DataFrame:
        return counts_df.selectExpr(
            f"'{table_name}' AS table_name",
            f"coalesce(sum(greatest({COPIES}, 0)), 0) AS row_count",
        )

    current_df = net_counts(
        as_inserts(raw_df).union(changes_df.select(*raw_df.columns, ACTION))
    )
    appended_df = net_counts(
        changes_df.select("round_no", *raw_df.columns, ACTION)
    ).select(COPIES)
    return count_rows(RAW_TABLE, current_df).union(
        count_rows(FINAL_TABLE, appended_df.union(raw_df.selectExpr("count(*)")))
    )


def drift_by_month(appended_df: DataFrame, refreshed_df: DataFrame) -> DataFrame:
    """Compare row and no-show counts per appointment month between the append-only and fully refreshed tables."""
    is_appended = col("_appended")
    combined_df = appended_df.withColumn("_appended", lit(True)).union(
        refreshed_df.withColumn("_appended", lit(False))
    )
    return combined_df.groupBy(
        month_start("appointment_date").alias("appointment_month")
    ).agg(
        count_if(is_appended).alias("appended_rows"),
        count_if(~is_appended).alias("refreshed_rows"),
        count_if(is_appended & is_missed()).alias("appended_missed"),
        count_if(~is_appended & is_missed()).alias("refreshed_missed"),
    )
