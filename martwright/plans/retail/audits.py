"""Data quality audits for retail source issues that propagate to the mart and distort its reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, first, lower, trim

from martwright.functions.dates import month_start
from martwright.locations import materialize
from martwright.operators.sizing import bounded_tasks
from martwright.plans.retail.reports import total_price

# Duplicate detection key: the mart columns that come from the sales line itself.
LINE_COLUMNS = (
    "ticket_no",
    "date",
    "sold_time_sk",
    "id",
    "item_id",
    "quantity",
    "price",
)


def duplicate_line_summary(mart_df: DataFrame, row_count: int = 0) -> DataFrame:
    """Return monthly line counts and price totals, and how much of each comes from duplicates.

    The first occurrence of a line is not counted as a duplicate. The grouping key is nearly unique, so pass the
    mart's approximate `row_count` to size the tasks.
    """
    distinct_lines_df = mart_df.groupBy(*LINE_COLUMNS).agg(
        count("*").alias("copies"), F.sum("price").alias("all_copies")
    )
    monthly_df = distinct_lines_df.groupBy(
        month_start("date").alias("sales_month")
    ).agg(
        expr("sum(copies) AS row_count"),
        expr("sum(copies - 1) AS repeated_rows"),
        expr("sum(all_copies) AS total_price"),
        expr("sum(all_copies - price) AS repeated_price"),
    )
    with bounded_tasks(distinct_lines_df, row_count):
        return materialize(monthly_df)


def find_shared_accounts(mart_df: DataFrame) -> DataFrame:
    """Find accounts with sales under multiple customer keys, and how many `report_rows` their spend is split across."""
    per_key_df = mart_df.filter("customer_id IS NOT NULL").groupBy(
        "id", "customer_id", "first_name"
    )
    per_name_df = (
        per_key_df.agg(F.sum("price").alias("price"))
        .groupBy("customer_id", "first_name")
        .agg(count("*").alias("keys"), F.sum("price").alias("price"))
    )
    per_account_df = per_name_df.groupBy("customer_id").agg(
        F.sum("keys").alias("customer_keys"),
        count("*").alias("report_rows"),
        total_price(),
    )
    return per_account_df.filter("customer_keys > 1")


def find_spelling_variants(mart_df: DataFrame) -> DataFrame:
    """Find categories that differ from their most common form, `usual_spelling`, only by case or surrounding spaces."""
    spelling_counts_df = (
        mart_df.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(count("*").alias("row_count"))
    )
    frequency_window = Window.partitionBy(lower(trim("category"))).orderBy(
        desc("row_count"), "category"
    )
    canonical_spelling = (
        first("category").over(frequency_window).alias("usual_spelling")
    )
    return spelling_counts_df.select(
        "category", canonical_spelling, "row_count"
    ).filter("category != usual_spelling")
