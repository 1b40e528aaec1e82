import shutil

import pytest
from pyspark.sql.functions import lit
from martwright.plans.retail import queries, reports
from martwright.plans.retail.mart import StarSchema
from tests.support import (
    LARGE_DATA_SETTINGS,
    executed_plan,
    largest_task_share,
    settings,
)


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (queries.daily_sales_report, "date"),
        (queries.sales_extract_by_date, "date"),
        (queries.category_counts_report, "products_count"),
    ],
)
def test_reports_are_sorted(spark, small_data, report, column):
    with settings(spark, LARGE_DATA_SETTINGS):
        values = [row[column] for row in report(spark, small_data).collect()]
    assert values == sorted(values)


def test_daily_report_prunes_unused_columns(spark, small_data):
    plan = executed_plan(queries.daily_sales_report(spark, small_data))
    assert not any(
        column in plan
        for column in (
            "ss_quantity",
            "ss_ticket_number",
            "c_last_name",
            "i_product_name",
        )
    )
    assert "partial_sum" in plan and "Python" not in plan


def test_lookup_pushes_down_date_key_filter_to_sales_scan(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(ss_sold_date_sk," in executed_plan(
            queries.one_day_sales_lookup(spark, small_data)
        )


def test_duplicate_lines_do_not_skew_joins_or_sort(spark, small_data):
    star = StarSchema.read(spark, small_data)
    line = star.mart(*star.till_lines.columns).first()
    duplicates_df = spark.range(20_000, numPartitions=32).select(
        *[lit(value) for value in line]
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        mart_df = star.with_lines(star.till_lines.union(duplicates_df)).mart()
        assert largest_task_share(mart_df) < 0.4
        assert largest_task_share(reports.sorted_extract(mart_df)) < 0.4


def test_salted_joins_preserve_predicate_pushdown(spark, small_data):
    with settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = executed_plan(StarSchema.read(spark, small_data).mart())
    assert "_salt" in plan
    assert all(
        f"IsNotNull({key})" in plan
        for key in ("ss_sold_date_sk", "ss_customer_sk", "ss_item_sk")
    )


def test_reach_report_reads_each_mart_row_once(spark, small_data):
    mart_df = StarSchema.read(spark, small_data).mart()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    reports.distinct_reach(mart_df.mapInArrow(count_rows, mart_df.schema)).collect()
    assert rows_read.value == mart_df.count()
