"""Tests for shuffle volume and task parallelism in the mart jobs."""

import pytest
from martwright.plans.retail import dimensions, queries, sql
from tests.busy_shop import BUSY_SHOP_TABLES, LINE_COUNT
from tests.odd_tables import write_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    recorded_stages,
    settings,
    count_large_shuffles,
)

# Size each task for about 900 mart rows, even though the whole mart would fit in one split when compressed.
SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "128k",
    "spark.sql.files.openCostInBytes": "1",
}

# Size tasks so that the mart is slightly too large for a single task.
TWO_TASK_SETTINGS = {"spark.sql.files.maxPartitionBytes": "1500k"}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), BUSY_SHOP_TABLES)


def test_dimension_refresh_updates_stored_rows_without_shuffling_them(spark, shop):
    with recorded_stages(spark) as stages:
        refreshed_df = dimensions.mart_dimension_refresh(spark, shop)
    assert count_large_shuffles(stages, LINE_COUNT // 2) == 1
    assert_matches_sql(refreshed_df, sql.REFRESHED_MART_SQL, shop)


def test_dimension_refresh_matches_sql_when_changes_are_too_large_to_broadcast(
    spark, shop
):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_matches_sql(
            dimensions.mart_dimension_refresh(spark, shop), sql.REFRESHED_MART_SQL, shop
        )


def shuffled_bytes(spark, action) -> int:
    with recorded_stages(spark) as stages:
        action()
    return sum(stage.shuffleWriteBytes() for stage in stages)


def max_aggregation_tasks(spark, report, expected_sql, shop) -> int:
    """Verify the report and return the highest task count among stages that shuffle-read at least half the sales lines."""
    with settings(spark, LARGE_DATA_SETTINGS | SMALL_TASK_SETTINGS), recorded_stages(
        spark
    ) as stages:
        original_conf = spark.conf.getAll
        assert_matches_sql(report(spark, shop), expected_sql, shop)
        assert spark.conf.getAll == original_conf
    return max(
        stage.numTasks()
        for stage in stages
        if stage.shuffleReadRecords() >= LINE_COUNT // 2
    )


def test_reach_report_parallelism_scales_with_group_count(spark, shop):
    assert (
        max_aggregation_tasks(
            spark, queries.daily_distinct_reach, sql.DISTINCT_REACH_SQL, shop
        )
        >= 20
    )


def test_duplicate_line_audit_parallelism_scales_with_group_count(spark, shop):
    assert (
        max_aggregation_tasks(
            spark,
            queries.mart_repeated_lines_audit,
            sql.DUPLICATE_LINE_SUMMARY_SQL,
            shop,
        )
        >= 11
    )
