import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from martwright.operators.ordering import (
    latest_per_key,
    with_next_value,
    with_row_number,
    with_running_total,
)
from tests.support import LARGE_DATA_SETTINGS, to_multiset, largest_task_share, settings

KEY_DISTRIBUTIONS = {
    "even": "string(id % 500)",
    "two hot keys": "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END",
    "hot with a gap": "IF(id BETWEEN 1000 AND 5000, string(id), 'hot')",
}


def make_events(spark, key_expr: str):
    return spark.range(6000).selectExpr(
        f"{key_expr} AS key", "id * id - 999 AS seq", "nullif(id % 7, 0) AS value"
    )


@pytest.mark.parametrize("key", KEY_DISTRIBUTIONS.values(), ids=KEY_DISTRIBUTIONS)
def test_results_match_builtin_window_functions(spark, key):
    events_df = make_events(spark, key)
    value = col("value")
    window = Window.partitionBy("key").orderBy("seq")
    assert to_multiset(
        with_next_value(events_df, ["key"], "seq", value, "next")
    ) == to_multiset(events_df.select("*", lead(value).over(window)))
    totals_df = with_running_total(events_df, ["key"], "seq", value, "total")
    assert to_multiset(totals_df) == to_multiset(
        events_df.select("*", F.sum(value).over(window))
    )


def test_single_hot_key_is_distributed_across_tasks(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            largest_task_share(
                with_row_number(make_events(spark, "'only'"), ["key"], "seq", "place")
            )
            < 0.3
        )


def test_row_number_distinguishes_sort_keys_beyond_double_precision(spark):
    df = spark.range(3000).selectExpr(
        "0 AS key", f"{2**63 - 1} - id AS seq", "3000 - id AS expected"
    )
    assert (
        with_row_number(df, ["key"], "seq", "place")
        .filter("place != expected")
        .isEmpty()
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 5, None), (1, 4, "old"), (None, 1, "x")], "key int, seq int, value string"
    )
    assert to_multiset(latest_per_key(df, ["key"], "seq")) == to_multiset(
        [(1, 5, None), (None, 1, "x")]
    )
