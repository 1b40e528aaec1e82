from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from martwright.operators.changes import (
    apply_changes,
    as_deletes,
    diff_snapshots,
    net_changes,
    net_totals,
    repeat_rows,
)
from tests.support import to_multiset, largest_task_share

ROW_SCHEMA = "id bigint, product string"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, change_action string"
tables = st.lists(
    st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, "", "fig", "Fig"])),
    max_size=12,
)


def test_matching_inserts_and_deletes_cancel_pairwise(spark):
    changes_df = spark.createDataFrame(
        [(None, None, "INSERT")] * 3
        + [
            (None, None, "DELETE"),
            (1, "fig", "DELETE"),
            (1, "Fig", "INSERT"),
            (2, "", "INSERT"),
            (2, "", "DELETE"),
        ],
        CHANGE_SCHEMA,
    )
    assert to_multiset(net_changes(changes_df)) == {
        (None, None, "INSERT"): 2,
        (1, "fig", "DELETE"): 1,
        (1, "Fig", "INSERT"): 1,
    }
    assert net_totals(changes_df).collect() == [(3, 1)]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(old=tables, new=tables)
def test_snapshot_diff_is_minimal_and_reproduces_new_snapshot(spark, old, new):
    old_df = spark.createDataFrame(old, ROW_SCHEMA)
    new_df = spark.createDataFrame(new, ROW_SCHEMA)
    diff_rows = diff_snapshots(old_df, new_df).collect()
    assert (
        len(diff_rows)
        == ((Counter(old) - Counter(new)) + (Counter(new) - Counter(old))).total()
    )
    assert to_multiset(
        apply_changes(old_df, spark.createDataFrame(diff_rows, CHANGE_SCHEMA))
    ) == to_multiset(new)


def test_deleting_missing_row_is_noop(spark):
    df = spark.createDataFrame([(1, "fig"), (2, "pear"), (2, "pear")], ROW_SCHEMA)
    deletes_df = spark.createDataFrame(
        [(1, "fig", "DELETE")] * 2 + [(2, "pear", "DELETE"), (3, None, "DELETE")],
        CHANGE_SCHEMA,
    )
    assert apply_changes(df, deletes_df).collect() == [(2, "pear")]


def test_apply_changes_handles_hash_collisions_signed_zero_and_nan(spark):
    # Spark's hash function skips nulls, so the first two rows collide.
    df = spark.sql(
        "VALUES (1D, NULL), (NULL, 1D), (-0.0D, double('NaN')) AS rows(price, amount)"
    )
    deletes_df = spark.sql(
        "VALUES (1D, NULL), (0D, -double('NaN')) AS deletes(price, amount)"
    )
    assert apply_changes(df, as_deletes(deletes_df)).collect() == [(None, 1.0)]


def test_repeat_rows_numbers_copies_consecutively_across_chunks(spark):
    counts = [None, -1, 0, 1, 3, 4, 6, 7]
    df = spark.createDataFrame([(count,) for count in counts], "times int")
    repeated_df = repeat_rows(df, col("times"), number_as="copy", run_length=3)
    assert to_multiset(repeated_df) == to_multiset(
        [(count, index + 1) for count in counts for index in range(count or 0)]
    )


def test_repeat_rows_distributes_large_repeat_count_across_tasks(spark):
    repeated_df = repeat_rows(spark.range(1), lit(100_000), run_length=1000)
    assert (
        largest_task_share(repeated_df)
        <= 1 / spark.sparkContext.defaultParallelism + 0.02
    )
