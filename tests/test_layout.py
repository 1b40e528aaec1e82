from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from martwright.streaming.change_stream import ChangeStream
from martwright.tables import layout
from tests.support import to_multiset


@pytest.fixture
def table(spark, warehouse):
    """Create a table that is not clustered by day, where one third of the rows are duplicates of a single row."""
    df = spark.range(24_000, numPartitions=3).selectExpr(
        "IF(id % 3 = 0, 50, id % 101) AS day", "'sale' AS kind"
    )
    return warehouse.create_table_as("sales", df)


def rows_scanned(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_clustering_preserves_rows_in_balanced_files_overlapping_only_at_boundaries(
    table,
):
    table.insert_values([(None, None)])
    original_rows = to_multiset(table.read())
    layout.cluster_by(table, col("day"), min_files=12)
    ranges = layout.file_ranges(table, col("day"))
    assert to_multiset(table.read()) == original_rows
    assert all(left.high <= right.low for left, right in pairwise(ranges))
    assert max(file_range.rows for file_range in ranges) < original_rows.total() / 7


def test_clustering_enables_data_skipping_for_point_lookup(table):
    assert rows_scanned(table.read().filter("day = 20")) == 24_000
    layout.cluster_by(table, col("day"), min_files=12)
    assert rows_scanned(table.read().filter("day = 20")) < 24_000 / 4


def test_clustering_is_atomic_and_emits_no_stream_changes(table):
    stream = ChangeStream.create(table.changes, "watcher")
    original_files = table.files()
    with pytest.raises(Exception, match="planned failure"):
        layout.cluster_by(
            table, expr("IF(day > 0, raise_error('planned failure'), day)"), min_files=2
        )
    assert table.files() == original_files
    layout.cluster_by(table, col("day"), min_files=1)
    assert len(table.files()) == 1
    assert stream.peek().isEmpty()


def test_reclustering_rewrites_only_appended_overlapping_files(spark, table):
    layout.cluster_by(table, col("day"), min_files=8)
    clustered_files = table.files()
    table.append(spark.range(900, numPartitions=3).selectExpr("id % 101", "'late'"))
    original_rows = to_multiset(table.read())
    original_ranges = layout.file_ranges(table, col("day"))
    rewritten_ranges = layout.recluster(table, col("day"), original_ranges)
    assert sum(file_range.rows for file_range in rewritten_ranges) == 900
    assert clustered_files.keys() <= table.files().keys()
    assert (
        sum(layout.overlap_counts(layout.file_ranges(table, col("day"))))
        < sum(layout.overlap_counts(original_ranges)) / 2
    )
    assert to_multiset(table.read()) == original_rows


@settings(derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 5), min_size=2, max_size=2).map(sorted), max_size=8
    )
)
def test_overlap_counts_match_brute_force(bounds):
    ranges = [
        layout.FileRange(str(index), low, high, 1)
        for index, (low, high) in enumerate(bounds)
    ]
    expected = [
        sum(a is not b and a.low < b.high and b.low < a.high for b in ranges)
        for a in ranges
    ]
    assert layout.overlap_counts(ranges) == expected
