import pytest

from martwright.operators.conform import create_empty_df
from martwright.operators.joins import lookup_join, bloom_left_join
from martwright.operators.membership import (
    rows_among,
    rows_maybe_among,
    rows_not_among,
    rows_surely_not_among,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    to_multiset,
    executed_plan,
    largest_task_share,
    recorded_stages,
    settings,
    count_large_shuffles,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: one third duplicates of a single row and another third with a null join key."""
    keys_df = spark.range(30_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    return keys_df.selectExpr("'line' AS kind", "key")


@pytest.fixture
def lookup(spark):
    edge_cases_df = spark.sql("VALUES (7L, 'again'), (NULL, 'no key')")
    return (
        spark.range(2000)
        .selectExpr("id AS key", "string(id) AS label")
        .union(edge_cases_df)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salting_does_not_change_the_result(spark, rows, lookup, how, nulls_match):
    join_condition = (
        rows.key.eqNullSafe(lookup.key) if nulls_match else rows.key == lookup.key
    )
    expected = to_multiset(rows.join(lookup, join_condition, how).drop(lookup.key))
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = lookup_join(rows, lookup, ["key"], how, nulls_match)
        assert "_salt" in executed_plan(joined_df)
        assert to_multiset(joined_df) == expected


def test_hot_keys_are_distributed_across_tasks(spark, rows, lookup):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert largest_task_share(rows.join(lookup, "key", "left")) > 0.5
        assert largest_task_share(lookup_join(rows, lookup, ["key"], "left")) < 0.25


def test_bloom_left_join_preserves_rows_and_shuffles_few_unmatched_rows(
    spark, rows, lookup
):
    int_lookup_df = lookup.selectExpr("int(key) AS key", "label")
    expected = to_multiset(
        rows.join(lookup, "key", "left").select("kind", "key", "label")
    )
    with settings(spark, LARGE_DATA_SETTINGS), recorded_stages(spark) as stages:
        assert to_multiset(bloom_left_join(rows, int_lookup_df, ["key"])) == expected
    # Of the 30,000 rows, 10,667 have a match.
    assert count_large_shuffles(stages, 11_000) == 0


def test_semi_join_with_skew_on_both_sides_deduplicates_before_salting(spark, rows):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = executed_plan(lookup_join(rows, rows, ["key"], "left_semi"))
    assert "HashAggregate" in plan.partition("Generate explode")[2]


def test_salted_join_partitioning_is_deterministic(spark, rows, lookup):
    """Spark recomputes only a lost executor's output, so nondeterministic partitioning would drop or duplicate rows."""

    def get_partition_assignments():
        return to_multiset(
            lookup_join(rows, lookup, ["key"], "left").selectExpr(
                "*", "spark_partition_id()"
            )
        )

    with settings(spark, LARGE_DATA_SETTINGS):
        assert get_partition_assignments() == get_partition_assignments()


def test_salted_join_recovers_from_lost_shuffle_output(spark, rows, lookup):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = lookup_join(rows, lookup, ["key"], "left")
        existing_shuffle_ids = get_shuffle_ids()
        expected = to_multiset(joined_df)
        assert len(join_shuffle_ids := get_shuffle_ids() - existing_shuffle_ids) == 2
        for shuffle_id in join_shuffle_ids:
            first_map_status = (
                tracker.shuffleStatuses().apply(shuffle_id).mapStatuses()[0]
            )
            tracker.unregisterMapOutput(shuffle_id, 0, first_map_status.location())
        assert to_multiset(joined_df) == expected


def test_small_lookup_is_broadcast_without_shuffle(rows, lookup):
    plan = executed_plan(lookup_join(rows, lookup, ["key"], "left"))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "_salt" not in plan


def test_join_with_empty_table_is_optimized_away(spark, rows):
    assert "Join" not in executed_plan(
        rows_not_among(rows, create_empty_df(spark, rows.schema))
    )


@pytest.mark.parametrize("session", [{}, LARGE_DATA_SETTINGS])
@pytest.mark.parametrize("kind", ["int", "double", "decimal(9, 2)", "string"])
def test_broadcast_and_salted_joins_coerce_key_types_consistently(
    spark, rows, lookup, session, kind
):
    expected = to_multiset(rows.join(lookup, "key").select("kind", "key", "label"))
    with settings(spark, session):
        assert (
            to_multiset(
                lookup_join(
                    rows, lookup.withColumn("key", lookup.key.cast(kind)), ["key"]
                )
            )
            == expected
        )


@pytest.mark.parametrize(
    ("among", "rest"),
    [(rows_among, rows_not_among), (rows_maybe_among, rows_surely_not_among)],
)
def test_membership_filters_are_null_safe_and_preserve_duplicates(spark, among, rest):
    df = spark.createDataFrame(
        [(None, "a"), (None, "a"), (1, "b"), (2, "c")], "key bigint, label string"
    )
    keys_df = spark.createDataFrame([(None,), (1,), (1,)], "key int")
    assert to_multiset(among(df, keys_df)) == {(None, "a"): 2, (1, "b"): 1}
    assert to_multiset(rest(df, keys_df)) == {(2, "c"): 1}
