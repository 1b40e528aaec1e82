"""Tests for intermediate steps of the sales jobs that are not visible in their output."""

import pytest
from pyspark.sql.functions import col

from martwright.operators.conform import create_literal_df
from martwright.plans.sales import final_table, sql
from martwright.plans.sales.live import LiveSales, StagingWrite, sales_catch_up
from martwright.plans.sales.staging import SALES_STREAM, replay_sales_changes
from martwright.schemas import ENRICHED_SALE_SCHEMA, SALE_SCHEMA
from martwright.streaming.change_stream import ChangeStream
from martwright.tables.edits import AMBIGUOUS_MERGE_ROWS
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import assert_matches_sql, to_multiset, settings

SINGLE_STORE_TABLES = {
    "store_table": [(1, "Oak", 3)],
    "sales_raw_staging": [(1, "fig", 1.0, 1.0, 1)],
}


def test_rerun_consumes_new_change_sets_and_leaves_none_pending(
    spark, odd_data, tmp_path, warehouse
):
    tables = make_edge_case_tables()
    initial_changes = [change for change in tables["sales_changes"] if change[1] <= 2]
    for data_dir in (
        write_tables(tmp_path, tables | {"sales_changes": initial_changes}),
        odd_data,
    ):
        result_df = final_table.sales_change_cycle(
            spark, data_dir, warehouse.folder.path
        )
        assert_matches_sql(result_df, sql.APPENDED_THEN_MERGED_SALES_SQL, data_dir)
        assert (
            ChangeStream(replay_sales_changes(warehouse, data_dir).log, SALES_STREAM)
            .peek()
            .isEmpty()
        )


def test_strict_merge_leaves_final_table_unchanged_on_conflict(
    spark, odd_data, warehouse
):
    assert not final_table.sales_merge_conflicts(
        spark, odd_data, warehouse.folder.path
    ).isEmpty()
    assert_matches_sql(
        warehouse.table(final_table.FINAL_TABLE).read(),
        sql.ENRICHED_STAGING_SQL,
        odd_data,
    )


def test_strict_merge_succeeds_without_conflicts(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path,
        SINGLE_STORE_TABLES
        | {"sales_changes": [(1, 1, "INSERT", 1, "date", 2.0, None, 1)]},
    )
    assert final_table.sales_merge_conflicts(
        spark, data_dir, warehouse.folder.path
    ).isEmpty()
    assert warehouse.table(final_table.FINAL_TABLE).read().collect() == [
        (1, "date", 2.0, None, 1, "Oak", 3)
    ]


def test_upsert_persists_returned_rows_and_quarantines_conflicts(
    spark, odd_data, warehouse
):
    outcomes_df = final_table.sales_merge_upsert(spark, odd_data, warehouse.folder.path)
    target = warehouse.table(final_table.FINAL_TABLE)
    assert to_multiset(target.read()) == to_multiset(outcomes_df.drop("merge_outcome"))
    quarantined_id_counts = to_multiset(
        target.side_table(AMBIGUOUS_MERGE_ROWS, ENRICHED_SALE_SCHEMA).select("id")
    )
    assert (
        quarantined_id_counts.keys()
        == to_multiset(
            outcomes_df.filter("merge_outcome = 'conflict'").select("id")
        ).keys()
    )
    assert min(quarantined_id_counts.values()) > 1


def test_reports_conflict_arriving_after_successful_run(spark, tmp_path, warehouse):
    changes = [(seq, 1, "INSERT", 1, f"offer {seq}", 2.0, None, 1) for seq in (5, 3, 4)]
    for count, expected in [(1, []), (3, [(1, 2, 2, 1)]), (3, [(1, 2, 2, 1)])]:
        data_dir = write_tables(
            tmp_path, SINGLE_STORE_TABLES | {"sales_changes": changes[:count]}
        )
        assert (
            final_table.sales_merge_conflicts(
                spark, data_dir, warehouse.folder.path
            ).collect()
            == expected
        )


def test_upsert_merges_only_new_changes_even_with_lower_sequence_numbers(
    spark, tmp_path, warehouse
):
    initial_changes = [
        (8, 1, "INSERT", 1, "date", 2.0, 1.0, 1),
        (9, 1, "INSERT", None, "lime", 1.0, 1.0, 1),
    ]
    late_changes = [
        (2, 1, "INSERT", None, "lime", 1.0, 1.0, 1),
        (3, 1, "INSERT", 2, "plum", 1.0, 1.0, 1),
    ]
    expected_initial = [(1, "date", "updated"), (None, "lime", "inserted")]
    expected_final = [
        (1, "date", "kept"),
        (None, "lime", "kept"),
        (None, "lime", "inserted"),
        (2, "plum", "inserted"),
    ]
    for changes, expected in [
        (initial_changes, expected_initial),
        (initial_changes + late_changes, expected_final),
        (initial_changes + late_changes, expected_final),
    ]:
        data_dir = write_tables(
            tmp_path, SINGLE_STORE_TABLES | {"sales_changes": changes}
        )
        merged_df = final_table.sales_merge_upsert(
            spark, data_dir, warehouse.folder.path
        )
        assert to_multiset(
            merged_df.select("id", "product", "merge_outcome")
        ) == to_multiset(expected)


def test_late_changes_are_appended_or_merged_according_to_their_change_set(
    spark, tmp_path, warehouse
):
    initial_changes = [
        (1, 1, "INSERT", 2, "pear", 1.0, 1.0, 1),
        (9, 4, "INSERT", 3, "plum", 1.0, 1.0, 1),
    ]
    late_changes = [
        (2, 1, "INSERT", 1, "second fig", 1.0, 1.0, 1),
        (5, 3, "INSERT", 2, "ripe pear", 1.0, 1.0, 1),
    ]
    for changes in (
        initial_changes,
        initial_changes + late_changes,
        initial_changes + late_changes + [(10, 5, "INSERT", 3, "prune", 1.0, 1.0, 1)],
    ):
        data_dir = write_tables(
            tmp_path, SINGLE_STORE_TABLES | {"sales_changes": changes}
        )
        result_df = final_table.sales_change_cycle(
            spark, data_dir, warehouse.folder.path
        )
    assert to_multiset(result_df.select("id", "product")) == to_multiset(
        [(1, "fig"), (1, "second fig"), (2, "ripe pear"), (3, "prune")]
    )


@pytest.mark.parametrize(
    "job", [final_table.sales_stream_merge, final_table.sales_merge_upsert]
)
def test_merging_narrow_id_range_rewrites_few_files_despite_unsorted_staging(
    spark, tmp_path, warehouse, job
):
    tables = SINGLE_STORE_TABLES | {
        "sales_raw_staging": [(n * 37 % 2000, "fig", 1.0, 1.0, 1) for n in range(2000)]
    }
    changes = [(n, 1, "INSERT", n, "date", 1.0, 1.0, 1) for n in range(730, 790)]
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        job(spark, write_tables(tmp_path, tables), warehouse.folder.path)
        original_files = warehouse.table(final_table.FINAL_TABLE).files()
        merged_df = job(
            spark,
            write_tables(tmp_path, tables | {"sales_changes": changes}),
            warehouse.folder.path,
        )
    assert merged_df.filter("product = 'date'").count() == 60
    assert (
        len(original_files) >= 20
        and len(
            original_files.keys() - warehouse.table(final_table.FINAL_TABLE).files()
        )
        <= 2
    )


def test_live_staging_writes_reach_final_table_exactly_once_across_failures(
    spark, tmp_path, warehouse
):
    def fail_batch(target, changes_df, batch):
        raise RuntimeError("planned stop")

    data_dir = write_tables(tmp_path, SINGLE_STORE_TABLES)
    sales = [(1, "date", 2, 1, 1), (2, "pear", 3, 1, 1), (3, "lost", 1, 1, 9)]
    insert = StagingWrite.insert(create_literal_df(spark, sales, SALE_SCHEMA))
    update = StagingWrite.update(col("id") == 2, {"product": "ripe pear"})
    for writes in (
        [insert._replace(carry=fail_batch)],
        [insert, update._replace(carry=fail_batch)],
    ):
        with pytest.raises(Exception, match="planned stop"):
            LiveSales.open(warehouse, data_dir).run("script", writes)
    LiveSales.open(warehouse, data_dir).run("script", [insert, update])
    warehouse.table("sales_raw_staging").insert_values([(4, "lime", 1, 1, 1)])
    result_df = sales_catch_up(spark.newSession(), warehouse.folder.path, data_dir)
    assert to_multiset(result_df.select("id", "product")) == to_multiset(
        [(1, "fig"), (1, "date"), (2, "ripe pear"), (4, "lime")]
    )
    assert LiveSales.open(warehouse, data_dir).stream.peek().isEmpty()
