from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import VarcharType

from martwright.schemas import BIGINT, DATE, DOUBLE, TEXT, TIMESTAMP, build_schema
from martwright.tables.table import Batch
from tests.support import to_multiset, with_injected_failure, settings

FRUIT_SCHEMA = build_schema(id=BIGINT, name=VarcharType(5))
INITIAL_ROWS = [(1, "fig"), (1, "fig"), (None, None)]


@pytest.fixture
def table(warehouse):
    fruit_table = warehouse.table("fruit", FRUIT_SCHEMA)
    fruit_table.insert_values(INITIAL_ROWS)
    return fruit_table


def test_new_table_is_empty_with_declared_schema(warehouse):
    df = warehouse.table("fruit", FRUIT_SCHEMA).read()
    assert (df.dtypes, df.count()) == ([("id", "bigint"), ("name", "string")], 0)


def test_opening_missing_table_fails(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("missing")


def test_opening_table_with_mismatched_schema_fails(warehouse, table):
    with pytest.raises(ValueError, match="other columns"):
        warehouse.table("fruit", build_schema(name=TEXT, id=BIGINT))


def test_rewriting_already_replaced_files_fails(table):
    df, files = table.read(), table.files()
    table.overwrite(df)
    with pytest.raises(RuntimeError, match="already replaced"):
        table.write(df, replacing=files)
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)


def test_literals_are_cast_to_declared_types(warehouse):
    table = warehouse.table(
        "typed", build_schema(amount=DOUBLE, booked=TIMESTAMP, day=DATE)
    )
    table.insert_values(
        [(1, "2024-05-05", "2024-05-06"), (1.89, "2024-05-01 10:00:00", None)]
    )
    expected = [
        (1.0, datetime(2024, 5, 5), date(2024, 5, 6)),
        (1.89, datetime(2024, 5, 1, 10), None),
    ]
    assert to_multiset(table.read()) == to_multiset(expected)


def test_append_resolves_columns_by_position_and_keeps_duplicates(spark, table):
    table.append(spark.sql("SELECT '1' AS name, 'fig' AS id"))
    assert to_multiset(table.read()) == to_multiset([*INITIAL_ROWS, (1, "fig")])


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        ((2,), "expected 2 values"),
        (("two", "pear"), "id is not a bigint"),
        ((1.9, "pear"), "id is not a bigint: 1.9"),
        ((Decimal("9007199254740993.5"), "pear"), "id is not a bigint"),
        ((2, "banana"), "longer than 5"),
    ],
)
def test_schema_violation_fails_entire_insert(spark, table, row, complaint):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}), pytest.raises(
        Exception, match=complaint
    ):
        table.insert_values([(3, "plum"), row])
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)


@pytest.mark.parametrize("write", ["append", "overwrite", "recreate"])
def test_failed_write_leaves_table_unchanged(table, write):
    with pytest.raises(Exception, match="planned failure"):
        getattr(table, write)(with_injected_failure(table.read()))
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)


def test_table_and_side_table_writes_commit_atomically(table):
    with pytest.raises(Exception, match="planned failure"):
        table.write(
            table.read(), beside={"rejects": with_injected_failure(table.read())}
        )
    assert (
        table.read().count(),
        table.side_table("rejects", FRUIT_SCHEMA).count(),
    ) == (3, 0)


def test_side_table_compaction_limits_folders_and_preserves_rows(table, monkeypatch):
    monkeypatch.setattr("martwright.tables.table.MAX_SIDE_FOLDERS", 2)
    df = table.read()
    for _ in range(4):
        table.write(df, beside={"rejects": df})
    rejects_df = table.side_table("rejects", FRUIT_SCHEMA)
    assert (to_multiset(rejects_df), len(rejects_df.inputFiles())) == (
        to_multiset(INITIAL_ROWS * 4),
        2,
    )


def test_overwriting_table_from_itself_preserves_earlier_snapshots(table):
    snapshot_df = table.read()
    table.overwrite(table.read().filter("id IS NULL"))
    assert table.read().collect() == [(None, None)]
    assert to_multiset(snapshot_df) == to_multiset(INITIAL_ROWS)


def test_batch_append_is_idempotent_across_table_handles(warehouse, table):
    for batch_id in (0, 0, 1, 0):
        warehouse.table("fruit").append(
            table.read().limit(1), Batch("writer", batch_id)
        )
    assert table.read().count() == len(INITIAL_ROWS) + 2


def test_truncate_preserves_schema(table):
    table.truncate()
    assert (table.read().count(), table.schema) == (0, FRUIT_SCHEMA)
    table.insert_values([(2, "pear")])
    assert table.read().collect() == [(2, "pear")]


def test_batch_can_be_reapplied_after_truncate(table):
    df = table.read()
    for _ in range(2):
        table.truncate()
        table.append(df, Batch("writer", 0))
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)


def test_partitioned_table_preserves_columns_and_prunes_partitions(spark, warehouse):
    table = warehouse.create_table_as(
        "tens", spark.range(30), partition_by="string(id DIV 10)"
    )
    table.publish_view("tens_view")
    table.insert_values([(15,), (None,)])
    assert (
        to_multiset(table.read())
        == to_multiset(spark.table("tens_view"))
        == to_multiset(zip([*range(30), 15, None]))
    )
    assert to_multiset(table.read(lambda partition: partition == "1")) == to_multiset(
        zip([*range(10, 20), 15])
    )


def test_create_table_as_uses_query_schema_and_is_independent_of_source(
    warehouse, table
):
    warehouse.table("copy", build_schema(other=TEXT))
    copied_table = warehouse.create_table_as("copy", table.read().select("name"))
    table.truncate()
    assert (copied_table.read().columns, to_multiset(copied_table.read())) == (
        ["name"],
        {("fig",): 2, (None,): 1},
    )


def test_temporary_view_reflects_writes_from_any_table_handle(spark, warehouse, table):
    table.publish_view("fruit_view", temporary=True)
    warehouse.table("fruit").insert_values([(2, "pear")])
    assert to_multiset(spark.sql("SELECT * FROM fruit_view")) == to_multiset(
        [*INITIAL_ROWS, (2, "pear")]
    )


def test_catalog_view_stays_current_in_other_sessions(spark, table):
    other_session = spark.newSession()
    table.publish_view("shared_fruit")
    table.insert_values([(2, "pear")])
    assert to_multiset(other_session.table("default.shared_fruit")) == to_multiset(
        [*INITIAL_ROWS, (2, "pear")]
    )
    table.truncate()
    truncated_df = other_session.table("default.shared_fruit")
    assert (truncated_df.columns, truncated_df.count()) == (FRUIT_SCHEMA.names, 0)


def test_unused_folders_lists_only_folders_unreferenced_by_current_version(table):
    replaced_files = table.read().inputFiles()
    table.write(table.read(), replacing=table.files(), beside={"rejects": table.read()})
    (unused_folder,) = table.unused_folders()
    assert all(unused_folder.rpartition("/")[2] in file for file in replaced_files)
