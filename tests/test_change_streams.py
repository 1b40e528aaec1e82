import shutil
from functools import partial

import pytest
from pyspark.sql.functions import col

from martwright.plans.sales.enrichment import enrich_sales
from martwright.plans.sales.final_table import append_images, merge_images
from martwright.schemas import BIGINT, SALE_SCHEMA, STORE_SCHEMA, TEXT, build_schema
from martwright.streaming.change_stream import ChangeStream, list_streams, get_backlog
from martwright.streaming.recovery import consume_with_injected_failures
from martwright.tables.edits import delete_where, update_where
from tests.support import to_multiset

FRUIT_SCHEMA = build_schema(id=BIGINT, name=TEXT)

# Sample stores and sales: an initial load of five sales, followed by two incremental batches of two.
STORES = [(1, "chicago", 33), (2, "london", 12)]
SALES = [
    (1, "banana", 1.99, 1, 1),
    (2, "lemon", 0.99, 1, 1),
    (3, "apple", 1.79, 1, 2),
    (4, "orange", 1.89, 1.89, 1),
    (5, "cereals", 5.98, 2, 1),
    (6, "mango", 1.99, 1, 2),
    (7, "garlic", 0.99, 1, 1),
    (8, "paprika", 4.99, 1, 2),
    (9, "tomato", 3.99, 1, 2),
]


@pytest.fixture
def table(warehouse):
    fruit_table = warehouse.table("fruit", FRUIT_SCHEMA)
    fruit_table.insert_values([(1, "fig"), (2, "pear"), (3, "plum")])
    return fruit_table


def rename(table, row_id, name):
    update_where(table, col("id") == row_id, {table.schema.names[1]: name})


def test_stream_returns_net_changes_across_writes(spark, warehouse, table):
    stream = ChangeStream.create(table.changes, "watcher")
    assert stream.peek().isEmpty()
    table.insert_values([(4, "kiwi"), (5, "lime")])
    for row_id, name in [
        (1, "date"),
        (1, None),
        (2, "nashi"),
        (2, "pear"),
        (4, "gold kiwi"),
    ]:
        rename(table, row_id, name)
    delete_where(table, col("id").isin(3, 5))
    expected = to_multiset(
        [
            (1, "fig", "DELETE"),
            (1, None, "INSERT"),
            (3, "plum", "DELETE"),
            (4, "gold kiwi", "INSERT"),
        ]
    )
    assert to_multiset(stream.peek()) == expected
    assert get_backlog(spark, list_streams(warehouse)).collect() == [
        ("watcher", "fruit", 2, 2)
    ]
    assert to_multiset(stream.peek()) == expected


def test_overwrite_and_truncate_are_captured(spark, table):
    stream = ChangeStream.create(table.changes, "watcher")
    table.overwrite(spark.sql("VALUES (1, 'fig'), (1, 'fig'), (2, 'pear')"))
    assert to_multiset(stream.peek()) == to_multiset(
        [(1, "fig", "INSERT"), (3, "plum", "DELETE")]
    )
    table.truncate()
    assert to_multiset(stream.peek()) == to_multiset(
        [(1, "fig", "DELETE"), (2, "pear", "DELETE"), (3, "plum", "DELETE")]
    )


def test_streams_persist_independent_offsets(warehouse, table):
    for name in ("consumed", "replaced", "untouched"):
        ChangeStream.create(table.changes, name)
    table.insert_values([(4, "kiwi")])
    ChangeStream(table.changes, "consumed").consume(lambda changes, batch: None)
    ChangeStream.create(table.changes, "replaced")
    table.insert_values([(5, "lime")])
    change_counts = {}
    for stream in ChangeStream.all_on(warehouse.table("fruit").changes):
        stream.consume(
            lambda changes, batch, name=stream.name: change_counts.update(
                {name: changes.count()}
            )
        )
    assert change_counts == {"consumed": 1, "replaced": 1, "untouched": 2}


def test_streams_resume_after_unused_folders_are_deleted(warehouse, table):
    fast_stream, slow_stream = (
        ChangeStream.create(table.changes, name) for name in ("quick", "slow")
    )
    rename(table, 1, "date")
    slow_stream.consume(lambda changes, batch: None)
    table.insert_values([(4, "kiwi")])
    fast_stream.consume(lambda changes, batch: None)
    assert len(table.changes.consumed_folders()) == 1
    for folder in table.unused_folders():
        shutil.rmtree(folder)
    table.insert_values([(5, "lime")])
    target = warehouse.table("copy", FRUIT_SCHEMA)
    slow_stream.consume(partial(append_images, target))
    assert to_multiset(target.read()) == to_multiset([(4, "kiwi"), (5, "lime")])
    assert (fast_stream.peek().count(), table.read().count()) == (1, 5)


def test_dropping_last_stream_stops_change_capture(spark, warehouse, table):
    stream = ChangeStream.create(table.changes, "watcher")
    stream.drop()
    table.insert_values([(4, "kiwi")])
    assert table.changes.head() == 0
    assert get_backlog(spark, list_streams(warehouse)).isEmpty()
    with pytest.raises(LookupError):
        stream.peek()


def test_changes_arriving_after_failure_do_not_cause_duplicates(warehouse, table):
    stream = ChangeStream.create(table.changes, "copier")
    target = warehouse.table("copy", FRUIT_SCHEMA)

    def write_then_fail(changes, batch):
        append_images(target, changes, batch)
        raise RuntimeError("planned failure")

    table.insert_values([(4, "kiwi")])
    with pytest.raises(Exception, match="planned failure"):
        stream.consume(write_then_fail)
    table.insert_values([(5, "lime")])
    assert stream.peek().count() == 2
    stream.consume(lambda changes, batch: append_images(target, changes, batch))
    assert to_multiset(target.read()) == to_multiset([(4, "kiwi"), (5, "lime")])
    assert stream.peek().isEmpty()


def test_failure_injection_propagates_real_errors(table):
    stream = ChangeStream.create(table.changes, "broken")
    table.insert_values([(4, "kiwi")])
    with pytest.raises(Exception, match="ZeroDivisionError"):
        consume_with_injected_failures(stream, lambda changes, batch: 1 / 0)


@pytest.mark.parametrize("truncated_first", [False, True])
def test_sales_pipeline_from_initial_load_to_merged_updates(warehouse, truncated_first):
    staging = warehouse.table("staging", SALE_SCHEMA)
    stores = warehouse.table("stores", STORE_SCHEMA)
    stores.insert_values(STORES)
    staging.insert_values(SALES[:5])
    if truncated_first:
        staging.truncate()
    target = warehouse.create_table_as(
        "final", enrich_sales(staging.read(), stores.read())
    )
    stream = ChangeStream.create(staging.changes, "sales")

    def consume_and_count(apply_batch) -> tuple[int, int, int]:
        pending_count = stream.peek().count()
        stream.consume(
            lambda changes, batch: apply_batch(
                target, enrich_sales(changes, stores.read()), batch
            )
        )
        return pending_count, stream.peek().count(), target.read().count()

    initial_count, images_per_update = (0, 0) if truncated_first else (5, 2)
    staging.insert_values(SALES[5:7])
    assert consume_and_count(append_images) == (2, 0, initial_count + 2)
    staging.insert_values(SALES[7:])
    assert consume_and_count(append_images) == (2, 0, initial_count + 4)
    for sale_id, product in [(1, "potato"), (3, "green apple")]:
        rename(staging, sale_id, product)
        assert consume_and_count(merge_images) == (
            images_per_update,
            0,
            initial_count + 4,
        )
    assert to_multiset(target.read()) == to_multiset(
        enrich_sales(staging.read(), stores.read())
    )
    updated_df = target.read().filter("id IN (1, 3)").select("product", "location")
    assert to_multiset(updated_df) == to_multiset(
        [] if truncated_first else [("potato", "chicago"), ("green apple", "london")]
    )
