"""Test for the custom job example in the README."""

from pyspark.sql.functions import col

from martwright.operators.changes import inserted
from martwright.schemas import BIGINT, TEXT, build_schema
from martwright.sources.stage import Stage
from martwright.streaming.change_stream import ChangeStream
from martwright.tables.edits import merge_into, update_where
from martwright.tables.loading import OnError, copy_into
from tests.support import to_multiset


def test_loads_inserts_and_updates_propagate_to_view(spark, warehouse, tmp_path):
    stage = Stage(spark, tmp_path / "stage")
    (tmp_path / "stage" / "products.csv").write_text("id,product\n1,fig\n")
    staging = warehouse.table("staging", build_schema(id=BIGINT, product=TEXT))
    target = warehouse.table("final", staging.schema)
    target.publish_view("products")
    stream = ChangeStream.resume(staging.changes, "to_final")

    copy_into(staging, stage, OnError.SKIP_LINE)
    staging.insert_values([(2, "pear")])
    update_where(staging, col("id") == 1, {"product": "dried fig"})

    stream.consume(
        lambda changes_df, batch: merge_into(
            target, inserted(changes_df), ["id"], batch=batch
        )
    )
    assert to_multiset(spark.table("products")) == to_multiset(
        [(1, "dried fig"), (2, "pear")]
    )
