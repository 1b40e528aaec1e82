import shutil

import pytest

from martwright.streaming.batches import (
    InputRewrittenError,
    process_available_batches,
    stream_input,
)
from tests.odd_tables import write_tables

STORES = [(store_id, "Oak", 3) for store_id in range(12)]


def batch_sizes(warehouse, data_dir, **options) -> list[int]:
    sizes = []
    stream = stream_input(warehouse, str(data_dir), "store_table", **options)
    process_available_batches(
        stream,
        warehouse.checkpoint("sizes"),
        lambda batch_df, _: sizes.append(batch_df.count()),
    )
    return sizes


def test_replaced_file_emits_only_new_rows_and_fails_if_rows_are_removed(
    warehouse, tmp_path
):
    assert batch_sizes(warehouse, write_tables(tmp_path, {"store_table": STORES})) == [
        4,
        4,
        4,
    ]
    assert (
        sum(
            batch_sizes(
                warehouse, write_tables(tmp_path, {"store_table": STORES + STORES[:5]})
            )
        )
        == 5
    )
    with pytest.raises(InputRewrittenError, match="lost rows"):
        batch_sizes(warehouse, write_tables(tmp_path, {"store_table": STORES}))


def test_folder_input_limits_batch_bytes_and_fails_if_overwritten(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "data" / "store_table.parquet"
    folder.mkdir(parents=True)
    source_file = (
        f"{write_tables(tmp_path, {'store_table': STORES})}/store_table.parquet"
    )
    for file_index in range(4):
        shutil.copy(source_file, folder / f"{file_index}.parquet")
    assert (
        batch_sizes(warehouse, folder.parent, batches=1, max_batch_bytes=100)
        == [12] * 4
    )
    spark.read.parquet(source_file).write.parquet(str(folder), mode="overwrite")
    with pytest.raises(InputRewrittenError, match="no longer has"):
        batch_sizes(warehouse, folder.parent)
