"""Run a streaming query until all available data is processed."""

import hashlib
import math
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.locations import FileInfo, Location, scratch_folder
from martwright.operators.changes import diff_snapshots, get_deleted_rows, inserted
from martwright.schemas import INPUT_SCHEMAS
from martwright.sources.inputs import input_path, read_input
from martwright.tables.journal import Journal
from martwright.tables.layout import target_file_count
from martwright.tables.table import Batch
from martwright.tables.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, Batch], None]

# PySpark starts its Python callback server on first use, which is not thread-safe.
_handler_registration_lock = threading.Lock()

MAX_BATCH_BYTES = 256 * 2**30


class InputRewrittenError(Exception):
    """Raised when a streaming input was modified other than by appending rows."""


def process_available_batches(
    stream_df: DataFrame, checkpoint: Location, handler: BatchHandler
) -> None:
    """Pass all available data to `handler` in micro-batches, then stop.

    After a failure, Spark replays the uncommitted micro-batch with the same `Batch`. A handler that
    passes it to its table writes therefore applies each row exactly once.
    """
    with _handler_registration_lock:
        writer = stream_df.writeStream.foreachBatch(
            lambda df, batch_id: handler(df, Batch(checkpoint.name, batch_id))
        )
    writer.option("checkpointLocation", checkpoint.path).trigger(
        availableNow=True
    ).start().awaitTermination()


def stream_input(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an append-only input table as a file stream, in about `batches` micro-batches, or more if they
    would exceed `max_batch_bytes`.

    A directory is streamed in place as new files arrive. A single file cannot be split across micro-batches, so
    its rows are copied into the warehouse as smaller files; when it is replaced, only the new rows are copied.
    Any other change to the input raises `InputRewrittenError`.
    """
    spark = warehouse.spark
    source = Location(spark, input_path(data_dir, name))
    split_dir = warehouse.folder / "split_inputs" / name
    journal = Journal(warehouse.folder / "watched_inputs" / name)
    if journal.latest() or (source.is_folder() and not split_dir.exists()):
        folder, files = source, source.files()
        _check_append_only(source, files, journal)
    else:
        _copy_added_rows(source, read_input(spark, data_dir, name), split_dir, batches)
        folder, files = split_dir, split_dir.files()
    # Add headroom: micro-batches stay under the limit, so an exact split would leave a few files for an extra batch.
    batch_bytes = min(
        max_batch_bytes,
        math.ceil(1.2 * sum(file.size_bytes for file in files) / batches) + 1,
    )
    options = {
        "maxBytesPerTrigger": batch_bytes,
        "maxFileAge": "3650000d",
        "recursiveFileLookup": folder is split_dir,
    }
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .options(**options)
        .parquet(folder.path)
    )


def _check_append_only(
    folder: Location, files: list[FileInfo], journal: Journal
) -> None:
    """Track the newest file and raise if it was removed or modified, since rows could then be ingested twice."""
    mtimes = {
        f"{folder.uri}/{file.name} {file.size_bytes} {file.modified_utc}": file.modified_utc
        for file in files
    }
    previous = journal.latest()
    if previous and previous["newest"] not in mtimes:
        raise InputRewrittenError(
            f"{folder} no longer has the file {previous['newest']}; start in a new warehouse"
        )
    if mtimes and (current := {"newest": max(mtimes, key=mtimes.get)}) != previous:
        journal.add(current)


def _copy_added_rows(
    source: Location, df: DataFrame, split_dir: Location, batches: int
) -> None:
    files = source.files()
    version_dir = (
        split_dir / hashlib.sha256(f"{source.uri} {files}".encode()).hexdigest()
    )
    if version_dir.exists():
        return
    spark = source.spark
    with scratch_folder(spark) as scratch:
        if split_dir.names():
            copied_df = spark.read.schema(df.schema).parquet(
                split_dir.path, recursiveFileLookup=True
            )
            # Wrap rows in a struct, since an exported change log already has an action column.
            changes = scratch.keep(
                diff_snapshots(
                    *(
                        snapshot.selectExpr("struct(*) AS row")
                        for snapshot in (copied_df, df)
                    )
                )
            )
            if not get_deleted_rows(changes).isEmpty():
                raise InputRewrittenError(
                    f"{source} has lost rows that were already taken; start in a new warehouse"
                )
            df = inserted(changes).select("row.*")
        num_files = batches * target_file_count(
            spark, sum(file.size_bytes for file in files) / batches
        )
        (split_dir / "_unfinished").store(
            df, maxRecordsPerFile=math.ceil(df.count() / num_files)
        ).move_to(version_dir)
