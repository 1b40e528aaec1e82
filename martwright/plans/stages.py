"""Commands that load user-provided stage folders into a warehouse, in bulk or through a stored pipe.

`on_error` is abort_load, skip_file or skip_line. The target must exist, unless it is one of the declared input tables.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.schemas import INPUT_SCHEMAS
from martwright.sources.stage import ALL_FILES_PATTERN, CsvFormat, Stage
from martwright.streaming.pipe import Pipe
from martwright.tables.loading import StageLoader, OnError
from martwright.tables.warehouse import Warehouse


def stage_load(
    spark: SparkSession,
    warehouse_dir: str,
    stage_dir: str,
    table: str,
    delimiter: str = ",",
    header_lines: int = 1,
    pattern: str = ALL_FILES_PATTERN,
    on_error: str = "abort_load",
) -> DataFrame:
    """Recursively load new CSV files from a folder into a table and return each file's status."""
    stage = Stage(spark, stage_dir, CsvFormat(delimiter, header_lines))
    loader = _load(Warehouse(spark, warehouse_dir), table, stage, pattern, on_error)
    loader.run()
    return loader.status()


def pipe_create(
    spark: SparkSession,
    warehouse_dir: str,
    name: str,
    stage_dir: str,
    table: str,
    delimiter: str = ",",
    header_lines: int = 1,
    pattern: str = ALL_FILES_PATTERN,
    on_error: str = "skip_file",
) -> DataFrame:
    """Create or replace a pipe from a folder to a table and return each file's status. No data is loaded."""
    warehouse = Warehouse(spark, warehouse_dir)
    stage = Stage(spark, stage_dir, CsvFormat(delimiter, header_lines))
    return Pipe.create(
        warehouse, name, _load(warehouse, table, stage, pattern, on_error)
    ).stage_status()


def pipe_refresh(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Load the unprocessed files that match a stored pipe and return each file's status."""
    pipe = Pipe.open(Warehouse(spark, warehouse_dir), name)
    pipe.refresh()
    return pipe.stage_status()


def pipe_status(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Return the status of each file in a stored pipe's stage: loaded, failed, pending or excluded."""
    return Pipe.open(Warehouse(spark, warehouse_dir), name).stage_status()


def _load(
    warehouse: Warehouse, table: str, stage: Stage, pattern: str, on_error: str
) -> StageLoader:
    return StageLoader(
        warehouse.table(table, INPUT_SCHEMAS.get(table)),
        stage,
        OnError[on_error.upper()],
        pattern,
    )
