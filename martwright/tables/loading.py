"""Idempotent loading of staged CSV files into a table.

A load commits its rows, load history and quarantined lines atomically in one table version. All loads
into a table share that history, which is keyed by stage and relative file path. A file is therefore never
loaded twice, whether by a retry or by both a bulk load and a pipe. A corrected file needs a new name.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from martwright.locations import scratch_folder
from martwright.operators.conform import create_local_df
from martwright.schemas import BIGINT, TEXT, build_schema
from martwright.sources.stage import ALL_FILES_PATTERN, FILE_LISTING_SCHEMA, Stage
from martwright.tables.table import Table

LOAD_HISTORY_SCHEMA = build_schema(
    stage_file=TEXT, state=TEXT, rows_loaded=BIGINT, bad_lines=BIGINT, stage=TEXT
)
QUARANTINE_SCHEMA = build_schema(
    stage_file=TEXT, line_no=BIGINT, reason=TEXT, line_text=TEXT, stage=TEXT
)


class OnError(Enum):
    """How a load handles an invalid line."""

    ABORT_LOAD = auto()
    SKIP_FILE = auto()
    SKIP_LINE = auto()


class LoadAbortedError(Exception):
    """Raised when an `ABORT_LOAD` load encounters an invalid line. Nothing is written."""

    def __init__(self, stage_file: str, line_no: int, reason: str):
        super().__init__(f"bad {reason} in line {line_no} of {stage_file}")
        self.stage_file = stage_file
        self.line_no = line_no
        self.reason = reason


def load_history(table: Table) -> DataFrame:
    """Return one row per processed file; `state` is 'loaded' or 'failed'."""
    return table.side_table("load_history", LOAD_HISTORY_SCHEMA)


def quarantine(table: Table) -> DataFrame:
    """Return the invalid lines quarantined from processed files."""
    return table.side_table("quarantine", QUARANTINE_SCHEMA)


@dataclass(frozen=True)
class StageLoader:
    """Loads files from a stage into a table.

    Files are parsed with the table's schema unless `file_schema` is given. In that case `to_rows`
    receives the accepted lines, including their `stage_file` column, and transforms them into table rows.
    """

    table: Table
    stage: Stage
    on_error: OnError = OnError.ABORT_LOAD
    pattern: str = ALL_FILES_PATTERN
    file_schema: StructType | None = None
    to_rows: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def with_origin(
        cls, table: Table, stage: Stage, on_error: OnError = OnError.ABORT_LOAD
    ) -> Self:
        """Create a loader that writes the stage folder name and relative file path to the first two columns."""

        def add_stage_name(lines_df: DataFrame) -> DataFrame:
            return lines_df.select(lit(stage.folder.name), "*")

        return cls(
            table, stage, on_error, file_schema=table.schema[2:], to_rows=add_stage_name
        )

    def run(self) -> None:
        """Load the matching files that are not in the load history. Other files are never opened."""
        new_files = self._unseen_files().collect()
        if new_files:
            lines_df = self.stage.lines([file.stage_file for file in new_files])
            self._load(
                lines_df,
                create_local_df(self.table.spark, new_files, FILE_LISTING_SCHEMA),
            )

    def load_lines(self, lines_df: DataFrame) -> None:
        """Load the raw lines of complete files, skipping files already in the load history."""
        self._load(lines_df, self._unseen_files(), skip=self._history())

    def status(self) -> DataFrame:
        """Return the load status of each matching staged file; files with no history are 'pending'."""
        files_df = self.stage.listing(self.pattern).join(
            self._history(), "stage_file", "left"
        )
        return files_df.fillna({"state": "pending", "rows_loaded": 0})

    def _history(self) -> DataFrame:
        return (
            load_history(self.table)
            .filter(col("stage") == self.stage.folder.uri)
            .drop("stage")
        )

    def _unseen_files(self) -> DataFrame:
        return self.stage.listing(self.pattern).join(
            self._history(), "stage_file", "left_anti"
        )

    def _load(
        self,
        lines_df: DataFrame,
        new_files_df: DataFrame,
        skip: DataFrame | None = None,
    ) -> None:
        schema = self.file_schema or self.table.schema
        with scratch_folder(self.table.spark) as scratch:
            validation = self.stage.check(lines_df, schema, scratch, skip)
            history_df = self._history_rows(validation.files, new_files_df)
            file_with_most_errors = history_df.orderBy(
                "bad_lines", ascending=False
            ).first()
            if file_with_most_errors is None:
                return
            side_tables = {"load_history": history_df}
            if file_with_most_errors.bad_lines:
                if self.on_error is OnError.ABORT_LOAD:
                    first_error = (
                        validation.bad_lines().orderBy("stage_file", "line_no").first()
                    )
                    raise LoadAbortedError(
                        first_error.stage_file, first_error.line_no, first_error.reason
                    )
                side_tables["quarantine"] = validation.bad_lines()
            accept_condition = (
                "reason IS NULL"
                if self.on_error is OnError.SKIP_LINE
                else "bad_lines = 0"
            )
            accepted_df = validation.lines.filter(accept_condition).select(
                "stage_file", *schema.names
            )
            # Materialize first so that Spark has the size statistics to choose a strategy for any join in `to_rows`.
            output_df = (
                self.to_rows(scratch.keep(accepted_df))
                if self.to_rows
                else accepted_df.drop("stage_file")
            )
            stage_uri = lit(self.stage.folder.uri)
            self.table.write(
                output_df,
                beside={
                    name: df.withColumn("stage", stage_uri)
                    for name, df in side_tables.items()
                },
            )

    def _history_rows(
        self, file_stats_df: DataFrame, new_files_df: DataFrame
    ) -> DataFrame:
        # Zero-byte files have no lines, so they appear only in the file listing.
        empty_files_df = new_files_df.filter("size_bytes = 0")
        failure_condition = (
            "bad_lines > 0" if self.on_error is OnError.SKIP_FILE else "false"
        )
        return file_stats_df.union(
            empty_files_df.selectExpr("stage_file", "0L", "0L")
        ).selectExpr(
            "stage_file",
            f"IF({failure_condition}, 'failed', 'loaded') AS state",
            f"IF({failure_condition}, 0L, data_lines - bad_lines) AS rows_loaded",
            "bad_lines",
        )


def copy_into(
    table: Table,
    stage: Stage,
    on_error: OnError = OnError.ABORT_LOAD,
    pattern: str = ALL_FILES_PATTERN,
) -> None:
    """Bulk-load a stage's new files. By default an invalid line raises `LoadAbortedError` and nothing is written."""
    StageLoader(table, stage, on_error, pattern).run()
