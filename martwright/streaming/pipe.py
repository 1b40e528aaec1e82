"""Pipes: named, persisted stage-to-table loads that are refreshed on demand."""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict

from pyspark.sql import DataFrame

from martwright.sources.stage import CsvFormat, Stage
from martwright.streaming.batches import process_available_batches
from martwright.tables.journal import Journal
from martwright.tables.loading import StageLoader, OnError
from martwright.tables.warehouse import Warehouse


class Pipe:
    """Reads a stage as a file stream, checkpointed in the table's directory under the pipe's name."""

    def __init__(self, name: str, loader: StageLoader):
        self.name = name
        self.load = loader

    @classmethod
    def create(cls, warehouse: Warehouse, name: str, loader: StageLoader) -> Pipe:
        """Create or replace a pipe that targets a warehouse table, without loading any data.

        The load history belongs to the table, so a replacement pipe loads only newly matched files.
        """
        if loader.file_schema or loader.to_rows:
            raise ValueError("a stored pipe loads files that have its table's columns")
        pipe = cls(name, loader)
        journal = _get_definition_journal(warehouse, name)
        if journal.latest() != pipe.definition:
            journal.add(pipe.definition)
        return pipe

    @classmethod
    def open(cls, warehouse: Warehouse, name: str) -> Pipe:
        """Open a pipe from the latest definition saved by any session."""
        definition = _get_definition_journal(warehouse, name).latest()
        if not definition:
            raise LookupError(f"{warehouse.folder} has no pipe called {name}")
        stage = Stage(
            warehouse.spark, definition["stage"], CsvFormat(**definition["file_format"])
        )
        return cls(
            name,
            StageLoader(
                warehouse.table(definition["table"]),
                stage,
                OnError[definition["on_error"]],
                definition["pattern"],
            ),
        )

    @property
    def definition(self) -> dict:
        return {
            "table": self.load.table.folder.name,
            "stage": self.load.stage.folder.uri,
            "file_format": asdict(self.load.stage.file_format),
            "pattern": self.load.pattern,
            "on_error": self.load.on_error.name,
        }

    def refresh(self) -> None:
        """Load the files that have landed since the last refresh. Nothing is loaded between refreshes.

        Replaying a micro-batch is idempotent because files in the load history are skipped. The file stream uses
        a new checkpoint when the definition changes or the table is truncated, which clears that history.
        """
        version_hash = hashlib.sha256(
            json.dumps([self.definition, self.load.table.truncations]).encode()
        ).hexdigest()
        checkpoint = (
            self.load.table.folder / "pipes" / f"{self.name}-{version_hash[:16]}"
        )
        process_available_batches(
            self.load.stage.line_stream(self.load.pattern),
            checkpoint,
            lambda lines_df, _: self.load.load_lines(lines_df),
        )

    def status(self) -> DataFrame:
        """Return the state (loaded, failed or pending) and the row and error counts of each file the pipe matches."""
        return self.load.status()

    def stage_status(self) -> DataFrame:
        """Return the status of every file in the stage, marking files the pipe does not match as 'excluded'."""
        listing_df = self.load.stage.listing()
        status_df = self.status().drop("size_bytes", "modified_utc")
        return listing_df.join(status_df, "stage_file", "left").fillna(
            {"state": "excluded", "rows_loaded": 0}
        )


def _get_definition_journal(warehouse: Warehouse, name: str) -> Journal:
    return Journal(warehouse.folder / "pipes" / name)
