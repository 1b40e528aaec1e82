"""Change data capture (CDC) log of the row images produced by writes to a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from martwright.locations import Location
from martwright.operators.changes import ACTION
from martwright.operators.conform import create_empty_df
from martwright.schemas import BIGINT, TEXT, build_schema
from martwright.tables.journal import Journal

CHANGE_SET = "change_set"


class ChangeLog:
    """A Parquet directory with one partition per change set, plus the positions of the streams that read it.

    A change set holds the row images of one write and is published atomically. Set numbers increase
    monotonically and may have gaps.
    """

    def __init__(self, folder: Location, table_name: str, row_schema: StructType):
        self.spark = folder.spark
        self.folder = folder
        self.table_name = table_name
        self.schema = build_schema(row_schema, **{ACTION: TEXT})
        self._sets = folder / "sets"
        self._streams = folder / "streams"

    def head(self) -> int:
        """Return the latest change set number, or 0 if the log is empty."""
        return max(self._numbers(), default=0)

    def publish(self, number: int, staging_dir: Location) -> None:
        """Move staged row images into the log as change set `number`. Do nothing if they were already moved."""
        if staging_dir.exists():
            staging_dir.move_to(self._set(number))

    def read(self, after: int) -> DataFrame:
        """Read the row images of all change sets with a number greater than `after`."""
        paths = [self._set(number).path for number in self._numbers() if number > after]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def read_stored(self, schema: StructType) -> DataFrame:
        """Read all change sets with `schema` plus `change_set`. A set may have columns beyond the row image."""
        return self.spark.read.schema(
            build_schema(schema, **{CHANGE_SET: BIGINT})
        ).parquet(self._sets.path)

    def read_stream(self, after: int) -> DataFrame:
        """Return the same rows as `read` as a streaming DataFrame with a `change_set` column."""
        reader = self.spark.readStream.schema(
            build_schema(self.schema, **{CHANGE_SET: BIGINT})
        )
        return (
            reader.option("maxFileAge", "3650000d")
            .parquet(self._sets.path)
            .filter(col(CHANGE_SET) > after)
        )

    def stream_state(self, name: str) -> Journal:
        return Journal(self._streams / name)

    def stream_names(self) -> list[str]:
        """Return the names of the streams that have not been dropped."""
        return [
            name for name in self._streams.names() if self.stream_state(name).latest()
        ]

    def consumed_folders(self) -> list[str]:
        """Return the paths of the change sets that no stream will read again."""
        positions = [
            self.stream_state(name).latest()["position"] for name in self.stream_names()
        ]
        return [
            self._set(number).path
            for number in self._numbers()
            if number <= min(positions, default=number)
        ]

    def _numbers(self) -> list[int]:
        return sorted(int(name.partition("=")[2]) for name in self._sets.names())

    def _set(self, number: int) -> Location:
        return self._sets / f"{CHANGE_SET}={number}"
