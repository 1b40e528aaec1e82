"""A versioned Parquet table with atomic writes.

Plain Parquet cannot be overwritten while it is being read, and a failed write exposes partial output. Each
write here is therefore an ordinary Spark write to a new folder, committed by a small version file that lists
the table's active paths. Until that file exists, readers see the previous snapshot. Files are never deleted,
so a DataFrame stays readable after later writes. A table supports only one writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, substring_index
from pyspark.sql.types import StructType

from martwright.locations import Location
from martwright.operators.changes import as_deletes, as_inserts, diff_snapshots
from martwright.operators.conform import (
    conform_to_schema,
    create_literal_df,
    create_empty_df,
)
from martwright.session import run_concurrently
from martwright.tables.change_log import ChangeLog
from martwright.tables.journal import Journal

MAX_SIDE_FOLDERS = 32

# Updates are copy-on-write and old files are retained, so better compression is worth the extra CPU time.
COMPRESSION = "zstd"

# The partition column used for subfolder names. It is not part of the table schema.
PARTITION = "partition"

# A predicate on partition names, used for partition pruning.
PartitionFilter = Callable[[str], bool]


class Batch(NamedTuple):
    """Idempotency key for a write. A table applies each batch at most once, so retries are safe."""

    writer: str
    number: int


# The batch that populates a table before incremental updates begin.
INITIAL_LOAD = Batch("initial_load", 0)


@dataclass(frozen=True)
class Version:
    """The contents of a version file. Paths are folders or files, relative to the table's data folder."""

    number: int
    schema: dict
    paths: list[str] = field(default_factory=list)
    side_paths: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    views: list[str] = field(default_factory=list)
    row_images: str | None = None
    truncations: int = 0
    partition_by: str | None = None


def source_file() -> Column:
    """Return the source file of each `Table.read()` row, in the path format used by `Table.files()`."""
    return substring_index("_metadata.file_path", "/data/", -1)


class Table:
    """A multiset of rows with a declared schema. Every write is conformed to that schema by column position."""

    def __init__(
        self,
        folder: Location,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        """Open the table in `folder`, or create an empty one with `schema` if it does not exist.

        `partition_by` is a SQL expression for each row's partition name, limited to letters, digits and dashes.
        """
        self.spark = folder.spark
        self.folder = folder
        self._data = folder / "data"
        self._versions = Journal(folder / "versions")
        if not self.version:
            if schema is None:
                raise FileNotFoundError(f"no table in {folder}")
            self._commit(
                Version(0, schema.toNullable().jsonValue(), partition_by=partition_by)
            )

    @property
    def version(self) -> int:
        return self._versions.last_number()

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._current().schema)

    @property
    def partition_by(self) -> str | None:
        return self._current().partition_by

    @property
    def truncations(self) -> int:
        return self._current().truncations

    @property
    def changes(self) -> ChangeLog:
        """The table's change log. Changes are captured only while it has at least one stream."""
        return self._log_through(self._current())

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        If the table is partitioned, `partition_filter` prunes partitions before their folders are listed.
        """
        current = self._current()
        paths = (
            self.partition_paths(partition_filter)
            if partition_filter and current.partition_by
            else current.paths
        )
        return self._scan(paths, StructType.fromJson(current.schema))

    def partition_paths(self, partition_filter: PartitionFilter) -> list[str]:
        """Return the matching partitions' paths, suitable for `write(replacing=...)`; empty if unpartitioned."""
        path_partitions = (
            (path, _get_data_folder(path).partition("=")[2])
            for path in self._current().paths
        )
        return [
            path
            for path, partition in path_partitions
            if partition and partition_filter(partition)
        ]

    def read_files(self, files: Collection[str]) -> DataFrame:
        return self._scan(sorted(files), self.schema)

    def side_table(self, name: str, schema: StructType) -> DataFrame:
        """Read the side table `name`, which holds auxiliary data such as rejected rows or load history."""
        return self._scan(self._current().side_paths.get(name, []), schema)

    def files(self) -> dict[str, int]:
        """Return the table's data files mapped to their sizes in bytes."""
        return self._list(self._current().paths)

    def unused_folders(self) -> list[str]:
        """List folders that are safe to expire between writes: old versions, failed writes and consumed changes."""
        consumed = self.changes.consumed_folders()
        current = self._current()
        in_use = {
            path.partition("/")[0]
            for paths in (current.paths, *current.side_paths.values())
            for path in paths
        }
        return [
            f"{self._data}/{name}" for name in self._data.names() if name not in in_use
        ] + consumed

    def has_files(self) -> bool:
        return bool(self._current().paths)

    def has_applied(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self._current().applied.get(batch.writer, -math.inf) >= batch.number
        )

    def last_applied(self, writer: str) -> int | None:
        return self._current().applied.get(writer)

    def mark_applied(self, batch: Batch) -> None:
        """Mark a batch as applied without writing any rows."""
        current = self._current()
        self._commit(
            replace(current, applied=current.applied | {batch.writer: batch.number})
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self.write(self.by_partition(df), batch=batch)

    def insert_values(self, values: Sequence[Sequence]) -> None:
        """Append a few literal rows."""
        self.write(create_literal_df(self.spark, values, self.schema))

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Replace all rows; `df` may be derived from the table itself."""
        self.write(self.by_partition(df), replacing=self._current().paths, batch=batch)

    def truncate(self) -> None:
        """Remove all rows and keep the schema. Side tables and applied batches are reset, so loads start over."""
        current = self._current()
        row_images = (
            self._store(as_deletes(self.read()))
            if self.changes.stream_names()
            else None
        )
        truncated = replace(
            current,
            paths=[],
            side_paths={},
            applied={},
            truncations=current.truncations + 1,
        )
        self._commit(truncated, row_images)

    def recreate(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Replace the table's data and schema with those of `df`, partitioned by `partition_by`."""
        current = self._current()
        if df.schema.simpleString() == self.schema.simpleString():
            self.write(
                _rebalance_by_partition(df, partition_by),
                replacing=current.paths,
                partition_by=partition_by or "",
            )
        elif self.changes.stream_names():
            raise ValueError(
                f"drop the streams on {self.folder} before changing its columns"
            )
        else:
            paths = self._store_rows(
                _rebalance_by_partition(df, partition_by), partition_by
            )
            schema = df.schema.toNullable().jsonValue()
            self._commit(
                replace(current, schema=schema, paths=paths, partition_by=partition_by)
            )

    def by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance new rows so that `write` produces a few large files per partition."""
        partition_by = self._current().partition_by
        return (
            _rebalance_by_partition(conform_to_schema(df, self.schema), partition_by)
            if partition_by
            else df
        )

    def write(
        self,
        df: DataFrame,
        *,
        replacing: Collection[str] = (),
        beside: Mapping[str, DataFrame] | None = None,
        instead: Mapping[str, DataFrame] | None = None,
        changes: DataFrame | None = None,
        same_rows: bool = False,
        order: Column | None = None,
        partition_by: str | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Atomically add `df`, remove the `replacing` files from the table and append `beside` to the side tables.

        Streams on the table receive the diff between the removed and added rows. To skip computing it,
        pass a precomputed diff as `changes`, or set `same_rows` if the data is unchanged.
        Side tables in `instead` are overwritten. Each new file is sorted by `order`, if given.
        A write that replaces all files may set a new `partition_by`, or an empty string to remove partitioning.
        """
        if self.has_applied(batch):
            return
        current, schema = self._current(), self.schema
        retained_paths = self._without(current.paths, set(replacing))
        if partition_by is not None:
            if self._list(retained_paths):
                raise ValueError(
                    f"only a write that replaces all of {self.folder} can change its partitions"
                )
            current = replace(current, partition_by=partition_by or None)
            retained_paths = []
        retained_side_paths = current.side_paths | dict.fromkeys(instead or (), [])
        beside = {**(beside or {}), **(instead or {})}
        side_writes = [
            partial(self._extend, retained_side_paths.get(name, []), side_df)
            for name, side_df in beside.items()
        ]
        main_write = partial(
            self._store_rows, conform_to_schema(df, schema), current.partition_by, order
        )
        added_paths, *updated_side_paths = run_concurrently(
            self.spark, main_write, *side_writes
        )
        side_paths = current.side_paths | dict(zip(beside, updated_side_paths))
        row_images = None
        if not same_rows and self.changes.stream_names():
            if changes is None:
                added_df = self._scan(added_paths, schema)
                changes = (
                    diff_snapshots(self.read_files(replacing), added_df)
                    if replacing
                    else as_inserts(added_df)
                )
            row_images = self._store(changes)
        applied = current.applied | ({batch.writer: batch.number} if batch else {})
        self._commit(
            replace(
                current,
                paths=retained_paths + added_paths,
                side_paths=side_paths,
                applied=applied,
            ),
            row_images,
        )

    def publish_view(self, name: str, temporary: bool = False) -> None:
        """Create or replace a non-materialized view that reflects the current rows after every write.

        The view is registered in the catalog, by default in the current database, for other sessions and dashboard
        tools to query. A `temporary` view is session-scoped and reflects only this session's writes.
        """
        current = self._current()
        if not temporary and "." not in name:
            # A temporary view with the same name would shadow the new one.
            self.spark.catalog.dropTempView(name)
            name = f"{self.spark.catalog.currentDatabase()}.{name}"
        self._point_view(name, current)
        if name not in current.views:
            self._commit(replace(current, views=[*current.views, name]))

    def _current(self) -> Version:
        return Version(**self._versions.latest())

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self._data}/{path}" for path in paths]
        )

    def _store(self, df: DataFrame) -> str:
        return self._data.store(df, compression=COMPRESSION).name

    def _store_rows(
        self, df: DataFrame, partition_by: str | None, order: Column | None = None
    ) -> list[str]:
        if not partition_by:
            return [
                self._store(df if order is None else df.sortWithinPartitions(order))
            ]
        with_partition_df = df.withColumn(PARTITION, expr(partition_by))
        output_df = (
            with_partition_df
            if order is None
            else with_partition_df.sortWithinPartitions(PARTITION, order)
        )
        folder = self._data.store(output_df, PARTITION, compression=COMPRESSION)
        return [f"{folder.name}/{name}" for name in folder.names()]

    def _extend(self, paths: list[str], df: DataFrame) -> list[str]:
        """Append `df` to a side table and return its paths, compacting once it has `MAX_SIDE_FOLDERS` folders."""
        if len(paths) < MAX_SIDE_FOLDERS:
            return [*paths, self._store(df)]
        return [self._store(self._scan(paths, df.schema).union(df).hint("rebalance"))]

    def _list(self, paths: Collection[str]) -> dict[str, int]:
        requested_paths = set(paths)
        return {
            f"{folder}/{info.name}": info.size_bytes
            for folder in sorted(set(map(_get_data_folder, requested_paths)))
            for info in (self._data / folder).files()
            if folder in requested_paths or f"{folder}/{info.name}" in requested_paths
        }

    def _without(self, paths: Sequence[str], removed: set[str]) -> list[str]:
        """Return `paths` minus `removed`, expanding partially removed folders into their remaining files."""
        partial_folders = set(map(_get_data_folder, removed.difference(paths)))
        if not partial_folders.issubset(paths):
            raise RuntimeError(
                f"another write has already replaced some of these files of {self.folder}"
            )
        return [
            path
            for path in [*paths, *self._list(partial_folders)]
            if path not in removed and path not in partial_folders
        ]

    def _commit(self, pending: Version, row_images: str | None = None) -> None:
        """Commit `pending`, a modified copy of the current version, as the next version."""
        self._log_through(pending)
        version = replace(pending, number=pending.number + 1, row_images=row_images)
        self._versions.add(asdict(version), after=pending.number)
        self._log_through(version)
        for name in version.views:
            self._point_view(name, version)

    def _log_through(self, version: Version) -> ChangeLog:
        """Bring the change log up to date with `version` and return it.

        Row images are published only after their version is committed. If the writer failed between the
        two steps, the next caller publishes them here.
        """
        change_log = ChangeLog(
            self.folder / "changes",
            self.folder.name,
            StructType.fromJson(version.schema),
        )
        if version.row_images:
            change_log.publish(version.number, self._data / version.row_images)
        return change_log

    def _point_view(self, name: str, version: Version) -> None:
        df = self._scan(version.paths, StructType.fromJson(version.schema))
        if "." not in name:
            df.createOrReplaceTempView(name)
            return
        if version.paths:
            query = (
                f"SELECT * FROM parquet.`{self._data}/{{{','.join(version.paths)}}}`"
            )
        else:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS `{column}`" for column, dtype in df.dtypes
            )
            query = f"SELECT {null_columns} WHERE false"
        quoted_name = ".".join(f"`{part}`" for part in name.split("."))
        self.spark.sql(f"CREATE OR REPLACE VIEW {quoted_name} AS {query}")


def _get_data_folder(path: str) -> str:
    return path.rpartition("/")[0] if path.endswith(".parquet") else path


def _rebalance_by_partition(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Shuffle by partition key. Unlike repartition, rebalance lets Spark split a skewed partition across tasks."""
    if not partition_by:
        return df
    return (
        df.withColumn(PARTITION, expr(partition_by))
        .hint("rebalance", PARTITION)
        .drop(PARTITION)
    )
