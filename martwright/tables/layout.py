"""Cluster a table's files to improve data skipping for point lookups.

Parquet stores min/max statistics for every column in each row group, and Spark skips the row groups that
cannot match a filter. This is only effective when files cover narrow ranges. These jobs do not modify any
rows and are not visible to the table's change streams.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from martwright.operators.ranges import in_date_ranges, worth_packing
from martwright.operators.sizing import estimate_task_count
from martwright.tables.table import Batch, Table, source_file

TARGET_FILE_BYTES = 128 * 2**20
SMALL_FILE_BYTES = 2**20


class FileRange(NamedTuple):
    file: str
    low: Any
    high: Any
    rows: int


def target_file_count(spark: SparkSession, size_bytes: float) -> int:
    """Return the number of output files, using files below the target size if that keeps all cores busy."""
    files_for_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / SMALL_FILE_BYTES)
    )
    return max(1, files_for_parallelism, math.ceil(size_bytes / TARGET_FILE_BYTES))


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort rows before a write so that each file covers a narrow range of `keys`.

    Ties are broken by input partition ID, which spreads a skewed key across multiple files.
    """
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*keys, "_origin")
        .drop("_origin")
    )


def cluster_by(
    table: Table,
    key: Column,
    min_files: int = 2,
    only_files: Collection[str] | None = None,
    batch: Batch | None = None,
    partition_by: str | None = None,
) -> None:
    """Rewrite the table, or `only_files`, into evenly sized files sorted by `key`.

    The key ranges of the new files overlap only at boundary values. A key too frequent for one file is
    split across several by original row index, which distinguishes even duplicate rows and is stable
    across task retries. No file gets more rows than a task can sort in memory. A full rewrite can also
    change the table's partitioning with `partition_by`.
    """
    file_sizes = table.files()
    files = list(file_sizes if only_files is None else only_files)
    if not files:
        return
    existing_df = table.read() if only_files is None else table.read_files(files)
    size_bytes = sum(file_sizes[name] for name in files)
    row_count = existing_df.count()
    row_index = col("_metadata.row_index")
    num_files = max(
        min_files,
        target_file_count(table.spark, size_bytes),
        estimate_task_count(existing_df, row_count),
    )
    if worth_packing(existing_df, key, row_count):
        repartitioned_df = in_date_ranges(
            existing_df, key, row_index, num_files, row_count
        )
    else:
        keyed_df = existing_df.withColumns({"_key": key, "_position": row_index})
        repartitioned_df = keyed_df.repartitionByRange(
            num_files, "_key", "_position"
        ).drop("_key", "_position")
    table.write(
        repartitioned_df,
        replacing=files,
        same_rows=True,
        order=key,
        partition_by=partition_by,
        batch=batch,
    )


def file_ranges(table: Table, key: Column) -> list[FileRange]:
    """Return the min/max range of `key` per file in ascending order, omitting files where it is always null."""
    if not table.has_files():
        return []
    stats_df = (
        table.read()
        .groupBy(source_file())
        .agg(F.min(key).alias("low"), F.max(key), F.count("*"))
    )
    return sorted(
        (FileRange(*row) for row in stats_df.filter("low IS NOT NULL").collect()),
        key=lambda file_range: file_range[1:],
    )


def overlap_counts(ranges: Sequence[FileRange]) -> list[int]:
    """For each file, count the other files whose ranges overlap it other than at a boundary value."""
    lows = sorted(file_range.low for file_range in ranges)
    highs = sorted(file_range.high for file_range in ranges)
    single_values = sorted(
        file_range.low for file_range in ranges if file_range.low == file_range.high
    )
    counts = []
    for file_range in ranges:
        overlaps = bisect_left(lows, file_range.high) - bisect_right(
            highs, file_range.low
        )
        if file_range.low < file_range.high:
            counts.append(overlaps - 1)
        else:
            # Add back files containing only this value: they were subtracted via `highs` but not counted via `lows`.
            counts.append(
                overlaps
                + bisect_right(single_values, file_range.low)
                - bisect_left(single_values, file_range.low)
            )
    return counts


def select_files_to_recluster(
    ranges: Sequence[FileRange], max_row_fraction: float
) -> list[FileRange]:
    """Select files with at least the table's average overlaps per row, up to `max_row_fraction` of all rows.

    A file that overlaps no other selected file is excluded, since rewriting it would not improve data skipping.
    """
    counts = overlap_counts(ranges)
    total_overlaps = sum(counts)
    total_rows = sum(file_range.rows for file_range in ranges)
    row_budget = max_row_fraction * total_rows
    selected = []
    for count, file_range in sorted(
        zip(counts, ranges), key=lambda pair: -pair[0] / pair[1].rows
    ):
        if (
            count
            and count * total_rows >= total_overlaps * file_range.rows
            and file_range.rows <= row_budget
        ):
            selected.append(file_range)
            row_budget -= file_range.rows
    return [
        file_range
        for file_range, count in zip(selected, overlap_counts(selected))
        if count
    ]


def recluster(
    table: Table,
    key: Column,
    ranges: Sequence[FileRange],
    max_row_fraction: float = 0.25,
) -> list[FileRange]:
    """Restore clustering after appends by rewriting the files in `ranges` that overlap most. Return their ranges."""
    selected = select_files_to_recluster(ranges, max_row_fraction)
    cluster_by(table, key, only_files=[file_range.file for file_range in selected])
    return selected
