"""Row-level, copy-on-write updates, deletes and merges.

Each operation is atomic. It finds the files that contain affected rows, reading only the columns it needs,
and rewrites just those files. Key-based operations touch few files if the table was written with
`sort_by_keys`; if their join requires a shuffle, they restore that order in the rewritten files.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, nvl2, struct, when
from pyspark.sql.types import IntegralType, StringType

from martwright.locations import scratch_folder
from martwright.operators.changes import (
    apply_changes,
    as_deletes,
    as_inserts,
    get_deleted_rows,
)
from martwright.operators.conform import conform_to_schema, fit
from martwright.operators.joins import fits_broadcast
from martwright.operators.membership import rows_maybe_among, rows_not_among
from martwright.operators.merge import (
    OUTCOME,
    find_conflicting_rows,
    find_matched_keys,
    merge,
)
from martwright.operators.sizing import bounded_tasks
from martwright.tables.layout import sort_by_keys
from martwright.tables.table import Batch, PartitionFilter, Table, source_file

AMBIGUOUS_MERGE_ROWS = "ambiguous_merge_rows"


class MergeConflictError(Exception):
    """Raised by a strict merge when multiple source rows match the same target key."""


def update_where(
    table: Table,
    condition: Column,
    assignments: Mapping[str, object],
    batch: Batch | None = None,
) -> None:
    """Assign values or expressions where `condition` is true. All assignments are evaluated against the old row."""
    schema = table.schema
    if unknown_columns := set(assignments) - set(schema.names):
        raise ValueError(f"no such column: {', '.join(sorted(unknown_columns))}")
    new_values = struct(
        *[
            fit(lit(value), schema[name]).alias(name)
            for name, value in assignments.items()
        ]
    )

    def apply_assignments(rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: nvl2("_new", col("_new")[name], name) for name in assignments}
        ).drop("_new")

    if not table.has_applied(batch) and (
        files := find_matching_files(table, lambda rows: rows.filter(condition))
    ):
        with _materialize_if_logged(
            table,
            table.read_files(files).withColumn("_new", when(condition, new_values)),
        ) as existing_df:
            matched_df = existing_df.filter("_new IS NOT NULL")
            changes = as_deletes(matched_df.drop("_new")).union(
                as_inserts(apply_assignments(matched_df))
            )
            with _limit_rewrite_task_size(table, files):
                table.write(
                    apply_assignments(existing_df),
                    replacing=files,
                    changes=changes,
                    batch=batch,
                )


def delete_where(
    table: Table,
    condition: Column,
    can_drop_partition: PartitionFilter = lambda _: False,
) -> None:
    """Delete the rows where `condition` is true. Rows where it is null are retained.

    `can_drop_partition` selects partitions in which every row matches. These are dropped without a scan.
    """
    dropped_paths = table.partition_paths(can_drop_partition)
    files = find_matching_files(
        table,
        lambda rows: rows.filter(condition),
        lambda name: not can_drop_partition(name),
    )
    if files or dropped_paths:
        with _materialize_if_logged(
            table, table.read_files(files).withColumn("_stays", _is_not_true(condition))
        ) as existing_df:
            retained_df, deleted_df = (
                existing_df.filter(predicate).drop("_stays")
                for predicate in ("_stays", "NOT _stays")
            )
            changes = as_deletes(deleted_df.union(table.read_files(dropped_paths)))
            with _limit_rewrite_task_size(table, files):
                table.write(
                    retained_df, replacing=files + dropped_paths, changes=changes
                )


def replace_where(
    table: Table,
    condition: Column,
    rows: DataFrame,
    partition_filter: PartitionFilter | None = None,
) -> None:
    """Replace the existing rows that match `condition` with `rows`, which must all match it too.

    `partition_filter` selects the partitions that may contain matching rows; the rest are pruned.
    """
    files = find_matching_files(
        table, lambda df: df.filter(condition), partition_filter
    )
    condition_check = assert_true(
        condition, "a replacement row does not meet the condition"
    ).isNull()
    retained_df = table.read_files(files).filter(_is_not_true(condition))
    table.write(
        table.by_partition(
            retained_df.union(
                conform_to_schema(rows, table.schema).filter(condition_check)
            )
        ),
        replacing=files,
    )


def replace_keys(
    table: Table,
    keys: DataFrame,
    rows: DataFrame,
    batch: Batch | None = None,
    **side_tables: Mapping[str, DataFrame],
) -> None:
    """Delete every row that matches a row of `keys`, using null-safe equality, and insert `rows`.

    `side_tables` forwards the `beside` and `instead` arguments to `Table.write`.
    """
    if table.has_applied(batch):
        return
    files = find_matching_files(table, lambda df: rows_maybe_among(df, keys))
    rewritten_df = rows_not_among(table.read_files(files), keys).unionByName(rows)
    table.write(
        _restore_key_order(rewritten_df, keys, keys.columns),
        replacing=files,
        batch=batch,
        **side_tables,
    )


def apply_changes_to(
    table: Table,
    changes: DataFrame,
    batch: Batch | None = None,
    keys: Sequence[str] = (),
) -> None:
    """Insert one row per INSERT image and delete one matching row, if any, per DELETE image.

    Rows are matched on all columns. `keys` only specifies the table's sort order.
    """
    if table.has_applied(batch):
        return
    with scratch_folder(table.spark) as scratch:
        changes = scratch.keep(changes)
        files = find_matching_files(
            table, lambda df: rows_maybe_among(df, get_deleted_rows(changes))
        )
        rewritten_df = apply_changes(table.read_files(files), changes)
        table.write(
            _restore_key_order(rewritten_df, changes, keys),
            replacing=files,
            batch=batch,
        )


def merge_into(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    strict: bool = False,
    batch: Batch | None = None,
    beside: Callable[[DataFrame, DataFrame], Mapping[str, DataFrame]] | None = None,
) -> None:
    """Upsert `source_df` into `table`: update matched rows and insert the rest. No rows are deleted.

    If multiple source rows match one target key, a `strict` merge raises `MergeConflictError` and writes
    nothing. Otherwise that key is left unchanged and the rows go to the `AMBIGUOUS_MERGE_ROWS` side table.
    `beside` builds rows for additional side tables from the source and the result of `find_matched_keys`.
    """
    if table.has_applied(batch):
        return
    with scratch_folder(table.spark) as scratch:
        source_df = scratch.keep(conform_to_schema(source_df, table.schema))
        target_df = table.read().withColumn(
            "_file", source_file() if table.has_files() else lit("")
        )
        matches_df = scratch.keep(
            find_matched_keys(
                _filter_to_key_range(target_df, source_df, keys[0]),
                source_df,
                keys,
                carry=["_file"],
            )
        )
        max_matches_by_file = dict(
            matches_df.groupBy("_file").max("source_rows").collect()
        )
        side_tables = dict(beside(source_df, matches_df)) if beside else {}
        if max(max_matches_by_file.values(), default=0) > 1:
            if strict:
                raise MergeConflictError(
                    f"several source rows match one key of {table.folder}"
                )
            side_tables[AMBIGUOUS_MERGE_ROWS] = find_conflicting_rows(
                source_df, keys, matches_df
            )
        files = list(max_matches_by_file)
        merged_df = (
            merge(table.read_files(files), source_df, keys, matches_df).drop(OUTCOME)
            if files
            else source_df
        )
        table.write(
            _restore_key_order(merged_df, source_df, keys),
            replacing=files,
            beside=side_tables,
            batch=batch,
        )


def find_matching_files(
    table: Table,
    row_filter: Callable[[DataFrame], DataFrame],
    partition_filter: PartitionFilter | None = None,
) -> list[str]:
    """Return the files with any row that passes `row_filter`. The result is bounded by the table's file count."""
    table_df = table.read(partition_filter)
    if table_df.isLocal():
        return []
    matched_df = row_filter(table_df.withColumn("_file", source_file()))
    return [name for (name,) in matched_df.select("_file").distinct().collect()]


@contextmanager
def _materialize_if_logged(table: Table, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` if the table and its change log both read them, so nondeterministic expressions run once."""
    with scratch_folder(table.spark) as scratch:
        yield scratch.keep(rows) if table.changes.stream_names() else rows


def _limit_rewrite_task_size(
    table: Table, files: Sequence[str]
) -> AbstractContextManager:
    """Limit the rows per task for a partitioned table, since each write task sorts all its rows by partition."""
    if not table.partition_by:
        return nullcontext()
    rows = table.read_files(files)
    return bounded_tasks(rows, rows.count())


def _filter_to_key_range(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Filter `target_df` to the source's range of an integer or string `key`, so the scan can skip row groups."""
    if not isinstance(source_df.schema[key].dataType, IntegralType | StringType):
        return target_df
    return target_df.filter(
        col(key).between(*source_df.agg(F.min(key), F.max(key)).first())
    )


def _restore_key_order(
    rows: DataFrame, join_input_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        sort_by_keys(rows, keys) if keys and not fits_broadcast(join_input_df) else rows
    )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
