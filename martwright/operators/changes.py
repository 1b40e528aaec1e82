"""Compute, net and apply change data capture (CDC) row images.

A table is a multiset of rows with no key. A change is a row plus `change_action`: INSERT adds one copy,
DELETE removes one, and an update is both. Rows are compared on all columns using null-safe equality.

Copies are counted with a grouped sum, which is partially aggregated before the shuffle, so netting
does not suffer from skew even if a row has a billion duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from martwright.operators.joins import fits_broadcast
from martwright.operators.membership import rows_maybe_among, rows_surely_not_among

ACTION = "change_action"
INSERT, DELETE = "INSERT", "DELETE"
COPIES = "copies"


def as_inserts(df: DataFrame) -> DataFrame:
    return df.withColumn(ACTION, lit(INSERT))


def as_deletes(df: DataFrame) -> DataFrame:
    return df.withColumn(ACTION, lit(DELETE))


def inserted(changes: DataFrame) -> DataFrame:
    """Return inserted rows and update post-images, without the action column."""
    return changes.filter(col(ACTION) == INSERT).drop(ACTION)


def get_deleted_rows(changes: DataFrame) -> DataFrame:
    """Return deleted rows and update pre-images, without the action column."""
    return changes.filter(col(ACTION) == DELETE).drop(ACTION)


def change_sign() -> Column:
    """Return a change's row count delta: 1 for INSERT, -1 for DELETE."""
    return when(col(ACTION) == INSERT, 1).otherwise(-1)


def net_counts(changes: DataFrame) -> DataFrame:
    """Return one row per distinct row image, with its insert count minus its delete count as `copies`."""
    data_columns = [name for name in changes.columns if name != ACTION]
    return changes.groupBy(*data_columns).agg(F.sum(change_sign()).alias(COPIES))


def net_changes(changes: DataFrame) -> DataFrame:
    """Cancel matching INSERT and DELETE pairs and return the remaining changes, preserving duplicates."""
    action = when(col(COPIES) > 0, INSERT).otherwise(DELETE)
    return repeat_rows(
        net_counts(changes).withColumn(ACTION, action), F.abs(COPIES)
    ).drop(COPIES)


def net_totals(changes: DataFrame) -> DataFrame:
    """Return a single row with the counts of `inserts` and `deletes` after netting."""
    return net_counts(changes).selectExpr(
        f"coalesce(sum(greatest({COPIES}, 0)), 0) AS inserts",
        f"coalesce(sum(greatest(-{COPIES}, 0)), 0) AS deletes",
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the minimal changes that turn `old` into `new`."""
    return net_changes(as_deletes(old).unionByName(as_inserts(new)))


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` to `df`, regardless of their order. Deleting a missing row is a no-op.

    If the deleted images are small enough to broadcast, only rows that may match them are shuffled.
    """
    changes = changes.select(*df.columns, ACTION)

    def merge_changes(affected: DataFrame) -> DataFrame:
        return repeat_rows(
            net_counts(as_inserts(affected).union(changes)), col(COPIES)
        ).drop(COPIES)

    deleted = get_deleted_rows(changes)
    if fits_broadcast(deleted):
        return rows_surely_not_among(df, deleted).union(
            merge_changes(rows_maybe_among(df, deleted))
        )
    return merge_changes(df)


def repeat_rows(
    df: DataFrame, count: Column, number_as: str | None = None, run_length: int = 50_000
) -> DataFrame:
    """Repeat each row `count` times, dropping it if `count` < 1. `number_as` names an optional 1-based copy index.

    The task that holds a row emits its first `run_length` copies. Further copies are split into runs of
    that length and repartitioned across the cluster, so no single task builds or writes all of them.
    """
    counted = df.withColumn("_times", count.cast("bigint"))
    first_runs = counted.filter("_times > 0").withColumn(
        "_start", lit(1).cast("bigint")
    )
    later_runs = (
        counted.filter(f"_times > {run_length}")
        .withColumn(
            "_start",
            expr(f"explode(sequence({run_length + 1}L, _times, {run_length}L))"),
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copy_no = expr(
        f"explode(sequence(_start, least(_start + {run_length - 1}, _times)))"
    )
    copies = first_runs.unionByName(later_runs).withColumn(
        number_as or "_copy_no", copy_no
    )
    return copies.drop("_times", "_start", "_copy_no")
