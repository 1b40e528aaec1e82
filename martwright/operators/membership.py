"""Membership filters built on semi and anti joins. Comparisons are null-safe and duplicate rows are preserved.

Rows are compared on the columns of the second DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.operators.joins import fits_broadcast, lookup_join


def rows_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    return lookup_join(rows, wanted, wanted.columns, "left_semi", nulls_match=True)


def rows_not_among(rows: DataFrame, unwanted: DataFrame) -> DataFrame:
    return lookup_join(rows, unwanted, unwanted.columns, "left_anti", nulls_match=True)


def rows_maybe_among(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Approximate `rows_among` by comparing hashes. Cheap for wide rows, but collisions cause rare false positives."""
    return _join_hashes(rows, others, "left_semi")


def rows_surely_not_among(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Return the exact complement of `rows_maybe_among`."""
    return _join_hashes(rows, others, "left_anti")


def prefilter_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return a superset of `rows_among`: filter by hash if `wanted` can be broadcast, otherwise return all rows.

    This avoids shuffling all of a large table when it is about to be combined with a small batch.
    """
    return rows_maybe_among(rows, wanted) if fits_broadcast(wanted) else rows


def _join_hashes(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    column_types = dict(rows.dtypes)
    cast_sql = ", ".join(
        f"CAST(`{name}` AS {column_types[name]})" for name in others.columns
    )
    row_hash = expr(f"xxhash64({cast_sql})")
    hashes_df = others.select(row_hash.alias("_hash"))
    return lookup_join(
        rows.withColumn("_hash", row_hash), hashes_df, ["_hash"], how
    ).drop("_hash")
