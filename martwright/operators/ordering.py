"""Skew-aware ordered calculations per key.

A standard window sends all rows for a key to one task. Here a quick profiling pass detects keys with more
rows than one task should process and range partitions them into slices by the order column. Each slice is
windowed independently, with one extra summary row supplying the state it needs from the other slices.
All other keys use a standard window.

`order_col` must be numeric, non-null and unique within a key. The input is read more than once, so pass
a table scan or a materialized DataFrame.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from martwright.operators.skew import (
    find_hot_key_hashes,
    key_hash,
    quantile_bounds,
    quantile_count,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str | Column
) -> DataFrame:
    """Return the row with the highest `order_col` for each key, using an aggregation instead of a window."""
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*df.columns), order_col).alias("_latest")
    )
    return latest_df.select("_latest.*")


def latest_updates(updates_df: DataFrame, key: str) -> DataFrame:
    """Return the latest full-row update for each key, ordered by `round_no` and then `update_seq`."""
    return latest_per_key(updates_df, [key], struct("round_no", "update_seq")).drop(
        "round_no", "update_seq"
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the cumulative sum of `value` per key, including the current row."""
    sliced_df, has_hot_keys = _slice_hot_keys(
        df.withColumn("_value", value), keys, order_col
    )
    if has_hot_keys:
        prior_slices_window = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals_df = (
            sliced_df.filter("_slice IS NOT NULL")
            .groupBy(*keys, "_slice")
            .agg(F.sum("_value").alias("_value"))
        )
        offsets_df = totals_df.withColumn(
            "_value", F.sum("_value").over(prior_slices_window)
        )
        sliced_df = sliced_df.unionByName(offsets_df, allowMissingColumns=True)
    cumulative_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _drop_summary_rows(
        sliced_df.withColumn(output_col, F.sum("_value").over(cumulative_window)),
        order_col,
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each key."""
    return with_running_total(df, keys, order_col, lit(1), output_col)


def with_next_value(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with `value` from the key's next row (lead), or null for its last row."""
    sliced_df, has_hot_keys = _slice_hot_keys(
        df.withColumn("_value", value), keys, order_col
    )
    if has_hot_keys:
        skewed_df = sliced_df.filter("_slice IS NOT NULL")
        first_values_df = skewed_df.groupBy(*keys, "_slice").agg(
            min_by("_value", order_col).alias("_value")
        )
        next_values_df = first_values_df.withColumn(
            "_value", lead("_value").over(Window.partitionBy(*keys).orderBy("_slice"))
        )
        sliced_df = sliced_df.unionByName(next_values_df, allowMissingColumns=True)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        asc_nulls_last(order_col)
    )
    return _drop_summary_rows(
        sliced_df.withColumn(output_col, lead("_value").over(slice_window)), order_col
    )


def _drop_summary_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Drop the helper columns and the summary rows, which are the only rows with a null `order_col`."""
    return df.filter(col(order_col).isNotNull()).drop("_slice", "_value")


def _slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> tuple[DataFrame, bool]:
    """Add `_slice`, a bucket index that increases with `order_col` for hot keys and is null for other keys."""
    num_quantiles = quantile_count(df.sparkSession)
    profile_df = df.agg(
        quantile_bounds(key_hash(keys), num_quantiles),
        quantile_bounds(col(order_col), num_quantiles),
    )
    key_bounds, order_bounds = profile_df.first()
    hot_keys = find_hot_key_hashes(key_bounds)
    if not hot_keys:
        return df.withColumn("_slice", lit(None).cast("double")), False
    splits = [-math.inf, *sorted(set(order_bounds)), math.inf]
    sliced_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_slice"
    ).transform(df)
    return (
        sliced_df.withColumn(
            "_slice", when(key_hash(keys).isin(*hot_keys), col("_slice"))
        ),
        True,
    )
