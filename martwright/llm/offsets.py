"""Compute running totals and ranks over groups that are too large for a single task.

Rows are ordered within each group by a random 64-bit shuffle key, `ticket`. Its leading bits split every group into
evenly sized slices without sampling. Each task then needs only its own slices and their starting offsets.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from martwright.locations import materialize
from martwright.operators.skew import quantile_count

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)


def row_order(df: DataFrame) -> Column:
    """Return a sort key that preserves the row order of `df`, even after a Parquet round trip through Spark.

    Scans order files by size, so for Parquet the key is derived from the writer task id and the row index in the file.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        task_id = regexp_extract(
            metadata["file_name"], r"^part-(\d{1,9})-", 1
        ).try_cast("long")
        write_order = (
            shiftleft(coalesce(task_id, lit(0)), ROW_BITS) + metadata["row_index"]
        )
        df.select(write_order)
    except AnalysisException:
        # These metadata columns are only available on a Parquet scan.
        return monotonically_increasing_id()
    return write_order


def with_shuffle_key(df: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Add the shuffle key `ticket` (a hash of `key_cols`) and `slice` (its leading bits)."""
    slice_bits = quantile_count(df.sparkSession).bit_length()
    keyed = df.withColumn("ticket", xxhash64(*key_cols))
    return keyed.withColumn("slice", shiftright("ticket", 64 - slice_bits))


def slice_totals(df: DataFrame, group_col: str, weight: Column) -> DataFrame:
    """Return the sum of `weight` (`slice_total`) and the starting offset (`slice_start`) for each group and slice."""
    totals = df.groupBy(group_col, "slice").agg(F.sum(weight).alias("slice_total"))
    running_total = F.sum("slice_total").over(
        Window.partitionBy(group_col).orderBy("slice")
    )
    return totals.withColumn("slice_start", running_total - col("slice_total"))


def with_offset(
    df: DataFrame,
    slices: DataFrame,
    group_col: str,
    weight: Column,
    ties: Sequence[Column | str],
) -> DataFrame:
    """Add the columns of `slices` and `offset`, the total weight of the group's preceding rows in `ticket` order."""
    window = (
        Window.partitionBy(group_col, "slice")
        .orderBy("ticket", *ties)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(slices.hint("shuffle_hash"), [group_col, "slice"])
    return joined.withColumn(
        "offset", col("slice_start") + F.sum(weight).over(window) - weight
    )


def with_rank(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add `rank`, the zero-based global row number ordered by `order_cols`, using a range-partitioned sort."""
    indexed = df.orderBy(*order_cols).withColumns(
        {"range": spark_partition_id(), "rank": row_index_in_partition()}
    )
    indexed = materialize(indexed)
    preceding_count = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        indexed.groupBy("range")
        .count()
        .select("range", preceding_count.alias("before"))
    )
    ranked = indexed.join(broadcast(partition_offsets), "range")
    return ranked.withColumn("rank", col("rank") + col("before")).drop(
        "range", "before"
    )
