"""Frequent itemset mining by bitmap intersection (Zaki, "Scalable algorithms for association mining", 2000).

Baskets are split into blocks, and an itemset has one row per block with a bit set for each basket that contains it.
Two frequent itemsets that differ only in their last item form a candidate, whose bitmap is the AND of theirs. Each
level is materialized, and a task processes only some of an item's blocks. MLlib's FP-growth instead sends every basket
containing an item to that item's task, which does not scale when a few dozen items appear in billions of baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    col,
    lit,
    monotonically_increasing_id,
    when,
)

from martwright.locations import materialize, scratch_folder
from martwright.operators.skew import quantile_count

# Number of longs in each block's bitmap.
BLOCK_WORDS = 32


def frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return every non-empty itemset that appears in at least `min_support_count` baskets.

    The input has one array column, `items`, of distinct values. The output has the sorted `items` and their
    support count, `baskets`.
    """
    block_support = aggregate("bits", lit(0), lambda acc, word: acc + bit_count(word))
    with scratch_folder(baskets.sparkSession) as scratch:
        candidates, itemsets = scratch.keep(_single_item_bitmaps(baskets)), None
        while True:
            counts = candidates.groupBy("items").agg(
                F.sum(block_support).alias("baskets")
            )
            frequent = scratch.keep(counts.filter(col("baskets") >= min_support_count))
            itemsets = itemsets.union(frequent) if itemsets else frequent
            if frequent.isEmpty():
                return materialize(itemsets)
            candidates = _generate_candidates(
                scratch.keep(candidates.join(frequent.select("items"), "items"))
            )


def _single_item_bitmaps(baskets: DataFrame) -> DataFrame:
    with_ids = baskets.select("items", monotonically_increasing_id().alias("basket"))
    bit_positions = with_ids.selectExpr(
        "explode(items) AS item",
        f"basket DIV {64 * BLOCK_WORDS} AS block",
        f"int(basket DIV 64 % {BLOCK_WORDS}) AS word",
        "shiftleft(1L, int(basket % 64)) AS bit",
    )
    words = [
        bit_or(when(col("word") == word, col("bit")).otherwise(0))
        for word in range(BLOCK_WORDS)
    ]
    bitmaps = bit_positions.groupBy("item", "block").agg(array(*words).alias("bits"))
    return bitmaps.select(array("item").alias("items"), "block", "bits")


def _generate_candidates(frequent: DataFrame) -> DataFrame:
    split = frequent.selectExpr(
        "block",
        "slice(items, 1, size(items) - 1) AS prefix",
        "element_at(items, -1)",
        "bits",
    )
    # Each row fans out into many candidates, so Spark must not choose the partition count from the input size.
    split = split.repartition(quantile_count(frequent.sparkSession), "block", "prefix")
    left = split.toDF("block", "prefix", "a", "a_bits")
    right = split.toDF("block", "prefix", "b", "b_bits")
    pairs = left.join(right, ["block", "prefix"]).filter("a < b")
    intersection = "zip_with(a_bits, b_bits, (x, y) -> x & y)"
    return pairs.selectExpr(
        "concat(prefix, array(a, b)) AS items", "block", f"{intersection} AS bits"
    )
