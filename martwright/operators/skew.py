"""Detect hot keys, which have more rows than a single task should process.

Detection uses quantiles of the key hashes: a key that spans two adjacent boundaries holds roughly one
quantile's worth of rows or more. The quantile sketch has a fixed size and does not shuffle any rows.
The detected keys only affect how work is distributed, never the result.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr, percentile_approx, xxhash64

MIN_QUANTILES = 32


def quantile_count(spark: SparkSession) -> int:
    """Return the number of quantiles used to detect and split hot keys, based on the shuffle partition count."""
    return max(MIN_QUANTILES, int(spark.conf.get("spark.sql.shuffle.partitions")))


def quantile_bounds(value: Column, num_quantiles: int) -> Column:
    """Build an aggregate for the approximate boundaries that split the rows into equal-sized buckets by `value`."""
    probabilities = expr(
        f"array({', '.join(f'{i / num_quantiles}D' for i in range(1, num_quantiles))})"
    )
    return percentile_approx(value.cast("double"), probabilities, 10 * num_quantiles)


def key_hash(keys: Sequence[str | Column]) -> Column:
    """Hash the keys and cast to double, because quantiles are computed in double precision."""
    return xxhash64(*keys).cast("double")


def find_hot_key_hashes(bounds: list[float] | None) -> dict[float, int]:
    """Map hot key hashes to their quantile counts, largest first, given the `quantile_bounds` of `key_hash`."""
    return {
        bound: count
        for bound, count in Counter(bounds or []).most_common()
        if count > 1
    }
