"""Skew-aware joins for inputs where a single key may hold a third of the large side's rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from martwright.operators.skew import (
    find_hot_key_hashes,
    key_hash,
    quantile_bounds,
    quantile_count,
)

# Fraction of rows sampled for hot key detection. The join itself always processes every row.
PROFILE_SAMPLE_FRACTION = 0.02

# Salts are hash partitioned, so several are needed per task to balance the load.
SALTS_PER_QUANTILE = 8

# Bloom filter sizing: one 64-bit word per few keys, capped so the filter stays cheap to broadcast.
KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 2**20


def fits_broadcast(df: DataFrame, multiplier: int = 1) -> bool:
    """Whether Spark's size estimate of `frame` is within this many `times` `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= multiplier * max(threshold, 0)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Run a semi or anti join, or an inner or left join against a `lookup_df` with few rows per key.

    If the lookup fits the broadcast threshold, Spark is left to broadcast it and `df` is not shuffled.
    Otherwise the hot keys of `df` are salted: their rows are distributed across many tasks, and the matching
    lookup rows are replicated to each. Hot key detection scans the key columns; pass `profile` to scan a
    cheaper DataFrame with a similar key distribution instead. The columns of `df` come first in the result.
    """
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(*keys)
        # Duplicate keys are harmless in a broadcast, but must not be shuffled to one task or replicated per salt.
        lookup_df = lookup_df if fits_broadcast(lookup_df) else lookup_df.distinct()
    if fits_broadcast(lookup_df):
        return _join(df, lookup_df, keys, how, nulls_match)
    if how in ("inner", "left_semi") and not nulls_match:
        df = _drop_null_keys(df, keys)
    hash_col = _join_key_hash(df, lookup_df, keys)
    (hot_keys,) = _detect_hot_keys(df if profile is None else profile, [hash_col])
    # Salt by input partition ID: it separates even identical rows and is stable across task retries.
    return _join(
        *_salt_hot_keys(df, lookup_df, keys, hash_col, hot_keys, spark_partition_id()),
        how,
        nulls_match,
    )


def bloom_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `lookup_join`, using a Bloom filter to shuffle only the rows that may match.

    The filter size is capped, so more keys mean more false positives, but the result is unaffected.
    Both sides are read more than once, so pass table scans or materialized DataFrames.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys, "left")
    hash_col = xxhash64(_join_key_hash(df, lookup_df, keys))
    # The lowest 18 bits of the hash select three bits within a word; the remaining bits select the word.
    word_index = pmod(
        shiftright(hash_col, 18),
        min(MAX_FILTER_WORDS, lookup_df.count() // KEYS_PER_WORD + 1),
    )
    bit_positions = [
        shiftright(hash_col, offset).bitwiseAND(63).cast("int") for offset in (0, 6, 12)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", expr("1L"), pos) for pos in bit_positions],
    )
    bloom_df = (
        _drop_null_keys(lookup_df, keys)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    probed_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates_df, unmatched_df = (
        probed_df.filter(cond).drop("_word", "_bits")
        for cond in (may_match, ~may_match)
    )
    return lookup_join(candidates_df, lookup_df, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def star_join(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join `fact_df` to each dimension in turn, as in `lookup_join`. `dimensions` maps join keys to DataFrames.

    Hot keys and salts are derived from `fact_df`, in a single scan for all large dimensions. This avoids
    recomputing a join to profile the next one, and lets each shuffle split rows that the previous one colocated.
    """
    if how == "inner":
        fact_df = _drop_null_keys(fact_df, list(dimensions))
    large_dim_hashes = {
        key: _join_key_hash(fact_df, dim_df, [key])
        for key, dim_df in dimensions.items()
        if not fits_broadcast(dim_df)
    }
    hot_keys = dict(
        zip(
            large_dim_hashes, _detect_hot_keys(fact_df, list(large_dim_hashes.values()))
        )
    )
    df = fact_df.withColumn("_origin", xxhash64(spark_partition_id(), *dimensions))
    for key, dim_df in dimensions.items():
        df = _join(
            *_salt_hot_keys(
                df,
                dim_df,
                [key],
                large_dim_hashes.get(key),
                hot_keys.get(key),
                col("_origin"),
            ),
            how,
        )
    return df.drop("_origin")


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with null join keys. Spark infers this for inner joins but won't push it down past the salt."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def _join_key_hash(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to both sides' common types, so equal keys have equal hashes."""
    common_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    return key_hash([col(field.name).cast(field.dataType) for field in common_schema])


def _detect_hot_keys(
    df: DataFrame, hash_cols: Sequence[Column]
) -> list[dict[float, int]]:
    if not hash_cols:
        return []
    aggs = [
        quantile_bounds(hash_col, quantile_count(df.sparkSession))
        for hash_col in hash_cols
    ]
    return [
        find_hot_key_hashes(bounds)
        for bounds in df.sample(PROFILE_SAMPLE_FRACTION, seed=0).agg(*aggs).first()
    ]


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hash_col: Column,
    hot_keys: dict[float, int] | None,
    salt_source: Column,
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    if not hot_keys:
        return df, lookup_df, keys
    # Allocate salts in proportion to key frequency, so the total is bounded regardless of the number of hot keys.
    quantile_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    num_salts = when(
        hash_col.isin(*hot_keys), SALTS_PER_QUANTILE * quantile_counts[hash_col]
    ).otherwise(1)
    return (
        df.withColumn("_salt", pmod(salt_source, num_salts).cast("int")),
        lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
        [*keys, "_salt"],
    )


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    join_condition = expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in key_aliases.items()
        )
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        "_salt", *key_aliases.values()
    )
