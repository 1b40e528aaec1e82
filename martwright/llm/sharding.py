"""Shuffle rows uniformly into shards of exact sizes, using a hypergeometric communication matrix.

If all rows were randomly permuted and split into shards, the row counts sent from each input partition to each
shard would follow a multivariate hypergeometric distribution. Sampling that small matrix first reduces the work to
local permutations and a single exchange (Gustedt, "Efficient sampling of random permutations", 2008). Every step,
including the sampling, is a Spark SQL expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    col,
    element_at,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.documents import flatten_struct
from martwright.llm.hypergeometric import multivariate_hypergeometric
from martwright.llm.offsets import (
    row_index_in_partition,
    slice_totals,
    with_offset,
    with_shuffle_key,
)
from martwright.locations import materialize, scratch_folder
from martwright.operators.skew import quantile_count

# Broadcast matrices of up to 64 MB; use a shuffle hash join for larger ones.
MAX_BROADCAST_CELLS = 8_000_000


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based `shard` and `slot`, a contiguous row index within it. All permutations are equally likely.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores column values, so nulls,
    long texts and duplicates are treated like any other row. Empty input produces empty output. The result is
    deterministic for a given seed and input partitions. Existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    permuted = materialize(_permute_partitions(df, seed))
    with scratch_folder(df.sparkSession) as scratch:
        block_sizes = scratch.keep(permuted.groupBy("block").count())
        total_rows, max_block = block_sizes.agg(F.sum("count"), F.max("block")).first()
        num_blocks = (max_block or 0) + 1
        matrix = communication_matrix(
            block_sizes, total_rows or 0, num_blocks, num_shards, seed
        )
        offsets = materialize(
            matrix.select("block", _running_totals(col("quotas")).alias("starts"))
        )
    offsets = (
        broadcast(offsets)
        if num_blocks * num_shards <= MAX_BROADCAST_CELLS
        else offsets.hint("shuffle_hash")
    )

    sharded = with_shuffle_key(
        _with_shard(permuted.join(offsets, "block"), num_shards),
        lit(seed),
        "block",
        "place",
    )
    unit_size = lit(1)
    indexed = with_offset(
        sharded,
        slice_totals(sharded, "shard", unit_size),
        "shard",
        unit_size,
        ties=["block", "place"],
    )
    return flatten_struct(
        indexed.withColumnRenamed("offset", "slot"), "row", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with each file sorted by `slot` and no extra shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    block_sizes: DataFrame, total_rows: int, num_blocks: int, num_shards: int, seed: int
) -> DataFrame:
    """Sample `quotas` for each `block` in `block_sizes`: how many of its `count` rows go to each shard.

    The blocks are bisected recursively, and the shard sizes are split between the two halves at each level.
    """
    base_size, remainder = divmod(total_rows, num_shards)
    shard_sizes = transform(
        sequence(lit(0), lit(num_shards - 1)),
        lambda shard: (shard < remainder).cast("long") + base_size,
    )
    nodes = block_sizes.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("node"), shard_sizes.alias("quotas")
    )
    left_quotas = multivariate_hypergeometric(
        col("quotas"), col("left_rows"), xxhash64(lit(seed), "level", "node")
    )
    for level in reversed(range((num_blocks - 1).bit_length())):
        in_left_half = shiftright("block", level) % 2 == 0
        left_sizes = block_sizes.groupBy(
            shiftright("block", level + 1).alias("node")
        ).agg(
            F.sum(when(in_left_half, col("count")).otherwise(0)).alias("left_rows"),
            lit(level).alias("level"),
        )
        # Node rows are small but expensive to sample, so Spark must not derive the task count from the data size.
        num_tasks = min(
            (num_blocks >> level + 1) + 1, quantile_count(block_sizes.sparkSession)
        )
        nodes = (
            nodes.join(left_sizes, "node")
            .repartition(num_tasks, xxhash64("node"))
            .withColumn("drawn", left_quotas)
        )
        nodes = nodes.selectExpr(
            "stack(2, 2 * node, drawn, 2 * node + 1, zip_with(quotas, drawn, (q, d) -> q - d)) AS (node, quotas)"
        )
    return nodes.withColumnRenamed("node", "block")


def _running_totals(counts: Column) -> Column:
    """Return the cumulative sums of `counts`, with a leading 0."""
    initial = array(lit(0)).cast("array<bigint>")
    return aggregate(
        counts,
        initial,
        lambda acc, count: array_append(acc, element_at(acc, -1) + count),
    )


def _permute_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Randomly permute each partition, returning each `row` with its partition id (`block`) and index (`place`)."""
    sort_key = xxhash64(lit(seed), monotonically_increasing_id())
    permuted = df.select(
        struct("*").alias("row"), sort_key.alias("lot")
    ).sortWithinPartitions("lot")
    partition_id = spark_partition_id().cast("long").alias("block")
    return permuted.select("row", partition_id, row_index_in_partition().alias("place"))


def _with_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Add `shard`, the last index for which `starts[shard] <= place`, using an unrolled binary search."""
    df = df.withColumn("shard", lit(0))
    for bit in reversed(range((num_shards - 1).bit_length())):
        candidate = col("shard") + (1 << bit)
        should_advance = get("starts", candidate) <= col("place")
        df = df.withColumn(
            "shard", when(should_advance, candidate).otherwise(col("shard"))
        )
    return df.drop("starts")
