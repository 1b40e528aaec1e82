import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from martwright.llm import sharding
from martwright.llm.hypergeometric import hypergeometric
from tests.llm.corpus import make_edge_case_rows, make_df, with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    to_multiset,
    executed_plan,
    largest_task_share,
    settings,
)


def assert_exact_shards(assignments: list[tuple[int, int]], num_shards: int) -> None:
    base_size, remainder = divmod(len(assignments), num_shards)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]


@pytest.mark.parametrize(
    ("marked", "total", "draws"),
    [(7, 20, 9), (19, 20, 15), (300, 1000, 400), (2, 900, 30), (0, 5, 3), (0, 0, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, marked, total, draws):
    sample_col = hypergeometric(
        *(lit(n).cast("long") for n in (marked, total, draws)), col("id")
    )
    observed = dict(spark.range(20_000).groupBy(sample_col).count().collect())
    for k in range(draws + 1):
        expected = (
            20_000
            * math.comb(marked, k)
            * math.comb(total - marked, draws - k)
            / math.comb(total, draws)
        )
        assert abs(observed.get(k, 0) - expected) <= 5 * math.sqrt(expected) + (
            expected > 0
        )


def test_samples_have_expected_mean_and_std_for_large_populations(spark):
    marked = 10**9
    total = 4 * 10**10
    draws = 2 * 10**10
    sample_col = hypergeometric(
        lit(marked).cast("long"), lit(total), lit(draws), col("id")
    )
    samples = np.array(spark.range(4000).select(sample_col).collect())
    sigma = math.sqrt(marked / 4 * (1 - marked / total))
    assert (
        abs(samples.mean() - marked / 2) < 0.07 * sigma
        and 0.95 * sigma < samples.std() < 1.05 * sigma
    )


def test_communication_matrix_sums_match_block_and_shard_sizes(spark):
    sizes = {0: 5, 1: 700, 4: 1, 10: 294}
    blocks_df = make_df(spark, sizes.items(), "block long, count long")
    matrix = dict(
        sharding.communication_matrix(blocks_df, 1000, 11, 7, seed=3).collect()
    )
    assert {
        block: sum(quotas) for block, quotas in matrix.items() if any(quotas)
    } == sizes
    assert np.sum(list(matrix.values()), axis=0).tolist() == [143] * 6 + [142]


def test_shards_are_balanced_and_uncorrelated_with_input_order(spark):
    def shuffle(seed):
        return (
            sharding.shuffle_into_shards(spark.range(6001, numPartitions=5), 7, seed)
            .toPandas()
            .sort_values("id")
        )

    result, same_seed, other_seed = (
        shuffle(seed).reset_index(drop=True) for seed in (1, 1, 2)
    )
    assert_exact_shards(list(zip(result.shard, result.slot)), 7)
    assert result.equals(same_seed)
    assert abs((result.shard == other_seed.shard).mean() - 1 / 7) < 0.03
    assert abs((result.shard.diff() == 0).mean() - 1 / 7) < 0.03
    assert np.abs(result.corr().to_numpy() - np.eye(3)).max() < 0.05
    cell_counts = np.array(
        list(Counter(zip(result.id * 5 // 6001, result.shard)).values())
    )
    # The chi-squared statistic is 0 for an even split and about 24 under the hypergeometric distribution.
    assert 8 < ((cell_counts - cell_counts.mean()) ** 2 / cell_counts.mean()).sum() < 55


def test_shard_ordering_is_distributed_and_avoids_python_udfs(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        sharded_df = sharding.shuffle_into_shards(
            spark.range(5000, numPartitions=2).selectExpr("'same' AS text"), 2
        )
        assert largest_task_share(sharded_df) < 0.3
        assert not any(
            keyword in executed_plan(sharded_df)
            for keyword in ("Python", "Arrow", "ExistingRDD", "SinglePartition")
        )


def test_edge_case_rows_round_trip_when_matrix_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_CELLS", 0)
    docs = with_conflicting_columns(make_df(spark, make_edge_case_rows()))
    sharding.write_shards(
        sharding.shuffle_into_shards(docs, 40), str(tmp_path / "shards")
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(stored_df.columns) == sorted(docs.columns)
    assert to_multiset(
        stored_df.select("doc_id", "text", "row", "offset")
    ) == to_multiset(docs.select("doc_id", "text", "row", "offset"))
    assert_exact_shards(stored_df.select("shard", "slot").collect(), 40)


def test_empty_input_returns_no_rows(spark):
    assert sharding.shuffle_into_shards(make_df(spark, []), 3).collect() == []
