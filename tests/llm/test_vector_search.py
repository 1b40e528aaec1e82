import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import vector_search
from martwright.llm.vector_search import (
    LONG_MAX,
    Metric,
    Tile,
    exact_top_k,
    quantize,
    segment_statistics,
    prune_candidate_pairs,
)
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, to_multiset, settings

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries, candidates, k, metric):
    def score(q, x):
        return int(
            np.dot(q, x)
            if metric is Metric.INNER_PRODUCT
            else -np.square(np.subtract(q, x)).sum()
        )

    for query_id, query in queries:
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("metric", Metric)
def test_search_across_multiple_waves_blocks_and_tiles_matches_brute_force(
    spark, monkeypatch, stored_plans, metric
):
    monkeypatch.setattr(vector_search, "WAVE_GROWTH", 2)
    monkeypatch.setattr(vector_search, "TILE_CANDIDATES", 16)
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 32)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (600, 21)).cumsum(axis=1)
    vectors[::3] = vectors[0]
    vectors[5::50] = 0
    rows = list(zip(rng.permutation(600).tolist(), vectors.tolist()))
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = exact_top_k(
            make_df(spark, rows[:200], VECTOR_SCHEMA),
            make_df(spark, rows, VECTOR_SCHEMA),
            5,
            metric,
            block_rows=150,
        )
    assert to_multiset(result_df) == to_multiset(
        brute_force_knn(rows[:200], rows, 5, metric)
    )
    assert sum("FlatMapCoGroupsInArrow" in plan for plan in stored_plans) == 3
    assert not any(
        keyword in plan
        for plan in stored_plans
        for keyword in ("Broadcast", "Cartesian")
    )


@pytest.mark.parametrize(
    ("blocks", "count"), [(1, 1), (2, 2), (8, 2), (9, 3), (100_000, 7)]
)
def test_waves_cover_each_block_exactly_once(blocks, count):
    waves = list(vector_search.waves(blocks))
    assert len(waves) == count and [block for wave in waves for block in wave] == list(
        range(blocks)
    )


def test_search_block_returns_only_scores_at_or_above_threshold():
    queries = pa.table(
        {
            "query_id": [10, 20, 30],
            "query": [[1, 0, 0, 0]] * 3,
            "floor": [None, 3.0, 5.0],
        }
    )
    candidates = pa.table(
        {"vec_id": [1, 2, 3, 4], "vector": [[n, 0, 0, 0] for n in (1, 2, 3, 4)]}
    )
    result = vector_search.search_block(
        queries, candidates, 3, Metric.INNER_PRODUCT
    ).to_pydict()
    assert list(zip(result["query_id"], result["vec_id"])) == [
        (10, 4),
        (10, 3),
        (10, 2),
        (20, 4),
        (20, 3),
    ]
    assert not vector_search.search_block(
        queries[2:], candidates, 3, Metric.INNER_PRODUCT
    ).num_rows


@pytest.mark.parametrize("metric", Metric)
@pytest.mark.parametrize("magnitude", [510, 515, 1100, 10**8])
def test_scores_are_exact_within_and_beyond_single_precision(metric, magnitude):
    rng = np.random.default_rng(3)
    vectors = (
        rng.choice([-magnitude, magnitude], (30, 16)) + rng.integers(-1, 2, (30, 16))
    ).tolist()
    vectors[1] = [-component for component in vectors[0]]
    queries = pa.table(
        {"query_id": range(30), "query": vectors, "floor": pa.nulls(30, pa.float64())}
    )
    result = vector_search.search_block(
        queries, pa.table({"vec_id": range(30), "vector": vectors}), 29, metric
    )
    expected = brute_force_knn(enumerate(vectors), list(enumerate(vectors)), 29, metric)
    assert list(zip(*result.to_pydict().values())) == [
        (query_id, *hit) for query_id, _, *hit in expected
    ]


def test_more_segments_tighten_distance_lower_bound():
    first, second = np.random.default_rng(1).integers(-50, 50, (2, 300, 64))
    bounds = [
        np.square(segment_statistics(first, n) - segment_statistics(second, n)).sum(
            axis=1
        )
        for n in (2, 8, 32)
    ]
    assert (
        np.diff([*bounds, np.square(first - second).sum(axis=1)], axis=0) > -1e-6
    ).all()


def test_pruning_drops_most_pairs_without_false_negatives():
    vectors = np.random.default_rng(2).integers(-9, 10, (1000, 64)).cumsum(axis=1)
    scores = vectors[:20] @ vectors[20:].T
    thresholds = np.sort(scores, axis=1)[:, -10]
    tiles = Tile(np.arange(20), vectors[:20]), Tile(np.arange(20, 1000), vectors[20:])
    candidate_pairs = set(
        zip(*prune_candidate_pairs(*tiles, thresholds, Metric.INNER_PRODUCT))
    )
    assert set(zip(*np.nonzero(scores >= thresholds[:, None]))) <= candidate_pairs
    assert len(candidate_pairs) < 0.02 * scores.size


@pytest.mark.parametrize("block_rows", [2, 100])
def test_edge_case_vectors_return_documented_results(spark, block_rows):
    rows = [(0, [2, 1]), (0, [9, 9]), (1, None), (2, [1, None]), (None, [5, 5])]
    rows += [(3, [1]), (3, [1]), (4, []), (5, [0, 1, 7])]
    vectors_df = with_conflicting_columns(
        make_df(spark, [*rows, (6, [LONG_MAX, 1]), (7, [-LONG_MAX])], VECTOR_SCHEMA)
    )
    result_df = exact_top_k(
        vectors_df.filter("vec_id < 3"), vectors_df, 10, block_rows=block_rows
    ).orderBy("rank")
    assert [row[2:] for row in result_df.collect()] == [
        (6, LONG_MAX),
        (3, 2),
        (3, 2),
        (5, 1),
        (4, 0),
        (7, -LONG_MAX),
    ]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([float("nan")],),
        ([float("-inf"), 1.0],),
        ([None],),
        (None,),
    ]
    quantized_df = make_df(spark, rows, "v array<float>").select(quantize("v", 1024))
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_df(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert (
        exact_top_k(vectors_df, empty_df, 3).collect()
        == exact_top_k(empty_df, vectors_df, 3).collect()
        == []
    )
