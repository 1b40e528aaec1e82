import random

import pytest

from martwright.operators.components import connected_components
from tests.support import LARGE_DATA_SETTINGS, to_multiset, settings


def brute_force_components(edges: list[tuple]) -> dict:
    edges = [edge for edge in edges if None not in edge]
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("links_per_chunk", [1, 475, 500_000])
def test_components_match_brute_force_for_chains_stars_and_edge_cases(
    spark, links_per_chunk
):
    rng = random.Random(1)
    shuffled_nodes = [f"s{number}" for number in rng.sample(range(80), 80)]
    edges = [
        *[(f"c{number:03d}", f"c{number + 1:03d}") for number in range(80)],
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[("z-hub", f"leaf{number}") for number in range(200)],
        *[(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(120)],
        *[
            ("～", "\U0001f333"),
            ("\U0001f333", "～"),
            ("", " "),
            ("self", "self"),
            ("alone", None),
        ],
    ]
    expected = [
        (node, root)
        for node, root in brute_force_components(edges).items()
        if node != root
    ]
    with settings(
        spark,
        LARGE_DATA_SETTINGS
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_chunk},
    ):
        components_df = connected_components(
            spark.createDataFrame(edges, "a string, b string"), links_per_chunk
        )
    assert to_multiset(components_df) == to_multiset(expected)
