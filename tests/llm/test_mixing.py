import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from martwright.llm.mixing import mix_by_curriculum, ramp_schedule, word_count
from tests.llm.corpus import make_edge_case_rows, make_df, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, to_multiset, executed_plan, settings

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"
SCHEDULE_SCHEMA = "source string, weights array<double>"
WEIGHT_CURVES = {
    "hot": [3.0, 1.0],
    "late": [0.0, 0.0, 4.0],
    None: [1.0, 0.0, 0.0, 2.0, 1.0],
    "scarce": [5.0, 5.0],
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 2000
        + ["late"] * 500
        + [None] * 400
        + ["scarce"] * 20
        + ["unscheduled"] * 80
    )
    return make_df(
        spark,
        [(doc_id, source, rng.randint(1, 30)) for doc_id, source in enumerate(sources)],
        DOC_SIZE_SCHEMA,
    )


@pytest.fixture(scope="module")
def mix(spark, docs):
    return mix_by_curriculum(
        docs, make_df(spark, WEIGHT_CURVES.items(), SCHEDULE_SCHEMA), col("size")
    )


def test_redistributes_capped_source_shortfall_by_integrated_weight(mix):
    targets = {row.source: row for row in mix.targets.collect()}
    cap = 3 * targets["scarce"].source_size
    per_weight = (sum(row.source_size for row in targets.values()) - cap) / 3.75
    expected = {
        "hot": 2 * per_weight,
        "late": per_weight,
        None: 0.75 * per_weight,
        "scarce": cap,
        "unscheduled": 0,
    }
    assert {source: row.target for source, row in targets.items()} == pytest.approx(
        expected
    )


def test_document_positions_follow_cumulative_source_demand(mix):
    samples = mix.draws.collect()
    targets = dict(mix.targets.select("source", "target").collect())
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    assert {row.source for row in samples} == WEIGHT_CURVES.keys()
    grid = np.linspace(0, 1, 40_001)
    for source, weights in WEIGHT_CURVES.items():
        source_rows = [row for row in samples if row.source == source]
        sizes = np.array([row.size for row in source_rows])
        rates = np.interp(
            (grid[1:] + grid[:-1]) / 2, np.linspace(0, 1, len(weights)), weights
        )
        cumulative_demand = (
            np.concatenate([[0], rates.cumsum()]) / rates.sum() * targets[source]
        )
        demand_at_positions = np.interp(
            [row.position for row in source_rows], grid, cumulative_demand
        )
        assert demand_at_positions == pytest.approx(
            sizes.cumsum() - sizes / 2, abs=0.01
        )
        assert abs(sizes.sum() - targets[source]) <= 15
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
        assert (
            len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
            and source_rows[-1].epoch < 3
        )


def test_order_is_independent_of_partitioning_and_uses_no_python_udfs(spark, docs, mix):
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "70"}):
        rerun_df = mix_by_curriculum(
            docs.repartition(5),
            make_df(spark, WEIGHT_CURVES.items(), SCHEDULE_SCHEMA),
            col("size"),
        ).draws
        assert not any(
            keyword in executed_plan(rerun_df)
            for keyword in ("Python", "Arrow", "SinglePartition")
        )
        assert rerun_df.collect() == mix.draws.collect()


def test_weights_cycle_over_sources_in_code_point_order(spark):
    sources = ["", "B", "a", "src10", "src2", "～", "\U0001f333", None]
    with settings(spark, LARGE_DATA_SETTINGS):
        schedule = dict(
            ramp_schedule(
                make_df(spark, zip(sources[::-1] * 2), "source string")
            ).collect()
        )
    assert [np.mean(schedule[source]) for source in sources] == [1, 2, 3, 1, 2, 3, 1, 2]


def test_samples_non_blank_edge_case_rows_once_per_epoch(spark):
    rows = [(*row, None) for row in make_edge_case_rows()]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, source string")
    )
    samples_df = mix_by_curriculum(
        docs, ramp_schedule(docs), word_count(), budget=2
    ).draws
    assert sorted(samples_df.columns) == sorted(docs.columns)
    expected = [
        (doc_id, text, epoch, "extra")
        for doc_id, text, _ in rows
        if text and text.strip()
        for epoch in (0, 1)
    ]
    assert to_multiset(
        samples_df.select("doc_id", "text", "epoch", "target")
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, "a", 0), (2, "b", None)]])
def test_input_without_tokens_returns_no_samples(spark, rows):
    docs = make_df(spark, rows, DOC_SIZE_SCHEMA)
    assert (
        mix_by_curriculum(docs, ramp_schedule(docs), col("size")).draws.collect() == []
    )
