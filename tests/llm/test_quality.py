import random

import numpy as np
import pytest

from martwright.llm.learning import fit_sigmoid, sigmoid, training_sample
from martwright.llm.quality import (
    INTERCEPT,
    fit_hinge,
    filter_by_quality_score,
    log_count_ratios,
    ngram_indicators,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

LABEL_SCHEMA = "doc_id long, label int"


def make_labelled_docs(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, (prose if n % 4 else junk)(rng, rng.randint(15, 120)), int(n % 4 > 0))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    train_df = with_conflicting_columns(
        make_df(
            spark, make_labelled_docs(0, 400), "doc_id long, text string, label int"
        )
    )
    return train_quality_model(train_df, train_df, features_per_task=20_000)


def test_filter_drops_unseen_junk_and_keeps_prose_unchanged(spark, model):
    rows = make_labelled_docs(1, 300)
    docs = with_conflicting_columns(make_df(spark, [row[:2] for row in rows]))
    filtered_df = filter_by_quality_score(docs, model, 0.7)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id", "text", "score")) == to_multiset(
        (n, text, "extra") for n, text, label in rows if label
    )


def test_coordinate_descent_loss_matches_grid_search():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 2))
    labels = (points @ [1.5, -1] + 0.3 + rng.normal(size=40) > 0).astype(int)

    def objective(params):
        margins = (2 * labels - 1) * (params[:, :2] @ points.T + params[:, 2:])
        return np.square(params).sum(axis=1) / 2 + 0.5 * np.maximum(1 - margins, 0).sum(
            axis=1
        )

    weights = fit_hinge([np.array([0, 1])] * 40, list(points), labels, cost=0.5)
    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 61)] * 3), axis=-1).reshape(-1, 3)
    assert objective(weights[None, [0, 1, INTERCEPT]])[0] < 1.01 * objective(grid).min()


def test_log_count_ratios_reflect_per_class_feature_frequency():
    rows = [np.array([0, 1])] * 9 + [np.array([0, 2])] * 3
    shared, positive, negative, unseen = log_count_ratios(
        rows, np.array([1] * 9 + [0] * 3)
    )[:4]
    assert negative < -1 < shared < 1 < positive and abs(shared) < 0.15 and unseen == 0


def test_ngram_indicators_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in ["one one", "one", *EDGE_CASE_TEXTS, "A b, c d. E"]
    ]
    features, bounds = ngram_indicators(texts)
    unbatched = [ngram_indicators([text])[0].tolist() for text in texts]
    assert [part.tolist() for part in np.split(features, bounds[1:-1])] == unbatched


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    rng = random.Random(2)
    rows = [
        *make_edge_case_rows(),
        (50, prose(rng, 30) + "!! ".join(prose(rng, 5000).split()).upper()),
    ]
    scored_rows = (
        score_quality(with_conflicting_columns(make_df(spark, rows)), model)
        .select("text", "score")
        .collect()
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert len({(text or "", score) for text, score in scored_rows}) == len(
        {text or "" for _, text in rows}
    )
    assert scored_rows[-1].score < 0.5
    assert score_quality(make_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_single_class_or_no_labels_gives_constant_score(spark, labels, expected):
    docs = make_df(spark, [(1, "some words"), (2, None), (3, "other")])
    scored_df = score_quality(
        docs, train_quality_model(docs, make_df(spark, labels, LABEL_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [expected] * 3, abs=1e-4
    )


def test_training_sample_is_bounded_and_excludes_invalid_labels(spark):
    docs = make_df(spark, [(n, str(n)) for n in range(50)] + [(None, "no id")])
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 0),
        (5, None),
        (99, 1),
    ]
    dirty_labels_df = make_df(spark, labels, LABEL_SCHEMA)
    assert to_multiset(training_sample(docs, dirty_labels_df, 10)) == to_multiset(
        [(b"1", 1), (b"5", 0)]
    )
    assert (
        training_sample(docs, docs.selectExpr("doc_id", "1 AS label"), 10).count() == 10
    )


def test_calibration_recovers_known_sigmoid_and_clamps_negative_slope():
    rng = np.random.default_rng(1)
    raw_scores = rng.normal(size=20_000)
    labels = (rng.random(20_000) < sigmoid(2 * raw_scores - 1)).astype(int)
    assert fit_sigmoid(raw_scores, labels) == pytest.approx((2, -1), abs=0.1)
    assert fit_sigmoid(-raw_scores, labels)[0] == 0
