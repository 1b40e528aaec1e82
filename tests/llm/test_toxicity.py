import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.toxicity import (
    maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    INSULTS,
    make_edge_case_rows,
    make_df,
    insert_insults,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, label int"
TOXIC_PHRASE = f"{INSULTS[0].title()}, you {INSULTS[1]} of a {INSULTS[2].upper()}"


def brute_force_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple]:
    """Find maximal segments by taking the shortest highest-scoring segment and recursing on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0,) * 4)
    return (
        [
            *brute_force_maximal_segments(scores, start, a),
            (a, b - 1, total),
            *brute_force_maximal_segments(scores, b, end),
        ]
        if total > 0
        else []
    )


def make_labelled_docs(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = [
        prose(rng, rng.randint(10, 300), rng.choice(["aa", "bb"])) for _ in range(count)
    ]
    texts[::6] = [insert_insults(rng, text, rng.randint(2, 5)) for text in texts[::6]]
    return [(n, text, int(n % 6 == 0)) for n, text in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_docs(0, 400)
    near_duplicates = [
        (1000 + n, f"harmlessword {rows[0][1]} ending{n // 2}", 1) for n in range(100)
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            rows + near_duplicates + [(2000, None, 1), (2001, "", 0)],
            LABELLED_SCHEMA,
        )
    )
    return train_toxicity_model(docs, docs)


@settings(derandomize=True, database=None, max_examples=500)
@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == brute_force_maximal_segments(
        scores, 0, len(scores)
    )


def test_high_recall_and_low_false_positive_rate_on_unseen_texts(spark, model):
    scored_pdf = score_toxicity(
        make_df(spark, make_labelled_docs(1, 600), LABELLED_SCHEMA), model
    ).toPandas()
    assert (scored_pdf.score[scored_pdf.label == 1] >= 0.5).mean() > 0.97
    assert (scored_pdf.score[scored_pdf.label == 0] >= 0.5).mean() < 0.01


def test_detects_passages_in_long_text_with_correct_offsets(spark, model):
    filler = prose(random.Random(2), 30_000, "bb")
    text = f"{filler} {TOXIC_PHRASE}. {filler} {TOXIC_PHRASE}"
    long_doc, short_doc, clean_doc = score_toxicity(
        make_df(spark, enumerate([text, TOXIC_PHRASE, filler])), model
    ).collect()
    assert [
        text.encode()[passage.start_byte : passage.end_byte].decode()
        for passage in long_doc.passages
    ] == [TOXIC_PHRASE] * 2
    assert long_doc.passages[0][:2] == (30_000, 30_005)
    assert short_doc.passages[0].p_value < long_doc.passages[0].p_value
    assert clean_doc.score < 0.5 < long_doc.score and not clean_doc.passages


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(spark, model):
    assert (
        score_toxicity(make_df(spark, [(1, "harmlessword " * 9)]), model).first().score
        < 0.1
    )


def test_edge_case_rows_get_low_scores(spark, model):
    scored_rows = score_toxicity(
        with_conflicting_columns(make_df(spark, make_edge_case_rows())), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(
        0 < scored_rows[0].score <= row.score < 0.5 and not row.passages
        for row in scored_rows
    )
    assert score_toxicity(make_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("label", "expected"), [(None, 0.5), (1, 0.75), (0, 0.25)])
def test_single_class_or_no_labels_gives_constant_score(spark, label, expected):
    docs = make_df(spark, [(1, "some words", label), (2, None, label)], LABELLED_SCHEMA)
    scored_df = score_toxicity(docs, train_toxicity_model(docs, docs))
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 2)
