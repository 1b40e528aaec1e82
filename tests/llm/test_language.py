import random
from collections import Counter

import pytest

from martwright.llm.language import identify_language, learn_language_profiles
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_rows,
    make_df,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


def build_ngram_profile(texts, size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        for word in "".join(
            char.lower()[0] if char.isalpha() else " " for char in text or ""
        ).split():
            counts.update(
                f" {word} "[start : start + n]
                for n in (1, 2, 3)
                for start in range(len(word) + 3 - n)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def brute_force_language(
    text, profiles: dict[str, list[str]], size: int
) -> tuple[str, float]:
    doc_profile = build_ngram_profile([text], size)
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else size
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, pytest.approx(1 - distance / (size * len(doc_profile)))


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    rows = [
        (prose(rng, 80, language).title(), language)
        for language in [*SYLLABLES, "aa", "aa"] * 8
    ]
    return [*rows, rows[0], (None, "aa"), ("123", "digits"), ("zzz zzz", None)]


def test_predictions_and_scores_match_brute_force_on_edge_cases(spark, training):
    rows = make_edge_case_rows() + [
        (
            50,
            prose(random.Random(1), 30, "cc") + " " + prose(random.Random(2), 30, "bb"),
        )
    ]
    learned_profiles = learn_language_profiles(
        with_conflicting_columns(make_df(spark, training, LABELLED_SCHEMA)), size=60
    )
    predictions = (
        identify_language(
            with_conflicting_columns(make_df(spark, rows)), learned_profiles
        )
        .select("lang_pred", "score")
        .collect()
    )
    expected_profiles = {
        language: build_ngram_profile(
            [text for text, lang in training if lang == language], 60
        )
        for language in SYLLABLES
    }
    assert list(map(tuple, predictions)) == [
        brute_force_language(text, expected_profiles, 60) for _, text in rows
    ]


def test_identifies_language_of_short_unseen_texts(spark, training):
    rng = random.Random(3)
    holdout_df = make_df(
        spark,
        [(prose(rng, 6, language), language) for language in list(SYLLABLES) * 50],
        LABELLED_SCHEMA,
    )
    predictions_df = identify_language(
        holdout_df, learn_language_profiles(make_df(spark, training, LABELLED_SCHEMA))
    )
    assert (
        predictions_df.filter("lang_pred = lang AND score BETWEEN 0 AND 1").count()
        == 150
    )


def test_breaks_ties_by_language_name(spark):
    docs = make_df(spark, [("same words", "zz"), ("same words", "yy")], LABELLED_SCHEMA)
    predictions_df = identify_language(docs, learn_language_profiles(docs))
    assert predictions_df.select("lang_pred", "score").collect() == [("yy", 1)] * 2


def test_empty_training_set_predicts_undetermined_and_empty_input_returns_no_rows(
    spark,
):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    profiles = learn_language_profiles(empty_df)
    assert identify_language(make_df(spark, [(1, "words")]), profiles).collect() == [
        (1, "words", "und", 0)
    ]
    assert identify_language(empty_df, profiles).collect() == []
