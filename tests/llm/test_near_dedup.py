import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from martwright.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from martwright.llm.order_minhash import OrderMinHash, word_sequences
from tests.llm.corpus import (
    make_df,
    prose,
    apply_random_edits,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, to_multiset, settings


def similarity(first: list, second: list) -> float:
    row = [0] * (len(second) + 1)
    for value in first:
        prev_row = row.copy()
        for column, other in enumerate(second):
            row[column + 1] = (
                prev_row[column] + 1
                if value == other
                else max(row[column], prev_row[column + 1])
            )
    return row[-1] / (len(first) + len(second) - row[-1])


def brute_force_clusters(texts: list[str]) -> list[int]:
    tokenized = [re.findall(r"\w+", text.lower()) for text in texts]
    shingles = [
        [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]
        for words in tokenized
    ]
    bags, cluster_ids = list(map(Counter, shingles)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        is_candidate = (
            cluster_ids[a] != cluster_ids[b]
            and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() - 1e-9
        )
        if is_candidate and similarity(shingles[a], shingles[b]) >= 0.8:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def sketch_similarity(first: str, second: str, **options) -> float:
    minhash = OrderMinHash(vectors=4000, **options)
    return np.equal(
        *map(minhash.sketch, word_sequences([first.encode(), second.encode()]))
    ).mean()


@pytest.fixture(scope="module")
def planted():
    """Return synthetic texts and their expected cluster IDs.

    Covers loose clusters, transitive near-duplicates, many exact duplicates, and texts that only share a long passage.
    """
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(20, 150)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, rng.choice(texts[:12]), rng.randint(1, 5))
        for _ in range(60)
    ]
    edit_tree = [prose(rng, 90)]
    for _ in range(80):
        edit_tree.append(
            apply_random_edits(rng, rng.choice(edit_tree[-15:]), rng.randint(1, 2))
        )
    passage = prose(rng, 90)
    overlapping = [f"{prose(rng, rng.randint(6, 35))} {passage}" for _ in range(50)]
    texts += (
        edit_tree
        + overlapping
        + [apply_random_edits(rng, text, 1) for text in overlapping[:8]]
        + [texts[0].upper()] * 100
    )
    rng.shuffle(texts)
    return texts, brute_force_clusters(texts)


@examples(derandomize=True, database=None, max_examples=1000, deadline=None)
@given(
    *[st.lists(st.integers(0, 2), min_size=1, max_size=14)] * 2,
    st.sampled_from([0.25, 0.5, 0.625, 0.8, 1.0]),
)
def test_banded_alignment_matches_full_lcs(first, second, threshold):
    minhash = OrderMinHash(threshold=threshold)
    aligns = minhash.aligns(np.array(first, np.uint64), np.array(second, np.uint64))
    assert aligns == (similarity(first, second) >= threshold)


def test_alignment_band_widens_for_long_texts_with_large_offsets():
    values = np.arange(60_000, dtype=np.uint64)
    assert OrderMinHash().aligns(values[:54_000], values[6_000:])
    assert not OrderMinHash().aligns(values, np.roll(values, 6_667))


def test_sketch_collision_rate_matches_expected_probability():
    words = [f"w{n}" for n in range(1004)]
    assert sketch_similarity(
        " ".join(words[:904]), " ".join(words[100:])
    ) == pytest.approx(0.8**4, abs=0.03)


def test_sketches_are_sensitive_to_order_and_repetition():
    words = [f"w{n}" for n in range(400)]
    assert sketch_similarity(
        " ".join(words), " ".join(words[200:] + words[:200])
    ) == pytest.approx(2 / 2**4, abs=0.03)
    assert sketch_similarity("a b c d e " * 200, "a b c d e " * 100) == pytest.approx(
        0.5**4, abs=0.03
    )


@pytest.mark.parametrize(
    ("tile_words", "session"), [(400_000, {}), (700, LARGE_DATA_SETTINGS)]
)
def test_clusters_match_brute_force(spark, planted, tile_words, session):
    texts, cluster_ids = planted
    with settings(spark, session):
        result_df = find_near_duplicates(
            make_df(spark, enumerate(texts)), tile_words=tile_words
        ).drop("doc_key")
    assert to_multiset(result_df) == to_multiset(
        (n, cluster_id, cluster_ids.count(cluster_id), n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    )


def test_dedup_keeps_one_unchanged_row_per_cluster_for_edge_cases(spark):
    rng = random.Random(1)
    start = prose(rng, 20_000)
    end = prose(rng, 20_000)
    expected = [
        (1, None),
        (3, "!!!"),
        (4, "???"),
        (5, "two words"),
        (5, "two birds"),
        (None, "alone"),
    ]
    expected += [(7, f"{start} {end}")]
    expected += [(8, f"{end} {start}"), (9, f"{start} {prose(rng, 20_000)}")]
    duplicates = [
        (2, " "),
        (6, "Two, WORDS!"),
        (None, "two birds"),
        (10, apply_random_edits(rng, f"{start} {end}", 300)),
        *expected,
    ]
    docs = with_conflicting_columns(make_df(spark, duplicates + expected))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []
