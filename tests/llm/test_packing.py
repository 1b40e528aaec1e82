import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm.bin_completion import (
    BinCompletion,
    best_fit,
    is_dominated,
    lower_bound,
)
from martwright.llm.packing import assemble_sequences, pack_pieces
from martwright.llm.tokenizing import DEFAULT_TOKENIZER, Encoder, tokenize_into_pieces
from tests.llm.corpus import (
    make_edge_case_rows,
    make_df,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, option)
        for option in options
        if option[-1] <= capacity
    )


def assert_gapless(packed_rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(tokenizer_file()).read_text("utf-8"))


@pytest.mark.parametrize("capacity", [20, 21])
def test_bin_completion_is_optimal_where_best_fit_is_not(capacity):
    rng, improved_count = random.Random(capacity), 0
    for _ in range(300):
        lengths = [
            rng.randint(rng.choice([1, 4]), rng.choice([10, capacity]))
            for _ in range(9)
        ]
        lengths.sort(reverse=True)
        counts = np.bincount(lengths, minlength=capacity + 1)
        bins = BinCompletion(counts, capacity, patience=10**6).solve()
        assert Counter(length for bin_items in bins for length in bin_items) == Counter(
            lengths
        )
        assert max(map(sum, bins)) <= capacity
        assert (
            lower_bound(counts, capacity)
            <= len(bins)
            == min_bin_count(lengths, capacity)
        )
        improved_count += len(bins) < len(best_fit(counts, capacity))
    assert improved_count


def test_zero_search_budget_falls_back_to_best_fit():
    counts = np.bincount([4, 4, 3, 3, 3, 3] * 50, minlength=11)
    assert (
        len(BinCompletion(counts, 10, patience=0).solve())
        == len(best_fit(counts, 10))
        == 117
    )
    assert len(BinCompletion(counts, 10, patience=100).solve()) == 100


@settings(derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 9), max_size=4),
    st.lists(st.integers(1, 20), max_size=4),
    st.integers(0, 3),
)
def test_dominance_check_matches_brute_force(chosen, unused, waste):
    subsets = [
        subset
        for size in range(len(chosen) + 1)
        for subset in combinations(chosen, size)
    ]
    expected = any(
        sum(subset) <= piece <= sum(subset) + waste and subset != (piece,)
        for piece in unused
        for subset in subsets
    )
    assert is_dominated(tuple(chosen), waste, Counter(chosen + unused)) == expected


def test_per_word_encoding_matches_tokenizer_ids(encoder):
    rng = random.Random(0)
    parts = [
        *"ast1'éíàщ×漢.,!<  \n\t\r\x0b\x0c\x1c\x85\xa0\u2003\u3000",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    texts.append(" ".join(f"a{chr(code_point)}b" for code_point in range(0x500)))
    assert encoder.by_word
    ids, bounds = encoder.encode([text.encode() for text in texts])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_documents_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(1)
    rows = (
        make_edge_case_rows()
        + [(100 + n, prose(rng, n)) for n in range(60)]
        + [(200, " a" * 63), (201, " a" * 64)]
    )
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_df(spark, rows)), 64, 2, tokenizer_file(name)
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    packed_rows = packed_df.collect()
    assert assert_gapless(packed_rows, 64) == len(sequences)

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        expected += [
            (doc_id, n, max(end - 64, 0), *ids[max(end - 64, 0) : end])
            for n, end in enumerate(ends)
        ]
    actual = [
        (p.doc_id, p.piece, p.start, *sequences[p.sequence_id][p.offset :][: p.length])
        for p in packed_rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_groups_pack_tightly_with_sorted_and_skewed_lengths(spark):
    rng = random.Random(2)
    lengths = sorted([rng.randint(1, 70) for _ in range(4000)] + [33] * 2000)
    packed_rows = pack_pieces(
        make_df(spark, zip(lengths), "length long"), 100, group_size=1500
    ).collect()
    assert sorted(row.length for row in packed_rows) == lengths
    assert assert_gapless(packed_rows, 100) <= sum(lengths) / 100 * 1.01


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_df(spark, [(3,), (length,)], "length long"), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(make_df(spark, []), 8, 2), 8)
        ).collect()
        == []
    )
