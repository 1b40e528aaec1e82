"""Detect licence phrases and notices using a word-level generalised suffix automaton.

Streaming a text through the automaton gives the longest match with a licence pattern ending at each word. Long
matches that appear in the same order in the text and a notice are chained, and chains that cover enough of the
notice are reported. The scan requires no shuffle, and its runtime does not grow with the number of notices.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from martwright.llm.license_texts import NOTICES, PHRASES
from martwright.llm.suffix_automaton import SuffixAutomaton
from martwright.llm.text import apply_text_kernel, split_words

LICENSE_SCAN_SCHEMA = """
    n_words long,
    mentions array<struct<label: string, first_word: long>>,
    spans array<struct<label: string, first_word: long, last_word: long, matched_words: long, coverage: double>>
"""

# Minimum number of matched words for a partial match. Shorter matches must cover the entire notice.
MIN_PARTIAL_WORDS = 10


class Span(NamedTuple):
    label: str
    first_word: int
    last_word: int
    matched_words: int
    coverage: float


class MatchChain(NamedTuple):
    """An ordered chain of matches against one notice. End offsets are exclusive."""

    matched_words: int
    text_start: int
    text_end: int
    notice_end: int


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add `n_words`, `mentions` (matches of `phrases`) and `spans` (matches of `notices`), with matches in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and are indexed from 0.
    Every occurrence of a phrase is a mention. A span is a chain of matches of at least `min_match` words, at most
    `max_gap` words apart, that covers at least `min_coverage` of a notice. When spans overlap, the one with the most
    matched words is kept, with ties broken by higher coverage and then by label.

    Null or empty texts have no words and no matches, and long texts are not truncated. Rows are scanned
    independently, so duplicate rows get identical results and empty input produces empty output. Existing columns
    named `n_words`, `mentions` or `spans` are overwritten.
    """
    return apply_text_kernel(
        docs,
        LicenseScanner(phrases, notices, min_match, max_gap, min_coverage).scan,
        LICENSE_SCAN_SCHEMA,
    )


class LicenseScanner:
    """Match texts against a suffix automaton of all patterns (phrases, then notices) and apply match thresholds."""

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]],
        notices: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.phrase_count = len(phrases)
        self.labels = [label for label, _ in (*phrases, *notices)]
        words = split_words([text.encode().lower() for _, text in (*phrases, *notices)])
        patterns = [
            words.ids[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self.sizes = [len(pattern) for pattern in patterns]
        if min([min_match, *self.sizes]) < 2 or any(
            size < min_match for size in self.sizes[self.phrase_count :]
        ):
            raise ValueError(
                "a phrase or a match needs two words or more, and a notice at least min_match"
            )
        self.token_of = {word: token for token, word in enumerate(words.vocabulary)}
        self.known_pairs = np.array(
            [
                self._pair(*bigram)
                for pattern in patterns
                for bigram in pairwise(pattern)
            ]
        )
        self.automaton = automaton = SuffixAutomaton(patterns)
        phrases_by_state = defaultdict(list)
        for phrase_id, pattern in enumerate(patterns[: self.phrase_count]):
            *_, (state, _) = automaton.matching_statistics(pattern)
            phrases_by_state[state].append(phrase_id)
        self.phrases_at = [
            [
                phrase_id
                for suffix in automaton.suffixes(state)
                for phrase_id in phrases_by_state[suffix]
            ]
            for state in range(len(automaton.moves))
        ]

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, list, list]:
        words = split_words([text.lower() for text in texts])
        unknown_id = len(self.token_of)
        tokens = np.array(
            [self.token_of.get(word, unknown_id) for word in words.vocabulary], np.int64
        )[words.ids]
        # A match cannot span a bigram that is absent from every pattern, so only scan runs of known bigrams.
        hits = np.flatnonzero((tokens[:-1] < unknown_id) & (tokens[1:] < unknown_id))
        hits = hits[
            np.isin(self._pair(tokens[hits], tokens[hits + 1]), self.known_pairs)
        ]
        hits = hits[~np.isin(hits + 1, words.bounds)]
        run_starts = hits[np.diff(hits, prepend=-2) != 1]
        run_ends = hits[np.diff(hits, append=-2) != 1] + 2
        text_ids = np.searchsorted(words.bounds, run_starts, "right") - 1

        mentions = [[] for _ in texts]
        spans = [[] for _ in texts]
        for text_id, runs in groupby(
            zip(text_ids.tolist(), run_starts.tolist(), run_ends.tolist()),
            lambda run: run[0],
        ):
            text_start = int(words.bounds[text_id])
            runs = [
                (start - text_start, tokens[start:end].tolist())
                for _, start, end in runs
            ]
            mentions[text_id], spans[text_id] = self._scan_text(runs)
        return np.diff(words.bounds), mentions, spans

    def _pair(self, first, second):
        return first * len(self.token_of) + second

    def _scan_text(
        self, runs: list[tuple[int, list[int]]]
    ) -> tuple[list[tuple[str, int]], list[Span]]:
        mentions = []
        matches = defaultdict(
            dict
        )  # notice_id -> {(text_end, notice_end): match length}
        for start, tokens in runs:
            for end, (state, length) in enumerate(
                self.automaton.matching_statistics(tokens), start + 1
            ):
                for phrase_id in self.phrases_at[state]:
                    if self.sizes[phrase_id] <= length:
                        mentions.append(
                            (self.labels[phrase_id], end - self.sizes[phrase_id])
                        )
                if length >= self.min_match:
                    for notice_id, notice_end in self.automaton.places(
                        state, self.min_match
                    ):
                        if notice_id >= self.phrase_count:
                            prev_length = matches[notice_id].pop(
                                (end - 1, notice_end - 1), self.min_match - 1
                            )
                            matches[notice_id][end, notice_end] = prev_length + 1
        spans = [
            span
            for notice_id, lengths in matches.items()
            for span in self._spans(notice_id, lengths)
        ]
        return sorted(
            mentions, key=lambda mention: mention[::-1]
        ), _remove_overlapping_spans(spans)

    def _spans(
        self, notice_id: int, matches: dict[tuple[int, int], int]
    ) -> Iterator[Span]:
        """Yield a span for the best chain ending at each match, if it covers enough of the notice."""
        size = self.sizes[notice_id]
        active_chains: list[MatchChain] = []
        for (text_end, notice_end), length in sorted(matches.items()):
            active_chains = [
                chain
                for chain in active_chains
                if chain.text_end >= text_end - size - self.max_gap
            ]
            best = MatchChain(length, text_end - length, text_end, notice_end)
            for chain in active_chains:
                deltas = text_end - chain.text_end, notice_end - chain.notice_end
                if min(deltas) > 0 and max(deltas) - length <= self.max_gap:
                    matched_words = chain.matched_words + min(length, *deltas)
                    best = max(
                        best,
                        MatchChain(
                            matched_words, chain.text_start, text_end, notice_end
                        ),
                    )
            active_chains.append(best)
            if best.matched_words >= max(
                self.min_coverage * size, min(size, MIN_PARTIAL_WORDS)
            ):
                coverage = best.matched_words / size
                yield Span(
                    self.labels[notice_id],
                    best.text_start,
                    text_end - 1,
                    best.matched_words,
                    coverage,
                )


def _remove_overlapping_spans(spans: list[Span]) -> list[Span]:
    selected_spans, covered_positions = [], set()
    for span in sorted(
        spans, key=lambda span: (-span.matched_words, -span.coverage, span)
    ):
        positions = range(span.first_word, span.last_word + 1)
        if covered_positions.isdisjoint(positions):
            selected_spans.append(span)
            covered_positions.update(positions)
    return sorted(selected_spans, key=lambda span: span.first_word)
