"""Order MinHash sketches (Marçais et al., 2019) and banded alignment for verifying candidate pairs.

Each text is represented as a sequence of word shingles. Two texts are aligned by inserting and deleting shingles, and
their similarity is the fraction of alignment columns that match: common / (first + second - common). This equals the
Jaccard similarity when the shared shingles appear in the same order, and is lower otherwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, pairwise, repeat

import numpy as np
import xxhash

from martwright.llm.text import ngram_hashes, sizes_to_offsets, mix64, split_words

WORD_HASH = np.dtype("<u4")

# Maximum number of hash values held in memory while sketching. Longer texts process their permutations in batches.
SKETCH_CELLS = 1 << 22

# Initial alignment band margin beyond the length difference. The band is widened only if alignment fails.
INITIAL_BAND_WIDTH = 256


def word_sequences(texts: list[bytes]) -> list[bytes]:
    """Encode each text as the 32-bit hashes of its lowercased words. A text without words is treated as one word."""
    words = split_words(texts)
    hashes = words.caseless_hashes().astype(WORD_HASH)[words.ids]
    return [
        hashes[start:end].tobytes() or xxhash.xxh32_digest(b"".join(text.split()))
        for text, (start, end) in zip(texts, pairwise(words.bounds.tolist()))
    ]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Rehash repeated shingles with their occurrence index, giving distinct values that are consistent across texts."""
    ordered = np.sort(shingles)
    if (ordered[1:] != ordered[:-1]).all():
        return shingles
    prior_counts = np.empty(len(shingles), np.uint64)
    prior_counts[np.argsort(shingles, kind="stable")] = np.arange(
        len(shingles)
    ) - np.searchsorted(ordered, ordered)
    return np.where(prior_counts, mix64(mix64(shingles) + prior_counts), shingles)


def banded_matches(
    first: np.ndarray, second: np.ndarray, deletions: int, insertions: int
) -> int:
    """Return the maximum match count for an alignment at most `deletions` below and `insertions` above the diagonal.

    Each row of the band is a bit vector in which a zero bit marks a column where the match count increases. Updates
    are bit-parallel (Crochemore et al., 2001), and the band shifts one column to the right for each row.
    """
    width = deletions + insertions + 1
    band_mask = (1 << width) - 1
    high_bit = 1 << (width - 1)
    # Row i starts at column i, so each batch of `width` rows needs two blocks of `width` columns.
    columns = chain(repeat(None, deletions), second.tolist(), repeat(None))
    block_pairs = pairwise(map(_column_bitmasks, batched(columns, width)))
    row, prefix_matches = band_mask, 0
    for values, (block, next_block) in zip(batched(first.tolist(), width), block_pairs):
        for shift, value in enumerate(values):
            (start, bits), (next_start, next_bits) = block.get(
                value, (0, 0)
            ), next_block.get(value, (0, 0))
            match_mask = (
                row & (bits << start | next_bits << next_start + width) >> shift
            )
            row = (row + match_mask | row - match_mask) & band_mask
            prefix_matches += ~row & 1
            row = row >> 1 | high_bit
    return prefix_matches + width - row.bit_count()


def _column_bitmasks(values: tuple) -> dict[int, tuple[int, int]]:
    """Map each value to its first column and a bitmask of its columns relative to it, saving space for rare values."""
    bitmasks = {}
    for column, value in enumerate(values):
        start, bits = bitmasks.get(value, (column, 0))
        bitmasks[value] = start, bits | 1 << column - start
    return bitmasks


@dataclass(frozen=True)
class OrderMinHash:
    """Compute Order MinHash sketches and verify candidate pairs.

    Texts with similarity s collide on a sketch vector with probability about s ** `sampled`, if their shared shingles
    are in the same order. With the defaults, the false negative rate for such pairs at the threshold is about 3e-6.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sampled: int = 4
    vectors: int = 24
    seed: int = 0

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers, each defining a permutation of the 32-bit hashes."""
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=(self.vectors, 1), dtype=np.uint32
            )
            | 1
        )

    def shingles(self, words: bytes) -> np.ndarray:
        """Return the shingle hashes of a text. A text shorter than `shingle_words` produces a single shingle."""
        hashes = np.frombuffer(words, WORD_HASH)
        return ngram_hashes(hashes, min(self.shingle_words, len(hashes)))

    def sketch(self, words: bytes) -> np.ndarray:
        """For each permutation, hash the `sampled` smallest labelled shingles in their original text order."""
        labelled = label_occurrences(self.shingles(words))
        sample_size = min(self.sampled, len(labelled))
        batch_size = max(1, SKETCH_CELLS // len(labelled))
        hashes32 = labelled.astype(np.uint32) | 1
        positions = np.empty((self.vectors, sample_size), np.intp)
        for start in range(0, self.vectors, batch_size):
            permuted = hashes32 * self._multipliers[start : start + batch_size] >> 1
            rows = np.arange(len(permuted))
            for sample_index in range(sample_size):
                positions[start : start + batch_size, sample_index] = min_positions = (
                    permuted.argmin(axis=1)
                )
                permuted[rows, min_positions] = 0xFFFFFFFF
        positions.sort(axis=1)
        indexed_samples = np.column_stack(
            [np.arange(self.vectors, dtype=np.uint64), labelled[positions]]
        )
        return ngram_hashes(indexed_samples.ravel(), sample_size + 1)[
            :: sample_size + 1
        ].view(np.int64)

    def matches_needed(self, total_shingles: int | np.ndarray) -> np.ndarray:
        return np.ceil(
            total_shingles * self.threshold / (1 + self.threshold) - 1e-9
        ).astype(int)

    def aligns(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Check whether two shingle sequences meet the threshold. The widest band covers every alignment that does."""
        required = int(self.matches_needed(len(first) + len(second)))
        if (
            len(
                np.intersect1d(
                    label_occurrences(first),
                    label_occurrences(second),
                    assume_unique=True,
                )
            )
            < required
        ):
            return False
        min_len = min(len(first), len(second))
        margin = min(INITIAL_BAND_WIDTH, min_len - required)
        while (
            banded_matches(
                first,
                second,
                len(first) - min_len + margin,
                len(second) - min_len + margin,
            )
            < required
        ):
            if margin == min_len - required:
                return False
            margin = min(8 * margin, min_len - required)
        return True

    def links(
        self, texts: list[bytes], cluster_ids: np.ndarray, probes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Compare the texts indexed by `probes` with all `texts` and yield the pairs of `cluster_ids` to merge.

        A pair is aligned only if its clusters are not yet merged and it shares enough shingles, ignoring order.
        """
        shingles = [self.shingles(words) for words in texts]
        sizes = np.array([len(seq) for seq in shingles])
        offsets = sizes_to_offsets(sizes)
        labelled = np.concatenate([label_occurrences(seq) for seq in shingles])
        _, shingle_ids, doc_freqs = np.unique(
            labelled, return_inverse=True, return_counts=True
        )
        shared_counts = np.add.reduceat(doc_freqs[shingle_ids] > 1, offsets[:-1])
        roots = cluster_ids.copy()
        for probe in probes[
            shared_counts[probes] >= self.threshold * sizes[probes] - 1e-9
        ]:
            if (roots == roots[probe]).all():
                return
            in_probe = np.zeros(len(doc_freqs), bool)
            in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
            probe_overlap = np.add.reduceat(in_probe[shingle_ids], offsets[:-1])
            is_candidate = (
                probe_overlap >= self.matches_needed(sizes + sizes[probe])
            ) & (roots != roots[probe])
            for candidate in np.flatnonzero(is_candidate):
                if roots[candidate] != roots[probe] and self.aligns(
                    shingles[probe], shingles[candidate]
                ):
                    yield cluster_ids[probe], cluster_ids[candidate]
                    roots[roots == roots[candidate]] = roots[probe]
