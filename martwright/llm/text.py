"""Hand texts to tasks in chunks of bounded size, and split a chunk into words without a loop over them."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20

# What each byte is to the word splitter. Words are runs of ASCII letters, digits and anything beyond ASCII.
GAP, WORD, SYMBOL = range(3)
WORDS_ONLY = bytes(
    WORD if byte > 127 or chr(byte).isalnum() else GAP for byte in range(256)
)
WORDS_AND_SYMBOLS = bytes(
    kind or (GAP if byte in b" \t\r" else SYMBOL)
    for byte, kind in enumerate(WORDS_ONLY)
)

# Takes a chunk of UTF-8 texts and returns one sequence of values for each result column.
TextKernel = Callable[[list[bytes]], Iterable]


def to_utf8_bytes(text: str | Column = "text") -> Column:
    """The bytes of a text; null counts as empty."""
    return coalesce(text, lit("")).cast("binary")


def text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Runs of whole texts of about `max_bytes`, each with the rows that it covers."""
    sizes = pc.binary_length(texts).to_numpy()
    cuts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    ).tolist()
    for start, stop in zip(cuts, [*cuts[1:], len(texts)]):
        yield slice(start, stop), texts[start:stop].to_pylist()


def apply_text_kernel(docs: DataFrame, kernel: TextKernel, columns: str) -> DataFrame:
    """Add the `columns`, given as DDL, that `kernel` computes from `text`. No other column leaves the JVM."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def annotations(texts: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch(list(kernel(chunk)), schema=arrow_schema)
            for _, chunk in text_chunks(texts)
        ]
        return pa.chunked_array(
            [part.to_struct_array() for part in parts], pa.struct(arrow_schema)
        ).combine_chunks()

    result = annotations(to_utf8_bytes())
    return docs.withColumns({name: result[name] for name in schema.names})


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Where each of several items starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """View the stretches of `data` between neighbouring byte `offsets` as an Arrow array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """The words of a chunk of texts, end to end."""

    vocabulary: list[bytes]
    ids: np.ndarray  # for each word, its index in the vocabulary
    starts: np.ndarray  # for each word, its first byte within its text
    bounds: np.ndarray  # text i has the words from bounds[i] up to bounds[i + 1]

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def caseless_hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary entry in lower case."""
        lowered = (
            b" ".join(self.vocabulary)
            .decode(errors="replace")
            .lower()
            .encode()
            .split(b" ")
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowered), np.uint64, len(self.vocabulary)
        )


def split_words(texts: list[bytes], byte_kinds: bytes = WORDS_ONLY) -> Words:
    """Split into the longest runs of bytes of one kind, leaving out the gaps."""
    joined = b" ".join([b"", *texts, b""])
    kinds = np.frombuffer(joined.translate(byte_kinds), np.uint8)
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    opening = np.flatnonzero(kinds[edges])
    starts = edges[opening]
    gaps = bytes(byte for byte, kind in enumerate(byte_kinds) if kind == GAP)
    words = binary_array(
        joined.translate(None, gaps), sizes_to_offsets(edges[opening + 1] - starts)
    ).dictionary_encode()
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    bounds = np.searchsorted(starts, text_starts)
    return Words(
        vocabulary=words.dictionary.to_numpy(zero_copy_only=False).tolist(),
        ids=words.indices.to_numpy(),
        starts=starts - np.repeat(text_starts[:-1], np.diff(bounds)),
        bounds=bounds,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range, one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(tokens: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every `n` neighbouring tokens, in order."""
    count = max(len(tokens) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for shift in range(n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += tokens[shift : shift + count]
    return mix64(hashes)


def count_distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    is_edge = np.ones(len(values) + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_edge[1:-1])
    edges = is_edge.nonzero()[0]
    return ordered[edges[:-1]], edges[1:] - edges[:-1]
