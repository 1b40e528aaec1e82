"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import codecs
import os
import re
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.text import (
    binary_array,
    sizes_to_offsets,
    text_chunks,
    to_utf8_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")
PIECE_SCHEMA = "piece int, start long, length long, ids binary"

# Each task clears its cache of encoded words once it exceeds this many entries.
WORD_CACHE_SIZE = 750_000

# Byte classes. UNSURE bytes may start whitespace or an added token; LETTER and above are visible text.
SPACE, BLANK, UNSURE, LETTER, MARK, OTHER = range(6)
_PATTERNS = (" ", "[\t-\r]", "[\x00-\x1f<\xc2\xe1-\xe3]", "[A-Za-z]", "[!-/:;?]", ".")
BYTE_KINDS = bytes(
    [bool(re.match(pattern, chr(byte))) for pattern in _PATTERNS].index(True)
    for byte in range(256)
)

# Added tokens of this form, such as <|endoftext|>, never contain a word split point.
SPECIAL_TOKEN_PATTERN = re.compile(r"</?[\w|]+>")

# Latin or Cyrillic letters with an optional leading space. A byte-level pre-tokenizer does not split such words.
PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+")

# Byte-to-character map for byte-level vocabularies: printable bytes map to themselves, the rest to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_CHARACTERS = "".join(
    chr(0x100 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n) for n in range(256)
)


def tokenize_into_pieces(
    docs: DataFrame,
    max_length: int,
    eos_token_id: int,
    tokenizer_file: str | None = None,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per piece: `doc_id`, zero-based `piece`, `start` offset in the document, `length` and `ids`.

    `eos_token_id` is appended to every document, so a null or empty text is one token long. Only documents longer
    than `max_length` are split; the first piece holds the remainder and all others are full. `ids` holds
    little-endian uint32 values. Duplicate rows and rows with a null `doc_id` are treated as separate documents.
    The `carried` columns are passed through to every piece; other columns are dropped.

    `tokenizer_file` is a `tokenizers` JSON file, by default in the directory given by the TOKENIZER_DIR environment
    variable. It is read on the driver and serialised with the tasks.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            for row_slice, texts in text_chunks(batch["text"], 4 << 20):
                ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _build_piece_batch(
                    batch.drop_columns("text")[row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    texts = docs.select(
        col("doc_id").cast("long"), *carried, to_utf8_bytes().alias("text")
    )
    output_schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(PIECE_SCHEMA)]
    )
    return texts.mapInArrow(tokenize_batches, output_schema.toNullable())


class Encoder:
    """Tokenizer wrapper that produces identical token ids, caching them per word for byte-level tokenizers."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.model = tokenizer.model
        self.known: dict[bytes, bytes] = {}

        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                SPECIAL_TOKEN_PATTERN.fullmatch(token.content)
                and not (token.lstrip or token.rstrip)
                for token in added_tokens
            )
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, plus the per-text offsets."""
        data = b"".join(texts)
        text_starts = sizes_to_offsets([len(text) for text in texts])
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_starts] = True
        if self.by_word:
            is_split |= _find_safe_split_points(data, is_split)
        split_points = np.flatnonzero(is_split)
        words = binary_array(data, split_points).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ).take(words.indices)
        _, offsets_buffer, ids_buffer = encoded.buffers()
        offsets = (
            np.frombuffer(offsets_buffer, np.int64)[
                np.searchsorted(split_points, text_starts)
            ]
            // TOKEN_ID.itemsize
        )
        return np.frombuffer(ids_buffer, TOKEN_ID, offsets[-1]), offsets

    def _look_up(self, words: list[bytes]) -> pa.Array:
        if not self.by_word or len(self.known) > WORD_CACHE_SIZE:
            self.known.clear()
        return pa.array(
            [self.known.get(word) or self._learn(word) for word in words],
            pa.large_binary(),
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self.by_word and PLAIN_WORD_PATTERN.fullmatch(text):
            byte_level_text, _ = codecs.charmap_decode(word, "strict", BYTE_CHARACTERS)
            ids = [token.id for token in self.model.tokenize(byte_level_text)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self.known[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed


def _find_safe_split_points(data: bytes, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)`, marking where a byte-level tokenizer splits regardless of context.

    It splits before the last character of a whitespace run, after that character unless it is a space, and between
    a letter and a following punctuation mark.
    """
    classes = np.frombuffer(data.translate(BYTE_KINDS), np.uint8)
    before, after = classes[:-1], classes[1:]
    is_last_whitespace = (before <= BLANK) & (after >= LETTER) & ~is_text_start[1:-1]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_last_whitespace
    is_split[1:-1] |= is_last_whitespace & (before == BLANK) | (before == LETTER) & (
        after == MARK
    )
    return is_split


def _build_piece_batch(
    docs: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.where(
        piece_indices == 0, (doc_lengths[doc_indices] - 1) % max_length + 1, max_length
    )
    offsets = sizes_to_offsets(piece_lengths)
    return pa.record_batch(
        {
            **{name: docs[name].take(doc_indices) for name in docs.column_names},
            "piece": piece_indices.astype(np.int32),
            "start": offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_indices],
            "length": piece_lengths,
            "ids": binary_array(ids, offsets * TOKEN_ID.itemsize).cast(pa.binary()),
        }
    )
