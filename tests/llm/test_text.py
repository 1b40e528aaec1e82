import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.text import (
    WORDS_AND_SYMBOLS,
    apply_text_kernel,
    split_words,
    text_chunks,
)
from tests.llm.corpus import make_df
from tests.support import executed_plan

TEXTS = st.lists(
    st.text(alphabet="aB1é漢 \n\t_-!\x00", max_size=12).map(str.encode),
    min_size=1,
    max_size=4,
)


def words_by_text(words) -> list[list[tuple[int, bytes]]]:
    words_with_offsets = [
        (start, words.vocabulary[index])
        for start, index in zip(words.starts, words.ids)
    ]
    return [
        words_with_offsets[start:end]
        for start, end in zip(words.bounds, words.bounds[1:])
    ]


@settings(derandomize=True, database=None, deadline=None)
@given(TEXTS)
def test_words_and_offsets_match_regex(texts):
    def find_matches(pattern):
        return [
            [(match.start(), match[0]) for match in re.finditer(pattern, text)]
            for text in texts
        ]

    word_pattern = rb"[0-9A-Za-z\x80-\xff]+"
    assert words_by_text(split_words(texts)) == find_matches(word_pattern)
    assert words_by_text(split_words(texts, WORDS_AND_SYMBOLS)) == find_matches(
        word_pattern + rb"|[^0-9A-Za-z\x80-\xff \t\r]+"
    )


def test_chunks_keep_texts_intact_and_exceed_limit_only_on_last_text():
    texts = [b"a" * size for size in (0, 3, 3, 50, 1, 0, 9, 9)]
    chunks = list(text_chunks(pa.array(texts), 10))
    assert [text for _, chunk in chunks for text in chunk] == texts
    assert all(
        texts[row_slice] == chunk and len(b"".join(chunk[:-1])) < 10
        for row_slice, chunk in chunks
    )


def test_text_kernel_runs_once_for_multiple_output_columns(spark):
    annotated_df = apply_text_kernel(
        make_df(spark, [(1, "ab"), (2, None)]),
        lambda texts: [texts, texts],
        "a binary, b binary",
    )
    assert [(row.a, row.b) for row in annotated_df.collect()] == [
        (b"ab", b"ab"),
        (b"", b""),
    ]
    assert executed_plan(annotated_df).count("annotations(") == 1
