"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-gram-based text categorization", 1994).

A profile ranks the most frequent character n-grams. A text is assigned the language whose profile has the smallest
out-of-place distance from its own. N-grams have one to three lowercase letters, with words padded by a space at each
end, and are packed into one integer, so counts are exact. Frequency ties are broken by that integer.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from martwright.llm.text import (
    apply_text_kernel,
    count_distinct,
    sizes_to_offsets,
    text_chunks,
    to_utf8_bytes,
)

UNDETERMINED = "und"
SPACE_CODE_POINT = ord(" ")
CODE_POINT_BITS = 21

# Number of characters processed at a time when counting the n-grams of a long text.
WINDOW_SIZE = 1 << 17

# Profiles are serialized with every task. This limit keeps them to a few tens of megabytes.
MAX_LANGUAGES = 500


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    size: int  # maximum n-grams per profile; also the distance penalty for a missing n-gram
    ngrams: np.ndarray  # n-grams of all profiles, sorted ascending
    ranks: (
        np.ndarray
    )  # indexed by (n-gram, language); the last row is for out-of-vocabulary n-grams

    def distances(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance from a text's n-grams to each language, normalized to [0, 1]."""
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        row_indices = np.searchsorted(self.ngrams, profile)
        row_indices[self.ngrams.take(row_indices, mode="clip") != profile] = -1
        ranks = self.ranks[row_indices]
        out_of_place = np.where(
            ranks < self.size,
            np.abs(ranks - np.arange(len(profile))[:, None]),
            self.size,
        )
        return out_of_place.sum(axis=0) / (self.size * len(profile))

    def identify(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        languages = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for row, (ngrams, counts) in enumerate(
            ngram_counts(texts) if self.languages else ()
        ):
            if len(ngrams):
                distances = self.distances(ngrams, counts)
                nearest = distances.argmin()
                languages[row], scores[row] = (
                    self.languages[nearest],
                    1 - distances[nearest],
                )
        return languages, scores


def learn_language_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Count n-grams over the full `text` by `lang`, and keep the `size` most frequent per language.

    Rows with a null language or no letters are ignored; duplicate rows are each counted. Tasks shuffle partial counts
    rather than texts, so a dominant language does not cause skew.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                for _, texts in text_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    ((ngrams, counts),) = ngram_counts([b" ".join(texts)])
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "ngram": ngrams,
                            "count": counts,
                        }
                    )

    labelled = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), to_utf8_bytes().alias("text")
    )
    counts = labelled.mapInArrow(count_ngrams, "lang string, ngram long, count long")
    totals = counts.groupBy("lang", "ngram").agg(F.sum("count").alias("total"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("total"), "ngram"))
    top_ngrams = totals.select("lang", "ngram", rank.alias("place")).filter(
        col("place") <= size
    )
    entries = (
        top_ngrams.orderBy("lang", "place").limit(MAX_LANGUAGES * size + 1).toArrow()
    )

    languages, col_indices = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    ngrams, row_indices = np.unique(entries["ngram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams) + 1, len(languages)), size, np.min_scalar_type(size))
    ranks[row_indices, col_indices] = entries["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), size, ngrams, ranks)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the nearest language, and `score`, which is 1 for an identical ranking and 0 for no overlap.

    Predictions use the full text and no other column. Null texts and texts without letters get `und` and 0, as do
    all texts if there are no profiles. Ties are broken by language name. Duplicate rows get the same result, and
    empty input produces empty output. Existing `lang_pred` and `score` columns are replaced.
    """
    return apply_text_kernel(docs, profiles.identify, "lang_pred string, score double")


def ngram_counts(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct packed n-grams, in ascending order, and their counts."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    char_map = np.full(code_points.max() + 1, SPACE_CODE_POINT, np.int64)
    for code_point in pc.unique(pa.array(code_points)).to_pylist():
        if chr(code_point).isalpha():
            char_map[code_point] = ord(chr(code_point).lower()[0])
    for start, end in pairwise(
        sizes_to_offsets([len(text) + 1 for text in decoded]).tolist()
    ):
        padded = code_points[start : end + 1]
        windows = (
            _window_counts(char_map[padded[i : i + WINDOW_SIZE + 2]])
            for i in range(0, end - start, WINDOW_SIZE)
        )
        yield reduce(_merge_counts, windows)


def _window_counts(unigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams at each letter in a window. The first and last characters only provide context."""
    bigrams = unigrams[:-1] << CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << CODE_POINT_BITS | unigrams[2:]
    is_letter = unigrams[1:-1] != SPACE_CODE_POINT
    word_ends = bigrams[1:][is_letter & (unigrams[2:] == SPACE_CODE_POINT)]
    return count_distinct(
        np.concatenate(
            [
                unigrams[1:-1][is_letter],
                bigrams[:-1][is_letter],
                word_ends,
                trigrams[is_letter],
            ]
        )
    )


def _merge_counts(
    *parts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*parts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)
