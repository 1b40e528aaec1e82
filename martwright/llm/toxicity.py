"""Find toxic passages as maximum-scoring segments of word log-odds.

Each word is scored by its toxic-versus-clean log-odds under a Dirichlet prior (Monroe, Colaresi and Quinn, 2008),
minus a small penalty that gives ordinary text a negative drift. One linear scan finds all maximal segments (Ruzzo and
Tompa, 1999). In a clean text of n words, about K n exp(-lambda S) segments reach a score S, so the maximum follows
a Gumbel distribution (Karlin and Altschul, 1990). That distribution, fitted on clean documents, gives each segment a
p-value adjusted for text length, and a document's p-values are combined into its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    posexplode,
    signum,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from martwright.llm.learning import fit_sigmoid, training_sample
from martwright.llm.order_minhash import WORD_HASH, word_sequences
from martwright.llm.text import (
    apply_text_kernel,
    count_distinct,
    ngram_hashes,
    split_words,
    text_chunks,
)
from martwright.locations import OwnedLocation, scratch_folder

SCAN_SCHEMA = """
    n_words long,
    passages array<struct<first_word: long, last_word: long, start_byte: long, end_byte: long, log_odds: double>>
"""

# Prior pseudo-count per word, split between the classes in proportion to their sizes.
PRIOR_COUNT = 2.0
# Log-odds are shrunk towards 0 by this many standard errors, so words with little evidence get no weight.
CAUTION = 2.0
WORD_PENALTY = 0.3

# Training texts are treated as near-duplicates if they have the same MinHash for any of these shingle sizes.
DEDUP_SHINGLE_SIZES = (5, 6, 7, 8)


class Segment(NamedTuple):
    first: int
    last: int
    before: float  # cumulative score before the first word
    after: float  # cumulative score after the last word
    lower: int  # index of the nearest earlier segment with a lower `before`, or -1


@dataclass(frozen=True)
class Lexicon:
    hashes: np.ndarray  # hashes of lowercased words, sorted ascending
    log_odds: np.ndarray

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return the `SCAN_SCHEMA` columns for each text, with all its maximal segments as passages."""
        words = split_words(texts)
        hashes = words.caseless_hashes().view(np.int64)
        indices = np.searchsorted(self.hashes, hashes)
        in_lexicon = np.append(self.hashes, 0)[indices] == hashes
        scores = (np.append(self.log_odds, 0)[indices] * in_lexicon - WORD_PENALTY)[
            words.ids
        ]
        passages = [[] for _ in texts]
        for row in np.unique(
            np.searchsorted(words.bounds, np.flatnonzero(scores > 0), "right") - 1
        ):
            row_slice = slice(words.bounds[row], words.bounds[row + 1])
            starts = words.starts[row_slice]
            ids = words.ids[row_slice]
            for first, last, total in maximal_segments(scores[row_slice]):
                end = starts[last] + len(words.vocabulary[ids[last]])
                passages[row].append((first, last, starts[first], end, total))
        return np.diff(words.bounds), passages


class GumbelDistribution(NamedTuple):
    rate: float  # K: segments per word of clean text
    decay: float  # lambda

    def surprise(self, passage: Column) -> Column:
        """Return the negative log probability that a clean text of `n_words` has a passage scoring at least as high."""
        log_expected = (
            log(col("n_words") * self.rate) - passage["log_odds"] * self.decay
        )
        return -when(log_expected < -30, log_expected).otherwise(
            log(-expm1(-exp(log_expected)))
        )

    def evidence(self) -> Column:
        """Combine the p-values of all `passages` with Fisher's method, on a log scale."""
        return log1p(
            aggregate(
                "passages", lit(0.0), lambda acc, passage: acc + self.surprise(passage)
            )
        )


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    law: GumbelDistribution
    slope: float
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    max_lexicon_words: int = 500_000,
) -> ToxicityModel:
    """Train a model on the full text of at most `max_training_rows` labelled documents; see `training_sample`.

    Words are counted once per text and near-duplicates are removed, so repetition does not inflate the evidence. The
    lexicon keeps up to `max_lexicon_words` words with the largest non-zero absolute log-odds. Calibration uses
    leave-one-out scores. With only one class, every text gets that class's smoothed rate; with no labels, every text
    scores 0.5.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        sample = _deduplicate_sample(
            training_sample(docs, labels, max_training_rows), scratch
        )
        counts = sample.mapInArrow(
            _count_words, "word long, toxic long, clean long"
        ).groupBy("word")
        counts = scratch.keep(
            counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        )
        lexicon, leave_one_out = _build_lexicons(counts, max_lexicon_words)

        clean, toxic = (
            apply_text_kernel(
                sample.filter(f"label = {n}"), leave_one_out[n].scan, SCAN_SCHEMA
            )
            for n in (0, 1)
        )
        scanned = scratch.keep(clean.union(toxic).drop("text"))
        gumbel = _fit_gumbel(scanned.filter("label = 0"))
        outcomes = scanned.select(
            gumbel.evidence().alias("evidence"), "label"
        ).toArrow()
    return ToxicityModel(
        lexicon,
        gumbel,
        *fit_sigmoid(outcomes["evidence"].to_numpy(), outcomes["label"].to_numpy()),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add `n_words`, `score` (the probability of label 1) and all `passages` with `p_value` <= `significance`.

    Each passage has its zero-based first and last word index, its UTF-8 byte range in the text, and its summed
    `log_odds`. Scoring uses the full text and no other column. Null or empty text gets no passages and the lowest
    score. Duplicate rows get the same score, and empty input gives empty output. Existing columns with these three
    names are overwritten.
    """
    scanned = apply_text_kernel(docs, model.lexicon.scan, SCAN_SCHEMA)
    with_p_values = transform(
        "passages", lambda x: x.withField("p_value", exp(-model.law.surprise(x)))
    )
    return scanned.withColumns(
        {
            "score": 1
            / (1 + exp(-(model.law.evidence() * model.slope + model.intercept))),
            "passages": F.filter(with_p_values, lambda x: x["p_value"] <= significance),
        }
    )


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal scoring segment, in order."""
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    positive = np.flatnonzero(scores > 0)
    segments: list[Segment] = []
    for last, before, after in zip(
        positive.tolist(), totals[positive].tolist(), totals[positive + 1].tolist()
    ):
        first, lower = last, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].before >= before:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].after >= after:
                break
            to_merge = segments[lower]
            del segments[lower:]
            first = to_merge.first
            before = to_merge.before
            lower = to_merge.lower
        segments.append(Segment(first, last, before, after, lower))
    return [
        (segment.first, segment.last, segment.after - segment.before)
        for segment in segments
    ]


def _deduplicate_sample(sample: DataFrame, scratch: OwnedLocation) -> DataFrame:
    """Keep the texts that rank first in all of their MinHash buckets, without shuffling the text column."""

    def compute_buckets(texts: list[bytes]) -> list[list]:
        sequences = (np.frombuffer(words, WORD_HASH) for words in word_sequences(texts))
        min_hashes = [
            [ngram_hashes(seq, min(n, len(seq))).min() for n in DEDUP_SHINGLE_SIZES]
            for seq in sequences
        ]
        return [list(np.array(min_hashes).view(np.int64))]

    sort_key = struct(xxhash64("text"), monotonically_increasing_id())
    hashed = scratch.keep(
        apply_text_kernel(sample, compute_buckets, "buckets array<long>").withColumn(
            "turn", sort_key
        )
    )
    entries = hashed.select(
        "turn", "label", posexplode("buckets").alias("kind", "bucket")
    )
    first_counts = (
        entries.groupBy("label", "kind", "bucket")
        .agg(F.min("turn").alias("turn"))
        .groupBy("turn")
        .count()
    )
    retained_keys = scratch.keep(
        first_counts.filter(col("count") == len(DEDUP_SHINGLE_SIZES))
    )
    return hashed.join(broadcast(retained_keys), "turn").select("text", "label")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies, one batch per chunk."""
    for batch in batches:
        for rows, texts in text_chunks(batch["text"]):
            words = split_words(texts)
            hashes, caseless_ids = np.unique(
                words.caseless_hashes().view(np.int64), return_inverse=True
            )
            doc_words, _ = count_distinct(words.owners << 32 | caseless_ids[words.ids])
            labels = batch["label"][rows].to_numpy()[doc_words >> 32]
            clean, toxic = (
                np.bincount(doc_words[labels == n] & 0xFFFFFFFF, minlength=len(hashes))
                for n in (0, 1)
            )
            yield pa.record_batch({"word": hashes, "toxic": toxic, "clean": clean})


def _build_lexicons(
    counts: DataFrame, max_words: int
) -> tuple[Lexicon, dict[int, Lexicon]]:
    """Build the full lexicon and, per label, a leave-one-out lexicon that excludes a training text's own counts."""
    toxic_total, clean_total = (
        total or 0 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_prior = (toxic_total + 1) / (toxic_total + clean_total + 2)

    def log_odds(held_out_toxic: int = 0, held_out_clean: int = 0) -> Column:
        toxic = (
            greatest(col("toxic") - held_out_toxic, lit(0)) + PRIOR_COUNT * toxic_prior
        )
        clean = greatest(col("clean") - held_out_clean, lit(0)) + PRIOR_COUNT * (
            1 - toxic_prior
        )
        estimate = log(toxic / toxic_prior) - log(clean / (1 - toxic_prior))
        return signum(estimate) * greatest(
            F.abs(estimate) - CAUTION * sqrt(1 / toxic + 1 / clean), lit(0.0)
        )

    variants = {
        "all": log_odds(),
        "less_clean": log_odds(held_out_clean=1),
        "less_toxic": log_odds(held_out_toxic=1),
    }
    magnitude = greatest(*map(F.abs, variants))
    top_words = (
        counts.withColumns(variants)
        .filter(magnitude > 0)
        .orderBy(magnitude.desc(), "word")
        .limit(max_words)
    )
    table = top_words.select("word", *variants).toArrow().sort_by("word")
    full, less_clean, less_toxic = (
        Lexicon(table["word"].to_numpy(), table[name].to_numpy()) for name in variants
    )
    return full, {0: less_clean, 1: less_toxic}


def _fit_gumbel(clean_docs: DataFrame) -> GumbelDistribution:
    """Fit by maximum likelihood, adding one pseudo-segment of score 1 so the fit is defined with no segments."""
    doc_score = aggregate("passages.log_odds", lit(0.0), lambda acc, x: acc + x)
    totals = clean_docs.agg(
        F.sum("n_words"), F.sum(size("passages")), F.sum(doc_score)
    ).first()
    num_words, num_segments, total_score = ((total or 0) + 1 for total in totals)
    return GumbelDistribution(
        rate=num_segments / num_words, decay=num_segments / total_score
    )
