"""Quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, "Baselines and bigrams", 2012).

Each text is represented by binary hashed n-gram features, scaled by the log-count ratio of the two classes. A linear
model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008). The features are token n-grams,
including punctuation, and token shape n-grams, which generalise to out-of-vocabulary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, size, struct, xxhash64

from martwright.llm.learning import fit_sigmoid, sigmoid, training_sample
from martwright.llm.text import (
    SYMBOL,
    WORDS_AND_SYMBOLS,
    apply_text_kernel,
    count_distinct,
    ngram_hashes,
    split_words,
)
from martwright.locations import scratch_folder

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
INTERCEPT = FEATURES  # Index of the intercept in the weight vector

TOKEN_NGRAMS, SHAPE_NGRAMS = (1, 2), (4,)
# Shapes 0 to 255 are the first byte of a symbol token. ECHO marks a token that repeats the previous one.
LOWER, CAPITALISED, UPPER, NUMBER, ECHO = range(256, 261)

FOLDS = 3
MAX_EPOCHS, TOLERANCE = 30, 0.05


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # Log-odds weights: one per feature, followed by the intercept

    def score(self, texts: list[bytes]) -> np.ndarray:
        features, offsets = ngram_indicators(texts)
        sizes = np.diff(offsets)
        weight_sums = np.bincount(
            np.repeat(np.arange(len(texts)), sizes), self.weights[features], len(texts)
        )
        return sigmoid(
            weight_sums / np.sqrt(np.maximum(sizes, 1)) + self.weights[INTERCEPT]
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    cost: float = 1.0,
    features_per_task: int = 3_000_000,
) -> QualityModel:
    """Train on the full text of at most `max_training_rows` labelled documents; see `training_sample`.

    The sample is deduplicated and hash-partitioned into about `features_per_task` active features per partition.
    Each partition is fitted and calibrated in one task, and Spark averages the resulting weights. If there is only
    one class, the model predicts the smoothed class prior for every text; if there are no labels, it predicts 0.5.
    """

    def extract_features(texts: list[bytes]) -> list[pa.Array]:
        features, offsets = ngram_indicators(texts)
        return [pa.ListArray.from_arrays(offsets, features)]

    def fit_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("lot")
        sizes = pc.list_value_length(partition["features"]).to_numpy()
        rows = np.split(
            pc.list_flatten(partition["features"]).to_numpy(), np.cumsum(sizes)[:-1]
        )
        weights = fit_calibrated(rows, partition["label"].to_numpy(), cost)
        return pa.table(
            {
                "feature": np.flatnonzero(weights),
                "weight": weights[weights != 0] * len(rows),
            }
        )

    weights = np.zeros(FEATURES + 1, np.float32)
    sample = apply_text_kernel(
        training_sample(docs, labels, max_training_rows),
        extract_features,
        "features array<int>",
    )
    with scratch_folder(docs.sparkSession) as scratch:
        examples = sample.select("features", "label").distinct()
        examples = scratch.keep(
            examples.select(
                "*", xxhash64("*").alias("lot"), size("features").alias("size")
            )
        )
        num_examples, total_features = examples.agg(count("*"), F.sum("size")).first()
        if num_examples:
            num_partitions = total_features // features_per_task + 1
            partitioned = examples.withColumn(
                "part", pmod("lot", num_partitions).cast("int")
            ).repartitionById(num_partitions, "part")
            partition_weights = partitioned.groupBy("part").applyInArrow(
                fit_partition, "feature long, weight double"
            )
            weight_sums = (
                partition_weights.groupBy("feature")
                .agg(F.sum("weight").alias("weight"))
                .toArrow()
            )
            weights[weight_sums["feature"].to_numpy()] = (
                weight_sums["weight"].to_numpy() / num_examples
            )
    return QualityModel(weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the predicted probability of label 1, based only on the full text.

    Null or empty texts have no n-grams, so their score depends only on the intercept. Duplicate rows get the same
    score, and empty input produces empty output. An existing `score` column is overwritten.
    """
    return apply_text_kernel(docs, lambda texts: [model.score(texts)], "score double")


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, with their columns unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("document")), model)
    return scored.filter(col("score") >= threshold).select("document.*")


def ngram_indicators(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as one flat array, plus the per-text offsets (CSR layout)."""
    words = split_words(texts, WORDS_AND_SYMBOLS)
    text_indices = words.owners
    tokens = words.caseless_hashes()[words.ids]
    shapes = np.fromiter(map(_token_shape, words.vocabulary), np.uint64)[words.ids]
    shapes[1:][
        (tokens[1:] == tokens[:-1]) & (text_indices[1:] == text_indices[:-1])
    ] = ECHO

    def iter_feature_keys() -> Iterator[np.ndarray]:
        for sequence, ngram_sizes in ((tokens, TOKEN_NGRAMS), (shapes, SHAPE_NGRAMS)):
            for n in ngram_sizes:
                features = (ngram_hashes(sequence, n) >> (64 - FEATURE_BITS)).view(
                    np.int64
                )
                end_text_indices = text_indices[n - 1 :]
                yield (end_text_indices << FEATURE_BITS | features)[
                    text_indices[: len(features)] == end_text_indices
                ]

    distinct_keys, _ = count_distinct(np.concatenate(list(iter_feature_keys())))
    offsets = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (distinct_keys & (FEATURES - 1)).astype(np.int32), offsets


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return each feature's log-count ratio of label 1 to label 0, or 0 for unseen features.

    Smoothing splits two pseudo-counts in proportion to class size, so rare features do not favour the minority class.
    """
    counts = np.zeros((2, FEATURES))
    for features, label in zip(rows, labels):
        counts[label, features] += 1
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    rates = counts / class_proportions + 2
    return np.log(rates[1] / rates[0])


def fit_hinge(
    rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear SVM by dual coordinate descent, minimising |w|^2 / 2 plus `cost` times the total hinge loss.

    Row i is a sparse vector with indices `rows[i]` and values `values[i]`. Returns one weight per feature, followed
    by the intercept.
    """
    signs = (2.0 * labels - 1).tolist()
    hessian_diag = [float(value @ value) + 1 for value in values]
    weights = np.zeros(FEATURES + 1)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_update = 0.0
        for i in rng.permutation(len(rows)).tolist():
            row_weights = weights.take(rows[i])
            gradient = signs[i] * (row_weights @ values[i] + weights[INTERCEPT]) - 1
            if (
                delta := min(max(duals[i] - gradient / hessian_diag[i], 0), cost)
                - duals[i]
            ):
                duals[i] += delta
                weights[rows[i]] = row_weights + delta * signs[i] * values[i]
                weights[INTERCEPT] += delta * signs[i]
                max_update = max(max_update, abs(delta) * hessian_diag[i])
        if max_update < TOLERANCE:
            break
    return weights


def fit_calibrated(
    rows: list[np.ndarray], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Return log-odds weights by averaging one model per fold and calibrating on the out-of-fold margins."""
    folds = np.empty(len(rows), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(rows)) % FOLDS
    # L2-normalise the binary features so that long texts do not outweigh short ones.
    scales = [max(len(features), 1) ** -0.5 for features in rows]
    mean_weights = np.zeros(FEATURES + 1)
    margins = np.zeros(len(rows))
    for fold in range(FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        train_rows = [rows[i] for i in train_idx]
        ratios = log_count_ratios(train_rows, labels[train_idx])
        weights = fit_hinge(
            train_rows,
            [ratios[rows[i]] * scales[i] for i in train_idx],
            labels[train_idx],
            cost,
        )
        weights[:FEATURES] *= ratios
        for i in np.flatnonzero(folds == fold):
            margins[i] = weights[rows[i]].sum() * scales[i] + weights[INTERCEPT]
        mean_weights += weights / FOLDS
    slope, intercept = fit_sigmoid(margins, labels)
    mean_weights *= slope
    mean_weights[INTERCEPT] += intercept
    return mean_weights


def _token_shape(token: bytes) -> int:
    if token.islower():
        return LOWER
    if WORDS_AND_SYMBOLS[token[0]] == SYMBOL:
        return token[0]
    if token.isdigit():
        return NUMBER
    if token.isupper() and len(token) > 1:
        return UPPER
    return CAPITALISED if token[:1].isupper() else LOWER
