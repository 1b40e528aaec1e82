"""Shared utilities for the model-based filters: fold assignment, bounded training samples and score calibration."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from martwright.llm.text import to_utf8_bytes


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return the full `text`, as bytes, and the `label` for up to `max_rows` ids, sampled by id hash.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1, null ids and ids with conflicting labels are
    excluded. Only the sampled labels are broadcast, so the documents are never shuffled.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sample = (
        label_ranges.filter("label = highest")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select(to_utf8_bytes().alias("text"), "label")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the non-negative slope and the intercept that map `scores` to the log-odds of label 1.

    Uses Platt scaling: the targets are smoothed away from 0 and 1, so separable or single-class data give finite
    values. Empty input gives even odds.
    """
    if not len(labels):
        return 0.0, 0.0
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.column_stack([scores, np.ones(len(labels))])
    baseline_coefs = np.array([0.0, np.log(targets.mean() / (1 - targets.mean()))])

    def loss(coefs: np.ndarray) -> float:
        return (np.logaddexp(0, design @ coefs) - targets * (design @ coefs)).sum()

    coefs = baseline_coefs
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (targets - probs))
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs = coefs + step
        if np.abs(step).max() < 1e-8:
            break
    slope, intercept = coefs if coefs[0] > 0 else baseline_coefs
    return float(slope), float(intercept)
