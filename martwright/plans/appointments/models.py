"""Models for appointment no-shows and patient wait times.

All features are categorical, so Spark first aggregates the appointments to one weighted row per combination.
Training then iterates over those rows, whose count is bounded by the feature cardinalities, and gives the
same result as training on the unaggregated data.
"""

from datetime import date
from statistics import NormalDist

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, floor, greatest, lit, to_date

from martwright.functions.recode import AGE_GROUPS, YES
from martwright.locations import scratch_folder
from martwright.operators.conform import create_local_df
from martwright.plans.appointments.dashboard import CONDITIONS, aggregate_attendance
from martwright.schemas import BIGINT, DOUBLE, TEXT, build_schema

ODDS_FACTORS = {
    **{name: f"{name} = '{YES}'" for name in CONDITIONS},
    **{group.lower(): f"age_group = '{group}'" for group in AGE_GROUPS},
    "long_wait": "(waiting_days > 7) IS TRUE",
}

# Features available at booking time, followed by those available by the day of the visit.
BOOKING_FEATURES = (
    "neighborhood",
    "IF(age BETWEEN 0 AND 120, age DIV 10, NULL)",
    *(name for name in CONDITIONS if name != "sms_received"),
)
VISIT_FEATURES = (
    *BOOKING_FEATURES,
    "age_group",
    "sms_received",
    "IF(waiting_days > 0, 1 + floor(log2(waiting_days)), sign(waiting_days))",
)

# Feature vector size. Hashing handles unseen categories and avoids building a vocabulary.
NUM_HASHED_FEATURES = 2**13


def fit_odds_ratios(curated_df: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Estimate each factor's adjusted no-show odds ratio using ridge logistic regression.

    The objective is the mean log loss plus `penalty` / 2 times the sum of squared coefficients; the intercept
    is not penalized. Unless both classes are present there is no optimum, and the odds ratios are null.
    """
    # Safe to collect: ten binary factors produce at most 1,024 groups.
    groups = aggregate_attendance(
        curated_df,
        *[expr(sql).alias(f"is_{name}") for name, sql in ODDS_FACTORS.items()],
    ).collect()
    counts = np.array(groups, dtype=np.int64).reshape(-1, len(ODDS_FACTORS) + 2)
    design = np.column_stack([counts[:, :-2], np.ones(len(counts), dtype=np.int64)])
    totals, missed = counts[:, -2], counts[:, -1]
    names = [*ODDS_FACTORS, "intercept"]
    odds_ratios = [None] * len(names)
    if 0 < missed.sum() < totals.sum():
        odds_ratios = np.exp(
            _fit_logistic_newton(design, totals, missed, penalty)
        ).tolist()
    schema = build_schema(factor=TEXT, odds_ratio=DOUBLE, rows_with_factor=BIGINT)
    return create_local_df(
        curated_df.sparkSession,
        list(zip(names, odds_ratios, (totals @ design).tolist())),
        schema,
    )


def _fit_logistic_newton(
    design: np.ndarray, totals: np.ndarray, missed: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit ridge logistic regression with damped Newton steps. The last column of `design` is the intercept.

    The tolerance is tight because the coefficients themselves are the result.
    """
    ridge = np.append(np.full(design.shape[1] - 1, penalty * totals.sum()), 0.0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(200):
        probability = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (totals * probability - missed) + ridge * coefficients
        hessian = (
            design.T * (totals * probability * (1 - probability))
        ) @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        # Limit the change in any group's log odds to 1 to avoid overshooting.
        coefficients -= step / max(1.0, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-12:
            break
    return coefficients


def score_miss_risk(curated_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict `miss_probability` for appointments on or after `cutoff`, training on earlier known outcomes."""
    labeled_df = _with_features(curated_df, VISIT_FEATURES).withColumn(
        "missed", col("no_show_status") == YES
    )
    train_df = labeled_df.filter(col("appointment_date") < cutoff).filter(
        "missed IS NOT NULL"
    )
    inference_df = labeled_df.filter(col("appointment_date") >= cutoff)
    hasher = _build_feature_hasher(VISIT_FEATURES)
    with scratch_folder(curated_df.sparkSession) as scratch:
        weighted_df = scratch.keep(
            train_df.groupBy(
                *hasher.getInputCols(), expr("double(missed) AS label")
            ).count()
        )
        total, missed = weighted_df.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(sum(count * label), 0)"
        ).first()
        if 0 < missed < total:
            estimator = LogisticRegression(
                weightCol="count", regParam=10 / total, standardization=False, tol=1e-4
            )
            inference_df = estimator.fit(hasher.transform(weighted_df)).transform(
                hasher.transform(inference_df)
            )
            probability = vector_to_array("probability")[1]
        else:
            probability = lit((missed + 1) / (total + 2))
    scored_df = inference_df.withColumn("miss_probability", probability)
    return scored_df.select(
        "appointment_id", "patient_id", "appointment_date", "missed", "miss_probability"
    )


def calibration(scored_df: DataFrame, bands: int = 20) -> DataFrame:
    """Compare predicted and observed no-show rates in equal-width probability bins, for rows with a known outcome."""
    band_start = expr(
        f"least(floor(miss_probability * {bands}), {bands - 1}) / {bands} AS band_start"
    )
    return (
        scored_df.filter("missed IS NOT NULL")
        .groupBy(band_start)
        .agg(
            expr("count(*) AS appointments"),
            expr("avg(miss_probability) AS predicted_rate"),
            expr("avg(int(missed)) AS observed_rate"),
        )
    )


def estimate_overbooking_capacity(
    scored_df: DataFrame, confidence: float = 0.9
) -> DataFrame:
    """Estimate daily no-shows and the `extra_slots` that can be overbooked at the given confidence level.

    Assumes no-shows are independent, so their count is approximately normally distributed.
    """
    daily_df = scored_df.groupBy("appointment_date").agg(
        expr("count(*) AS appointments"),
        expr("sum(miss_probability) AS expected_missed"),
        expr("sqrt(sum(miss_probability * (1 - miss_probability))) AS spread"),
    )
    missed_lower_bound = floor(
        col("expected_missed") - NormalDist().inv_cdf(confidence) * col("spread")
    )
    return daily_df.withColumn(
        "extra_slots", greatest(missed_lower_bound, lit(0))
    ).drop("spread")


def predict_waits(curated_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the wait (`predicted_days`) for bookings made on or after `cutoff`, training on earlier bookings.

    Bookings with a null or negative wait are excluded.
    """
    bookings_df = _with_features(
        curated_df.filter("waiting_days >= 0"), BOOKING_FEATURES
    )
    is_before_cutoff = to_date("scheduled_date") < cutoff
    inference_df = bookings_df.filter(~is_before_cutoff)
    hasher = _build_feature_hasher(BOOKING_FEATURES)
    with scratch_folder(curated_df.sparkSession) as scratch:
        grouped = bookings_df.filter(is_before_cutoff).groupBy(*hasher.getInputCols())
        weighted_df = scratch.keep(
            grouped.agg(count("*").alias("count"), avg("waiting_days").alias("label"))
        )
        total, min_label, max_label = weighted_df.selectExpr(
            "sum(count)", "min(label)", "max(label)"
        ).first()
        if min_label != max_label:
            estimator = LinearRegression(
                weightCol="count", regParam=50 / total, standardization=False, tol=1e-4
            )
            inference_df = estimator.fit(hasher.transform(weighted_df)).transform(
                hasher.transform(inference_df)
            )
            prediction = expr("greatest(prediction, 0D)")
        else:
            prediction = lit(min_label or 0.0)
    return inference_df.select(
        "appointment_id",
        "scheduled_date",
        "waiting_days",
        prediction.alias("predicted_days"),
    )


def _with_features(curated_df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    return curated_df.selectExpr(
        "*",
        *[f"string({feature}) AS feature_{i}" for i, feature in enumerate(features)],
    )


def _build_feature_hasher(features: tuple[str, ...]) -> FeatureHasher:
    input_cols = [f"feature_{i}" for i in range(len(features))]
    return FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
