"""Tests for the ML jobs: holdout accuracy, data leakage and edge-case inputs."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, to_date, when

from martwright.plans.appointments import models
from martwright.plans.appointments import queries as appointments
from martwright.plans.appointments.curation import curate
from martwright.plans.appointments.dashboard import aggregate_attendance
from martwright.plans.retail import queries as retail
from martwright.plans.retail import recommendations
from martwright.plans.retail.forecast import forecast_daily_totals
from martwright.plans.retail.mart import StarSchema
from martwright.plans.retail.segments import MEASURES, assign_segments
from martwright.plans.retail.sql import CUSTOMER_ACTIVITY_SQL
from martwright.sources.inputs import read_input
from tests.support import assert_matches_sql, to_multiset

CUTOFF = date(2024, 2, 1)


@pytest.fixture
def curated(spark, medium_data):
    return curate(read_input(spark, medium_data, "appointment_raw"))


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_odds_ratios_minimize_regularized_loss(request, spark, data):
    data_dir = request.getfixturevalue(data)
    odds_pdf = (
        appointments.noshow_factor_odds(spark, data_dir).toPandas().set_index("factor")
    )
    curated_pdf = curate(read_input(spark, data_dir, "appointment_raw")).toPandas()
    features = (
        curated_pdf[
            [
                "scholarship",
                "hypertension",
                "diabetes",
                "alcoholism",
                "handicap",
                "sms_received",
            ]
        ]
        == "Yes"
    )
    features = features.assign(
        **{
            group.lower(): curated_pdf.age_group == group
            for group in ("Children", "Youth", "Adults")
        }
    )
    features = features.assign(
        long_wait=curated_pdf.waiting_days > 7, intercept=True
    ).astype(float)
    weights = np.log(odds_pdf.odds_ratio)
    errors = 1 / (1 + np.exp(-features @ weights)) - (
        curated_pdf.no_show_status == "Yes"
    )
    gradient = features.T @ errors / len(curated_pdf) + 0.001 * weights * (
        weights.index != "intercept"
    )
    assert gradient.abs().max() < 1e-10
    assert (odds_pdf.rows_with_factor == features.sum()).all()


def test_odds_ratios_are_null_when_all_patients_attended(curated):
    odds_df = models.fit_odds_ratios(curated.where("attendance_status = 'Visited'"))
    assert [row.odds_ratio for row in odds_df.collect()] == [None] * 11


def test_no_show_model_meets_auc_and_calibration_thresholds_without_leakage(
    spark, medium_data, curated
):
    scored_pdf = appointments.noshow_risk_model(spark, medium_data).toPandas()
    labeled_pdf = scored_pdf.dropna(subset="missed")
    missed = labeled_pdf.missed.astype(bool)
    auc = (
        labeled_pdf.miss_probability.rank()[missed].mean() - (missed.sum() + 1) / 2
    ) / (~missed).sum()
    assert len(labeled_pdf) > 1000 and auc > 0.65
    assert abs(labeled_pdf.miss_probability.mean() - missed.mean()) < 0.03
    masked_df = curated.withColumn(
        "no_show_status", when(col("appointment_date") < CUTOFF, col("no_show_status"))
    )
    masked_scored_pdf = models.score_miss_risk(
        masked_df.drop("attendance_status"), CUTOFF
    ).toPandas()
    assert sorted(masked_scored_pdf.miss_probability) == pytest.approx(
        sorted(scored_pdf.miss_probability), abs=1e-6
    )


def test_calibration_ignores_unlabeled_rows(spark):
    rows = [(True, 0.25), (False, 0.75), (True, 1.0), (None, 0.25), (False, 0.0)]
    scored_df = spark.createDataFrame(rows, "missed boolean, miss_probability double")
    assert sorted(models.calibration(scored_df, bands=2).collect()) == [
        (0.0, 2, 0.125, 0.5),
        (0.5, 2, 0.875, 0.5),
    ]


def test_overbooking_capacity_is_expected_no_shows_minus_margin_and_nonnegative(spark):
    busy_day = date(2024, 3, 1)
    quiet_day = date(2024, 3, 2)
    all_no_show_day = date(2024, 3, 3)
    rows = (
        [(busy_day, 0.5)] * 100 + [(quiet_day, 0.25)] * 2 + [(all_no_show_day, 1.0)] * 3
    )
    scored_df = spark.createDataFrame(
        rows, "appointment_date date, miss_probability double"
    )
    # The busy day's no-show count has a standard deviation of 5, so capacity is floor(50 - 1.28 * 5) = 43.
    expected = [
        (busy_day, 100, 50.0, 43),
        (quiet_day, 2, 0.5, 0),
        (all_no_show_day, 3, 3.0, 3),
    ]
    assert sorted(models.estimate_overbooking_capacity(scored_df).collect()) == expected


def test_actual_no_shows_cover_overbooked_slots_on_90_percent_of_days(
    spark, medium_data, curated
):
    plan_df = appointments.noshow_overbooking_plan(spark, medium_data).where(
        "extra_slots > 0"
    )
    daily_pdf = plan_df.join(
        aggregate_attendance(curated, "appointment_date").drop("appointments"),
        "appointment_date",
    ).toPandas()
    assert (
        len(daily_pdf) > 30
        and (daily_pdf.extra_slots <= daily_pdf.missed).mean() >= 0.9
    )


def test_wait_time_model_beats_mean_baseline_without_leakage(
    spark, medium_data, curated
):
    scored_pdf = appointments.waiting_days_model(spark, medium_data).toPandas()
    is_before_cutoff = to_date("scheduled_date") < CUTOFF
    valid_df = curated.where("waiting_days >= 0")
    (mean_wait,) = valid_df.where(is_before_cutoff).agg(avg("waiting_days")).first()
    model_error, baseline_error = (
        np.linalg.norm(scored_pdf.waiting_days - prediction)
        for prediction in (scored_pdf.predicted_days, mean_wait)
    )
    assert len(scored_pdf) > 1000 and model_error < 0.97 * baseline_error
    masked_df = valid_df.withColumn(
        "waiting_days", when(is_before_cutoff, col("waiting_days")).otherwise(0)
    )
    masked_scored_pdf = models.predict_waits(
        masked_df.drop("appointment_date", "sms_received", "no_show_status"), CUTOFF
    ).toPandas()
    assert sorted(masked_scored_pdf.predicted_days) == pytest.approx(
        sorted(scored_pdf.predicted_days), abs=1e-6
    )


def test_forecast_beats_prior_year_mean_without_leakage(spark, medium_data):
    forecast_pdf = (
        retail.daily_sales_forecast(spark, medium_data).toPandas().sort_values("date")
    )
    train_df = StarSchema.read(spark, medium_data).mart().where("date < '2001-12-01'")
    (prior_year_total,) = (
        train_df.where("date >= '2000-12-01'").agg(F.sum("price")).first()
    )
    actual = forecast_pdf.actual_total.astype(float)
    assert list(forecast_pdf.date) == [date(2001, 12, day) for day in range(1, 32)]
    assert (actual - forecast_pdf.forecast_total).abs().mean() < 0.6 * (
        actual - float(prior_year_total) / 365
    ).abs().mean()
    train_only_forecast_pdf = (
        forecast_daily_totals(train_df, date(2001, 12, 1), 31)
        .toPandas()
        .sort_values("date")
    )
    assert list(train_only_forecast_pdf.forecast_total) == pytest.approx(
        list(forecast_pdf.forecast_total)
    )


def test_forecast_is_robust_to_sales_and_date_outliers(spark):
    dates_df = spark.range(366 + 365).selectExpr(
        "date_add(DATE '2000-01-01', int(id)) AS date"
    )
    regular_sales_df = dates_df.selectExpr(
        "date", "IF(weekday(date) = 6, 0, 100) AS price"
    )
    outliers_df = spark.sql(
        "VALUES (DATE '2000-12-05', 1000000), (DATE '1998-11-30', 5)"
    )
    forecast_pdf = forecast_daily_totals(
        regular_sales_df.union(outliers_df), date(2001, 12, 1), 31
    ).toPandas()
    assert list(forecast_pdf.forecast_total) == pytest.approx(
        list(forecast_pdf.actual_total)
    )


def test_forecast_trains_on_earliest_non_outlier_days(spark):
    """The first three days of the training data are its only December observations."""
    dates_df = spark.range(3 + 334).selectExpr(
        "date_add(DATE '2000-12-29', int(id)) AS date"
    )
    price = expr(
        "IF(month(date) = 12 OR date IN ('2001-06-05', '2001-06-06'), 150, 100)"
    )
    forecast_df = forecast_daily_totals(
        dates_df.withColumn("price", price), date(2001, 12, 1), 31
    )
    assert forecast_df.toPandas().forecast_total.mean() == pytest.approx(150, rel=0.02)


def test_segments_are_compact_and_customers_are_assigned_to_nearest_centroid(
    spark, medium_data
):
    segments_df = retail.customer_segments(spark, medium_data)
    assert_matches_sql(segments_df.drop("segment"), CUSTOMER_ACTIVITY_SQL, medium_data)
    customers_pdf = segments_df.toPandas()
    log_features = np.log1p(
        customers_pdf[list(MEASURES)].astype(float).clip(lower=0).to_numpy()
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [
            scaled_features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers_pdf.segment).mean() > 0.98
    assert ((scaled_features - centroids[customers_pdf.segment]) ** 2).sum() < 0.3 * (
        scaled_features**2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, kinds):
    activity_df = spark.range(9).selectExpr(
        "id", "0 AS recency_days", f"id % {kinds} AS tickets", "-id AS total_price"
    )
    assert (
        assign_segments(activity_df).select("tickets", "segment").distinct().count()
        == kinds
    )


def purchases(rows) -> dict[int, set[int]]:
    items_by_customer = defaultdict(set)
    for row in rows:
        items_by_customer[row.id].add(row.item_id)
    return items_by_customer


def test_recommendations_beat_best_seller_baseline(spark, medium_data):
    lines = (
        StarSchema.read(spark, medium_data)
        .mart("id", "item_id", "product_class", "date")
        .collect()
    )
    train_purchases = purchases(line for line in lines if line.date < date(2001, 7, 1))
    holdout_purchases = purchases(
        line for line in lines if line.date >= date(2001, 7, 1)
    )
    class_by_item = {line.item_id: line.product_class for line in lines}
    items_by_popularity = [
        item
        for item, _ in Counter(
            item for items in train_purchases.values() for item in items
        ).most_common()
    ]
    best_sellers = {
        customer: [item for item in items_by_popularity if item not in items][:10]
        for customer, items in train_purchases.items()
    }
    recommended = purchases(
        retail.campaign_item_recommendations(spark, medium_data).collect()
    )

    def count_hits(candidates) -> int:
        return sum(
            item in holdout_purchases[customer]
            for customer in train_purchases
            for item in candidates[customer]
        )

    def count_class_matches(candidates) -> int:
        return sum(
            class_by_item[item] in map(class_by_item.get, train_purchases[customer])
            for customer in train_purchases
            for item in candidates[customer]
        )

    assert all(
        len(recommended[customer] - train_purchases[customer])
        == len(best_sellers[customer])
        for customer in train_purchases
    )
    assert count_hits(recommended) > 1.2 * count_hits(best_sellers)
    assert count_class_matches(recommended) > count_class_matches(best_sellers)


def test_recommendations_match_brute_force_top_scores(spark, odd_data, monkeypatch):
    monkeypatch.setattr(
        recommendations, "_taste_weight", lambda purchased, class_items: 30.0
    )
    history_df = StarSchema.read(spark, odd_data).mart("id", "item_id", "product_class")
    pairs = history_df.distinct().collect()
    items_by_customer = purchases(pairs)
    class_by_item = {pair.item_id: pair.product_class for pair in pairs}
    buyer_counts = Counter(pair.item_id for pair in pairs)
    class_sales = Counter(pair.product_class for pair in pairs)
    class_affinity = Counter(
        (pair.id, pair.product_class)
        for pair in pairs
        if pair.product_class is not None
    )

    def score(customer: int, item: int) -> float:
        return round(
            buyer_counts[item]
            * (
                1
                + 30
                * class_affinity[customer, class_by_item[item]]
                / class_sales[class_by_item[item]]
            ),
            9,
        )

    for top_k in (2, 10):
        expected = [
            (customer, rank, item_score)
            for customer, items in items_by_customer.items()
            for rank, item_score in enumerate(
                sorted(
                    (score(customer, i) for i in buyer_counts.keys() - items),
                    reverse=True,
                ),
                1,
            )
            if rank <= top_k
        ]
        actual = recommendations.recommend_items(history_df, top_k).collect()
        assert to_multiset(
            [(customer, rank, score(customer, item)) for customer, rank, item in actual]
        ) == to_multiset(expected)


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
@pytest.mark.parametrize(
    ("job", "sound"),
    [
        (appointments.noshow_risk_model, "miss_probability BETWEEN 0 AND 1"),
        (
            appointments.noshow_risk_calibration,
            "predicted_rate - band_start BETWEEN 0 AND 0.05",
        ),
        (
            appointments.noshow_overbooking_plan,
            "extra_slots BETWEEN 0 AND expected_missed",
        ),
        (appointments.waiting_days_model, "predicted_days BETWEEN 0 AND 1000"),
        (retail.daily_sales_forecast, "forecast_total BETWEEN 0 AND 1e30"),
        (retail.customer_segments, "segment BETWEEN 0 AND 4"),
        (retail.campaign_item_recommendations, "item_rank BETWEEN 1 AND 10"),
    ],
)
def test_predictions_are_in_range_for_edge_case_and_empty_tables(
    request, spark, job, sound, data
):
    range_checks = job(spark, request.getfixturevalue(data)).selectExpr(sound).collect()
    assert all(is_in_range for (is_in_range,) in range_checks)
    assert range_checks or data == "empty_data"
