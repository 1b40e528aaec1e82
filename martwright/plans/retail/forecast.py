"""Seasonal forecast of daily price totals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from martwright.locations import materialize

# Lookback window for estimating the level, long enough to include each weekday many times.
LEVEL_WINDOW_DAYS = 182

# Longer gaps between sales days are treated as store closures rather than zero-demand days.
MAX_SALES_GAP_DAYS = 28


def forecast_daily_totals(mart_df: DataFrame, start_date: date, days: int) -> DataFrame:
    """Return forecast and actual totals for `days` days from `start_date`, fitting on earlier sales only.

    Each forecast is the recent level multiplied by weekday and month seasonal factors. Totals are
    clipped at their 99th percentile so that outliers cannot distort the factors. The history covers all
    trading days. The mart is scanned once; all later steps operate on one row per
    calendar day.
    """
    totals_df = materialize(mart_df.groupBy("date").agg(F.sum("price").alias("total")))
    is_past = col("date") < start_date
    (upper_bound,) = (
        totals_df.filter(is_past).selectExpr("percentile(double(total), 0.99)").first()
    )
    horizon_df = _build_calendar(
        mart_df.sparkSession, start_date, start_date + timedelta(days=days)
    )
    calendar_df = _get_trading_days(totals_df.filter(is_past), start_date).union(
        horizon_df
    )
    daily_df = calendar_df.join(totals_df, "date", "left").selectExpr(
        "date",
        "coalesce(total, 0) AS actual_total",
        "weekday(date) AS weekday",
        "month(date) AS month",
    )

    clipped_total = greatest(
        least(col("actual_total").cast("double"), lit(upper_bound)), lit(0.0)
    )
    history_df = daily_df.filter(is_past).withColumn("sales", clipped_total)
    seasonality = lit(1.0)
    for period in ("weekday", "month"):
        # Collects at most 7 or 12 rows. Each factor is the ratio of actual sales to those expected from prior factors.
        period_totals = (
            history_df.groupBy(period)
            .agg(F.sum("sales").alias("sales"), F.sum(seasonality).alias("expected"))
            .collect()
        )
        overall_level = sum(row.sales for row in period_totals) / (
            sum(row.expected for row in period_totals) or 1
        )
        factors = [
            when(col(period) == row[period], row.sales / row.expected / overall_level)
            for row in period_totals
            if overall_level and row.expected
        ]
        seasonality = seasonality * coalesce(*factors, lit(1.0))
    recent_df = history_df.filter(
        col("date") >= start_date - timedelta(days=LEVEL_WINDOW_DAYS)
    )
    (level,) = recent_df.agg(try_divide(F.sum("sales"), F.sum(seasonality))).first()
    return daily_df.filter(~is_past).select(
        "date", "actual_total", (seasonality * (level or 0.0)).alias("forecast_total")
    )


def _get_trading_days(sales_days_df: DataFrame, end_date: date) -> DataFrame:
    """Return sales dates with short gaps filled in, excluding closures and isolated sales dates within them."""
    date_window = Window.orderBy("date")
    next_date = coalesce(lead("date").over(date_window), lit(end_date))
    adjacent_dates_df = sales_days_df.select(
        "date",
        lag("date").over(date_window).alias("previous"),
        next_date.alias("following"),
    )
    trading_days = when(
        datediff("following", "date") <= MAX_SALES_GAP_DAYS,
        sequence("date", date_sub("following", 1)),
    ).when(datediff("date", "previous") <= MAX_SALES_GAP_DAYS, array("date"))
    return adjacent_dates_df.select(explode(trading_days).alias("date"))


def _build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day from `start_date` (inclusive) to `end_date` (exclusive)."""
    offsets_df = spark.range((end_date - start_date).days, numPartitions=1)
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date")
    )
