"""Sales reports. Each accepts the mart, materialized or not, or a projection of the columns it needs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_if,
    desc,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nvl2,
    row_number,
    spark_partition_id,
    year,
)

from martwright.functions.dates import month_start
from martwright.locations import materialize
from martwright.operators.ranges import in_date_ranges, worth_packing
from martwright.operators.sizing import bounded_tasks, estimate_task_count

# Output columns of the sorted extract and the single-day lookup.
EXTRACT_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "item_id",
    "sold_sk",
    "price",
    "date",
    "product_name",
)
LOOKUP_COLUMNS = ("date", "price", "item_id", "customer_id")

# A sketch of 2**14 registers has a standard error of 0.8 percent.
SKETCH_BITS = 14


def total_price() -> Column:
    """Sum prices exactly, returning the same decimal type for raw and pre-aggregated input."""
    return expr("CAST(sum(price) AS decimal(28, 2)) AS total_price")


def sales_totals(mart: DataFrame, *keys: str) -> DataFrame:
    """Sum prices and count line items (one product each) and those with a customer account. Ignores quantity."""
    line_count = col("lines") if "lines" in mart.columns else lit(1)
    return mart.groupBy(*keys).agg(
        total_price(),
        F.sum(line_count).alias("count_products"),
        F.sum(nvl2("customer_id", line_count, lit(0))).alias("count_customers"),
    )


def daily_sales(mart: DataFrame) -> DataFrame:
    """Return `sales_totals` for each day with sales, ordered by date. Neither count is distinct."""
    return sales_totals(mart, "date").orderBy("date")


def customer_spend(mart: DataFrame) -> DataFrame:
    """Sum prices by account and first name; customer keys that share both are grouped together."""
    return mart.groupBy("customer_id", "first_name").agg(total_price())


def category_counts(mart: DataFrame) -> DataFrame:
    """Count line items (not distinct products) per category, in ascending order of count."""
    counts = mart.groupBy("category").agg(F.count("*").alias("products_count"))
    return counts.select("products_count", "category").orderBy("products_count")


def sorted_extract(mart: DataFrame, row_count: int = 0) -> DataFrame:
    """Return all rows globally sorted by date.

    The order within a day is unspecified, so ties are broken by input partition id. That lets the sort
    spread a skewed day over many tasks, even if all its rows are identical. Pass the `row_count` of a
    stored mart so that a large one is shuffled in compressed blocks.
    """
    extract = mart.select(*EXTRACT_COLUMNS)
    date_col = col("date")
    partition_id = spark_partition_id()
    if worth_packing(extract, date_col, row_count):
        num_ranges = max(
            estimate_task_count(extract, row_count),
            mart.sparkSession.sparkContext.defaultParallelism,
        )
        return in_date_ranges(
            extract, date_col, partition_id, num_ranges, row_count
        ).sortWithinPartitions(date_col)
    return (
        extract.withColumn("_origin", partition_id)
        .orderBy(date_col, "_origin")
        .drop("_origin")
    )


def sales_on(mart: DataFrame, day: str) -> DataFrame:
    """Return the sales for `day`, an ISO date string such as '2000-10-15'."""
    return mart.filter(col("date") == date.fromisoformat(day)).select(*LOOKUP_COLUMNS)


def distinct_reach(mart: DataFrame, row_count: int = 0) -> DataFrame:
    """Compute daily revenue and exact distinct counts of customers, items, tickets and first-time customers.

    The mart is scanned once and materialized as one row per day and customer, item or ticket. Pass its
    approximate `row_count` to size tasks by group count; otherwise Spark sizes them by compressed bytes.
    """
    unpivot_expr = "stack(3, 'customers', id, quantity, 'products', item_id, NULL, 'tickets', ticket_no, NULL)"
    unpivoted = mart.selectExpr(
        "date", "price", f"{unpivot_expr} AS (kind, key, units)"
    ).withColumnRenamed("units", "quantity")
    with bounded_tasks(unpivoted, 3 * row_count):
        daily_keys = materialize(
            unpivoted.groupBy("date", "kind", "key").agg(_revenue_expr())
        )
        return materialize(_aggregate_daily_reach(daily_keys))


def _aggregate_daily_reach(daily_keys: DataFrame) -> DataFrame:
    first_purchase_dates = (
        daily_keys.filter("kind = 'customers'")
        .groupBy("key")
        .agg(F.min("date").alias("date"))
    )
    new_customers = first_purchase_dates.withColumn("kind", lit("new_customers"))
    kinds = ("customers", "products", "tickets", "new_customers")
    counts = [count_if(col("kind") == kind).alias(kind) for kind in kinds]
    per_day = daily_keys.unionByName(new_customers, allowMissingColumns=True).groupBy(
        "date"
    )
    return per_day.agg(*counts, F.sum("revenue").alias("revenue"))


def category_rollup(mart: DataFrame) -> DataFrame:
    """Roll up line items, units and revenue by month, category and class; `depth` counts the active grouping keys."""
    levels = ("sales_month", "category", "product_class")
    measures = ("row_count", "units", "revenue")
    # Pre-aggregate at the finest grain so that the rollup does not expand every line item four times.
    pre_aggregated = (
        mart.withColumn("sales_month", month_start("date"))
        .groupBy(*levels)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("quantity").alias("units"),
            _revenue_expr(),
        )
    )
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    totals = pre_aggregated.rollup(*levels).agg(
        depth, *[F.sum(name).alias(name) for name in measures]
    )
    return totals.select("depth", *levels, *measures)


def top_products(mart: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` items by total price per year and category, breaking ties by lowest item id."""
    totals = (
        mart.filter("price IS NOT NULL")
        .groupBy(
            year("date").alias("sales_year"), "category", "item_id", "product_name"
        )
        .agg(total_price())
    )
    # Spark applies the rank filter in each task before the shuffle, so no task receives all of a large category.
    rank_window = Window.partitionBy("sales_year", "category").orderBy(
        desc("total_price"), "item_id"
    )
    ranked = totals.withColumn("item_rank", row_number().over(rank_window)).filter(
        col("item_rank") <= count
    )
    return ranked.select(
        "sales_year", "category", "item_rank", "item_id", "product_name", "total_price"
    )


def estimated_reach(mart: DataFrame) -> DataFrame:
    """Estimate distinct customers per category, by month and by year.

    The mart is scanned once to build monthly HyperLogLog sketches, which are merged for the yearly estimates.
    """
    monthly = mart.groupBy(month_start("date").alias("month"), "category").agg(
        F.count("*").alias("row_count"),
        hll_sketch_agg("id", SKETCH_BITS).alias("sketch"),
    )
    periods_expr = "stack(2, 'month', month, 'year', trunc(month, 'year')) AS (period, period_start)"
    periods = monthly.selectExpr("*", periods_expr)
    return periods.groupBy("period", "period_start", "category").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
    )


def _revenue_expr() -> Column:
    return expr("CAST(sum(quantity * price) AS decimal(38, 2)) AS revenue")
