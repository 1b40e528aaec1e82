"""Retail reports computed directly from the input tables in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.plans.retail import audits, customers, reports
from martwright.plans.retail.forecast import forecast_daily_totals
from martwright.plans.retail.mart import StarSchema, in_period
from martwright.plans.retail.recommendations import recommend_items
from martwright.plans.retail.segments import assign_segments
from martwright.sources.inputs import read_input


def _load_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_activity(
        StarSchema.read(spark, data_dir).summed("id", "date", "ticket_no")
    )


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: daily price totals and counts of lines with an item and a customer, sorted by date."""
    return reports.daily_sales(
        StarSchema.read(spark, data_dir).summed("date", "customer_id")
    )


def customer_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total price by customer account and first name."""
    return reports.customer_spend(
        StarSchema.read(spark, data_dir).summed("customer_id", "first_name")
    )


def category_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines per item category, sorted by ascending count."""
    return reports.category_counts(StarSchema.read(spark, data_dir).mart("category"))


def sales_extract_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an eight-column extract of the full mart, sorted by date, for downstream teams."""
    return reports.sorted_extract(
        StarSchema.read(spark, data_dir).mart(*reports.EXTRACT_COLUMNS)
    )


def one_day_sales_lookup(
    spark: SparkSession, data_dir: str, day: str = "2000-10-15"
) -> DataFrame:
    """Return the sales for a single day."""
    return (
        StarSchema.read(spark, data_dir)
        .on_days(in_period(day, day))
        .mart(*reports.LOOKUP_COLUMNS)
    )


def mart_join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts and price totals by join key status, showing what the mart's joins drop."""
    return StarSchema.read(spark, data_dir).join_losses()


def mart_repeated_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate sales lines inflate each month's line count and total price."""
    star = StarSchema.read(spark, data_dir)
    return audits.duplicate_line_summary(
        star.mart(*audits.LINE_COLUMNS), star.till_lines.count()
    )


def customer_account_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with multiple customer keys, which are scored as separate customers."""
    return audits.find_shared_accounts(
        StarSchema.read(spark, data_dir).summed("id", "customer_id", "first_name")
    )


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that appear as separate rows in category reports, with their likely canonical form."""
    return audits.find_spelling_variants(
        StarSchema.read(spark, data_dir).mart("category")
    )


def daily_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily distinct customer, item and ticket counts, new customers, and quantity-weighted revenue."""
    star = StarSchema.read(spark, data_dir)
    mart_df = star.mart("date", "id", "item_id", "ticket_no", "quantity", "price")
    return reports.distinct_reach(mart_df, star.till_lines.count())


def monthly_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the finance summary by month, category and class, with subtotals and a grand total."""
    mart_df = StarSchema.read(spark, data_dir).mart(
        "date", "category", "product_class", "quantity", "price"
    )
    return reports.category_rollup(mart_df)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items per category and year."""
    mart_df = StarSchema.read(spark, data_dir).mart(
        "date", "category", "item_id", "product_name", "price"
    )
    return reports.top_products(mart_df)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per category, by month and by year."""
    return reports.estimated_reach(
        StarSchema.read(spark, data_dir).mart("date", "category", "id")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with at least 1% of sales lines, such as house and trade accounts that skew customer reports."""
    return customers.find_heavy_hitter_customers(
        read_input(spark, data_dir, "store_sales")
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 to 5 for campaign targeting."""
    return customers.rfm_scores(_load_customer_activity(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(
        StarSchema.read(spark, data_dir).summed("id", "date")
    )


def basket_frequent_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product classes that are frequently bought together, as candidates for bundles."""
    return customers.frequent_class_sets(
        StarSchema.read(spark, data_dir).mart("ticket_no", "product_class")
    )


def basket_class_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate association rules between product classes for cross-selling at checkout."""
    return customers.association_rules(basket_frequent_classes(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return assign_segments(_load_customer_activity(spark, data_dir))


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2001-12-01"
) -> DataFrame:
    """Return forecast and actual daily price totals for the 31 days from `cutoff`, fitting on earlier sales."""
    return forecast_daily_totals(
        StarSchema.read(spark, data_dir).summed("date"),
        date.fromisoformat(cutoff),
        days=31,
    )


def campaign_item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = "2001-07-01"
) -> DataFrame:
    """Recommend ten items that each customer has not yet bought, based on sales before `cutoff`."""
    before_cutoff = StarSchema.read(spark, data_dir).on_days(
        col("date") < date.fromisoformat(cutoff)
    )
    return recommend_items(before_cutoff.mart("id", "item_id", "product_class"))
