"""Customer analytics for campaigns: RFM scores, cohort retention, heavy hitters and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    unix_date,
    when,
)

from martwright.functions.dates import month_start, calendar_months_between
from martwright.locations import materialize, scratch_folder
from martwright.operators.itemsets import frequent_itemsets
from martwright.operators.ordering import with_running_total
from martwright.plans.retail.reports import total_price

SCORE_LEVELS = 5

# Measure expression for each score, signed so that higher is better.
SCORED_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "tickets",
    "spend_score": "total_price",
}


def customer_activity(mart_df: DataFrame) -> DataFrame:
    """Return each customer's recency, distinct ticket count and total price.

    Recency is the number of days from the customer's last purchase to the latest date in the mart.
    The result is materialized, so it is cheap to scan repeatedly.
    """
    activity_df = materialize(
        mart_df.groupBy("id").agg(
            F.max("date").alias("last_date"),
            count_distinct("ticket_no").alias("tickets"),
            total_price(),
        )
    )
    (latest_epoch_day,) = activity_df.agg(F.max(unix_date("last_date"))).first()
    recency = (lit(latest_epoch_day) - unix_date("last_date")).cast("bigint")
    return activity_df.select(
        "id", recency.alias("recency_days"), "tickets", "total_price"
    ).fillna(0, ["total_price"])


def rfm_scores(activity_df: DataFrame) -> DataFrame:
    """Assign a quintile score from 1 to 5 per measure, based on the share of customers who rank strictly lower.

    To avoid a global sort of customers, four exact boundaries per measure are computed from cumulative
    counts over the distinct values, and each customer is compared against them.
    """
    measures = {
        score: expr(f"CAST({measure} AS decimal(28, 2))")
        for score, measure in SCORED_MEASURES.items()
    }
    boundaries = _compute_quintile_boundaries(activity_df, measures)
    scores = {
        score: sum(
            ((value > boundary).cast("int") for boundary in boundaries.get(score, ())),
            lit(1),
        )
        for score, value in measures.items()
    }
    return activity_df.withColumns(scores)


def _compute_quintile_boundaries(
    activity_df: DataFrame, measures: dict[str, Column]
) -> dict[str, list]:
    """Return, per measure, the smallest values whose cumulative share of customers reaches 20%, 40%, 60% and 80%."""
    customer_count = activity_df.count()
    unpivoted_df = activity_df.withColumns(measures).unpivot(
        [], list(measures), "score", "value"
    )
    with scratch_folder(activity_df.sparkSession) as scratch:
        counts_df = scratch.keep(unpivoted_df.groupBy("score", "value").count())
        cumulative_df = with_running_total(
            counts_df, ["score"], "value", col("count"), "at_most"
        )
        boundary_exprs = [
            expr(
                f"min(IF(at_most * {SCORE_LEVELS} >= {level * customer_count}, value, NULL))"
            )
            for level in range(1, SCORE_LEVELS)
        ]
        return {
            score: boundaries
            for score, *boundaries in cumulative_df.groupBy("score")
            .agg(*boundary_exprs)
            .collect()
        }


def cohort_retention(mart_df: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    # Deduplicate to one row per customer and month, so the number of months bounds each window partition.
    active_months_df = mart_df.select(
        "id", month_start("date").alias("month")
    ).distinct()
    cohorts_df = active_months_df.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("id"))
    )
    counts_df = cohorts_df.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(count("*").alias("active_customers"))
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    with_size_df = counts_df.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return with_size_df.withColumn("retention", expr("active_customers / cohort_size"))


def find_heavy_hitter_customers(
    sales_df: DataFrame, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return line counts for customer keys that account for at least `min_share` of the lines with a non-null key.

    A frequent-items sketch yields at most 2 / `min_share` candidates with no false negatives; a second scan
    counts only those individually. Neither pass shuffles the long tail of customers.
    """
    keys_df = sales_df.selectExpr("ss_customer_sk AS customer_key").dropna()
    (candidates,) = keys_df.freqItems(["customer_key"], float(min_share / 2)).first()
    candidate_or_null = when(col("customer_key").isin(candidates), col("customer_key"))
    counts_df = keys_df.groupBy(candidate_or_null.alias("customer_key")).agg(
        count("*").alias("approx_rows")
    )
    counts_df = materialize(counts_df)
    total_rows = counts_df.agg(F.sum("approx_rows")).scalar()
    return counts_df.filter(
        col("approx_rows") * min_share.denominator >= total_rows * min_share.numerator
    ).dropna()


def frequent_class_sets(
    mart_df: DataFrame, min_support: Fraction = Fraction(1, 200), min_baskets: int = 10
) -> DataFrame:
    """Find product class itemsets of any size that meet `min_support` and `min_baskets`, with one basket per ticket."""
    # Classes are deduplicated per basket, so its size is bounded by the number of classes, not by ticket length.
    grouped_by_ticket = mart_df.filter("product_class IS NOT NULL").groupBy("ticket_no")
    with scratch_folder(mart_df.sparkSession) as scratch:
        baskets_df = scratch.keep(
            grouped_by_ticket.agg(collect_set("product_class").alias("items")).select(
                "items"
            )
        )
        basket_count = baskets_df.count()
        itemsets_df = frequent_itemsets(
            baskets_df, max(min_baskets, math.ceil(basket_count * min_support))
        )
    return itemsets_df.selectExpr(
        "items AS classes",
        "size(items) AS set_size",
        "baskets",
        f"baskets / {basket_count} AS support",
    )


def association_rules(itemsets_df: DataFrame) -> DataFrame:
    """Generate one association rule per class in each frequent itemset of two or more classes.

    That class is the consequent (`offer`) and the rest form the antecedent (`given`). `confidence` is the share of
    tickets with `given` that also contain `offer`, and `lift` is the confidence divided by the support of `offer`.
    """
    rules_df = itemsets_df.filter("set_size > 1").withColumn(
        "offer", explode("classes")
    )
    antecedents_df = itemsets_df.selectExpr(
        "classes AS given", "baskets AS given_baskets"
    )
    consequents_df = itemsets_df.filter("set_size = 1").selectExpr(
        "classes[0] AS offer", "support AS offer_support"
    )
    return (
        rules_df.withColumn("given", expr("array_remove(classes, offer)"))
        .join(antecedents_df, "given")
        .join(consequents_df, "offer")
        .withColumn("confidence", expr("baskets / given_baskets"))
        .selectExpr(
            "given",
            "offer",
            "baskets",
            "confidence",
            "confidence / offer_support AS lift",
        )
    )
