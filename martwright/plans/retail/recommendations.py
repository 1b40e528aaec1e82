"""Item recommendations based on each customer's purchase history.

A customer's preferences are a distribution over product classes: the global class distribution, weighted
towards the classes that this customer has bought from. Within a class, an item's probability is proportional
to its popularity. Its score is therefore its number of buyers times the customer's `boost` for its class.

The result is the exact top N under that score, without cross joining customers and items. Items are ranked
by popularity within scopes (the `shelf` column): one per class and one global. All items of a class share a
boost, so for a customer who has bought k items in a scope, only its top k + `count` are candidates.
Classes they never bought from have the minimum boost, and the global scope covers those in the same way.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, xxhash64

from martwright.locations import materialize
from martwright.operators.changes import repeat_rows
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import with_row_number
from martwright.session import run_concurrently

_IS_GLOBAL_SCOPE = "shelf = 'shop'"

# Lower bound on class affinity, so that previously bought classes win near-ties even if the data shows none.
MIN_CLASS_AFFINITY = 0.003


def recommend_items(history: DataFrame, count: int = 10) -> DataFrame:
    """For each customer in `history`, return the top `count` items that others have bought and they have not."""
    bought = materialize(history.select("id", "item_id", "product_class").distinct())
    counts_per_scope = (
        _explode_ranking_scopes(bought)
        .groupBy("id", "shelf")
        .agg(F.count("*").alias("owned"))
    )
    owned_counts, item_ranks = run_concurrently(
        history.sparkSession,
        partial(materialize, counts_per_scope),
        partial(_rank_items_by_popularity, bought),
    )
    candidates = _generate_candidates(owned_counts, item_ranks, count).selectExpr(
        "id", "item_id", "score", "false AS is_owned"
    )
    scored = (
        candidates.union(bought.selectExpr("id", "item_id", "0D", "true"))
        .groupBy("id", "item_id")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter("NOT is_owned")
    )
    # Spark applies the rank filter in each task before the shuffle.
    rank_window = Window.partitionBy("id").orderBy(desc("score"), "item_id")
    ranked = scored.select(
        "id", row_number().over(rank_window).alias("item_rank"), "item_id"
    )
    return ranked.filter(col("item_rank") <= count)


def _explode_ranking_scopes(items: DataFrame) -> DataFrame:
    """Emit each row once for the global scope and, if it has a class, once for that class's scope."""
    return items.selectExpr(
        "*", "stack(2, 'shop', 'class ' || product_class) AS (shelf)"
    ).filter("shelf IS NOT NULL")


def _rank_items_by_popularity(bought: DataFrame) -> DataFrame:
    """Return each item's buyer count (`buyers`) and its popularity rank (`place`) in each of its scopes."""
    items = materialize(
        bought.groupBy("item_id", "product_class").agg(F.count("*").alias("buyers"))
    )
    # Break ties with a hash between -1/4 and 1/4, so that a large group of tied items can span partitions.
    with_sort_key = _explode_ranking_scopes(items).withColumn(
        "_order", xxhash64("item_id") / 2.0**65 - col("buyers")
    )
    ranked = with_row_number(with_sort_key, ["shelf"], "_order", "place")
    return materialize(ranked.select("shelf", "place", "item_id", "buyers"))


def _generate_candidates(
    owned_counts: DataFrame, item_ranks: DataFrame, count: int
) -> DataFrame:
    """Return scored candidates guaranteed to include each customer's top `count` unpurchased items."""
    scope_stats = materialize(
        item_ranks.groupBy("shelf").agg(
            F.count("*").alias("stock"),
            F.sum("buyers").alias("purchases"),
            F.max("buyers").alias("most_buyers"),
        )
    )
    boost_expr = f"IF({_IS_GLOBAL_SCOPE}, 1D, 1 + {_taste_weight(owned_counts, scope_stats)}D * owned / purchases)"
    customer_scopes = lookup_join(owned_counts, scope_stats, ["shelf"]).selectExpr(
        "id",
        "shelf",
        "stock",
        "most_buyers",
        f"owned + {count} AS place",
        f"{boost_expr} AS boost",
    )
    # A scope has at least `count` unpurchased items at or above the customer's cutoff rank, so the score
    # at that rank is a lower bound for their recommendations.
    with_min_score = lookup_join(
        customer_scopes, item_ranks, ["shelf", "place"], "left"
    ).selectExpr(
        "id",
        "shelf",
        "boost",
        "most_buyers",
        "least(place, stock) AS depth",
        "coalesce(max(buyers * boost) OVER (PARTITION BY id), 0) AS floor",
    )
    candidate_ranks = repeat_rows(
        with_min_score.filter("most_buyers * boost >= floor"),
        col("depth"),
        number_as="place",
    )
    candidates = lookup_join(candidate_ranks, item_ranks, ["shelf", "place"])
    return candidates.withColumn("score", expr("buyers * boost")).filter(
        "score >= floor"
    )


def _taste_weight(owned_counts: DataFrame, scope_stats: DataFrame) -> float:
    """Estimate the weight of a customer's own purchase relative to a global one, by the method of moments.

    Under a Dirichlet prior, the variation in preferences follows from how much more often two purchases
    by one customer share a class than two random purchases do.
    """
    pair_count_expr = "sum(double(owned) * (owned - 1))"
    same_class_rate_expr = f"try_divide(nvl({pair_count_expr} FILTER (WHERE NOT {_IS_GLOBAL_SCOPE}), 0), {pair_count_expr} FILTER (WHERE {_IS_GLOBAL_SCOPE}))"
    (observed_rate,) = (
        owned_counts.groupBy("id")
        .agg(expr(same_class_rate_expr).alias("share"))
        .selectExpr("nvl(avg(share), 0)")
        .first()
    )
    total_purchases, sum_of_squares = scope_stats.selectExpr(
        f"nvl(sum(purchases) FILTER (WHERE {_IS_GLOBAL_SCOPE}), 1)",
        f"nvl(sum(pow(purchases, 2)) FILTER (WHERE NOT {_IS_GLOBAL_SCOPE}), 0)",
    ).first()
    expected_rate = sum_of_squares / total_purchases**2
    return (
        total_purchases
        * max(observed_rate - expected_rate, MIN_CLASS_AFFINITY)
        / max(1 - observed_rate, 0.01)
    )
