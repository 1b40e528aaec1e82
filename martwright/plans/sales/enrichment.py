"""Enrich sales with store attributes and report on the join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from martwright.operators.changes import inserted
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import latest_per_key
from martwright.schemas import STORE_SCHEMA


def enrich_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add each store's location and headcount to its sales, keeping all sales columns.

    Sales with a null or unknown store id are dropped, and duplicate store rows duplicate their sales.
    """
    return lookup_join(sales, stores, ["store_id"])


def get_latest_store_rows(updates: DataFrame) -> DataFrame:
    """Return the latest row for each updated store."""
    return latest_per_key(updates, ["store_id"], "update_seq").select(
        *STORE_SCHEMA.names
    )


def stores_as_of(stores: DataFrame, updates: DataFrame, change_set: int) -> DataFrame:
    """Return the stores as of `change_set`. An update replaces all rows for its store id, or inserts a new store."""
    updated = get_latest_store_rows(updates.filter(col("round_no") <= change_set))
    return lookup_join(stores, updated, ["store_id"], "left_anti").unionByName(updated)


def revenue_by_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Return enriched sales totals for each distinct store row.

    Sales are aggregated before the join, then multiplied to account for duplicate store rows.
    """
    totals = sales.groupBy("store_id").agg(
        count("*").alias("sales"),
        count_distinct("product").alias("products"),
        expr("sum(price * amount) AS value"),
    )
    store_counts = stores.groupBy(*STORE_SCHEMA.names).agg(count("*").alias("listed"))
    return totals.join(store_counts, "store_id").selectExpr(
        *STORE_SCHEMA.names,
        "sales * listed AS sale_rows",
        "products",
        "value * listed AS revenue",
        "IF(employees > 0, value * listed / employees, NULL) AS revenue_per_employee",
    )


def find_store_mismatches(
    sales: DataFrame, changes: DataFrame, stores: DataFrame
) -> DataFrame:
    """Find referenced store ids that do not match exactly one store row, and count their staged and inserted sales."""
    store_refs = sales.selectExpr("store_id", "true AS staged").union(
        inserted(changes).selectExpr("store_id", "false")
    )
    ref_counts = store_refs.groupBy("store_id").agg(
        expr("count_if(staged) AS staging_rows"),
        expr("count_if(NOT staged) AS change_rows"),
    )
    store_counts = stores.groupBy("store_id").agg(count("*").alias("store_rows"))
    mismatched = (
        ref_counts.join(store_counts, "store_id", "left")
        .fillna(0, ["store_rows"])
        .filter("store_rows != 1")
    )
    problem_expr = "IF(store_id IS NULL, 'null_store', IF(store_rows = 0, 'unknown_store', 'repeated_store'))"
    return mismatched.selectExpr(
        "store_id",
        f"{problem_expr} AS problem",
        "store_rows",
        "staging_rows",
        "change_rows",
    )
