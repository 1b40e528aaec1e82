"""Point-in-time snapshots and version history from the sales change log, and drift detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from martwright.operators.changes import apply_changes, inserted
from martwright.operators.joins import lookup_join
from martwright.operators.ordering import with_next_value


def snapshot_as_of(
    initial_snapshot: DataFrame, changes: DataFrame, change_set: int
) -> DataFrame:
    """Return the table with all changes up to and including `change_set` applied."""
    return apply_changes(
        initial_snapshot, changes.filter(col("round_no") <= change_set)
    )


def version_history(initial_snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of sales: each version is valid from its change until the next one for its id.

    Initial rows have a null `valid_from_seq`, and current versions a null `valid_to_seq`. Sales with a
    null id are excluded.
    """
    changes = changes.filter("id IS NOT NULL")
    first_change = changes.groupBy("id").agg(F.min("change_seq").alias("valid_to_seq"))
    initial_versions = lookup_join(
        initial_snapshot.filter("id IS NOT NULL"), first_change, ["id"], "left"
    )
    later_versions = inserted(
        with_next_value(
            changes, ["id"], "change_seq", col("change_seq"), "valid_to_seq"
        )
    )
    return initial_versions.unionByName(
        later_versions, allowMissingColumns=True
    ).selectExpr(
        *initial_snapshot.columns,
        "change_seq AS valid_from_seq",
        "valid_to_seq",
        "valid_to_seq IS NULL AS is_current",
    )


def drift_by_id(maintained: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the ids whose rows differ between two tables, counting duplicates; all null ids form one group."""
    combined = maintained.selectExpr("*", "true AS _maintained").union(
        rebuilt.selectExpr(*maintained.columns, "false")
    )
    counts_per_row = combined.groupBy(*maintained.columns).agg(
        expr("count_if(_maintained) AS here"),
        expr("count_if(NOT _maintained) AS there"),
    )
    counts_per_id = counts_per_row.groupBy("id").agg(
        expr("sum(here) AS maintained_rows"),
        expr("sum(there) AS rebuilt_rows"),
        expr("any(here != there) AS differs"),
    )
    drift_expr = "CASE WHEN rebuilt_rows = 0 THEN 'extra' WHEN maintained_rows = 0 THEN 'missing' ELSE 'different' END"
    return counts_per_id.filter("differs").selectExpr(
        "id", f"{drift_expr} AS drift", "maintained_rows", "rebuilt_rows"
    )
