"""Upsert a source DataFrame into a target DataFrame by key.

Both sides may contain duplicate keys, and null keys never match:

- a target row matched by exactly one source row is updated with that row's values, including nulls;
- a source row that matches no target row is inserted;
- a target key matched by multiple source rows is a conflict and is left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, expr, lit, struct

from martwright.operators.changes import apply_changes, as_deletes
from martwright.operators.joins import lookup_join

OUTCOME = "merge_outcome"


def find_matched_keys(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct keys present on both sides, with their `source_rows` count.

    Only the key columns and any `carry` columns are read from the target. Both are included in the result.
    """
    source_counts_df = (
        source_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("source_rows"))
    )
    return lookup_join(
        target_df.select(*keys, *carry), source_counts_df, keys
    ).distinct()


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    matches_df: DataFrame | None = None,
) -> DataFrame:
    """Return the merged rows with a `merge_outcome` of kept, updated, conflict or inserted.

    Pass `matches_df` to reuse the result of `find_matched_keys`. The target is always the left side
    of a join, so it is never shuffled as long as the source is small enough to broadcast.
    """
    if matches_df is None:
        matches_df = find_matched_keys(target_df, source_df, keys)
    updates_df = (
        source_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("_offers"),
            any_value(struct(*target_df.columns)).alias("_offer"),
        )
    )
    existing_df = lookup_join(target_df, updates_df, keys, "left").selectExpr(
        *[
            f"IF(_offers = 1, _offer.`{name}`, `{name}`) AS `{name}`"
            for name in target_df.columns
        ],
        f"CASE WHEN _offers = 1 THEN 'updated' WHEN _offers > 1 THEN 'conflict' ELSE 'kept' END AS {OUTCOME}",
    )
    unmatched_df = lookup_join(source_df, matches_df, keys, "left_anti")
    return existing_df.unionByName(unmatched_df.withColumn(OUTCOME, lit("inserted")))


def find_conflicting_rows(
    source_df: DataFrame, keys: Sequence[str], matches_df: DataFrame
) -> DataFrame:
    """Return the source rows that a merge skips because several of them match the same target key."""
    return lookup_join(
        source_df, matches_df.filter("source_rows > 1"), keys, "left_semi"
    )


def classify_source_rows(
    source_df: DataFrame, keys: Sequence[str], matches_df: DataFrame
) -> DataFrame:
    """Label each source row with a `merge_outcome` of updated, conflict or inserted."""
    joined_df = lookup_join(
        source_df, matches_df.select(*keys, "source_rows").distinct(), keys, "left"
    )
    outcome_sql = "CASE WHEN source_rows = 1 THEN 'updated' WHEN source_rows > 1 THEN 'conflict' ELSE 'inserted' END"
    return joined_df.selectExpr("* EXCEPT (source_rows)", f"{outcome_sql} AS {OUTCOME}")


def with_merge_outcomes(
    merged_df: DataFrame, outcomes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `merge_outcome` to already merged rows, using the output of `classify_source_rows`."""
    has_key = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    keyed_df = lookup_join(
        merged_df.filter(has_key),
        outcomes_df.select(*keys, OUTCOME).distinct(),
        keys,
        "left",
    )
    null_key_inserts_df = outcomes_df.filter(~has_key)
    null_key_existing_df = apply_changes(
        merged_df.filter(~has_key), as_deletes(null_key_inserts_df)
    )
    labelled_df = keyed_df.union(null_key_inserts_df).unionByName(
        null_key_existing_df, allowMissingColumns=True
    )
    return labelled_df.fillna("kept", [OUTCOME])


def summarize_conflicts(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count `source_rows`, distinct `source_versions` and `target_rows` for each conflicting key."""
    duplicate_keys_df = (
        source_df.groupBy(*source_df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("source_rows"), count("*").alias("source_versions"))
        .filter("source_rows > 1")
    )
    return duplicate_keys_df.join(
        target_df.groupBy(*keys).agg(count("*").alias("target_rows")), list(keys)
    )
