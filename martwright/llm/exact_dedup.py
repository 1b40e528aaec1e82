"""Exact deduplication using salted aggregation to handle skew.

Duplicates are aggregated in three stages: within each input partition, within each (digest, salt) group, and across
the salts of a digest. The full text is a grouping key at every stage, so a digest only routes rows and never
determines that two texts are equal. A text is shuffled once per partition that contains it, and again only if its
digest is frequent enough to be salted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from martwright.llm.documents import document_key_column, lookup_documents
from martwright.locations import materialize, scratch_folder
from martwright.operators.joins import lookup_join
from martwright.operators.skew import quantile_count

# Matches any run of ASCII whitespace except a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    max_hot_keys: int = 10_000,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return one row per document with `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `doc_key`.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null counts as empty. Exactly one
    row per group is kept, even among identical rows: one with the lowest id, nulls last. Texts are never truncated,
    other columns are ignored, and empty input produces empty output.

    The `max_hot_keys` most frequent digests are broadcast and salted. Any other digest covers less than
    1 / `max_hot_keys` of the rows and has a single salt, whose aggregate is final. The limit never affects the result.
    """
    content = regexp_replace(
        coalesce("text", lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
    )
    texts = docs.select(document_key_column(), content.alias("content")).withColumn(
        "digest", digest(col("content"))
    )
    with scratch_folder(docs.sparkSession) as scratch:
        digests = scratch.keep(_with_row_id(texts.drop("content")))
        duplicates = scratch.keep(
            digests.groupBy("digest")
            .agg(count("*").alias("rows"), _canonical_row_id())
            .filter("rows > 1")
        )
        hot_keys = (
            duplicates.orderBy(desc("rows"), "digest")
            .select("digest", "rows")
            .limit(max_hot_keys)
        )
        groups = scratch.keep(
            _aggregate_by_digest(texts, hot_keys).join(
                duplicates.drop("rows"), "digest", "left"
            )
        )

        assignments = lookup_join(
            digests, groups.filter("variants = 1").drop("variants"), ["digest"]
        )
        collisions = groups.filter("variants > 1")
        if not collisions.isEmpty():
            colliding_texts = scratch.keep(
                _with_row_id(lookup_join(texts, collisions, ["digest"], "left_semi"))
            )
            assignments = assignments.unionByName(
                _resolve_hash_collisions(colliding_texts)
            )
        is_kept = expr("group_size = 1 OR number = keeper AS kept")
        return materialize(
            assignments.select(
                "doc_key.doc_id", "keep_id", "group_size", is_kept, "digest", "doc_key"
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` marks as kept, unchanged."""
    return lookup_documents(
        docs, find_exact_duplicates(docs).filter("kept").select("doc_key")
    ).select("document.*")


def _aggregate_by_digest(texts: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Compute `keep_id`, `group_size` and `variants` (the number of distinct texts) for each digest."""
    salt = when(
        col("rows").isNotNull(),
        spark_partition_id() % quantile_count(texts.sparkSession),
    )
    salted = texts.join(broadcast(hot_keys), "digest", "left").withColumn("salt", salt)
    # Spark runs this as a partial aggregate per partition and a final one after the shuffle: the first two stages.
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("doc_key.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    merge_aggs = F.min("keep_id").alias("keep_id"), F.sum("group_size").alias(
        "group_size"
    )
    content_if_salted = when(col("salt").isNotNull(), col("content")).alias("contender")
    merged_groups = partial_groups.groupBy("digest", content_if_salted).agg(
        *merge_aggs, count("*").alias("winners")
    )
    variant_count = when(col("contender").isNull(), col("winners")).otherwise(1)
    return merged_groups.groupBy("digest").agg(
        *merge_aggs, F.sum(variant_count).alias("variants")
    )


def _resolve_hash_collisions(texts: DataFrame) -> DataFrame:
    """Assign documents with colliding digests to groups by full text, since the digest cannot identify the group."""
    groups = texts.groupBy("content").agg(
        F.min("doc_key.doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        _canonical_row_id(),
    )
    return lookup_join(texts, groups, ["content"]).drop("content")


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a row id, `number`, that is unique even across identical rows. It is stable once materialized."""
    return df.withColumn("number", monotonically_increasing_id())


def _canonical_row_id() -> Column:
    """Return the row id of a group's first row. Using an aggregate avoids shuffling the whole group to one task."""
    return F.min(struct("doc_key", "number"))["number"].alias("keeper")
