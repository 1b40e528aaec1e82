"""Cluster near-duplicate documents using Order MinHash candidates verified by banded alignment.

Texts with a matching sketch vector share a bucket. Clusters are the connected components of all pairs within a
bucket that meet the similarity threshold. Bucket sizes are not capped, but their pairs are never materialized:

1. Texts with identical word sequences are deduplicated into one node.
2. Each node is aligned with the leader of each of its buckets. This resolves nearly all buckets at linear cost.
3. In buckets that still contain multiple clusters, nodes outside the main cluster are compared with all nodes, in
   tiles of bounded size. Buckets that need multiple tiles are first pruned of nodes that provably match no other
   cluster, such as texts that only share a common passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from martwright.llm.documents import document_key_column, lookup_documents
from martwright.llm.order_minhash import (
    WORD_HASH,
    OrderMinHash,
    label_occurrences,
    word_sequences,
)
from martwright.llm.text import apply_text_kernel
from martwright.locations import OwnedLocation, materialize, scratch_folder
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join

EDGE_SCHEMA = "first long, second long"

# Minimum word count assigned to a text when sizing tiles. A tile's cost is quadratic in its row count,
# so the number of rows must be bounded too.
MIN_WEIGHT = 600


def find_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash(), tile_words: int = 400_000
) -> DataFrame:
    """Return one row per document: `doc_id`, `class_id` (its cluster's minimum id), `class_size`, `kept`, `doc_key`.

    Whole texts are compared by their words, ignoring case and punctuation. A text shorter than a shingle matches
    only identical word sequences. A text without words matches only identical characters, ignoring whitespace; null
    is treated as empty. Exactly one row per cluster is kept, even among duplicate rows: one with the minimum id,
    nulls last. Other columns are ignored, and empty input produces empty output.

    Each task holds about twice `tile_words` words in memory at a time. This setting never affects the result.
    """
    docs = docs.select("doc_id", "text")
    with scratch_folder(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_sketches(docs, minhash))
        nodes = sketches.groupBy("digest").agg(
            F.min(struct("number", "doc_key", "weight", "buckets")).alias("first")
        )
        nodes = scratch.keep(
            nodes.select("digest", "first.*").withColumnRenamed("number", "node")
        )
        members = scratch.keep(_find_candidate_buckets(nodes, scratch))
        words = scratch.keep(
            _get_word_sequences(
                docs, nodes.join(members.select("node").distinct(), "node")
            )
        )

        leader_edges = scratch.keep(_link_to_leaders(members, words, minhash))
        roots = connected_components(leader_edges, scratch=scratch)
        non_leaders = members.filter("node != leader AND size > 2").select(
            "bucket", "node", "weight"
        )
        unresolved = scratch.keep(
            _find_unresolved_members(
                scratch.keep(_with_root(non_leaders, roots)), tile_words
            )
        )
        if not unresolved.filter("blocks > 1").isEmpty():
            candidates = unresolved.join(
                _find_prunable_members(unresolved, words, minhash, scratch),
                ["bucket", "node"],
                "left_anti",
            )
            unresolved = _find_unresolved_members(
                scratch.keep(candidates.select("bucket", "node", "weight", "root")),
                tile_words,
            )
        tile_edges = scratch.keep(_link_in_tiles(unresolved, words, minhash))
        if not tile_edges.isEmpty():
            roots = connected_components(roots.union(tile_edges), scratch=scratch)

        clusters = _with_root(nodes.select("digest", "node"), roots).drop("node")
        assignments = scratch.keep(
            lookup_join(
                sketches.select("number", "doc_key", "digest"), clusters, ["digest"]
            )
        )
        return materialize(_summarize_clusters(assignments))


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate `docs`, returning one unchanged row per cluster as selected by `find_near_duplicates`."""
    return lookup_documents(
        docs, find_near_duplicates(docs, minhash).filter("kept").select("doc_key")
    ).select("document.*")


def _compute_sketches(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_batch(texts: list[bytes]) -> tuple[list, list, list]:
        sequences = word_sequences(texts)
        weights = [
            max(len(words) // WORD_HASH.itemsize, MIN_WEIGHT) for words in sequences
        ]
        return (
            list(map(xxhash.xxh3_128_digest, sequences)),
            weights,
            list(map(minhash.sketch, sequences)),
        )

    sketches = apply_text_kernel(
        docs, sketch_batch, "digest binary, weight long, buckets array<long>"
    )
    row_id = monotonically_increasing_id().alias("number")
    return sketches.select(row_id, document_key_column(), "digest", "weight", "buckets")


def _find_candidate_buckets(nodes: DataFrame, scratch: OwnedLocation) -> DataFrame:
    """Return the members of buckets with multiple nodes, each with its bucket's `size` and `leader`.

    The leader is the node with the most collisions across all its buckets, as is typical of an original document.
    """
    entries = nodes.select(explode("buckets").alias("bucket"), "node", "weight")
    bucket_sizes = scratch.keep(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("node"))
    members = scratch.keep(
        lookup_join(entries, bucket_sizes, ["bucket"]).withColumn(
            "met", total_bucket_size
        )
    )
    leaders = members.groupBy("bucket").agg(
        F.max(struct("met", "node"))["node"].alias("leader")
    )
    return lookup_join(members.drop("met"), leaders, ["bucket"])


def _get_word_sequences(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    texts = lookup_documents(docs, nodes.select("doc_key", "node")).select(
        "node", "document.text"
    )
    return apply_text_kernel(
        texts, lambda batch: [word_sequences(batch)], "words binary"
    ).drop("text")


def _link_to_leaders(
    members: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    @arrow_udf("boolean")
    def verify_pairs(left_words: pa.Array, right_words: pa.Array) -> pa.Array:
        pairs = zip(left_words.to_pylist(), right_words.to_pylist())
        return pa.array(
            [minhash.aligns(*map(minhash.shingles, pair)) for pair in pairs], pa.bool_()
        )

    non_leaders = members.filter("node != leader").select("leader", "node")
    pairs = lookup_join(
        non_leaders.distinct(),
        words.toDF("leader", "leader_words"),
        ["leader"],
        profile=non_leaders,
    )
    # Marked non-deterministic only to prevent predicate pushdown: filter after the join, where both texts are available.
    is_similar = verify_pairs.asNondeterministic()("leader_words", "words")
    return pairs.join(words, "node").filter(is_similar).select("leader", "node")


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_unresolved_members(members: DataFrame, tile_words: int) -> DataFrame:
    """Return the members of buckets with multiple clusters, adding the `main` cluster and block counts for tiling."""
    cluster_weights = members.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = cluster_weights.groupBy("bucket").agg(
        F.max(struct("weight", "root"))["root"].alias("main"),
        ceil(F.sum("weight") / tile_words).alias("blocks"),
        ceil((F.sum("weight") - F.max("weight")) / tile_words).alias("outside_blocks"),
    )
    return lookup_join(members, bucket_stats.filter("outside_blocks > 0"), ["bucket"])


def _find_prunable_members(
    unresolved: DataFrame,
    words: DataFrame,
    minhash: OrderMinHash,
    scratch: OwnedLocation,
) -> DataFrame:
    """Return members of large buckets that share too few shingles with all other clusters in such buckets to match."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = [
                label_occurrences(minhash.shingles(seq)).view(np.int64)
                for seq in batch["words"].to_pylist()
            ]
            yield batch.drop_columns("words").append_column(
                "shingles", pa.array(shingles, pa.list_(pa.int64()))
            )

    large_buckets = unresolved.filter("blocks > 1")
    texts = large_buckets.select("node", "root").distinct().join(words, "node")
    shingle_arrays = scratch.keep(
        texts.mapInArrow(extract_shingles, "node long, root long, shingles array<long>")
    )
    exploded = shingle_arrays.select(
        "node", "root", explode("shingles").alias("shingle")
    )
    shared_flags = exploded.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).cast("int").alias("is_shared")
    )
    overlap = (
        lookup_join(exploded, shared_flags, ["shingle"])
        .groupBy("node")
        .agg(avg("is_shared").alias("share"))
    )
    return large_buckets.join(
        overlap.filter(col("share") < minhash.threshold - 1e-9), "node"
    ).select("bucket", "node")


def _link_in_tiles(
    unresolved: DataFrame, words: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Find edges between clusters by comparing each bucket's nodes in tiles.

    Tile (row, column) pairs one block of the nodes outside the main cluster with one block of all the bucket's nodes.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        probes = np.flatnonzero(tile["is_probe"].to_numpy())
        edges = list(
            minhash.links(tile["words"].to_pylist(), tile["root"].to_numpy(), probes)
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["first", "second"]
        )

    blocked = unresolved.join(words, "node").withColumns(
        {
            "row": expr(
                "IF(root = main, NULL, pmod(xxhash64(node, 'row'), outside_blocks))"
            ),
            "column": expr("pmod(xxhash64(node), blocks)"),
        }
    )
    column_tiles_sql = (
        "transform(sequence(0, outside_blocks - 1), other -> other * blocks + column)"
    )
    row_tiles_sql = (
        "IF(row IS NULL, array(), sequence(row * blocks, (row + 1) * blocks - 1))"
    )
    tiled = blocked.withColumn(
        "tile", explode(expr(f"array_union({column_tiles_sql}, {row_tiles_sql})"))
    )
    tiled = tiled.selectExpr(
        "bucket", "tile", "root", "words", "row <=> tile DIV blocks AS is_probe"
    )
    return tiled.groupBy("bucket", "tile").applyInArrow(find_tile_edges, EDGE_SCHEMA)


def _summarize_clusters(assignments: DataFrame) -> DataFrame:
    clusters = assignments.groupBy("root").agg(
        F.min(struct("doc_key", "number")).alias("keeper"),
        count("*").alias("class_size"),
    )
    return lookup_join(assignments.drop("digest"), clusters, ["root"]).selectExpr(
        "doc_key.doc_id",
        "keeper.doc_key.doc_id AS class_id",
        "class_size",
        "number = keeper.number AS kept",
        "doc_key",
    )
