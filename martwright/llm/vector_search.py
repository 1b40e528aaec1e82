"""Exact top-k search with coarse-to-fine pruning on segment statistics.

Split two vectors into the same segments. Their squared distance is at least the sum, over the segments, of the
segment's length times the squared differences of their means and of their standard deviations (Hwang, Han and Ahn,
"A fast nearest neighbor search algorithm by nonlinear embedding", 2012). As 2<q, x> = |q|^2 + |x|^2 - |q - x|^2,
this also gives an upper bound on the inner product. Only pairs not pruned at any resolution are scored exactly.

Pruning needs a tight score threshold to be effective, so candidates are searched in waves of increasing size.
Each wave uses the query's k-th best score from all previous waves as its initial threshold.
"""

from collections.abc import Iterator
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from martwright.locations import materialize, scratch_folder

# Each wave multiplies the number of candidates searched by this factor. On average and ignoring ties, a wave
# therefore yields fewer than WAVE_GROWTH * k rows per query, regardless of its block count.
WAVE_GROWTH = 8

# Blocks of high-dimensional vectors have fewer rows, keeping a block and its statistics within about 100 MB.
MAX_BLOCK_COMPONENTS = 4_000_000

# Number of queries and candidates that a task compares at a time.
TILE_QUERIES, TILE_CANDIDATES = 128, 1024
PAIR_BATCH_SIZE = 1024

# Segment counts, coarse to fine. Counts that would leave fewer than two components per segment are skipped.
RESOLUTIONS = (2, 8, 32, 128, 512)

# Floating-point bounds are relaxed by this fraction of the squared norms, so rounding error never prunes a match.
ROUNDING_TOLERANCE = 1e-9
LONG_MAX = 2**63 - 1

# float32 represents every integer up to this value exactly.
MAX_EXACT_FLOAT32_INT = 2**24


class Metric(Enum):
    INNER_PRODUCT = "inner product"
    EUCLIDEAN = "negated squared distance"


def quantize(vector: str | Column, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = Metric.INNER_PRODUCT,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller id, and a
    query never matches its own id. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded, and scores are clamped to the range of a long. Duplicate candidates are ranked once per row; queries
    are deduplicated by id, keeping the minimum vector. If either input is empty, so is the result.

    Both sides are hash-partitioned into blocks of about `block_rows` rows, independently of the vector values, and
    searched one block pair at a time. Neither side has to fit in memory, so the query set can scale with the data.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_cell(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return search_block(query_rows, candidate_rows.sort_by("vec_id"), k, metric)

    with scratch_folder(queries.sparkSession) as scratch:
        query_df = scratch.keep(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        candidate_df = scratch.keep(
            _filter_valid_vectors(candidates).withColumn(
                "lot", xxhash64(monotonically_increasing_id())
            )
        )
        query_blocks, candidate_blocks = (
            _block_count(df, block_rows) for df in (query_df, candidate_df)
        )
        query_df = query_df.toDF("query_id", "query").withColumn(
            "block", pmod(xxhash64("query_id"), query_blocks)
        )
        candidate_df = candidate_df.withColumn("block", pmod("lot", candidate_blocks))

        def search_wave(wave: range, with_thresholds: DataFrame) -> DataFrame:
            query_cells, candidate_cells = _replicate_to_cells(
                with_thresholds, candidate_df, query_blocks, wave
            )
            cells = query_cells.groupBy("query_cell").cogroup(
                candidate_cells.groupBy("cell")
            )
            return cells.applyInArrow(
                search_cell, "query_id long, vec_id long, score long"
            )

        first_wave, *later_waves = waves(candidate_blocks)
        top_k = _rank_top_k(
            search_wave(
                first_wave, query_df.withColumn("floor", lit(None).cast("double"))
            ),
            k,
        )
        for wave in later_waves:
            top_k = scratch.keep(top_k)
            new_matches = search_wave(
                wave, query_df.join(_score_thresholds(top_k, k), "query_id", "left")
            )
            top_k = _rank_top_k(top_k.drop("rank").union(new_matches), k)
        return materialize(top_k)


def waves(num_blocks: int) -> Iterator[range]:
    """Yield geometrically growing ranges of candidate blocks to search together, starting with a single block."""
    start, stop = 0, 1
    while start < num_blocks:
        yield range(start, min(stop, num_blocks))
        start, stop = stop, stop * WAVE_GROWTH


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so their distances lower-bound the vector distances."""
    rows, width = vectors.shape
    length = -(-width // segments)
    segmented = np.pad(
        vectors.astype(float), ((0, 0), (0, segments * length - width))
    ).reshape(rows, segments, length)
    return np.hstack([segmented.mean(axis=2), segmented.std(axis=2)]) * np.sqrt(length)


class Tile:
    """A small batch of vectors with their squared norms and segment statistics at each resolution."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.square(vectors, dtype=float).sum(axis=1)
        self.levels = [
            segment_statistics(vectors, count)
            for count in RESOLUTIONS
            if 2 * count <= vectors.shape[1]
        ]


def prune_candidate_pairs(
    queries: Tile, candidates: Tile, thresholds: np.ndarray, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that may still reach their query's score threshold."""
    norms = queries.norms[:, None] + candidates.norms
    min_product = (
        thresholds[:, None]
        if metric is Metric.INNER_PRODUCT
        else (thresholds[:, None] + norms) / 2
    )
    min_product = min_product - ROUNDING_TOLERANCE * norms
    mask = queries.ids[:, None] != candidates.ids
    columns = np.arange(len(candidates.ids))
    for query_level, candidate_level in zip(queries.levels, candidates.levels):
        # The statistics preserve the norm, so a lower bound on distance gives an upper bound on the inner product.
        mask &= query_level @ candidate_level[columns].T >= min_product
        if not (column_mask := mask.any(axis=0)).all():
            columns, mask, min_product = (
                array.compress(column_mask, -1)
                for array in (columns, mask, min_product)
            )
    rows, positions = np.divmod(np.flatnonzero(mask), len(columns))
    return rows, columns[positions]


def search_block(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, metric: Metric
) -> pa.Table:
    """Return each query's top `k` candidates that score at least its `floor` threshold, if that is not null.

    `candidate_rows` must be sorted by `vec_id`.
    """
    width = max(
        pc.max(pc.list_value_length(col)).as_py() or 1
        for col in (query_rows["query"], candidate_rows["vector"])
    )
    candidate_tiles = _build_tiles(
        candidate_rows["vec_id"], candidate_rows["vector"], width, TILE_CANDIDATES
    )
    initial_thresholds = query_rows["floor"].fill_null(-np.inf)
    results = [np.empty((3, 0), np.int64)]
    for tile_idx, queries in enumerate(
        _build_tiles(query_rows["query_id"], query_rows["query"], width, TILE_QUERIES)
    ):
        top_k = np.empty((3, 0), np.int64)
        thresholds = (
            initial_thresholds.slice(tile_idx * TILE_QUERIES, TILE_QUERIES)
            .to_numpy()
            .copy()
        )
        for candidates in candidate_tiles:
            rows, columns = prune_candidate_pairs(
                queries, candidates, thresholds, metric
            )
            scores = _exact_scores(queries, candidates, rows, columns, metric)
            matches = np.flatnonzero(scores >= thresholds[rows])
            top_k = np.hstack(
                [
                    top_k,
                    np.stack(
                        [
                            rows[matches],
                            candidates.ids[columns[matches]],
                            scores[matches],
                        ]
                    ),
                ]
            )
            top_k = top_k[:, np.lexsort((-top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            # Candidates are sorted by id, so a later one loses ties and must strictly exceed the k-th best score.
            thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1] + 0.5
            top_k = top_k[:, ranks < k]
        results.append(np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))


def _replicate_to_cells(
    queries: DataFrame, candidates: DataFrame, query_blocks: int, wave: range
) -> tuple[DataFrame, DataFrame]:
    """Replicate each row to every cell (query block, candidate block) of this wave that includes its `block`."""
    query_cells = queries.withColumn(
        "other", explode(sequence(lit(wave[0]), lit(wave[-1])))
    )
    wave_candidates = candidates.filter(F.col("block").between(wave[0], wave[-1]))
    candidate_cells = wave_candidates.withColumn(
        "other", explode(sequence(lit(0), lit(query_blocks - 1)))
    )
    return (
        query_cells.selectExpr(
            "query_id",
            "query",
            "floor",
            f"other * {query_blocks}L + block AS query_cell",
        ),
        candidate_cells.selectExpr(
            "vec_id", "vector", f"block * {query_blocks}L + other AS cell"
        ),
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _score_thresholds(top_k: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th best score, if any. Scores clamped to the minimum are omitted, as all pairs reach it."""
    return top_k.filter(f"rank = {k} AND score > {-LONG_MAX}").selectExpr(
        "query_id", "double(score) AS floor"
    )


def _block_count(vectors: DataFrame, block_rows: int) -> int:
    num_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(
        1,
        -(-num_rows // block_rows),
        -(-num_rows * (width or 0) // MAX_BLOCK_COMPONENTS),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    return typed.filter(F.col("vec_id").isNotNull() & forall("vector", isnotnull))


def _build_tiles(
    ids: pa.ChunkedArray, vectors: pa.ChunkedArray, width: int, size: int
) -> list[Tile]:
    lengths = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros((len(lengths), width), np.int64)
    padded[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return [
        Tile(ids[i : i + size].to_numpy(), padded[i : i + size])
        for i in range(0, len(ids), size)
    ]


def _exact_scores(
    queries: Tile,
    candidates: Tile,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    max_sum = 2 * (queries.norms.max() + candidates.norms.max())
    dtype = (
        np.float32
        if max_sum < MAX_EXACT_FLOAT32_INT
        else np.int64 if 2 * max_sum < LONG_MAX else object
    )
    query_vecs = queries.vectors.astype(dtype, copy=False)
    candidate_vecs = candidates.vectors.astype(dtype, copy=False)
    scores = np.empty(len(rows), dtype)
    for start in range(0, len(rows), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        q = query_vecs.take(rows[batch], axis=0)
        x = candidate_vecs.take(columns[batch], axis=0)
        scores[batch] = (
            np.vecdot(q, x)
            if metric is Metric.INNER_PRODUCT
            else np.vecdot(q - x, x - q)
        )
    return np.clip(scores, -LONG_MAX, LONG_MAX).astype(np.int64)
