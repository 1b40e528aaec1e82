"""Pack document pieces into as few training sequences as possible without splitting them further."""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from martwright.llm.bin_completion import BinCompletion
from martwright.llm.documents import flatten_struct
from martwright.llm.offsets import with_rank
from martwright.llm.text import sizes_to_offsets
from martwright.locations import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_size: int = 50_000,
    max_backtracks: int = 20_000,
    order: str | None = None,
) -> DataFrame:
    """Add `sequence_id` and `offset` to pack the pieces contiguously into sequences of at most `capacity` tokens.

    Each piece must have a `length` from 1 to `capacity`, or ValueError is raised. A full-length piece forms its own
    sequence and is not shuffled. The rest are randomly partitioned into groups of about `group_size`, so each group
    has the same length distribution regardless of skew. Each task packs a group by bin completion using only lengths.
    It never uses more sequences than best-fit decreasing, and stops optimizing after `max_backtracks` backtracks.

    If an `order` column is given, groups are contiguous ranges in that order instead, nulls first. A sequence then
    only combines pieces scheduled close together, which preserves a curriculum. Ties may span multiple groups.

    Duplicate rows are separate pieces, and empty input produces empty output. Existing columns named `sequence_id` or
    `offset` are overwritten.
    """
    indexed = pieces.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("number")
    )
    materialized = materialize(indexed, compression="zstd")
    length = col("row.length")
    counts = materialized.agg(
        count("*"),
        count_if(length == capacity),
        count_if(length.between(1, capacity - 1)),
    )
    total_count, full_count, short_count = counts.first()
    if full_count + short_count < total_count:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(
            group.sort_by([("length", "ascending"), ("number", "ascending")]),
            capacity,
            max_backtracks,
        )

    short_pieces = materialized.filter(length < capacity)
    num_groups = max(1, round(short_count / group_size))
    if order is None:
        assigned = short_pieces.select(
            "number", length, pmod(xxhash64("number"), num_groups).alias("group")
        )
    else:
        ranked = with_rank(
            short_pieces.select("number", length, col("row")[order].alias("due")),
            "due",
            "number",
        )
        assigned = ranked.withColumn(
            "group", expr(f"rank * {num_groups} DIV {max(short_count, 1)}")
        )
    lengths = assigned.select("number", "length", col("group").cast("int"))
    placements = lengths.repartitionById(num_groups, "group").groupBy("group")
    placements = placements.applyInArrow(
        pack_group, "number long, sequence_id long, offset long"
    )
    full_pieces = materialized.filter(length == capacity).selectExpr(
        "*", "number AS sequence_id", "0L AS offset"
    )
    return flatten_struct(
        short_pieces.join(placements.hint("shuffle_hash"), "number").unionByName(
            full_pieces
        ),
        "row",
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame, order: str | None = None) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and per-piece `doc_ids` and `offsets` for masking.

    If an `order` column is given, each sequence keeps its pieces' minimum in that column and the output is sorted by it.
    """
    # The collected list is bounded because a sequence cannot have more pieces than tokens.
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    order_aggs = [F.min(order).alias(order)] if order else []
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces, *order_aggs)
    output_cols = {
        "ids": concatenated_ids,
        "doc_ids": col("pieces.doc_id"),
        "offsets": col("pieces.offset"),
    }
    sequences = sequences.withColumns(output_cols).drop("pieces")
    return sequences.orderBy(order, "sequence_id") if order else sequences


def _pack_group(
    sorted_pieces: pa.Table, capacity: int, max_backtracks: int
) -> pa.Table:
    """Bin-pack one group of pieces sorted by length. Each `sequence_id` is the row id (`number`) of its first piece."""
    length_counts = np.bincount(
        sorted_pieces["length"].to_numpy(), minlength=capacity + 1
    )
    bins = BinCompletion(length_counts, capacity, max_backtracks).solve()
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slots_per_bin = [len(bin_items) for bin_items in bins]
    first_slot = np.repeat(sizes_to_offsets(slots_per_bin)[:-1], slots_per_bin)
    row_ids = np.empty(len(sorted_pieces), np.int64)
    row_ids[np.argsort(slot_lengths, kind="stable")] = sorted_pieces[
        "number"
    ].to_numpy()
    offsets = sizes_to_offsets(slot_lengths)[:-1]
    return pa.table(
        {
            "number": row_ids,
            "sequence_id": row_ids[first_slot],
            "offset": offsets - offsets[first_slot],
        }
    )
