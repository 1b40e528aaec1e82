"""Tests that curriculum order is preserved through materialization and packing."""

import random
from collections import defaultdict

from pyspark.sql.functions import desc

import corpus_pipeline
from martwright.llm.offsets import row_order
from martwright.llm.packing import assemble_sequences, pack_pieces
from martwright.locations import materialize
from tests.llm.corpus import make_df, prose
from tests.support import LARGE_DATA_SETTINGS, to_multiset, settings


def test_sequences_do_not_span_rank_groups(spark):
    rng = random.Random(0)
    rows = [(rank or None, rng.randint(1, 15)) for rank in range(400)]
    rng.shuffle(rows)
    with settings(spark, LARGE_DATA_SETTINGS):
        packed_rows = pack_pieces(
            make_df(spark, rows, "rank long, length long"),
            16,
            group_size=50,
            order="rank",
        ).collect()
    sequences = defaultdict(list)
    for piece in packed_rows:
        sequences[piece.sequence_id].append(piece)
    assert to_multiset(piece[:2] for piece in packed_rows) == to_multiset(rows)
    for pieces in sequences.values():
        assert len({(piece.rank or 0) // 50 for piece in pieces}) == 1
        assert sum(piece.length for piece in pieces) <= 16


def test_packing_preserves_curriculum_order_after_materialization(spark):
    rng = random.Random(1)
    rows = [
        (n, prose(rng, rng.randint(5, 400)), rng.choice("abc"), "x", "y")
        for n in range(120)
    ]
    docs = make_df(
        spark,
        rows,
        "doc_id long, text string, source string, turn string, _metadata string",
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        mixed_df = corpus_pipeline.mix_sources(spark, docs, "")
        stored_df = materialize(mixed_df)
    expected_order = [row.doc_id for row in mixed_df.collect()]
    assert [row.doc_id for row in stored_df.collect()] != expected_order

    packed_df = materialize(corpus_pipeline.pack_sequences(spark, stored_df, ""))
    pieces = packed_df.orderBy("turn").collect()
    assert [piece.doc_id for piece in pieces if piece.piece == 0] == expected_order
    first_positions = {piece.sequence_id: piece.turn for piece in reversed(pieces)}
    sequences = assemble_sequences(packed_df, order="turn").collect()
    assert [(row.turn, row.sequence_id) for row in sequences] == sorted(
        zip(first_positions.values(), first_positions)
    )


def test_row_order_matches_input_order_for_non_parquet_sources(spark, tmp_path):
    (tmp_path / "lines").write_text("c\na\nb\n")
    for df in spark.read.text(str(tmp_path / "lines")), make_df(
        spark, zip("cab"), "value string"
    ):
        reversed_df = df.select("value", row_order(df).alias("turn")).orderBy(
            desc("turn")
        )
        assert [row.value for row in reversed_df.collect()] == [
            row.value for row in df.collect()
        ][::-1]
