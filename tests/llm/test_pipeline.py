import random
from collections import Counter

import pytest

import corpus_pipeline
from martwright.locations import materialize
from tests.llm.corpus import (
    make_edge_case_rows,
    make_df,
    junk,
    prose,
    apply_random_edits,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset

CLEAN = range(150)
JUNK = range(150, 210)
EXACT = range(210, 230)
NEAR = range(230, 250)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(120, 600)) for _ in CLEAN] + [
        junk(rng, 100) for _ in JUNK
    ]
    texts += [texts[n % 3].replace(" ", "  ") for n in EXACT] + [
        apply_random_edits(rng, texts[n % 7], 1) + " end" for n in NEAR
    ]
    documents = [
        (n, text, "aa", rng.choice([*"aaaaab", None]), len(text))
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n not in JUNK), 0) for n in range(len(texts)) if n % 5]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=documents, labels=labels
    )


def run_pipeline_stages(spark, docs, data_dir: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    return results


def ids(docs) -> Counter:
    return Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())


def test_each_stage_drops_expected_docs_and_full_run_matches_staged_output(
    spark, planted
):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    filtered_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = (
        run_pipeline_stages(spark, docs, planted)
    )
    assert ids(filtered_df) == Counter([*CLEAN, *EXACT, *NEAR])
    assert Counter(CLEAN) < ids(exact_deduped_df) <= Counter([*CLEAN, *NEAR])
    assert ids(near_deduped_df) == Counter(CLEAN)
    assert (
        to_multiset(mixed_df).keys()
        < to_multiset(near_deduped_df).keys()
        < to_multiset(docs).keys()
    )
    assert set(ids(mixed_df).values()) == {1, 2, 3}
    assert ids(packed_df.filter("piece = 0")) == ids(mixed_df)
    piece_columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert to_multiset(
        corpus_pipeline.run(spark, planted).select(piece_columns)
    ) == to_multiset(packed_df.select(piece_columns))


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    rows = [(*row, None) for row in make_edge_case_rows()]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, source string")
    )
    *filtered_dfs, packed_df = run_pipeline_stages(spark, docs, write_corpus(tmp_path))
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert [df.count() for df in filtered_dfs] == [20, 13, 12, 11]
    assert ids(packed_df.filter("piece = 0")) == ids(filtered_dfs[-1])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
