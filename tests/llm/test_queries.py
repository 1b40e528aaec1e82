"""End-to-end query tests on typical, edge-case and empty datasets."""

import random
import zlib

import duckdb
import pytest

from martwright.llm import queries, sql
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, prose, write_corpus
from tests.support import assert_same_rows, started_together

EXPECTED_SCHEMAS = {
    queries.shuffled_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    queries.packed_sequences: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "sequence_id bigint, offset bigint",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.license_findings: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double",
    queries.exact_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.curriculum_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, "
    "first_position double",
    queries.near_copies: "doc_id bigint, class_id bigint, class_size bigint, kept boolean",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int, n_passages int",
}

# Each reference statement returns only the columns of its query that are independent of the algorithm.
REFERENCE_SQL = {
    queries.shuffled_shards: sql.RECORD_SIZES_SQL,
    queries.nearest_vectors: sql.NEAREST_VECTORS_SQL,
    queries.license_findings: sql.LICENSE_PHRASE_POSITIONS_SQL,
    queries.exact_copies: sql.EXACT_DUPLICATES_SQL,
    queries.curriculum_mix: sql.SOURCE_TARGETS_SQL,
}


def make_edge_case_corpus() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS * 2 + [prose(rng, rng.randint(1, 400)) for _ in range(30)]
    texts += [
        "UNDER the\nMIT-license cc_by_nc CC BY NCé, under the",
        "mit license; Apache License, Version 2.0",
    ]
    vectors = [
        [rng.choice([0.5, -0.25, 1e-9, -1e-9]) for _ in range(5)] for _ in range(30)
    ]
    vectors += [None, [None] * 5, [float("nan")] * 5, [float("inf")] * 5]
    return {
        "documents": [
            (
                n,
                text,
                rng.choice(["aa", "bb", None]),
                rng.choice([*"aaaaaabBcd", None]),
                None,
            )
            for n, text in enumerate(texts, -5)
        ],
        "labels": [
            (n, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
            for n in range(-9, 40)
        ],
        "embeddings": [(50 * n, vector) for n, vector in enumerate(vectors, -4)],
    }


def check_query(spark, query, data_dir: str, check_recall: bool) -> None:
    result_df = query(spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        connection.register("result", result_df.toArrow())

        def fetch_rows(statement: str) -> list[tuple]:
            return connection.sql(statement).fetchall()

        if query in REFERENCE_SQL:
            expected = connection.sql(REFERENCE_SQL[query])
            assert_same_rows(
                fetch_rows(f"SELECT {', '.join(expected.columns)} FROM result"),
                expected.fetchall(),
            )
        if query is not queries.nearest_vectors:
            where_clause = (
                " WHERE piece = 0" if query is queries.packed_sequences else ""
            )
            assert_same_rows(
                fetch_rows(f"SELECT doc_id FROM result{where_clause}"),
                fetch_rows("SELECT doc_id FROM documents"),
            )
        if query is queries.shuffled_shards:
            checksums = fetch_rows(
                "SELECT coalesce(text, ''), text_crc32 FROM result JOIN documents USING (doc_id)"
            )
            assert all(
                zlib.crc32(text.encode()) == checksum for text, checksum in checksums
            )
        if query is queries.curriculum_mix:
            per_source = (
                "FROM result JOIN documents USING (doc_id) GROUP BY source, target"
            )
            assert not fetch_rows(
                f"SELECT source {per_source} HAVING abs(sum(taken) - target) > max(size) / 2"
            )
            assert not fetch_rows(
                "FROM result WHERE taken NOT IN (0, size, 2 * size, 3 * size)"
            )
        if query in MODEL_QUERY_CASES:
            num_folds, test_fold, label_col, prediction_col, min_recall = (
                MODEL_QUERY_CASES[query]
            )
            for doc_id, held_out, score in fetch_rows(
                "SELECT doc_id, held_out, score FROM result"
            ):
                assert (
                    held_out
                    == (zlib.crc32(str(doc_id).encode()) % num_folds == test_fold)
                    and 0 <= score <= 1
                )
            if check_recall:
                held_out = "FROM result JOIN documents USING (doc_id) JOIN labels USING (doc_id) WHERE held_out"
                recalls = fetch_rows(
                    f"SELECT avg(({prediction_col} = {label_col})::INT) {held_out} GROUP BY {label_col}"
                )
                assert min(recalls)[0] >= min_recall


# Values are (number of folds, held-out fold, label column, prediction column, minimum per-class recall).
MODEL_QUERY_CASES = {
    queries.document_languages: (5, 0, "lang", "lang_pred", 0.95),
    queries.quality_scores: (4, 2, "quality", "predicted", 0.9),
    queries.toxicity_scores: (5, 0, "toxic", "predicted", 0.5),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, medium_data, tmp_path_factory):
    data_dirs = {
        "ordinary": medium_data,
        "awkward": write_corpus(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_corpus()
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
    }

    def check(query, tables):
        check_query(spark.newSession(), query, data_dirs[tables], tables == "ordinary")

    with started_together(request, check) as futures:
        yield futures


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
def test_query_satisfies_output_contract(request, outcomes, query, tables):
    outcomes[request.node.name].result()
