import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from martwright.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.llm.corpus import make_edge_case_rows, make_df, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, to_multiset, executed_plan, settings


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def weak_digest(content):
    return length(content).cast("string")


@pytest.mark.parametrize(
    ("digest", "salted_digests"), [(sha256, 10_000), (sha256, 2), (weak_digest, 2)]
)
def test_duplicate_groups_match_brute_force_despite_hash_collisions(
    spark, digest, salted_digests
):
    rng = random.Random(0)
    rows = [
        (100 + n, "".join(rng.choices("aA \t\n\x0b\x0c\r\xa0\x1c", k=rng.randrange(5))))
        for n in range(600)
    ]
    rows += make_edge_case_rows() + [
        (1000 + n, "the common" + " " * (1 + n % 3) + "text") for n in range(300)
    ]
    rng.shuffle(rows)
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = find_exact_duplicates(
            with_conflicting_columns(make_df(spark, rows)), salted_digests, digest
        )
    assert to_multiset(
        result_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_multiset(brute_force_dedup(rows))


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_deduplicates_skewed_data_without_window_functions(spark, stored_plans, digest):
    rows = [row for n in range(1000, 3000) for row in [(None, "same"), (n, str(n))]]
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = find_exact_duplicates(make_df(spark, rows), digest=digest)
    assert to_multiset(
        result_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == to_multiset(brute_force_dedup(rows))
    assert stored_plans and not any("Window" in plan for plan in stored_plans)


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    rows = [(2, "a  b", "x"), (3, "a b", "y"), (None, "a b", "z")]
    rows += [(5, "c", "q"), (5, "c", "p"), (5, None, "r"), (6, "", "s")]
    docs = with_conflicting_columns(
        make_df(spark, rows * 2, "doc_id long, text string, source string")
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert executed_plan(deduped_df).count("Exchange hashpartitioning") == 2
    assert to_multiset(deduped_df.select("doc_id", "text", "source")) == to_multiset(
        [(2, "a  b", "x"), (5, "c", "p"), (5, None, "r")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_df(spark, [])).collect() == []
