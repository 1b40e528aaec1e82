import pytest

from martwright.locations import scratch_folder
from martwright.operators.limits import cap_rows
from tests.support import to_multiset, executed_plan


@pytest.mark.parametrize("cap", [0, 1, 2500, 9999, 10_000, 10**12])
def test_cap_rows_applies_exact_limit_without_single_partition_shuffle(spark, cap):
    df = spark.range(10_000, numPartitions=4).selectExpr(
        "nullif(id % 3000, 0) AS id", "string(id % 3000) AS text"
    )
    with scratch_folder(spark) as scratch:
        capped_df = cap_rows(df, cap, scratch)
        assert "SinglePartition" not in executed_plan(capped_df)
        actual = to_multiset(capped_df)
    assert actual.total() == min(cap, 10_000)
    assert actual <= to_multiset(df)


def test_cap_rows_rejects_negative_limit(spark):
    with scratch_folder(spark) as scratch, pytest.raises(ValueError):
        cap_rows(spark.range(3), -1, scratch)
