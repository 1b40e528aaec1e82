"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from martwright.plans.appointments.queries import approx_waiting_percentiles
from martwright.plans.appointments.sql import CURATED_SQL
from martwright.plans.retail.queries import (
    approx_customer_reach,
    approx_heavy_customers,
)
from martwright.plans.retail.sql import MART_SQL
from tests.support import connect_duckdb


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_customer_reach_is_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT period, date_trunc(period, date)::DATE, category, count(*), count(DISTINCT id)
        FROM (SELECT *, unnest(['month', 'year']) AS period FROM ({MART_SQL})) GROUP BY ALL
    """)
    expected = {row[:3]: row[3:] for row in exact.fetchall()}
    estimates = approx_customer_reach(spark, data_dir).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        row_count, customer_count = expected[row[:3]]
        assert row.row_count == row_count
        assert abs(row.approx_customers - customer_count) <= 0.05 * customer_count


def test_heavy_customers_have_at_least_one_percent_of_line_items(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT ss_customer_sk, count(*) FROM store_sales WHERE ss_customer_sk IS NOT NULL
        GROUP BY 1 HAVING 100 * count(*) >= (SELECT count(ss_customer_sk) FROM store_sales)
    """)
    assert sorted(approx_heavy_customers(spark, data_dir).collect()) == sorted(
        exact.fetchall()
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT neighborhood, list_sort(list(waiting_days)) FROM ({CURATED_SQL})
        WHERE waiting_days IS NOT NULL GROUP BY ALL"""
    )
    waiting_days_by_neighborhood = dict(exact.fetchall())
    estimates = approx_waiting_percentiles(spark, data_dir).collect()
    assert len(estimates) == len(waiting_days_by_neighborhood)
    for neighborhood, appointment_count, *percentiles in estimates:
        waiting_days = waiting_days_by_neighborhood[neighborhood]
        assert appointment_count == len(waiting_days)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in waiting_days
            assert bisect_left(waiting_days, estimate) <= (quantile + 0.01) * len(
                waiting_days
            )
            assert bisect_right(waiting_days, estimate) >= (quantile - 0.01) * len(
                waiting_days
            )
