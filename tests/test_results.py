"""Compare each job's output with its reference SQL query."""

import pytest

from tests.expected import EXPECTED_SQL
from tests.support import assert_matches_sql, started_together

# The edge-case tables also run with non-default session settings, since results must not depend on them.
NON_DEFAULT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, odd_data, empty_data):
    def compare(job, tables):
        session = spark.newSession()
        for key, value in NON_DEFAULT_SETTINGS.items() if tables == "odd" else ():
            session.conf.set(key, value)
        data_dir = {"ordinary": small_data, "odd": odd_data, "empty": empty_data}[
            tables
        ]
        assert_matches_sql(job(session, data_dir), EXPECTED_SQL[job], data_dir)

    with started_together(request, compare) as futures:
        yield futures


@pytest.mark.parametrize("job", EXPECTED_SQL)
@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
def test_result_matches_sql(request, comparisons, job, tables):
    comparisons[request.node.name].result()
