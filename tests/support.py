"""Helpers for comparing results and inspecting query plans."""

import math
import os
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame, SparkSession

from martwright.schemas import INPUT_SCHEMAS

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}

# Force large-table execution plans on small tables by disabling auto-broadcast and shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset of tuples. NaNs map to one object so they compare equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(value if value == value else math.nan for value in row) for row in rows
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order.

    Doubles are compared with a tolerance because summation order may differ.
    """
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert [
            DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in actual_df.dtypes
        ] == [str(t) for t in expected.types]
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    actual_sorted = sorted(map(tuple, actual), key=_sort_key)
    expected_sorted = sorted(expected, key=_sort_key)
    assert len(actual_sorted) == len(expected_sorted)
    for row, expected_row in zip(actual_sorted, expected_sorted):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0.0:.6f}" if isinstance(value, float) else value for value in row]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def started_together(request, run):
    """Submit `run(**parameters)` for every selected test in the requesting module and yield the futures by test name.

    Jobs on small tables are dominated by Spark planning and scheduling, so running them concurrently is much faster.
    """
    items = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(min(8, os.cpu_count()))
    try:
        yield {item.name: pool.submit(run, **item.callspec.params) for item in items}
    finally:
        pool.shutdown(cancel_futures=True)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with its own database so view names cannot collide with those of concurrent jobs."""
    session = spark.newSession()
    database = f"test_{uuid.uuid4().hex}"
    session.sql(f"CREATE DATABASE {database}")
    session.catalog.setCurrentDatabase(database)
    return session


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.filter("assert_true(rand() < 0, 'planned failure') IS NULL")


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the DataFrame's final stage."""
    rows_per_task = Counter(
        df.selectExpr("spark_partition_id() AS task", "hash(*)")
        .toArrow()["task"]
        .to_pylist()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_stages(spark: SparkSession):
    """Yield a list that is populated on exit with the metrics of every stage run inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_large_shuffles(stages: list, min_rows: int) -> int:
    """Count the stages from `recorded_stages` that wrote at least `min_rows` shuffle records."""
    return sum(stage.shuffleWriteRecords() >= min_rows for stage in stages)
