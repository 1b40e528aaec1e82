"""Size tasks by the in-memory footprint of their rows.

Spark sizes tasks by compressed bytes, but sorts and hash tables hold uncompressed rows, ten or more times larger.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

# Maximum uncompressed data per task, as a multiple of `spark.sql.files.maxPartitionBytes`.
UNCOMPRESSED_SPLITS = 2

FIELD_OVERHEAD_BYTES = 8

_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_AQE_INITIAL_PARTITIONS_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_AQE_MIN_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionNum"


def estimate_task_count(rows: DataFrame, row_count: int) -> int:
    """Estimate the number of tasks needed to hold `row_count` rows in memory, given the schema of `rows`."""
    row_bytes = rows._jdf.schema().defaultSize() + FIELD_OVERHEAD_BYTES * len(
        rows.columns
    )
    split_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return max(
        1, math.ceil(row_count * row_bytes / (UNCOMPRESSED_SPLITS * split_bytes))
    )


@contextmanager
def bounded_tasks(rows: DataFrame, row_count: int) -> Iterator[None]:
    """Temporarily raise the session's scan and shuffle parallelism to roughly `estimate_task_count` or more.

    Unlike a repartition, this adds no shuffle, and duplicate rows are still combined map-side.
    Parquet row groups are never split.
    """
    conf = rows.sparkSession.conf
    num_tasks = estimate_task_count(rows, row_count)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
    defaults = {
        _MIN_SCAN_PARTITIONS_KEY: cores,
        _SHUFFLE_PARTITIONS_KEY: num_partitions,
        _AQE_INITIAL_PARTITIONS_KEY: num_partitions,
        _AQE_MIN_PARTITIONS_KEY: cores,
    }
    original_conf = {key: conf.get(key, None) for key in defaults}
    override_keys = [
        key for key in defaults if int(original_conf[key] or defaults[key]) < num_tasks
    ]
    try:
        for key in override_keys:
            conf.set(key, num_tasks)
        yield
    finally:
        for key in override_keys:
            if original_conf[key] is None:
                conf.unset(key)
            else:
                conf.set(key, original_conf[key])
