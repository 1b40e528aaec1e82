"""Operational reports covering both the sales and appointments jobs."""

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.appointments.curation import HOSPITAL_STREAM
from martwright.plans.appointments.final_table import replay_appointment_changes
from martwright.plans.appointments.sql import RAW_COLUMNS
from martwright.plans.sales.sql import SALE_COLUMNS
from martwright.plans.sales.staging import SALES_STREAM, replay_sales_changes
from martwright.streaming.change_stream import ChangeStream, get_backlog
from martwright.streaming.replay import ChangeReplay
from martwright.tables.warehouse import Warehouse

# DuckDB reference query that tests compare the backlog report against.
BACKLOG_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stream}' AS stream_name, '{table}' AS source_table,
           coalesce(sum(n) FILTER (n > 0), 0)::BIGINT AS inserts, coalesce(-sum(n) FILTER (n < 0), 0)::BIGINT AS deletes
    FROM (SELECT sum(IF(change_action = 'INSERT', 1, -1)) AS n FROM {change_log} WHERE round_no > {offset} GROUP BY {columns})
    """
    for stream, table, change_log, offset, columns in [
        ("sales_stream", "sales_raw_staging", "sales_changes", 2, SALE_COLUMNS),
        ("hospital_stream", "appointment_raw", "appointment_changes", 1, RAW_COLUMNS),
    ]
)


def stream_backlog_report(
    spark: SparkSession,
    data_dir: str,
    sales_position: int = 2,
    hospital_position: int = 1,
) -> DataFrame:
    """Count the pending net inserts and deletes in each stream, given the last change set it consumed."""
    warehouse = Warehouse(spark)
    sales_stream = _create_stream_at_offset(
        replay_sales_changes(warehouse, data_dir), SALES_STREAM, sales_position
    )
    hospital_stream = _create_stream_at_offset(
        replay_appointment_changes(warehouse, data_dir),
        HOSPITAL_STREAM,
        hospital_position,
    )
    return get_backlog(spark, [sales_stream, hospital_stream])


def _create_stream_at_offset(
    replay: ChangeReplay, name: str, offset: int
) -> ChangeStream:
    replay.publish(through=offset)
    stream = ChangeStream.create(replay.log, name)
    replay.publish()
    return stream
