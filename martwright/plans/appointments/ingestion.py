"""Jobs that ingest delivered CSV files into the appointment tables.

Files archived in `data_dir` are copied to the warehouse stage in waves (delivery batches). Rerunning a job
with the same `warehouse_dir` resumes it without data loss or duplicate loads.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from martwright.operators.conform import create_local_df
from martwright.operators.membership import prefilter_rows
from martwright.plans.appointments.curation import (
    DASHBOARD_VIEW,
    RAW_TABLE,
    AppointmentTables,
    ingest_bookings,
    publish_dashboard,
)
from martwright.schemas import BIGINT, INT, RAW_APPOINTMENT_SCHEMA, TEXT, build_schema
from martwright.sources.archive import STAGED_NAME_SQL, ArchiveStager, FileArchive
from martwright.sources.inputs import read_input
from martwright.sources.stage import ALL_FILES_PATTERN, Stage, parse_lines
from martwright.streaming.pipe import Pipe
from martwright.tables.loading import StageLoader, LoadAbortedError, OnError, copy_into
from martwright.tables.table import INITIAL_LOAD, Table
from martwright.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

HOSPITAL_PIPE = "hospital_pipe"
BULK_LOADED_WAVE = 1


def stage_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail raw schema validation, with the rejection reason. No data is loaded."""
    parsed_df = parse_lines(
        FileArchive.read(spark, data_dir).data_lines(), RAW_APPOINTMENT_SCHEMA
    )
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line_text"
    )


def stage_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that duplicate an earlier file under a different name, so their content would load twice."""
    return FileArchive.read(spark, data_dir).duplicate_files()


def stage_csv_read(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the well-formed lines of all staged files as 14 string columns, plus the source file ID."""
    stager = _create_deliveries(Warehouse(spark, warehouse_dir), data_dir)
    stager.land(*stager.waves)
    staged_df = stager.stage.read(RAW_APPOINTMENT_SCHEMA.names)
    return staged_df.select(
        ArchiveStager.file_id_of("stage_file").alias("file_id"),
        *RAW_APPOINTMENT_SCHEMA.names,
    )


def stage_error_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize errors for senders: the invalid line count and first invalid line per staged file and reason."""
    stager = _create_deliveries(Warehouse(spark, warehouse_dir), data_dir)
    stager.land(*stager.waves)
    grouped_errors = stager.stage.validate(RAW_APPOINTMENT_SCHEMA).groupBy(
        "stage_file", "reason"
    )
    summary_df = grouped_errors.agg(
        count("*").alias("bad_lines"), F.min("line_no").alias("first_line")
    )
    return stager.with_manifest(summary_df).select(
        "file_id", "file_name", "reason", "bad_lines", "first_line"
    )


def stage_file_inventory(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List each staged file's size, with its original name and modification time from the manifest."""
    stager = _create_deliveries(Warehouse(spark, warehouse_dir), data_dir)
    stager.land(*stager.waves)
    files_df = stager.with_manifest(stager.stage.listing())
    return files_df.select("file_id", "file_name", "size_bytes", "modified_at")


def appointments_copy_into(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bulk-load each wave into the raw table atomically.

    A final pass reruns the successful loads; the load history makes this idempotent.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    stager = _create_deliveries(warehouse, data_dir)
    raw_table = warehouse.table(RAW_TABLE, RAW_APPOINTMENT_SCHEMA)
    loaded_waves = [
        wave for wave in stager.waves if _bulk_load(raw_table, stager, wave)
    ]
    copy_into(raw_table, stager.stage, pattern=ArchiveStager.pattern(*loaded_waves))
    return raw_table.read()


def appointments_load_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append valid staged lines to the existing raw table and quarantine the invalid ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    raw_table = warehouse.table(RAW_TABLE, RAW_APPOINTMENT_SCHEMA)
    raw_table.overwrite(read_input(spark, data_dir, RAW_TABLE), INITIAL_LOAD)
    stager = _create_deliveries(warehouse, data_dir)
    stager.land(*stager.waves)
    copy_into(raw_table, stager.stage, OnError.SKIP_LINE)
    return raw_table.read()


def appointments_pipe_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the raw table's pipe after each wave and once at the end, skipping files with invalid lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    stager = _create_deliveries(warehouse, data_dir)
    raw_table = warehouse.table(RAW_TABLE, RAW_APPOINTMENT_SCHEMA)
    pipe = _create_hospital_pipe(warehouse, stager.stage)
    for wave in stager.waves:
        stager.land(wave)
        pipe.refresh()
    pipe.refresh()
    return raw_table.read()


def pipe_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's load state and counts after the last wave is staged but before it is loaded."""
    warehouse = Warehouse(spark)
    stager = _create_deliveries(warehouse, data_dir)
    pipe = _create_hospital_pipe(warehouse, stager.stage)
    for wave in stager.waves[:-1]:
        stager.land(wave)
        pipe.refresh()
    stager.land(*stager.waves[-1:])
    return stager.with_manifest(pipe.status()).select(
        "file_id", "file_name", "state", "rows_loaded", "bad_lines"
    )


def named_pipe_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate widening a persisted pipe from the first wave's subfolder to the whole stage without missing files.

    Reports each file's state after the pipe is created, refreshed, replaced and refreshed again. Every step looks
    up the pipe by name, as a later session would.
    """
    warehouse = Warehouse(spark)
    stager = _create_deliveries(
        warehouse, data_dir, path_sql=f"concat('wave', wave, '/', {STAGED_NAME_SQL})"
    )
    stager.land(*stager.waves)

    def open_pipe() -> Pipe:
        return Pipe.open(warehouse, HOSPITAL_PIPE)

    steps = {
        "created": lambda: _create_hospital_pipe(warehouse, stager.stage, "wave1/.*"),
        "refreshed": lambda: open_pipe().refresh(),
        "replaced": lambda: _create_hospital_pipe(warehouse, open_pipe().load.stage),
        "caught_up": lambda: open_pipe().refresh(),
    }
    status_dfs = []
    for phase, step in steps.items():
        step()
        status_dfs.append(open_pipe().stage_status().withColumn("phase", lit(phase)))
    report_df = stager.with_manifest(reduce(DataFrame.union, status_dfs))
    return report_df.select("phase", "file_id", "file_name", "state", "rows_loaded")


def stream_dedup_appointments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest appointments, deduplicating re-uploaded files and resent lines and recording each row's first wave.

    The target table serves as the deduplication state, so the state never expires and survives restarts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    stager = _create_deliveries(warehouse, data_dir)
    target = warehouse.table(
        "appointment_unique", build_schema(RAW_APPOINTMENT_SCHEMA, first_wave=INT)
    )

    def deduplicate(lines_df: DataFrame) -> DataFrame:
        batch_df = lines_df.select(
            *RAW_APPOINTMENT_SCHEMA.names,
            ArchiveStager.wave_of("stage_file").alias("wave"),
        )
        # Tag existing rows as wave 0 so they take precedence over any incoming duplicate.
        stored_df = prefilter_rows(target.read(), batch_df.drop("wave")).withColumn(
            "first_wave", lit(0)
        )
        deduped_df = (
            batch_df.union(stored_df)
            .groupBy(*RAW_APPOINTMENT_SCHEMA.names)
            .agg(F.min("wave").alias("first_wave"))
        )
        return deduped_df.filter("first_wave > 0")

    loader = StageLoader(
        target,
        stager.stage,
        OnError.SKIP_LINE,
        file_schema=RAW_APPOINTMENT_SCHEMA,
        to_rows=deduplicate,
    )
    pipe = Pipe(HOSPITAL_PIPE, loader)
    for wave in stager.waves:
        stager.land(wave)
        pipe.refresh()
    return target.read()


def appointments_continuous_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    view: str = DASHBOARD_VIEW,
) -> DataFrame:
    """Load each wave into the raw table and propagate it to the dashboard through the change stream."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = AppointmentTables.open(warehouse)
    tables.start_from(read_input(spark, data_dir, RAW_TABLE))
    tables.capture()
    stager = _create_deliveries(warehouse, data_dir)
    pipe = _create_hospital_pipe(warehouse, stager.stage)
    for wave in stager.waves:
        stager.land(wave)
        pipe.refresh()
        tables.catch_up()
    return publish_dashboard(warehouse, view)


def appointments_stage_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    view: str = DASHBOARD_VIEW,
) -> DataFrame:
    """Run the appointments pipeline end to end, from empty tables to the dashboard view.

    Bulk-loads and curates the first wave, starts change capture, ingests and appends the later bookings, then
    loads the later waves through the pipe. Those waves stay pending in the stream until the next incremental load.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = AppointmentTables.open(warehouse)
    stager = _create_deliveries(warehouse, data_dir)

    _bulk_load(tables.raw, stager, BULK_LOADED_WAVE)
    tables.refresh(INITIAL_LOAD)

    tables.capture()
    changes_df = read_input(spark, data_dir, "appointment_changes")
    bookings_batch = ingest_bookings(
        tables.raw, changes_df, lambda df: df.select(*RAW_APPOINTMENT_SCHEMA.names)
    )
    if not tables.final.has_applied(bookings_batch):
        tables.catch_up()
        tables.final.mark_applied(bookings_batch)

    later_waves = [wave for wave in stager.waves if wave > BULK_LOADED_WAVE]
    stager.land(*later_waves)
    _create_hospital_pipe(
        warehouse, stager.stage, ArchiveStager.pattern(*later_waves)
    ).refresh()
    return publish_dashboard(warehouse, view)


def appointments_reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a reset and full reload in a temporary warehouse, counting rows and files after each phase."""
    warehouse = Warehouse(spark)
    tables = AppointmentTables.open(warehouse)
    stager = _create_deliveries(warehouse, data_dir)

    def get_counts(phase: str) -> tuple:
        return (
            phase,
            tables.raw.read().count(),
            tables.final.read().count(),
            len(stager.stage.folder.files()),
        )

    tables.start_from(read_input(spark, data_dir, RAW_TABLE))
    tables.capture()
    stager.land(*stager.waves)
    initial_counts = get_counts("before")

    tables.reset()
    stager.withdraw_last()
    reset_counts = get_counts("reset")

    copy_into(tables.raw, stager.stage, OnError.SKIP_FILE)
    tables.refresh()
    schema = build_schema(
        phase=TEXT, raw_rows=BIGINT, final_rows=BIGINT, staged_files=BIGINT
    )
    return create_local_df(
        spark, [initial_counts, reset_counts, get_counts("reloaded")], schema
    )


def _create_deliveries(
    warehouse: Warehouse, data_dir: str, path_sql: str = STAGED_NAME_SQL
) -> ArchiveStager:
    stage = Stage(warehouse.spark, (warehouse.folder / "stage").path)
    return ArchiveStager(FileArchive.read(warehouse.spark, data_dir), stage, path_sql)


def _create_hospital_pipe(
    warehouse: Warehouse, stage: Stage, pattern: str = ALL_FILES_PATTERN
) -> Pipe:
    raw_table = warehouse.table(RAW_TABLE, RAW_APPOINTMENT_SCHEMA)
    return Pipe.create(
        warehouse,
        HOSPITAL_PIPE,
        StageLoader(raw_table, stage, OnError.SKIP_FILE, pattern),
    )


def _bulk_load(raw_table: Table, stager: ArchiveStager, wave: int) -> bool:
    """Stage and load one wave, returning whether it succeeded. An aborted load is logged and does not fail the job."""
    stager.land(wave)
    try:
        copy_into(raw_table, stager.stage, pattern=ArchiveStager.pattern(wave))
    except LoadAbortedError as error:
        logger.warning("wave %d was not loaded: %s", wave, error)
        return False
    return True
