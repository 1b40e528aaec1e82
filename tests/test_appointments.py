"""Tests for appointment curation and pipeline steps. All patient data is synthetic."""

from datetime import date, datetime

import pytest

from martwright.operators.conform import create_literal_df
from martwright.plans.appointments import final_table, ingestion, queries
from martwright.plans.appointments.curation import (
    FINAL_TABLE,
    AppointmentTables,
    curate,
)
from martwright.schemas import INPUT_SCHEMAS, RAW_APPOINTMENT_SCHEMA
from martwright.sources.inputs import read_input
from martwright.tables.loading import load_history
from tests.odd_tables import VALID_LINE, HEADER, write_tables
from tests.support import to_multiset, executed_plan

SAMPLE_APPOINTMENT = (
    "P1",
    1,
    "F",
    "2024-05-01 10:00:00",
    "2024-05-05",
    25,
    "NORTH",
    1,
    0,
    0,
    0,
    0,
    1,
    "YES",
)


def curate_column_values(spark, column: str, raw_column: str, values) -> list:
    index = RAW_APPOINTMENT_SCHEMA.names.index(raw_column)
    rows = [
        (*SAMPLE_APPOINTMENT[:index], value, *SAMPLE_APPOINTMENT[index + 1 :])
        for value in values
    ]
    return [
        row[column]
        for row in curate(
            create_literal_df(spark, rows, RAW_APPOINTMENT_SCHEMA)
        ).collect()
    ]


def test_curate_maps_appointment_to_seventeen_columns(spark):
    (row,) = curate(
        create_literal_df(spark, [SAMPLE_APPOINTMENT], RAW_APPOINTMENT_SCHEMA)
    ).collect()
    assert row[:9] == (
        "P1",
        1,
        "F",
        25,
        "Youth",
        datetime(2024, 5, 1, 10),
        date(2024, 5, 5),
        4,
        "NORTH",
    )
    assert row[9:] == ("Yes", "No", "No", "No", "No", "Yes", "YES", "Visited")


@pytest.mark.parametrize(
    ("column", "raw_column", "cases"),
    [
        (
            "age_group",
            "age",
            {
                -1: "Children",
                17: "Children",
                18: "Youth",
                30: "Youth",
                31: "Adults",
                59: "Adults",
            },
        ),
        ("age_group", "age", {60: "Senior Citizens", None: "Senior Citizens"}),
        (
            "hypertension",
            "hipertension",
            {1: "Yes", 0: "No", 2: "No", -1: "No", None: "No"},
        ),
        ("handicap", "handcap", {1: "Yes", 4: "Yes", 0: "No", -1: "No", None: "No"}),
        (
            "attendance_status",
            "no_show",
            {"Yes": "Missed", "YES": "Visited", "Yes ": "Visited", None: "Visited"},
        ),
        (
            "waiting_days",
            "scheduledday",
            {"2024-05-05 18:00:00": 0, "2024-05-04 23:59:00": 1},
        ),
        ("waiting_days", "scheduledday", {"2024-05-06": -1, None: None}),
    ],
)
def test_curate_handles_boundary_values(spark, column, raw_column, cases):
    assert curate_column_values(spark, column, raw_column, cases) == list(
        cases.values()
    )


def test_incremental_load_of_inserts_matches_full_refresh(spark, odd_data, warehouse):
    tables = AppointmentTables.open(warehouse)
    tables.start_from(read_input(spark, odd_data, "appointment_raw"))
    stream = tables.capture()
    tables.raw.insert_values([SAMPLE_APPOINTMENT, SAMPLE_APPOINTMENT])
    tables.catch_up()
    incremental_df = tables.final.read()
    assert stream.peek().isEmpty()
    assert tables.refresh() == "Data Loaded Successfully"
    assert (incremental_df.schema, to_multiset(incremental_df)) == (
        tables.final.read().schema,
        to_multiset(tables.final.read()),
    )


@pytest.mark.parametrize(
    ("last_line", "bulk_rows"), [(VALID_LINE, 2), ("a broken line", 0)]
)
def test_later_waves_load_into_raw_and_stay_pending_after_rerun(
    spark, tmp_path, warehouse, last_line, bulk_rows
):
    files = [
        (file_id, f"{file_id}.csv", wave, datetime(2024, 1, 1))
        for file_id, wave in [(1, 1), (2, 1), (3, 2)]
    ]
    lines = [(file_id, 1, HEADER) for file_id in (1, 2, 3)] + [
        (1, 2, VALID_LINE),
        (2, 2, last_line),
        (3, 2, VALID_LINE),
    ]
    data_dir = write_tables(tmp_path, {"stage_files": files, "stage_lines": lines})
    for _ in range(2):
        assert (
            ingestion.appointments_stage_to_dashboard(
                spark, data_dir, warehouse.folder.path
            ).count()
            == bulk_rows
        )
    tables = AppointmentTables.open(warehouse)
    assert (
        tables.raw.read().count() == load_history(tables.raw).count() == bulk_rows + 1
    )
    assert tables.capture().peek().count() == 1


def test_changes_with_null_id_are_quarantined_in_side_table(spark, odd_data, warehouse):
    final_table.appointments_stream_upsert(spark, odd_data, warehouse.folder.path)
    quarantined_df = warehouse.table(FINAL_TABLE).side_table(
        final_table.CHANGES_WITHOUT_ID, INPUT_SCHEMAS["appointment_changes"]
    )
    expected = to_multiset(
        read_input(spark, odd_data, "appointment_changes").filter(
            "appointmentid IS NULL"
        )
    )
    assert expected and to_multiset(quarantined_df) == expected


def test_preview_returns_ten_curated_rows_without_shuffle(spark, odd_data):
    preview_df = queries.dashboard_preview(spark, odd_data)
    assert "Exchange" not in executed_plan(preview_df)
    assert to_multiset(preview_df).total() == 10
    assert to_multiset(preview_df) <= to_multiset(
        curate(read_input(spark, odd_data, "appointment_raw"))
    )
