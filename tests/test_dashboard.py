from martwright.plans.appointments.curation import DASHBOARD_VIEW, AppointmentTables
from martwright.plans.appointments.final_table import appointments_dashboard_view
from martwright.plans.appointments.ingestion import appointments_stage_to_dashboard
from martwright.tables.table import INITIAL_LOAD
from martwright.tables.warehouse import Warehouse
from tests.support import to_multiset, create_isolated_session


def test_rerun_after_reset_rebuilds_same_dashboard(spark, odd_data, warehouse):
    session = create_isolated_session(spark)
    tables = AppointmentTables.open(warehouse)
    initial_rows = to_multiset(
        appointments_stage_to_dashboard(session, odd_data, warehouse.folder.path)
    )
    raw_rows = to_multiset(tables.raw.read())
    assert tables.refresh(INITIAL_LOAD) == "Data Already Loaded"
    tables.reset()
    assert session.table(DASHBOARD_VIEW).isEmpty()
    assert (
        to_multiset(
            appointments_stage_to_dashboard(session, odd_data, warehouse.folder.path)
        )
        == initial_rows
    )
    assert to_multiset(tables.raw.read()) == raw_rows


def test_view_reflects_cross_session_writes_and_survives_dry_run(
    spark, odd_data, empty_data, warehouse
):
    session = create_isolated_session(spark)
    other_session = spark.newSession()
    initial_rows = to_multiset(
        appointments_dashboard_view(session, odd_data, warehouse.folder.path)
    )
    other_session.catalog.setCurrentDatabase(session.catalog.currentDatabase())
    assert appointments_dashboard_view(other_session, empty_data).isEmpty()
    assert to_multiset(session.table(DASHBOARD_VIEW)) == initial_rows
    final_table = AppointmentTables.open(
        Warehouse(other_session, warehouse.folder.path)
    ).final
    final_table.append(final_table.read())
    assert to_multiset(session.table(DASHBOARD_VIEW)) == initial_rows + initial_rows
