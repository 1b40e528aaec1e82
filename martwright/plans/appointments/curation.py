"""Transform raw appointments into the curated table that the dashboard reads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from martwright.functions.dates import days_between
from martwright.functions.recode import age_group, attendance_status, yes_no
from martwright.operators.changes import inserted
from martwright.schemas import CURATED_APPOINTMENT_SCHEMA, RAW_APPOINTMENT_SCHEMA
from martwright.streaming.change_stream import ChangeStream
from martwright.tables.intake import IngestionTracker
from martwright.tables.table import INITIAL_LOAD, Batch, Table
from martwright.tables.warehouse import Warehouse

RAW_TABLE = "appointment_raw"
FINAL_TABLE = "appointment_final"
HOSPITAL_STREAM = "hospital_stream"
DASHBOARD_VIEW = "appointment_dashboard"
BOOKINGS = "entered_bookings"

# Pass-through columns, mapped from curated name to raw name.
COLUMN_MAPPING = {
    "patient_id": "patientid",
    "appointment_id": "appointmentid",
    "gender": "gender",
    "age": "age",
    "scheduled_date": "scheduledday",
    "neighborhood": "neighbourhood",
    "no_show_status": "no_show",
}

# Yes/No columns that are Yes only when the raw flag is exactly 1. Handicap is excluded because it is a count.
FLAG_COLUMN_MAPPING = {
    "scholarship": "scholarship",
    "hypertension": "hipertension",
    "diabetes": "diabetes",
    "alcoholism": "alcoholism",
    "sms_received": "sms_received",
}


def curate(raw: DataFrame, *also: str) -> DataFrame:
    """Transform raw rows into the 17 curated columns, followed by the pass-through columns named in `also`.

    Full and incremental loads share this single projection so that their output stays consistent.
    """
    columns = {name: col(source) for name, source in COLUMN_MAPPING.items()}
    columns |= {
        name: yes_no(col(source) == 1) for name, source in FLAG_COLUMN_MAPPING.items()
    }
    columns |= {
        "age_group": age_group(col("age")),
        "appointment_date": to_date("appointmentday"),
        "waiting_days": days_between("scheduledday", "appointmentday"),
        "handicap": yes_no(col("handcap") >= 1),
        "attendance_status": attendance_status(col("no_show")),
    }
    return raw.select(
        *[columns[name].alias(name) for name in CURATED_APPOINTMENT_SCHEMA.names], *also
    )


def full_refresh(final: Table, raw: DataFrame, batch: Batch | None = None) -> str:
    """Curate all raw rows, overwrite the final table and return a status. A failure leaves the table unchanged."""
    if final.has_applied(batch):
        return "Data Already Loaded"
    final.overwrite(curate(raw), batch)
    return "Data Loaded Successfully"


def append_inserts(final: Table, changes_df: DataFrame, batch: Batch) -> None:
    """Curate and append the INSERT records. Cancelled bookings remain, and updated bookings get a second row."""
    final.append(curate(inserted(changes_df)), batch)


def ingest_bookings(
    table: Table, changes_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> Batch:
    """Append the exported INSERT records that `table` has not ingested yet, and return the latest batch."""
    tracker = IngestionTracker(table, "appointment_changes", "change_seq")
    pending_df = tracker.pending(changes_df)
    if not pending_df.isEmpty():
        table.write(
            transform(inserted(pending_df)),
            beside=tracker.receipt(pending_df),
            batch=Batch(BOOKINGS, table.version),
        )
    return Batch(BOOKINGS, table.last_applied(BOOKINGS) or 0)


def publish_dashboard(warehouse: Warehouse, view: str = DASHBOARD_VIEW) -> DataFrame:
    """Register the dashboard view over the final table in the catalog and return it as a DataFrame.

    A scratch warehouse uses a session-scoped temporary view, so a trial run cannot replace the production view.
    """
    warehouse.table(FINAL_TABLE).publish_view(view, temporary=warehouse.is_scratch)
    return warehouse.spark.table(view)


@dataclass(frozen=True)
class AppointmentTables:
    """The raw table and the curated final table derived from it."""

    raw: Table
    final: Table

    @classmethod
    def open(cls, warehouse: Warehouse) -> AppointmentTables:
        return cls(
            warehouse.table(RAW_TABLE, RAW_APPOINTMENT_SCHEMA),
            warehouse.table(FINAL_TABLE, CURATED_APPOINTMENT_SCHEMA),
        )

    def start_from(self, raw_df: DataFrame) -> None:
        """Run the initial load of both tables, unless a previous run has already done so."""
        self.raw.overwrite(raw_df, INITIAL_LOAD)
        self.refresh(INITIAL_LOAD)

    def refresh(self, batch: Batch | None = None) -> str:
        return full_refresh(self.final, self.raw.read(), batch)

    def capture(self) -> ChangeStream:
        """Return the raw table's change stream. The first call starts change data capture (CDC)."""
        return ChangeStream.resume(self.raw.changes, HOSPITAL_STREAM)

    def catch_up(self) -> None:
        """Append to the final table the raw rows inserted since CDC started or the stream was last consumed."""
        self.capture().consume(
            lambda changes_df, batch: append_inserts(self.final, changes_df, batch)
        )

    def reset(self) -> None:
        """Drop the streams and their pending changes, then truncate both tables so jobs start from a clean state."""
        for stream in ChangeStream.all_on(self.raw.changes):
            stream.drop()
        self.raw.truncate()
        self.final.truncate()
