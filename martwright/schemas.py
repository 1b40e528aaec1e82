"""Schema definitions for the input tables and the tables that the jobs maintain."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields.

    File readers do not support varchar, so it is converted to a string with its maximum length in the field metadata.
    """
    fields = [field for schema in base_schemas for field in schema]
    for name, data_type in columns.items():
        if isinstance(data_type, VarcharType):
            fields.append(
                StructField(name, TEXT, metadata={"max_length": data_type.length})
            )
        else:
            fields.append(StructField(name, data_type))
    return StructType(fields)


def max_length(field: StructField) -> int | None:
    """Return a string column's maximum length in characters, or None if it is unbounded."""
    return field.metadata.get("max_length")


LINE_ITEM_SCHEMA = build_schema(
    ss_ticket_number=BIGINT,
    ss_sold_date_sk=BIGINT,
    ss_sold_time_sk=BIGINT,
    ss_item_sk=BIGINT,
    ss_customer_sk=BIGINT,
    ss_quantity=BIGINT,
    ss_sales_price=MONEY,
)
CUSTOMER_SCHEMA = build_schema(
    c_customer_sk=BIGINT, c_customer_id=TEXT, c_first_name=TEXT, c_last_name=TEXT
)
ITEM_SCHEMA = build_schema(
    i_item_sk=BIGINT, i_product_name=TEXT, i_category=TEXT, i_class=TEXT
)

SALE_SCHEMA = build_schema(
    id=BIGINT, product=TEXT, price=DOUBLE, amount=DOUBLE, store_id=BIGINT
)
STORE_SCHEMA = build_schema(store_id=BIGINT, location=TEXT, employees=BIGINT)
ENRICHED_SALE_SCHEMA = build_schema(SALE_SCHEMA, location=TEXT, employees=BIGINT)

# Column names keep the spelling used in the clinics' booking system export.
RAW_APPOINTMENT_SCHEMA = build_schema(
    patientid=VarcharType(50),
    appointmentid=BIGINT,
    gender=TEXT,
    scheduledday=TIMESTAMP,
    appointmentday=TIMESTAMP,
    age=BIGINT,
    neighbourhood=TEXT,
    scholarship=BIGINT,
    hipertension=BIGINT,
    diabetes=BIGINT,
    alcoholism=BIGINT,
    handcap=BIGINT,
    sms_received=BIGINT,
    no_show=TEXT,
)

CURATED_APPOINTMENT_SCHEMA = build_schema(
    patient_id=VarcharType(50),
    appointment_id=BIGINT,
    gender=TEXT,
    age=BIGINT,
    age_group=TEXT,
    scheduled_date=TIMESTAMP,
    appointment_date=DATE,
    waiting_days=BIGINT,
    neighborhood=TEXT,
    scholarship=TEXT,
    hypertension=TEXT,
    diabetes=TEXT,
    alcoholism=TEXT,
    handicap=TEXT,
    sms_received=TEXT,
    no_show_status=TEXT,
    attendance_status=TEXT,
)

# CDC metadata for each row image in an exported change log: sequence number, change set and action.
CHANGE_METADATA_SCHEMA = build_schema(
    change_seq=BIGINT, round_no=INT, change_action=TEXT
)

# Metadata for each row in an upsert feed: sequence number and the round that ingests it.
UPDATE_METADATA_SCHEMA = build_schema(update_seq=BIGINT, round_no=INT)

INPUT_SCHEMAS = {
    "store_sales": LINE_ITEM_SCHEMA,
    "retail_customer": CUSTOMER_SCHEMA,
    "retail_item": ITEM_SCHEMA,
    "date_dim": build_schema(d_date_sk=BIGINT, d_date=DATE),
    "ticket_loads": build_schema(ticket_number=BIGINT, loaded_at=TIMESTAMP),
    "customer_updates": build_schema(UPDATE_METADATA_SCHEMA, CUSTOMER_SCHEMA),
    "item_updates": build_schema(UPDATE_METADATA_SCHEMA, ITEM_SCHEMA),
    "sales_raw_staging": SALE_SCHEMA,
    "store_table": STORE_SCHEMA,
    "sales_changes": build_schema(CHANGE_METADATA_SCHEMA, SALE_SCHEMA),
    "store_updates": build_schema(UPDATE_METADATA_SCHEMA, STORE_SCHEMA),
    "appointment_raw": RAW_APPOINTMENT_SCHEMA,
    "appointment_changes": build_schema(CHANGE_METADATA_SCHEMA, RAW_APPOINTMENT_SCHEMA),
    "stage_files": build_schema(
        file_id=BIGINT, file_name=TEXT, wave=INT, modified_at=TIMESTAMP
    ),
    "stage_lines": build_schema(file_id=BIGINT, line_no=BIGINT, line_text=TEXT),
}
