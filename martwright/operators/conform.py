"""Conform DataFrames to a declared schema."""

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    length,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructField, StructType

from martwright.schemas import max_length


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to `schema` by position and cast them.

    An invalid cast, a fractional value in an integer column, or a string over its column's maximum
    length fails the job that reads it, regardless of the session's ANSI mode. As in SQL, a decimal
    column rounds to its scale and a date column drops the time of day.
    """
    _check_column_count(len(df.columns), schema)
    casts = {
        target.name: fit(col(target.name), target)
        for source, target in zip(df.schema, schema)
        if source.dataType != target.dataType or max_length(target)
    }
    renamed = df if df.columns == schema.names else df.toDF(*schema.names)
    return renamed.withColumns(casts) if casts else renamed


def fit(value: Column, field: StructField) -> Column:
    """Cast `value` to the type of `field`, failing the job on a type or length violation."""
    cast = value.try_cast(field.dataType)
    type_error = concat(
        lit(f"{field.name} is not a {field.dataType.simpleString()}: "),
        value.cast("string"),
    )
    checks = when(value.isNotNull() & cast.isNull(), raise_error(type_error))
    if isinstance(field.dataType, IntegralType):
        has_fraction = (value.try_cast("double") != cast) | (
            value.try_cast("decimal(38, 18)") % 1 != 0
        )
        checks = checks.when(has_fraction, raise_error(type_error))
    if limit := max_length(field):
        checks = checks.when(
            length(cast) > limit,
            raise_error(f"{field.name} is longer than {limit} characters"),
        )
    return checks.otherwise(cast)


def create_literal_df(
    spark: SparkSession, values: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from positional literals. Accepts strings for dates and integers for doubles."""
    if not values:
        return create_empty_df(spark, schema)

    def to_struct(row: Sequence) -> Column:
        _check_column_count(len(row), schema)
        # Pass datetimes as strings to avoid time zone conversion for TIMESTAMP_NTZ columns.
        literals = [
            lit(str(value) if isinstance(value, datetime) else value) for value in row
        ]
        return struct(
            *[
                fit(literal, field).alias(field.name)
                for literal, field in zip(literals, schema)
            ]
        )

    return spark.range(1, numPartitions=1).select(
        inline(array(*map(to_struct, values)))
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from rows that already have the right types, such as a listing or a job's control totals."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return create_local_df(spark, [], schema)


def _check_column_count(num_columns: int, schema: StructType) -> None:
    if num_columns != len(schema):
        raise ValueError(
            f"expected {len(schema)} values ({', '.join(schema.names)}), got {num_columns}"
        )
