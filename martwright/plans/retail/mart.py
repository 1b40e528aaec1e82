"""The sales mart: sales lines denormalized with the customer, date and item dimensions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from martwright.operators.joins import lookup_join, star_join
from martwright.schemas import INPUT_SCHEMAS, build_schema
from martwright.sources.inputs import read_inputs

MART_TABLE = "campaign_sales"
SOURCE_TABLES = ("store_sales", "retail_customer", "date_dim", "retail_item")

# Maps each mart column to its source column. Values are copied unchanged.
MART_COLUMNS = {
    "id": "ss_customer_sk",
    "customer_id": "c_customer_id",
    "first_name": "c_first_name",
    "last_name": "c_last_name",
    "item_id": "ss_item_sk",
    "sold_sk": "ss_sold_date_sk",
    "sold_time_sk": "ss_sold_time_sk",
    "quantity": "ss_quantity",
    "price": "ss_sales_price",
    "ticket_no": "ss_ticket_number",
    "date": "d_date",
    "product_name": "i_product_name",
    "category": "i_category",
    "product_class": "i_class",
}

_SOURCE_COLUMNS = build_schema(*(INPUT_SCHEMAS[name] for name in SOURCE_TABLES))
MART_SCHEMA = build_schema(
    **{name: _SOURCE_COLUMNS[source].dataType for name, source in MART_COLUMNS.items()}
)

# Maps each foreign key in the mart to the dimension key it references.
DIMENSION_KEYS = {"id": "c_customer_sk", "sold_sk": "d_date_sk", "item_id": "i_item_sk"}


def in_period(start_date: str, end_date: str) -> Column:
    """Build a predicate for mart rows in an inclusive date range, given as ISO strings such as '2000-10-15'."""
    return col("date").between(
        date.fromisoformat(start_date), date.fromisoformat(end_date)
    )


@dataclass(frozen=True)
class StarSchema:
    """The sales fact table and its three dimensions, using the mart's column names. Dimension keys are unique.

    The customer and item dimensions grow over time, so neither is assumed to be broadcastable: each join
    checks the size of the columns it needs and falls back to a shuffle join with hot keys salted.
    """

    till_lines: DataFrame
    customers: DataFrame
    dates: DataFrame
    items: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        source_dfs = read_inputs(spark, data_dir, *SOURCE_TABLES)
        return cls(*map(with_mart_names, source_dfs))

    def with_lines(self, sales_df: DataFrame) -> StarSchema:
        """Return a copy with the same dimensions and different sales lines, such as a micro-batch."""
        return replace(self, till_lines=with_mart_names(sales_df))

    def on_days(self, condition: Column) -> StarSchema:
        """Filter to the days whose `date` satisfies `condition`.

        The minimum and maximum date keys are looked up first, so that the fact table scan can skip
        data outside that range.
        """
        dates_df = self.dates.filter(condition)
        min_key, max_key = dates_df.agg(F.min("sold_sk"), F.max("sold_sk")).first()
        return replace(
            self,
            till_lines=self.till_lines.filter(col("sold_sk").between(min_key, max_key)),
            dates=dates_df,
        )

    def mart(self, *columns: str) -> DataFrame:
        """Return the given mart columns (all 14 by default) for each sales line that matches all three dimensions."""
        columns = columns or tuple(MART_COLUMNS)
        # Join customers before items, so that the join most likely to shuffle moves the narrowest rows.
        return self._joined(columns, "sold_sk", "id", "item_id").select(*columns)

    def summed(self, *columns: str) -> DataFrame:
        """Return `columns` with the total `price` and count of `lines`, grouped by customer key and `columns`.

        Intended for reports that need no item detail. Sales are pre-aggregated before the customer
        join, so that it processes one row per visit instead of one per line.
        """
        customers_df = self._dimension("id", columns)
        sales_df = self._joined(columns, "sold_sk", "item_id")
        aggregated_df = sales_df.groupBy(
            *[name for name in sales_df.columns if name in ("id", *columns)]
        ).agg(F.sum("price").alias("price"), count("*").alias("lines"))
        return lookup_join(
            aggregated_df, customers_df, ["id"], profile=self.till_lines
        ).select(*columns, "price", "lines")

    def join_losses(self) -> DataFrame:
        """Return line counts and price totals by the match status of each join key: 'ok', 'null' or 'unknown'."""
        state_columns = {
            "id": "customer_state",
            "sold_sk": "date_state",
            "item_id": "item_state",
        }
        lookups = {
            key: self._dimension(key, ()).withColumn(state_col, lit("ok"))
            for key, state_col in state_columns.items()
        }
        state_exprs = [
            f"coalesce({state_col}, nvl2({key}, 'unknown', 'null')) AS {state_col}"
            for key, state_col in state_columns.items()
        ]
        agg_exprs = count("*").alias("row_count"), F.sum("price").alias("total_price")
        return (
            star_join(self.till_lines, lookups, "left")
            .groupBy(*map(expr, state_exprs))
            .agg(*agg_exprs)
        )

    def _dimension(self, key: str, columns: Collection[str]) -> DataFrame:
        dimension_df = {
            "id": self.customers,
            "sold_sk": self.dates,
            "item_id": self.items,
        }[key]
        return dimension_df.select(
            *[name for name in dimension_df.columns if name in (key, *columns)]
        )

    def _joined(self, columns: Collection[str], *keys: str) -> DataFrame:
        return star_join(
            self.till_lines, {key: self._dimension(key, columns) for key in keys}
        )


def with_mart_names(source: DataFrame) -> DataFrame:
    rename_map = {
        column: name
        for name, column in [*MART_COLUMNS.items(), *DIMENSION_KEYS.items()]
    }
    return source.toDF(*[rename_map.get(column, column) for column in source.columns])
