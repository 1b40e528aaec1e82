"""Ingest each row of an append-only input exactly once, including late-arriving rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.operators.joins import lookup_join
from martwright.schemas import BIGINT, build_schema
from martwright.tables.table import Table


@dataclass(frozen=True)
class IngestionTracker:
    """Tracks the rows of input `name` ingested into `table` by storing their unique integer `key` in a side table.

    A high-water mark would need less state, but would skip rows that arrive out of order.
    """

    table: Table
    name: str
    key: str

    def taken(self) -> DataFrame:
        return self.table.side_table(
            f"taken_{self.name}", build_schema(**{self.key: BIGINT})
        )

    def pending(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that have not been ingested yet."""
        return lookup_join(df, self.taken(), [self.key], "left_anti")

    def applied(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that have already been ingested."""
        return lookup_join(df, self.taken(), [self.key], "left_semi")

    def receipt(self, df: DataFrame) -> dict[str, DataFrame]:
        """Return the keys to mark as ingested. Pass as `beside` when writing `df` so both commit atomically."""
        return {f"taken_{self.name}": df.select(self.key)}


def list_rounds(df: DataFrame) -> list[int]:
    """Return the distinct `round_no` values in ascending order, one per consumer run."""
    return sorted(
        round_no for (round_no,) in df.select("round_no").distinct().collect()
    )
