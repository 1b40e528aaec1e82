"""The storage root for a job's tables and checkpoints."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.locations import Location, new_scratch_folder
from martwright.session import run_concurrently
from martwright.tables.table import Table


class Warehouse:
    """Stores a job's tables and checkpoints. A job restarted with the same `path` resumes where it stopped.

    If no path is given, a new scratch folder under `spark.checkpoint.dir` is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.is_scratch = not path
        self.folder = Location(spark, path or new_scratch_folder(spark).path)
        self._tables = self.folder / "tables"

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> Table:
        """Open a table, or create an empty one with `schema`. An existing table must match `schema`, if given."""
        table = Table(self._tables / name, schema, partition_by)
        if schema is not None and schema.simpleString() != table.schema.simpleString():
            raise ValueError(
                f"{name} exists with other columns: {table.schema.simpleString()}"
            )
        return table

    def tables(self) -> list[Table]:
        return [self.table(name) for name in self._tables.names()]

    def create_table_as(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Table:
        """Create or replace a table from a query result. Later changes to the query's sources are not reflected."""
        table = Table(self._tables / name, df.schema)
        table.recreate(df, partition_by)
        return table

    def create_tables_as(self, **queries: DataFrame) -> dict[str, Table]:
        """Create or replace several independent tables concurrently."""
        writes = [
            partial(self.create_table_as, name, df) for name, df in queries.items()
        ]
        return dict(zip(queries, run_concurrently(self.spark, *writes)))

    def checkpoint(self, name: str) -> Location:
        """Return the checkpoint location for the streaming query `name`."""
        return self.folder / "checkpoints" / name
