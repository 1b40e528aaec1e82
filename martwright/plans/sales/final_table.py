"""Jobs that build the enriched final sales table and incrementally apply staging changes to it.

Each job stores its tables and stream offset in `warehouse_dir`, or in a new scratch directory if none is
given. Restarted on the same directory, a job resumes without losing or duplicating data, and picks up
late-arriving changes that were written after their round was consumed.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.operators import merge
from martwright.operators.changes import ACTION, inserted, net_changes
from martwright.plans.sales.enrichment import enrich_sales
from martwright.plans.sales.staging import SALES_STREAM, replay_sales_changes
from martwright.schemas import (
    ENRICHED_SALE_SCHEMA,
    INT,
    SALE_SCHEMA,
    TEXT,
    build_schema,
)
from martwright.sources.inputs import read_input
from martwright.streaming.replay import Consumer, RowFilter
from martwright.tables.edits import (
    AMBIGUOUS_MERGE_ROWS,
    MergeConflictError,
    apply_changes_to,
    merge_into,
)
from martwright.tables.intake import IngestionTracker
from martwright.tables.layout import sort_by_keys
from martwright.tables.table import INITIAL_LOAD, Batch, Table
from martwright.tables.warehouse import Warehouse

FINAL_TABLE = "sales_final_table"
MERGE_KEYS = ("id",)

# The full cycle appends changes up to and including this round and merges the later ones.
LAST_APPENDED_ROUND = 2

# Every catch-up merge logs the outcome of each source row to a side table of the final table.
CATCH_UP = "catch_up"
CATCH_UP_LOG = build_schema(ENRICHED_SALE_SCHEMA, merge_outcome=TEXT, merge_no=INT)

ApplyChanges = Callable[[Table, DataFrame, Batch], None]


def append_images(final: Table, changes: DataFrame, batch: Batch) -> None:
    """Append every row image regardless of action. Only correct for inserts: an update would add two rows."""
    final.append(changes.drop(ACTION), batch)


def merge_images(final: Table, changes: DataFrame, batch: Batch) -> None:
    """Upsert post-images by sale id, quarantining rows that conflict on an id. Deletes are not applied."""
    merge_into(final, inserted(changes), MERGE_KEYS, batch=batch)


def init_final_table(
    warehouse: Warehouse,
    data_dir: str,
    keys: Sequence[str] = MERGE_KEYS,
    row_filter: RowFilter = lambda df: df,
) -> Table:
    """Return the final table, loading it from staging unless an earlier run has already done so.

    Rows are sorted by `keys`, so that changes to a narrow key range rewrite few files.
    """
    final = warehouse.table(FINAL_TABLE, ENRICHED_SALE_SCHEMA)
    enriched = row_filter(_read_enriched_staging(warehouse.spark, data_dir))
    final.overwrite(sort_by_keys(enriched, keys) if keys else enriched, INITIAL_LOAD)
    return final


def sales_final_initial_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create or replace the final table from staged sales enriched with store location and headcount."""
    return (
        Warehouse(spark, warehouse_dir)
        .create_table_as(FINAL_TABLE, _read_enriched_staging(spark, data_dir))
        .read()
    )


def sales_stream_append(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each change set's net changes, including pre-images, to the final table."""
    return _replay_staging_changes(
        Warehouse(spark, warehouse_dir), data_dir, lambda _: append_images, keys=()
    ).read()


def sales_stream_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each change set's post-images into the final table by sale id."""
    return _replay_staging_changes(
        Warehouse(spark, warehouse_dir), data_dir, lambda _: merge_images
    ).read()


def sales_merge_set_aside(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge pending changes into the final table and return the quarantined source rows for manual review."""
    final = _replay_staging_changes(
        Warehouse(spark, warehouse_dir), data_dir, lambda _: merge_images
    )
    return final.side_table(AMBIGUOUS_MERGE_ROWS, ENRICHED_SALE_SCHEMA)


def sales_mirror_with_deletes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply all changes, including deletes, so that the final table matches a full rebuild from staging."""
    apply_all_changes = partial(apply_changes_to, keys=MERGE_KEYS)
    return _replay_staging_changes(
        Warehouse(spark, warehouse_dir), data_dir, lambda _: apply_all_changes
    ).read()


def sales_change_cycle(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the full sales job: build the final table, append the first two change sets and merge the rest."""

    def append_then_merge(round_no: int) -> ApplyChanges:
        return append_images if round_no <= LAST_APPENDED_ROUND else merge_images

    return _replay_staging_changes(
        Warehouse(spark, warehouse_dir), data_dir, append_then_merge
    ).read()


def sales_merge_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all pending changes in a single merge and return each final table row with its `merge_outcome`.

    If nothing is pending, the outcomes are those of the latest merge.
    """
    final = init_final_table(Warehouse(spark, warehouse_dir), data_dir)
    _PendingChanges(final, data_dir).merge(strict=False)
    latest_outcomes = final.side_table(CATCH_UP, CATCH_UP_LOG).filter(
        col("merge_no") == final.last_applied(CATCH_UP)
    )
    return merge.with_merge_outcomes(
        final.read(), latest_outcomes.drop("merge_no"), MERGE_KEYS
    )


def sales_merge_conflicts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Attempt a strict merge of all pending changes and return the conflicting ids. Any conflict aborts the merge."""
    final = init_final_table(Warehouse(spark, warehouse_dir), data_dir)
    pending_changes = _PendingChanges(final, data_dir)
    conflicts = merge.summarize_conflicts(
        final.read(), pending_changes.source, MERGE_KEYS
    )
    with suppress(MergeConflictError):
        pending_changes.merge(strict=True)
    return conflicts


class _PendingChanges:
    """Exported changes not yet applied to the final table, reduced to a single set of net changes."""

    def __init__(self, final: Table, data_dir: str):
        self.final = final
        self.intake = IngestionTracker(final, "sales_changes", "change_seq")
        self.pending = self.intake.pending(
            read_input(final.spark, data_dir, "sales_changes")
        )
        post_images = inserted(
            net_changes(self.pending.select(*SALE_SCHEMA.names, ACTION))
        )
        self.source = enrich_sales(
            post_images, read_input(final.spark, data_dir, "store_table")
        )

    def merge(self, strict: bool) -> None:
        batch = Batch(CATCH_UP, self.final.version)

        def build_side_tables(
            source: DataFrame, matches: DataFrame
        ) -> dict[str, DataFrame]:
            outcomes = merge.classify_source_rows(
                source, MERGE_KEYS, matches
            ).withColumn("merge_no", lit(batch.number))
            return {CATCH_UP: outcomes} | self.intake.receipt(self.pending)

        if not self.pending.isEmpty():
            merge_into(
                self.final,
                self.source,
                MERGE_KEYS,
                strict,
                batch,
                beside=build_side_tables,
            )


def _read_enriched_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_sales(
        read_input(spark, data_dir, "sales_raw_staging"),
        read_input(spark, data_dir, "store_table"),
    )


def _replay_staging_changes(
    warehouse: Warehouse,
    data_dir: str,
    get_apply_fn: Callable[[int], ApplyChanges],
    keys: Sequence[str] = MERGE_KEYS,
) -> Table:
    def create_consumer(target: Warehouse, row_filter: RowFilter) -> Consumer:
        table = init_final_table(target, data_dir, keys, row_filter)

        def enrich_and_apply(changes: DataFrame, round_no: int, batch: Batch) -> None:
            get_apply_fn(round_no)(
                table,
                enrich_sales(
                    changes, read_input(target.spark, data_dir, "store_table")
                ),
                batch,
            )

        return Consumer([table], enrich_and_apply)

    (final,) = replay_sales_changes(warehouse, data_dir).follow(
        SALES_STREAM, create_consumer, "id"
    )
    return final
