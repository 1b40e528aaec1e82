"""Tests for the audit reports against hand-computed expected results."""

from datetime import date, datetime

import pytest

from martwright.plans.appointments.ingestion import stage_error_summary
from martwright.plans.retail import queries
from martwright.plans.sales.final_table import sales_merge_set_aside
from tests.odd_tables import VALID_LINE, HEADER, make_csv_line, write_tables
from tests.support import to_multiset


def test_merge_quarantines_only_conflicting_rows_for_existing_id(spark, tmp_path):
    changes = [
        (seq, 1, "INSERT", sale_id, f"offer {seq}", 1.0, 1.0, 1)
        for seq, sale_id in enumerate([1, 1, 2, 2])
    ]
    tables = {
        "store_table": [(1, "Oak", 3)],
        "sales_raw_staging": [(1, "fig", 1.0, 1.0, 1)],
        "sales_changes": changes,
    }
    quarantined_df = sales_merge_set_aside(spark, write_tables(tmp_path, tables))
    assert to_multiset(quarantined_df.select("id", "product")) == to_multiset(
        [(1, "offer 0"), (1, "offer 1")]
    )


def test_error_summary_reports_count_and_first_line_per_reason(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        HEADER,
        VALID_LINE,
        make_csv_line(age="old"),
        "",
        "too,few",
        make_csv_line(age="1.5"),
    ]
    tables = {
        "stage_files": [(7, "may.csv", 1, datetime(2024, 5, 1))],
        "stage_lines": [(7, 10 * index, line) for index, line in enumerate(lines)],
    }
    summary_df = stage_error_summary(spark, write_tables(tmp_path, tables))
    assert to_multiset(summary_df) == to_multiset(
        [(7, "may.csv", "number", 2, 3), (7, "may.csv", "shape", 1, 5)]
    )
