"""Tests for stages, bulk loads and pipes. All file contents, including malformed ones, are synthetic."""

import gzip
import os
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest

from martwright.plans import stages
from martwright.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    MONEY,
    RAW_APPOINTMENT_SCHEMA,
    TEXT,
    build_schema,
)
from martwright.sources.archive import ArchiveStager, FileArchive
from martwright.sources.stage import CsvFormat, Stage, parse_lines
from martwright.streaming.pipe import Pipe
from martwright.tables.loading import (
    StageLoader,
    LoadAbortedError,
    OnError,
    copy_into,
    load_history,
    quarantine,
)
from tests.odd_tables import BAD_LINES, MAX_BIGINT, VALID_LINES, make_edge_case_tables
from tests.support import to_multiset, settings

FRUIT_SCHEMA = build_schema(id=BIGINT, name=TEXT)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "the stage"


@pytest.fixture
def stage(spark, folder):
    return Stage(spark, folder)


@pytest.fixture
def table(warehouse):
    return warehouse.table("fruit", FRUIT_SCHEMA)


def test_invalid_lines_report_first_matching_rejection_reason(spark):
    cases = [(line, None) for line in VALID_LINES] + [
        (line, reason) for reason, lines in BAD_LINES.items() for line in lines
    ]
    parsed_df = parse_lines(
        spark.createDataFrame(cases, "line_text string, expected string"),
        RAW_APPOINTMENT_SCHEMA,
    )
    assert to_multiset(parsed_df.select("line_text", "reason")) == to_multiset(cases)


def test_loads_custom_csv_format_with_mixed_types(spark, folder, warehouse):
    stage = Stage(spark, folder, CsvFormat(delimiter="|", header_lines=0))
    (folder / "a.csv").write_bytes(b'1.5e1|-.25|2024-02-29|"a|""b"""\r\n|||a,b')
    table = warehouse.table(
        "typed", build_schema(amount=DOUBLE, price=MONEY, day=DATE, note=TEXT)
    )
    copy_into(table, stage)
    assert to_multiset(table.read()) == to_multiset(
        [
            (15.0, Decimal("-0.25"), date(2024, 2, 29), 'a|"b"'),
            (None, None, None, "a,b"),
        ]
    )


def test_line_numbers_and_headers_are_correct_across_file_splits(spark, folder, stage):
    lines = [
        "header" if line_no == 1 else "bad" if line_no % 97 == 0 else f"{line_no},fig"
        for line_no in range(1, 2000)
    ]
    (folder / "large.csv").write_text("\n".join(lines))
    (folder / "small.csv").write_text("\nbad\n\nbad\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert stage.lines().select("split_start").distinct().count() > 10
        errors_df = stage.validate(FRUIT_SCHEMA).select("stage_file", "line_no")
    assert to_multiset(errors_df) == to_multiset(
        [("large.csv", n) for n in range(97, 2000, 97)]
        + [("small.csv", 2), ("small.csv", 4)]
    )


def test_aborted_load_reports_line_writes_nothing_and_can_be_retried(
    folder, stage, table
):
    (folder / "good.csv").write_text("id,name\n1,fig\n")
    (folder / "worse.csv").write_text("id,name\n2,pear\nthree,plum\n")
    with pytest.raises(LoadAbortedError, match="bad number in line 3 of worse.csv"):
        copy_into(table, stage)
    assert table.read().isEmpty() and load_history(table).isEmpty()
    (folder / "worse.csv").write_text("id,name\n2,pear\n3,plum\n")
    copy_into(table, stage)
    assert to_multiset(table.read()) == to_multiset(
        [(1, "fig"), (2, "pear"), (3, "plum")]
    )


def test_bad_lines_are_quarantined_once(folder, stage, table):
    (folder / "a.csv").write_text("name,id\n1,fig\n1,fig\nfig\n")
    for _ in range(2):
        copy_into(table, stage, OnError.SKIP_LINE)
    assert to_multiset(table.read()) == {(1, "fig"): 2}
    assert quarantine(table).collect() == [
        ("a.csv", 4, "shape", "fig", stage.folder.uri)
    ]
    assert load_history(table).collect() == [
        ("a.csv", "loaded", 2, 1, stage.folder.uri)
    ]


def test_bulk_load_does_not_open_already_loaded_files(folder, stage, table):
    (folder / "a b.csv.gz").write_bytes(gzip.compress(b"id,name\n1,fig\n"))
    copy_into(table, stage)
    (folder / "a b.csv.gz").write_bytes(b"no longer readable")
    (folder / "c.csv").write_text("id,name\n2,pear\n")
    copy_into(table, stage)
    assert to_multiset(table.read()) == to_multiset([(1, "fig"), (2, "pear")])


def test_special_character_filenames_and_compressed_files_load_once(
    folder, stage, table
):
    for name in ("a b+c%20.csv", "[x]{y}*.csv", "part=1.csv"):
        (folder / name).write_text("id,name\n1,fig\n")
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b"id,name\n1,fig\n"))
    copy_into(table, stage)
    copy_into(table, stage)
    Pipe("pipe", StageLoader(table, stage)).refresh()
    assert to_multiset(table.read()) == {(1, "fig"): 4}


def test_pipe_loads_only_on_refresh_and_reports_status_per_file(folder, stage, table):
    pipe = Pipe(
        "pipe", StageLoader(table, stage, OnError.SKIP_FILE, pattern=r".*\.csv")
    )
    (folder / "first.csv").write_text("id,name\n1,fig\n")
    pipe.refresh()
    contents = {
        "old.csv": "h\n2,pear\n",
        "bad.csv": "h\n3,plum\nx\ny\n",
        "header.csv": "h\n",
        "zero.csv": "",
    }
    for name, text in (contents | {"notes.txt": "h\n9,note\n"}).items():
        (folder / name).write_text(text)
    os.utime(folder / "old.csv", (1000, 1000))
    pipe.refresh()
    version = table.version
    pipe.refresh()
    (folder / "new.csv").write_text("h\n4,kiwi\n")
    assert table.version == version
    assert to_multiset(table.read()) == to_multiset([(1, "fig"), (2, "pear")])
    assert sorted(
        pipe.status()
        .select("stage_file", "state", "rows_loaded", "bad_lines")
        .collect()
    ) == [
        ("bad.csv", "failed", 0, 2),
        ("first.csv", "loaded", 1, 0),
        ("header.csv", "loaded", 0, 0),
        ("new.csv", "pending", 0, None),
        ("old.csv", "loaded", 1, 0),
        ("zero.csv", "loaded", 0, 0),
    ]


@pytest.mark.parametrize("through_pipe", [False, True])
def test_same_filename_loads_once_per_stage_and_subfolder(
    spark, tmp_path, table, through_pipe
):
    for row_id, path in enumerate(
        ["north/a.csv", "north/2024 Q1/a.csv", "north/day=3/x/a.csv", "south/a.csv"]
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(f"id,name\n{row_id},fig\n")
    for stage_path in (
        tmp_path / "north",
        tmp_path / "south",
        f"file://{tmp_path}/north/",
    ):
        loader = StageLoader(table, Stage(spark, stage_path))
        Pipe("pipe", loader).refresh() if through_pipe else loader.run()
    assert to_multiset(table.read()) == to_multiset(
        (row_id, "fig") for row_id in range(4)
    )
    assert sorted(row.stage_file for row in loader.status().collect()) == [
        "2024 Q1/a.csv",
        "a.csv",
        "day=3/x/a.csv",
    ]


def test_skips_multiple_header_lines_across_splits(spark, folder, table):
    stage = Stage(spark, folder, CsvFormat(header_lines=3))
    (folder / "a.csv").write_text("a rather long title line\n\n7,seven\n1,fig\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        copy_into(table, stage)
    assert table.read().collect() == [(1, "fig")]


def test_bulk_load_lists_stage_once(folder, stage, table, monkeypatch):
    (folder / "a.csv").write_text("id,name\n1,fig\n")
    monkeypatch.setattr(stage, "files", Mock(wraps=stage.files))
    copy_into(table, stage)
    assert stage.files.call_count == 1


def test_widening_stored_pipe_pattern_in_new_session_loads_excluded_files(
    spark, warehouse, folder, stage, table
):
    def run_and_get_states(command, **options):
        status_df = command(
            spark.newSession(), warehouse.folder.path, "fruit_pipe", **options
        )
        return [row.state for row in status_df.orderBy("stage_file").collect()]

    (folder / "a.csv").write_text("1;fig\n")
    (folder / "b.txt").write_text("2;pear\n")
    definition = {
        "stage_dir": str(folder),
        "table": "fruit",
        "delimiter": ";",
        "header_lines": 0,
    }
    with pytest.raises(LookupError):
        run_and_get_states(stages.pipe_refresh)
    assert run_and_get_states(stages.pipe_create, **definition, pattern=".*csv") == [
        "pending",
        "excluded",
    ]
    assert run_and_get_states(stages.pipe_refresh) == ["loaded", "excluded"]
    assert (
        run_and_get_states(stages.pipe_create, **definition)
        == run_and_get_states(stages.pipe_status)
        == ["loaded", "pending"]
    )
    assert run_and_get_states(stages.pipe_refresh) == ["loaded", "loaded"]
    assert to_multiset(table.read()) == to_multiset([(1, "fig"), (2, "pear")])


def test_files_are_reloaded_after_truncate(folder, stage, table):
    (folder / "a.csv").write_text("id,name\n1,fig\n")
    pipe = Pipe("pipe", StageLoader(table, stage))
    for load in (pipe.refresh, pipe.refresh, pipe.load.run):
        table.truncate()
        load()
        assert table.read().collect() == [(1, "fig")]


def test_staging_archived_files_preserves_bytes_and_modification_times(
    spark, odd_data, folder, stage
):
    stager = ArchiveStager(FileArchive.read(spark, odd_data), stage)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stager.land(*stager.waves)
    tables = make_edge_case_tables()
    files_by_name = {row.stage_file: row for row in stage.listing().collect()}
    assert len(files_by_name) == len(tables["stage_files"])
    for file_id, _, wave, modified_at in tables["stage_files"]:
        name = f"wave{wave}_file{file_id}.csv"
        content = "".join(
            f"{text}\n"
            for line_file_id, _, text in sorted(tables["stage_lines"])
            if line_file_id == file_id
        ).encode()
        assert (folder / name).read_bytes() == content
        assert files_by_name[name].size_bytes == len(content)
        assert (
            abs(
                files_by_name[name].modified_utc
                - max(modified_at, datetime(1970, 1, 1))
            ).total_seconds()
            < 1
        )


def test_stager_only_removes_files_it_staged(spark, odd_data, folder, stage):
    archive = FileArchive.read(spark, odd_data)
    first_stager = ArchiveStager(archive, stage)
    second_stager = ArchiveStager(archive, stage)
    first_stager.land(12)
    second_stager.land(12)
    second_stager.withdraw_last()
    assert (folder / f"wave12_file{MAX_BIGINT}.csv").exists()
    first_stager.withdraw_last()
    assert stage.folder.names() == ["wave12_file10.csv", "wave12_file9.csv"]
