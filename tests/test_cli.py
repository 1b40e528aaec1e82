import pytest

from martwright.cli import discover_jobs, main
from tests.expected import EXPECTED_SQL


def test_all_jobs_are_discovered_and_have_docstrings():
    jobs = discover_jobs()
    assert set(EXPECTED_SQL) < set(jobs.values())
    assert all(job.__doc__ for job in jobs.values())


def test_writes_output_and_fails_if_path_exists(spark, odd_data, tmp_path):
    output_path = str(tmp_path / "lookup")
    args = [
        "one_day_sales_lookup",
        "--data-dir",
        odd_data,
        "--day",
        "2000-12-27",
        "--output",
        output_path,
    ]
    main(args)
    assert spark.read.parquet(output_path).selectExpr(
        "string(date)"
    ).distinct().collect() == [("2000-12-27",)]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(args)


def test_custom_stage_dir_loads_into_declared_table(warehouse, tmp_path):
    (tmp_path / "stage").mkdir()
    (tmp_path / "stage" / "stores.csv").write_text("1|Oak|3\n")
    path_args = [
        "--warehouse-dir",
        warehouse.folder.path,
        "--stage-dir",
        str(tmp_path / "stage"),
    ]
    main(
        [
            "stage_load",
            *path_args,
            "--table",
            "store_table",
            "--delimiter",
            "|",
            "--header-lines",
            "0",
        ]
    )
    assert warehouse.table("store_table").read().collect() == [(1, "Oak", 3)]
