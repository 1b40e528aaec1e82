"""Run a job or report by name: python -m martwright daily_sales_report --data-dir /path/to/tables"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from martwright import plans
from martwright.session import build_session

Job = Callable[..., DataFrame]

OPTION_HELP = {
    "data_dir": "folder with the input tables, as NAME.parquet",
    "warehouse_dir": "folder for the tables and their progress; without one, a job works below spark.checkpoint.dir",
}


def discover_jobs() -> dict[str, Job]:
    """Find the public functions under `martwright.plans` whose first parameters are `spark` and `data_dir`."""
    return _discover_entry_points("data_dir")


def discover_commands() -> dict[str, Job]:
    """Find the entry points that operate on stored tables, whose first parameters are `spark` and `warehouse_dir`."""
    return _discover_entry_points("warehouse_dir")


def get_module_jobs(module: ModuleType, dir_param: str = "data_dir") -> dict[str, Job]:
    """Return the public functions defined in `module` that take `spark`, then the parameter named by `dir_param`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", dir_param]
    }


def _discover_entry_points(dir_param: str) -> dict[str, Job]:
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module.name), dir_param)
    return dict(sorted(jobs.items()))


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job or command and an option for each string or integer parameter."""
    parser = argparse.ArgumentParser(
        prog="martwright", description="Batch and incremental warehouse jobs on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output",
            help="new folder to write the result to, instead of showing its first rows",
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            flag = f"--{param.name.replace('_', '-')}"
            if param.default is param.empty:
                subparser.add_argument(
                    flag, required=True, help=OPTION_HELP.get(param.name)
                )
            elif isinstance(param.default, str | int | None):
                arg_type = int if isinstance(param.default, int) else str
                help_text = OPTION_HELP.get(param.name, "default: %(default)s")
                subparser.add_argument(
                    flag, type=arg_type, default=param.default, help=help_text
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(
        build_parser(jobs or discover_commands() | discover_jobs()).parse_args(argv)
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    job = options.pop("job")
    output_path = options.pop("output")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
