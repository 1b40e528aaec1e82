"""Run a training-data query by name: python -m martwright.llm near_copies --data-dir /path/to/tables"""

from martwright.cli import get_module_jobs, main
from martwright.llm import queries

main(jobs=get_module_jobs(queries))
