"""Run jobs with the as-of timestamp and date ranges used by the reference SQL."""

import inspect
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from orderlake.jobs import JOBS
from tests.build import AS_OF, parse_utc

REPORT_DATE_RANGES = {
    "daily_sales_report": {"start": date(2025, 3, 15), "end": date(2025, 5, 18)},
    "hourly_sales_report": {
        "start": parse_utc("2025-05-01"),
        "end": parse_utc("2025-06-03 06:00"),
    },
    "status_report": {"start": date(2025, 4, 18)},
    "log_maintenance": {"keep_from": 202501},
    "stream_log_upkeep": {"keep_from": 202501},
    "drop_months": {"keep_from": 202503},
}


def run_with_reference_params(job_name: str, *args, **kwargs) -> DataFrame:
    as_of_kwargs = (
        {"as_of": AS_OF}
        if "as_of" in inspect.signature(JOBS[job_name]).parameters
        else {}
    )
    return JOBS[job_name](
        *args, **as_of_kwargs | REPORT_DATE_RANGES.get(job_name, {}) | kwargs
    )


def assert_declared_schema(job_name: str, result_df: DataFrame) -> None:
    """Assert that a job's output has the column names and types its consumers rely on."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    assert (
        ", ".join(map(" ".join, result_df.dtypes))
        == dict(line.split(": ") for line in lines)[job_name]
    )
