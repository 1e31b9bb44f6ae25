"""Common entry point for the extract and trend jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from broadsheet.options import DEFAULT_PERIODS
from broadsheet.plans.ingest import extract
from broadsheet.plans.trends import Report, find_trends

JOBS = {"extract": extract, "trend": find_trends}


def run(
    spark: SparkSession,
    mode: str,
    start: str | date | None = None,
    end: str | date | None = None,
    **options,
) -> Report | int:
    """Run ``extract`` or ``find_trends`` with the given ``options``. Omitted date bounds use the mode's defaults."""
    if mode not in JOBS:
        raise ValueError(f"mode must be one of {', '.join(JOBS)}, not {mode!r}")
    default_period = DEFAULT_PERIODS[mode]
    start = default_period.start if start is None else start
    end = default_period.end if end is None else end
    return JOBS[mode](spark, start=start, end=end, **options)
