"""Job result type and reporting helpers."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.sources.storage import write_json

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's main output DataFrame and its run metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(rows: DataFrame, output: str, **report: Any) -> JobResult:
    """Write the report to ``<output>/report.json``, log it and return the job result."""
    write_json(rows.sparkSession, f"{output}/report.json", report)
    logger.info("Finished %s: %s", output, report)
    return JobResult(rows, report)


def count_by_value(column: str, values: tuple[str, ...]) -> dict[str, Column]:
    """Return a row count aggregate for each of the given column values."""
    return {value: F.count_if(F.col(column) == value) for value in values}
