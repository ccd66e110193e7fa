"""Job results and metrics logging."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's output, with the counts or data quality metrics collected during the run."""

    rows: DataFrame
    figures: Mapping[str, float | None]


def log_job_result(
    label: str, df: DataFrame, metrics: Mapping[str, float | None]
) -> JobResult:
    """Log `metrics` and return them with `df` as a `JobResult`."""
    log.info(
        "%s: %s", label, ", ".join(f"{name} {value}" for name, value in metrics.items())
    )
    return JobResult(df, metrics)
