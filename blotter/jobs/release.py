"""Publish report counts as open data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans.release import (
    GENERALIZATION_LEVELS,
    MIN_REPORTS,
    MIN_REPORTS_PER_GROUP,
)
from blotter.reporting import JobResult, log_job_result
from blotter.schemas import conform_output
from blotter.sources.stores import Store
from blotter.workspace import materialize_with_metrics


class DisclosureError(RuntimeError):
    """Raised, before anything is written, when a release contains a group below the minimum size."""


def publish_release(
    groups: DataFrame, target: Store, min_reports: int = MIN_REPORTS
) -> JobResult:
    """Validate the output of `generalize_counts` and write its unsuppressed groups to `public_release`.

    Only public columns are written. The metrics count the reports released at each level and those suppressed.
    """
    level = F.col("detail_level")
    count = F.col("report_count")
    outcomes = {
        f"level_{number}": level == number
        for number in range(1, len(GENERALIZATION_LEVELS) + 1)
    } | {"withheld": level.isNull()}
    totals = {
        outcome: F.coalesce(F.sum(F.when(condition, count)), F.lit(0))
        for outcome, condition in outcomes.items()
    }
    undersized_count = F.count_if(level.isNotNull() & (count < min_reports))
    groups, metrics = materialize_with_metrics(
        groups, too_small=undersized_count, **totals
    )
    if num_violations := metrics.pop("too_small"):
        raise DisclosureError(
            f"{num_violations} groups hold fewer than {min_reports} reports"
        )
    target.replace(
        "public_release",
        conform_output(groups.filter(level.isNotNull()), MIN_REPORTS_PER_GROUP),
    )
    return log_job_result(
        "reports in the public release", target.read("public_release"), metrics
    )
