"""Validate and clean the input tables, and report data quality metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.plans import quality, spellings
from blotter.plans.incidents import enrich_reports
from blotter.reporting import JobResult, log_job_result
from blotter.sources.stores import Store
from blotter.workspace import broadcast_if_small, materialize_with_metrics

# Data quality checks for a report's analyses, as SQL predicates on the output of `quality.find_analysis_problems`.
ANALYSIS_CHECKS = {
    "missing": "analysis_rows = 0",
    "several": "analysis_rows > 1",
    "repeated": "repeated_rows > 0",
    "conflicting": "distinct_categories > 1",
    "uncategorized": "null_category_rows > 0",
    "off_scale": "bad_severity_rows > 0",
    "orphaned": "is_orphan",
}


def validate_reports(reports: DataFrame, target: Store, as_of: datetime) -> JobResult:
    """Split the reports into `clean_reports` and `report_quarantine`; return one row per report and violated rule."""
    checked_df = quality.with_rule_violations(reports, as_of)
    rule_metrics = {
        rule: F.count_if(F.array_contains("rules", rule))
        for rule in quality.report_rules(as_of)
    }
    invalid_df, counts = materialize_with_metrics(
        checked_df.filter("size(rules) > 0"), **rule_metrics
    )
    target.replace(
        "report_quarantine", invalid_df.withColumn("rules", F.array_join("rules", ","))
    )
    target.replace("clean_reports", checked_df.filter("size(rules) = 0").drop("rules"))
    return log_job_result(
        "reports per broken rule",
        invalid_df.selectExpr("id AS report_id", "explode(rules) AS rule"),
        counts,
    )


def validate_analyses(reports: DataFrame, analysis: DataFrame) -> JobResult:
    """Return the reports whose analyses fail a data quality check, with a failure count per check."""
    check_metrics = {
        check: F.count_if(F.expr(condition))
        for check, condition in ANALYSIS_CHECKS.items()
    }
    problems_df, counts = materialize_with_metrics(
        quality.find_analysis_problems(reports, analysis), **check_metrics
    )
    return log_job_result("reports per analysis problem", problems_df, counts)


def standardize_categories(analysis: DataFrame, target: Store) -> JobResult:
    """Write analyses with standardized categories to `report_analysis`, and the mapping to `category_spellings`."""
    mapping_df, counts = materialize_with_metrics(
        spellings.category_spellings(analysis),
        spellings=F.count("*"),
        categories=F.expr("count_if(raw_category = category)"),
        respelled_rows=F.expr(
            "coalesce(sum(if(raw_category <=> category, 0, row_count)), 0)"
        ),
    )
    target.replace("category_spellings", mapping_df)
    target.replace("report_analysis", spellings.harmonize(analysis, mapping_df))
    return log_job_result(
        "harmonized categories", target.read("report_analysis"), counts
    )


def clean_incidents(
    reports: DataFrame, analysis: DataFrame, as_of: datetime
) -> JobResult:
    """Build incidents without invalid reports, duplicate reports or superseded analyses, counting each removal."""
    invalid_ids = (
        quality.with_rule_violations(reports, as_of)
        .filter("size(rules) > 0")
        .selectExpr("id", "true AS is_invalid")
    )
    duplicate_ids = quality.find_duplicate_reports(reports).selectExpr(
        "report_id AS id", "false AS is_invalid"
    )
    excluded_ids, report_metrics = materialize_with_metrics(
        invalid_ids.unionByName(duplicate_ids)
        .groupBy("id")
        .agg(F.max("is_invalid").alias("is_invalid")),
        invalid_reports=F.count_if("is_invalid"),
        resubmitted_reports=F.count_if(~F.col("is_invalid")),
    )
    latest_analyses, analysis_metrics = materialize_with_metrics(
        quality.latest_analysis(analysis),
        superseded_analyses=F.expr("coalesce(sum(superseded_rows), 0)"),
    )
    incidents = enrich_reports(
        reports.join(broadcast_if_small(excluded_ids), "id", "left_anti"),
        latest_analyses,
    )
    return log_job_result(
        "removed by cleaning", incidents, {**report_metrics, **analysis_metrics}
    )
