"""Predict category and severity from a report's description, for reports that have not been analysed.

Both models use naive Bayes, which trains in a single aggregation regardless of the number of reports. Categories are
an open vocabulary, so the category model is stored as a table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.clock import timestamp
from blotter.models.saving import new_model_path, save_and_reload
from blotter.models.word_bayes import WordNaiveBayes
from blotter.plans.incidents import HIGHEST_SEVERITY, LOWEST_SEVERITY, clamp_severity
from blotter.plans.quality import latest_analysis
from blotter.reporting import JobResult, log_job_result
from blotter.schemas import require_columns
from blotter.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
    write_and_reload,
)

# The severity model uses feature hashing and has five labels, so its size is independent of the data volume.
NUM_FEATURES = 2**14
SMOOTHING = 0.1


def predict_categories(
    reports: DataFrame, analysis: DataFrame, train_before: datetime, model_path: str
) -> JobResult:
    """Train on labelled reports before `train_before` and predict the rest. Skips reports with no description."""
    described_df = _with_latest_analysis(reports, analysis).filter("description != ''")
    examples_df = described_df.selectExpr(
        "report_id", "created_at", "description AS text", "category AS actual"
    )
    versioned_path = new_model_path(model_path)
    # Stage as Parquet, because descriptions take several times more space in a checkpoint.
    with scratch_folder(reports.sparkSession) as staging_dir:
        train_df, test_df = _split_train_test(
            write_and_reload(examples_df, staging_dir), train_before
        )
        WordNaiveBayes.fit(train_df.selectExpr("actual AS label", "text")).save(
            versioned_path
        )
        model = WordNaiveBayes.load(reports.sparkSession, versioned_path)
        scored_df = model.predict(
            test_df.selectExpr("report_id", "actual AS actual_category", "text")
        )

    def accuracy(prediction: Column) -> Column:
        return F.avg((F.col("actual_category") == prediction).cast("int"))

    predictions_df, metrics = materialize_with_metrics(
        scored_df.withColumnsRenamed(
            {"likeliest": "predicted_category", "chance": "confidence"}
        ),
        accuracy=accuracy(F.col("predicted_category")),
        commonest_category_accuracy=accuracy(F.lit(model.commonest_label())),
    )
    return log_job_result("category model, held out", predictions_df, metrics)


def predict_severities(
    reports: DataFrame, analysis: DataFrame, train_before: datetime, model_path: str
) -> JobResult:
    """Train on the description and category of labelled reports before `train_before`, and predict the rest.

    The prediction is the probability-weighted mean of the severity levels.
    """
    valid_severity = F.when(
        F.col("severity").between(LOWEST_SEVERITY, HIGHEST_SEVERITY), F.col("severity")
    )
    examples_df = materialize(
        _with_latest_analysis(reports, analysis).withColumn("actual", valid_severity)
    )
    train_df, test_df = _split_train_test(examples_df, train_before)
    scored_df = test_df
    expected_severity = F.lit(None).cast("double")
    training_mean = None
    # Safe to collect: one row per severity level.
    if level_counts := dict(sorted(train_df.groupBy("actual").count().collect())):
        scored_df = _predict_severity_probabilities(
            train_df, test_df, list(level_counts), model_path
        )
        expected_severity = clamp_severity(
            sum(
                F.col("chances")[index] * level
                for index, level in enumerate(level_counts)
            )
        )
        training_mean = sum(
            level * count for level, count in level_counts.items()
        ) / sum(level_counts.values())

    def mean_squared_error(prediction: Column) -> Column:
        return F.avg(F.pow(prediction - F.col("actual_severity"), 2))

    predictions_df, metrics = materialize_with_metrics(
        scored_df.select(
            "report_id",
            F.col("actual").alias("actual_severity"),
            expected_severity.alias("predicted_severity"),
        ),
        squared_error=mean_squared_error(F.col("predicted_severity")),
        training_mean_squared_error=mean_squared_error(F.lit(training_mean)),
    )
    return log_job_result("severity model, held out", predictions_df, metrics)


def _with_latest_analysis(reports: DataFrame, analysis: DataFrame) -> DataFrame:
    require_columns(reports, "reports", "id", "created_at", "description")
    descriptions_df = reports.selectExpr(
        "id AS report_id", "created_at", "coalesce(description, '') AS description"
    )
    return descriptions_df.join(
        latest_analysis(analysis).select("report_id", "category", "severity"),
        "report_id",
        "left",
    )


def _split_train_test(
    reports: DataFrame, train_before: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into labelled training rows before `train_before`, and the rest (later, undated or unlabelled)."""
    is_train = F.col("actual").isNotNull() & F.coalesce(
        F.col("created_at") < timestamp(train_before), F.lit(False)
    )
    return reports.filter(is_train), reports.filter(~is_train)


def _predict_severity_probabilities(
    train_df: DataFrame, test_df: DataFrame, levels: list[int], model_path: str
) -> DataFrame:
    """Fit on description and category, and return `test_df` with the probability of each level in `chances`."""
    tokens_expr = "array_append(words, concat_ws('=', '#category', category))"
    stages = [
        RegexTokenizer(
            inputCol="description", outputCol="words", pattern=r"\p{L}+", gaps=False
        ),
        SQLTransformer(statement=f"SELECT *, {tokens_expr} AS tokens FROM __THIS__"),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    indexed_df = train_df.withColumn(
        "label", F.array_position(F.lit(levels), F.col("actual")) - 1
    )
    model = save_and_reload(Pipeline(stages=stages).fit(indexed_df), model_path)
    return model.transform(test_df).withColumn(
        "chances", vector_to_array("probability")
    )
