"""Logistic regression model that predicts sheet rejection so approvers can prioritize reviews.

All features are boolean, so there are at most a few thousand distinct feature combinations
regardless of the number of sheets. A single aggregation reduces the training data to a small
weighted table, and training never rescans the sheets.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    datediff,
    isnotnull,
    lit,
    weekday,
    when,
)

from sheetmill.functions.calendar import utc_date
from sheetmill.functions.values import UNKNOWN, known
from sheetmill.sources.scratch import cached, materialized

# Each feature is a predicate on a sheet's aggregates. None may use status, which leaks the label.
FEATURE_EXPRESSIONS = {
    "over_40_hours": "hours > 40",
    "over_45_hours": "hours > 45",
    "over_50_hours": "hours > 50",
    "long_day": "longest_line > 10",
    "weekend_work": "last_weekday > 4",
    "hours_missing": "lacks_hours",
    "rate_missing": "lacks_rate",
    "not_submitted": "delay IS NULL",
    "submitted_early": "delay < 0",
    "a_week_late": "delay > 7",
    "two_weeks_late": "delay > 14",
}


def build_sheet_features(lines: DataFrame) -> DataFrame:
    """Return one row per sheet with its ``first_day``, features and ``rejected`` label.

    The label is null unless the sheet's lines are all rejected or all approved.
    """

    def all_lines_have_status(status: str):
        return bool_and(col("status").eqNullSafe(status))

    summaries = lines.groupBy("source_file").agg(
        F.min("work_date").alias("first_day"),
        when(all_lines_have_status("rejected"), True)
        .when(all_lines_have_status("approved"), False)
        .alias("rejected"),
        F.sum(known(col("hours"))).alias("hours"),
        F.max("hours").alias("longest_line"),
        F.max(weekday("work_date")).alias("last_weekday"),
        bool_or(col("hours") == UNKNOWN).alias("lacks_hours"),
        bool_or(col("rate") == UNKNOWN).alias("lacks_rate"),
        datediff(utc_date(F.max("submitted_at")), F.max("work_date")).alias("delay"),
    )
    features = (
        f"({condition}) IS TRUE AS {name}"
        for name, condition in FEATURE_EXPRESSIONS.items()
    )
    return summaries.selectExpr("source_file", "first_day", "rejected", *features)


def fit_model(sheets: DataFrame) -> PipelineModel:
    """Train the model on the labelled sheets.

    One pseudo-observation per class (all features false) and regularization that weakens as the
    data grows keep the model well defined and limit overfitting when there are few labels, only
    one class, or no labels.
    """
    observations = sheets.filter(isnotnull("rejected")).select(
        col("rejected").cast("double"), *FEATURE_EXPRESSIONS
    )
    pseudo_observations = sheets.sparkSession.range(0, 2, 1, 1).select(
        "id", *(lit(False) for _ in FEATURE_EXPRESSIONS)
    )
    counts = (
        observations.union(pseudo_observations)
        .groupBy(*observations.columns)
        .agg(count("*").alias("weight"))
    )
    # At most 2 * 2 ** len(FEATURE_EXPRESSIONS) rows. Sorting makes training bitwise reproducible.
    with materialized(
        counts.repartition(1).sortWithinPartitions(*observations.columns)
    ) as training:
        regression = LogisticRegression(
            labelCol="rejected",
            weightCol="weight",
            regParam=1 / training.agg(F.sum("weight")).first()[0],
            standardization=False,
            tol=1e-4,
        )
        assembler = VectorAssembler(
            inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"
        )
        return Pipeline(stages=[assembler, regression]).fit(training)


def score_sheets(model: PipelineModel, sheets: DataFrame) -> DataFrame:
    """Return each sheet's predicted probability of rejection as ``risk``."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(sheets).select("source_file", "rejected", risk.alias("risk"))


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk`` on labelled sheets, or None if either class is missing."""
    counts = (
        predictions.filter(isnotnull("rejected"))
        .groupBy("risk", col("rejected").cast("double").alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    with cached(counts):
        if counts.select("label").distinct().count() < 2:
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="risk", weightCol="weight", numBins=0
        )
        return evaluator.evaluate(counts)
