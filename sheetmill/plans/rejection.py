"""Jobs that train, save and apply the sheet rejection model."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sheetmill.concurrency import run_together
from sheetmill.operators.rejection import (
    area_under_roc,
    fit_model,
    score_sheets,
    build_sheet_features,
)
from sheetmill.sources.layouts import REJECTION_RISKS
from sheetmill.sources.scratch import OwnFolder, materialized
from sheetmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The saved model's path, with risk scores and ROC AUC for the holdout set."""

    model_path: str
    risks: DataFrame
    area_under_roc: float | None


def train_rejection_model(
    lines: DataFrame, warehouse: Warehouse, cutoff: date
) -> TrainingResult:
    """Train on the sheets that start before ``cutoff`` and score the rest as a holdout set.

    Each model is saved in a new folder, so that earlier scores can still be explained.
    """
    spark = warehouse.spark
    model_path = OwnFolder(spark, f"{warehouse.location}/models", "rejection").path
    with materialized(build_sheet_features(lines)) as features:
        is_training = col("first_day") < lit(cutoff)
        model = fit_model(features.filter(is_training))

        def score_holdout() -> TrainingResult:
            predictions = score_sheets(model, features.filter(~is_training))
            risks = warehouse.replace(REJECTION_RISKS, predictions).read()
            return TrainingResult(model_path, risks, area_under_roc(risks))

        result, _ = run_together(spark, score_holdout, lambda: model.save(model_path))
    log.info(
        "saved %s; area under the ROC curve: %s", model_path, result.area_under_roc
    )
    return result


def score_with_saved_model(lines: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and score the rejection risk of each sheet in ``lines``."""
    return score_sheets(PipelineModel.load(model_path), build_sheet_features(lines))
