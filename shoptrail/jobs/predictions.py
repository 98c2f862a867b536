"""Jobs for training a model and scoring new actions with the saved model."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models.churn import ChurnModel
from shoptrail.models.next_page import NextPageModel
from shoptrail.models.order_propensity import OrderPropensityModel
from shoptrail.models.periods import actions_before
from shoptrail.models.search_category import SearchCategoryModel
from shoptrail.sources.tables import read_validated_actions
from shoptrail.storage.files import atomic_folder, literal
from shoptrail.storage.scratch import scratch_scope

MODELS = {
    "order_propensity": OrderPropensityModel,
    "next_page": NextPageModel,
    "search_category": SearchCategoryModel,
    "churn": ChurnModel,
}


def train_model(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    model: str,
    before: date | None = None,
) -> None:
    """Train a model on all actions, or those ``before`` a date, and save it under its name."""
    actions = read_validated_actions(spark, input_path)
    with scratch_scope(spark):
        trained_model = MODELS[model].fit(
            actions_before(actions, before) if before else actions
        )
        trained_model.save(f"{output_dir}/{model}")


def score_actions(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    model: str,
    model_dir: str,
    days: Collection[str] | None = None,
) -> DataFrame:
    """Write the predictions of a model saved in ``model_dir`` to ``<model>_predictions/``."""
    folder = f"{output_dir}/{model}_predictions"
    trained_model = MODELS[model].load(spark, f"{model_dir}/{model}")
    with atomic_folder(spark, folder) as staging_dir:
        predictions = trained_model.predict(
            read_validated_actions(spark, input_path, days)
        )
        predictions.write.mode("append").parquet(staging_dir)
    return spark.read.parquet(literal(folder))
