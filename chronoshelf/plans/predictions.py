"""Machine learning jobs. Supervised jobs store their predictions and log evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from chronoshelf.analytics import repricing_models, title_models
from chronoshelf.sources.inputs import load
from chronoshelf.workspace import Workspace

_log = logging.getLogger(__name__)


def category_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's category, to impute missing categories and detect incorrect ones."""
    predictions_df = title_models.predict_categories(load(spark, data_dir, "products"))
    stored_df = Workspace(spark).store("categories", predictions_df)
    _log.info(
        "Accuracy on held-out titles: %s", title_models.category_accuracy(stored_df)
    )
    return stored_df


def catalog_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's list price, to suggest values for missing catalog prices."""
    estimates_df = title_models.estimate_prices(load(spark, data_dir, "products"))
    stored_df = Workspace(spark).store("estimates", estimates_df)
    _log.info(
        "Mean absolute log error on held-out titles: %s",
        title_models.price_error(stored_df),
    )
    return stored_df


def reprice_probability(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-05-01 00:00:00"
) -> DataFrame:
    """Predict each product's probability of repricing within 14 days, using pre-cutoff data."""
    changes_df = load(spark, data_dir, "price_changes")
    predictions_df = repricing_models.predict_reprice_probabilities(changes_df, cutoff)
    stored_df = Workspace(spark).store("probabilities", predictions_df)
    _log.info(
        "Brier score after the cutoff: %s", repricing_models.brier_score(stored_df)
    )
    return stored_df


def pricing_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into four groups by pricing behavior."""
    return repricing_models.cluster_pricing_behavior(
        load(spark, data_dir, "price_changes")
    )
