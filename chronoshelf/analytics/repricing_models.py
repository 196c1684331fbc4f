"""Models of when and how products are repriced."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from chronoshelf.analytics import movements
from chronoshelf.functions.instants import (
    MICROS_PER_DAY,
    days,
    timestamp_lit,
    micros_between,
)
from chronoshelf.operators.scd2 import build_change_timeline
from chronoshelf.operators.timeline import previous
from chronoshelf.prices import PRICE_DIMENSION
from chronoshelf.workspace import materialize


def _to_feature_vector(*features: Column | str) -> Column:
    return array_to_vector(array(*features))


def _build_activity_features(
    changes: DataFrame, cutoff: str, horizon_days: int
) -> DataFrame:
    """Build each product's activity features and `repriced` label as of two points in time.

    Training rows, flagged `rehearsal`, are computed as of one horizon before the cutoff, so their
    labels are known by the cutoff. Scoring rows are as of the cutoff. Ages are in horizons.
    """
    age = col("age")
    cutoff_ts = timestamp_lit(cutoff)
    horizon = days(horizon_days)
    as_of_ts = when(col("rehearsal"), cutoff_ts - horizon).otherwise(cutoff_ts)
    age_in_horizons = micros_between("changed_at", as_of_ts) / (
        horizon_days * MICROS_PER_DAY
    )
    return (
        movements.filter_named_changes(changes)
        .where(col("changed_at") < cutoff_ts + horizon)
        .drop("price")
        .distinct()
        .withColumn("rehearsal", explode(lit([True, False])))
        .withColumn("age", age_in_horizons)
        .groupBy("name", "rehearsal")
        .agg(
            count_if(age > 0).alias("past_changes"),
            count_if((age > 0) & (age <= 1)).alias("in_one_horizon"),
            count_if((age > 0) & (age <= 4)).alias("in_four_horizons"),
            F.min(when(age > 0, age)).alias("youngest"),
            F.max(age).alias("oldest"),
            bool_or((age <= 0) & (age > -1)).alias("repriced"),
        )
        .where("past_changes > 0")
    )


def predict_reprice_probabilities(
    changes: DataFrame, cutoff: str, horizon_days: int = 14
) -> DataFrame:
    """Predict each product's `probability` of being repriced within the horizon after the cutoff.

    Only products repriced before the cutoff are scored. The model is a logistic regression on
    repricing frequency and recency, trained on the last horizon before the cutoff to avoid leakage.
    """
    feature_cols = (
        "past_changes",
        "in_one_horizon",
        "in_four_horizons",
        "youngest",
        "oldest",
    )
    examples = materialize(
        _build_activity_features(changes, cutoff, horizon_days)
    ).withColumns(
        {
            "features": _to_feature_vector(*map(log1p, feature_cols)),
            "label": col("repriced").cast("double"),
        }
    )
    training = examples.where("rehearsal")
    scoring = examples.where("NOT rehearsal")
    total, positives = training.agg(count("*"), count_if("repriced")).first()
    if positives in (0, total):
        probability = lit((positives + 1) / (total + 2))
    else:
        model = LogisticRegression(maxIter=25, regParam=1 / total, tol=1e-4).fit(
            training
        )
        scoring = model.transform(scoring)
        probability = vector_to_array("probability")[1]
    return scoring.select(
        "name", "past_changes", "repriced", probability.alias("probability")
    )


def brier_score(predictions: DataFrame) -> float | None:
    """Return the mean squared error between predicted probabilities and outcomes."""
    error = col("probability") - col("repriced").cast("double")
    return predictions.agg(avg(error * error)).first()[0]


def cluster_pricing_behavior(
    changes: DataFrame, k: int = 4, min_steps: int = 5
) -> DataFrame:
    """Cluster products with k-means on the frequency and size of price increases and decreases."""
    price = col("price")
    prev_price = col("before.price")
    feature_cols = ["rise_share", "fall_share", "mean_move"]
    product_stats = materialize(
        build_change_timeline(
            movements.filter_positive_prices(changes), PRICE_DIMENSION
        )
        .annotate(before=previous("price"))
        .rows()
        .where(prev_price.isNotNull())
        .groupBy("name")
        .agg(
            count("*").alias("steps"),
            avg((price > prev_price).cast("int")).alias("rise_share"),
            avg((price < prev_price).cast("int")).alias("fall_share"),
            avg(F.abs(price - prev_price) / greatest(price, prev_price)).alias(
                "mean_move"
            ),
        )
        .where(col("steps") >= min_steps)
        .drop("steps")
    )
    if product_stats.isEmpty():
        return product_stats.withColumn("cluster", lit(0))
    examples = product_stats.withColumn("features", _to_feature_vector(*feature_cols))
    model = KMeans(k=k, seed=1, maxIter=100, tol=5e-4, predictionCol="cluster").fit(
        examples
    )
    return model.transform(examples).drop("features")
