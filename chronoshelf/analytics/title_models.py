"""Models trained on catalog titles.

A holdout set of 3/16 of the titles, selected by MD5 hash, is reserved for evaluation.
Tokens are hashed into fixed-size feature vectors, so model size does not grow with the catalog.
"""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from chronoshelf.operators.skew import lookup_join
from chronoshelf.workspace import materialize

_HASHED_FEATURES = 1 << 16


def _aggregate_by_title(products: DataFrame, *aggregations: Column) -> DataFrame:
    titles = products.where("title <> ''").groupBy("title").agg(*aggregations)
    return materialize(titles.withColumn("held_out", md5("title") < "3"))


def _tokenize_title() -> Column:
    """Extract a title's distinct tokens, excluding numbers, which are mostly unique model codes."""
    return array_distinct(regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}]+"), 0))


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each title with its `known_category` and a `predicted_category`.

    Each token votes for its most frequent category in the training set. Votes are weighted by the
    square of that category's smoothed share, which downweights rare tokens and tokens that span
    many categories, such as brands. The model is a lookup table with one row per token, so there is
    no limit on vocabulary size or category count. Titles with only out-of-vocabulary tokens fall
    back to the most frequent category.
    """
    titles = _aggregate_by_title(products, F.min("category_id").alias("known_category"))
    training = titles.where("NOT held_out AND known_category IS NOT NULL")
    count = col("count")
    category = col("known_category")
    most_frequent = (
        training.groupBy(category).count().orderBy(count.desc(), category).first()
    )
    model = (
        training.select(explode(_tokenize_title()).alias("word"), category)
        .groupBy("word", category)
        .count()
        .groupBy("word")
        .agg(
            min_by(category, struct(-count, category)).alias("vote"),
            (F.pow(F.max(count) / (F.sum(count) + 1), 2) * 1e6)
            .cast("long")
            .alias("weight"),
        )
    )
    tokens = titles.select("title", explode(_tokenize_title()).alias("word"))
    predictions = (
        lookup_join(tokens, model, ["word"], "inner")
        .repartition("title")
        .groupBy("title", "vote")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("title")
        .agg(min_by("vote", struct(-col("weight"), "vote")).alias("vote"))
    )
    fallback = lit(most_frequent and most_frequent["known_category"]).cast("long")
    return titles.join(predictions, "title", "left").select(
        *titles.columns, coalesce("vote", fallback).alias("predicted_category")
    )


def category_accuracy(predictions: DataFrame) -> float | None:
    """Return the category prediction accuracy on the holdout set."""
    is_correct = col("predicted_category") == col("known_category")
    return predictions.where("held_out").agg(avg(is_correct.cast("int"))).first()[0]


def estimate_prices(products: DataFrame) -> DataFrame:
    """Return each title with its `known_price` and an `estimated_price`.

    Fits a ridge regression of log price on the title's tokens and minimum category id, so product
    type and brand have multiplicative effects. Estimates are clipped to the training range.
    """
    max_price = F.max(when(col("price") > 0, col("price")))
    category = F.min("category_id").alias("category")
    titles = _aggregate_by_title(products, max_price.alias("known_price"), category)
    terms = array_append(_tokenize_title(), concat_ws(":", lit("#"), "category"))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    labeled = titles.withColumns({"terms": terms, "label": log("known_price")})
    examples = hashing_tf.transform(labeled)
    training = examples.where("NOT held_out AND known_price IS NOT NULL")

    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        estimate = exp(lit(min_label))
    else:
        regression = LinearRegression(
            solver="l-bfgs",
            maxIter=30,
            regParam=1 / training.count(),
            standardization=False,
        )
        examples = regression.fit(training).transform(examples)
        estimate = exp(greatest(lit(min_label), least(lit(max_label), "prediction")))
    return examples.select(
        "title", "known_price", "held_out", estimate.alias("estimated_price")
    )


def price_error(estimates: DataFrame) -> float | None:
    """Return the mean absolute log ratio of estimated to known price on the holdout set."""
    error = F.abs(log(col("estimated_price") / col("known_price")))
    return estimates.where("held_out").agg(avg(error)).first()[0]
