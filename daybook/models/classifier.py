"""Logistic regression on hashed categorical features, shared by all propensity models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    when,
)

from daybook.sources.scratch import materialize

# Fixes the model size regardless of feature cardinality.
NUM_HASHED_FEATURES = 2**13
# Precision of the Gaussian prior on each weight (L2 regularisation). It shrinks rare categories
# towards the mean, and its influence decreases as the training set grows.
PRIOR_STRENGTH = 8.0
MAX_ITERATIONS = 30
# Scores are rounded because further decimals would depend on floating-point summation order.
SCORE_DECIMALS = 6


def log2_bucket(count: str | Column) -> Column:
    """Bucket a count into ranges that double in width: 0, 1 to 2, 3 to 6 and so on."""
    return floor(log2(lit(1) + (col(count) if isinstance(count, str) else count)))


def fit_and_score(
    df: DataFrame,
    key_col: str,
    label_col: str,
    score_col: str,
    features: Mapping[str, Column],
    is_training: Column,
) -> DataFrame:
    """Fit a binary classifier on the training rows and score the remaining rows.

    `label_col` must be boolean and `key_col` non-null. All features are categorical, with null as
    its own category. Feature hashing needs no vocabulary, and values unseen in training contribute
    nothing. Identical training rows are aggregated into one weighted example, so the optimiser
    iterates over far fewer rows than the input has.
    """
    categorical_cols = [
        coalesce(feature.cast("string"), lit("(null)")).alias(name)
        for name, feature in features.items()
    ]
    scoring_key = when(~is_training, col(key_col)).alias(key_col)
    examples_df = materialize(
        df.groupBy(scoring_key, label_col, *categorical_cols).count(), "examples"
    )
    training_df = examples_df.filter(isnull(key_col))
    scoring_df = examples_df.filter(isnotnull(key_col))
    class_counts = dict(training_df.groupBy(label_col).sum("count").collect())
    num_training_rows = sum(class_counts.values())
    if len(class_counts) < 2:
        # Fitting requires both classes, so fall back to Laplace's rule of succession.
        base_rate = (class_counts.get(True, 0) + 1) / (num_training_rows + 2)
        return scoring_df.select(key_col, label_col, lit(base_rate).alias(score_col))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=PRIOR_STRENGTH / num_training_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    labelled_df = training_df.withColumn("label", col(label_col).cast("double"))
    model = regression.fit(hasher.transform(labelled_df))
    probability = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
    return model.transform(hasher.transform(scoring_df)).select(
        key_col, label_col, probability.alias(score_col)
    )
