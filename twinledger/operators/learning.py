"""Logistic regression over mostly categorical features, trained on pre-aggregated counts.

*Examples* are rows with feature columns, a boolean label and a boolean ``held_out`` column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from twinledger.operators.frames import create_literal_df, union_by_name
from twinledger.sources.scratch import materialize

FEATURE_PREFIX = "feature_"
_HASH_BUCKETS = 2**14


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add categorical features as string columns, encoding nulls as the category ``unknown``."""
    return df.withColumns(
        {
            f"{FEATURE_PREFIX}{name}": coalesce(feature.cast("string"), lit("unknown"))
            for name, feature in features.items()
        }
    )


def with_amounts(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add numeric features as double columns, each of which gets a single coefficient."""
    return df.withColumns(
        {
            f"{FEATURE_PREFIX}{name}": feature.cast("double")
            for name, feature in features.items()
        }
    )


def train(
    examples_df: DataFrame, label_column: str, l2_penalty: float = 2.0
) -> PipelineModel:
    """Fit a model to the labelled examples that are not held out.

    Identical examples are aggregated into one weighted row, so the cost of an optimizer iteration
    does not grow with the number of subscribers. ``l2_penalty`` is the precision of the prior on
    each coefficient: it shrinks rare categories towards the mean and matters less with more data.
    """
    feature_columns = _feature_columns(examples_df)
    train_df = examples_df.filter(
        ~col("held_out") & col(label_column).isNotNull()
    ).select(
        *feature_columns,
        col(label_column).cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    # A pseudocount of 0.5 per class keeps the fit finite when one class never occurs.
    pseudocounts = [(0.0, 0.5), (1.0, 0.5)]
    prior_df = create_literal_df(
        examples_df.sparkSession, pseudocounts, "label double, weight double"
    )
    weighted_df = materialize(
        union_by_name([train_df, prior_df])
        .groupBy(*feature_columns, "label")
        .agg(F.sum("weight").alias("weight"))
    )
    total_weight = weighted_df.agg(F.sum("weight")).first()[0]
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / total_weight,
        standardization=False,
        tol=1e-4,
        probabilityCol="chances",
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_df)


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Add the positive class ``probability``. Neither labels nor ``held_out`` are required."""
    probability = vector_to_array(col("chances"))[1]
    return model.transform(examples_df).select(
        *examples_df.columns, probability.alias("probability")
    )


def _feature_columns(examples_df: DataFrame) -> Sequence[str]:
    return [
        column for column in examples_df.columns if column.startswith(FEATURE_PREFIX)
    ]
