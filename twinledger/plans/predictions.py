"""Models trained on reconciliation results. Each job trains a model, saves it and scores every row.

Rows marked ``held_out`` are excluded from training, so their scores measure out-of-sample accuracy.
To score new data, call :func:`~twinledger.sources.models.load_model` and the matching builder in
:mod:`twinledger.operators.features`, then :func:`~twinledger.operators.learning.score`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinledger.model import BILLING, EXPORT_DATE
from twinledger.operators import features, learning
from twinledger.plans.inputs import Inputs
from twinledger.sources.database import Warehouse
from twinledger.sources.models import save_model
from twinledger.sources.schemas import MATCH_REVIEWS
from twinledger.sources.scratch import materialize

LATE_ACTIVATION_MODEL = "late_activation"
CANCELLATION_MODEL = "cancellation"
ORPHAN_MATCH_MODEL = "orphan_match"
# Hold out every fifth review from training.
_HOLDOUT_MODULUS = 5


def predict_late_activation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on plan and payment time to predict whether an activation exceeds the tolerance."""
    examples_df = features.build_late_activation_examples(
        Inputs(spark, data_dir).compared_users()
    )
    scored_df = _train_and_score(
        examples_df, "is_late", warehouse_dir, LATE_ACTIVATION_MODEL
    )
    return scored_df.select("user_id", "held_out", "is_late", "probability")


def predict_cancellation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    export_date: date = EXPORT_DATE,
) -> DataFrame:
    """Train on the exports to predict which ongoing subscriptions the billing feed will cancel."""
    inputs = Inputs(spark, data_dir)
    examples_df = features.build_cancellation_examples(
        inputs.compared_users(),
        inputs.table(BILLING.feed),
        inputs.vocabulary,
        export_date,
    )
    scored_df = _train_and_score(
        examples_df, "will_cancel", warehouse_dir, CANCELLATION_MODEL
    )
    return scored_df.select("user_id", "held_out", "will_cancel", "probability")


def score_orphan_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on analyst reviews to predict whether two unmatched ids are the same subscriber."""
    inputs = Inputs(spark, data_dir)
    reviews_df = inputs.table(MATCH_REVIEWS).withColumn(
        "held_out", col("review_id") % _HOLDOUT_MODULUS == 0
    )
    examples_df = features.build_pair_features(reviews_df, inputs.compared_users())
    scored_df = _train_and_score(
        examples_df, "same_subscriber", warehouse_dir, ORPHAN_MATCH_MODEL
    )
    return scored_df.select(
        "review_id", "user_id", "customer_id", "held_out", "probability"
    )


def _train_and_score(
    df: DataFrame, label_col: str, warehouse_dir: str | None, name: str
) -> DataFrame:
    df = materialize(df)
    warehouse = Warehouse(df.sparkSession, warehouse_dir)
    return learning.score(
        save_model(warehouse, name, learning.train(df, label_col)), df
    )
