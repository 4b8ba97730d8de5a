"""Predict commenter retention."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.predicates import is_user
from threadmill.functions.times import DAY, day_number
from threadmill.models.features import with_probability
from threadmill.operators.dedup import get_dated_first_records
from threadmill.scratch import materialize

_RECENT_DAYS = (7, 30, 90, 180)


def predict_user_return(
    comments: DataFrame, cutoff: int, horizon_days: int = 90
) -> DataFrame:
    """Predict how likely each user seen before ``cutoff`` is to comment within the horizon.

    The model is trained on a snapshot from one horizon earlier, so all training labels are
    known by the cutoff. ``returned`` is the ground truth and is included only for evaluation.
    """
    horizon = horizon_days * DAY
    histories = materialize(
        _build_user_histories(comments, [cutoff - horizon, cutoff], horizon)
    )
    idle_days = (F.col("as_of") - F.col("last_utc")) / DAY
    raw_features = [
        F.col("past_comments"),
        F.col("active_days"),
        idle_days,
        (F.col("last_utc") - F.col("first_utc")) / DAY,
        *(F.col(f"recent_{days}") for days in _RECENT_DAYS),
    ]
    features_df = histories.withColumn(
        "features", array_to_vector(F.array(idle_days, *map(F.log1p, raw_features)))
    )
    training_df = features_df.where(F.col("as_of") < cutoff).select(
        "features", F.col("returned").cast("int").alias("label")
    )
    estimator = LogisticRegression(maxIter=15, regParam=0.01)
    scored = with_probability(
        features_df.where(F.col("as_of") == cutoff), training_df, estimator
    )
    return scored.select(
        "author", "past_comments", "last_utc", "returned", "probability"
    )


def _build_user_histories(
    comments: DataFrame, as_of_times: list[int], horizon: int
) -> DataFrame:
    """Compute each user's point-in-time activity and ``returned`` label for each as-of time."""
    created_utc = F.col("created_utc")
    as_of = F.col("as_of")
    is_past = created_utc < as_of
    return (
        get_dated_first_records(comments, "author")
        .where(is_user())
        .withColumn("as_of", F.explode(F.lit(as_of_times).cast("array<bigint>")))
        .where(created_utc < as_of + horizon)
        .groupBy("author", "as_of")
        .agg(
            F.count_if(is_past).alias("past_comments"),
            F.count_distinct(F.when(is_past, day_number())).alias("active_days"),
            F.min(F.when(is_past, created_utc)).alias("first_utc"),
            F.max(F.when(is_past, created_utc)).alias("last_utc"),
            F.bool_or(~is_past).alias("returned"),
            *(
                F.count_if(is_past & (created_utc >= as_of - days * DAY)).alias(
                    f"recent_{days}"
                )
                for days in _RECENT_DAYS
            ),
        )
        .where(F.col("past_comments") > 0)
    )
