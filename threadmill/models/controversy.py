"""Predict which comments will be controversial."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.ids import is_reply_to_post
from threadmill.functions.text import words
from threadmill.models.features import category_token, hash_tokens, with_probability
from threadmill.operators.dedup import get_dated_first_records
from threadmill.scratch import materialize


def predict_controversial_comments(comments: DataFrame, cutoff: int) -> DataFrame:
    """Score comments created at or after ``cutoff`` with a model trained on earlier comments.

    Uses logistic regression on a comment's words, its theme and whether it is a top-level reply.
    """
    deduplicated = get_dated_first_records(
        comments, "theme", "controversiality", "body", "parent_id"
    )
    context_tokens = F.array(
        category_token("theme", "theme"),
        category_token("top_level", is_reply_to_post()),
    )
    tokenized = deduplicated.withColumn(
        "tokens", F.concat(words(F.col("body")), context_tokens)
    )
    features_df = materialize(hash_tokens(tokenized).drop("body", "parent_id"))

    is_before_cutoff = F.col("created_utc") < cutoff
    training_df = features_df.where(
        is_before_cutoff & F.col("controversiality").isin(0, 1)
    ).select("features", F.col("controversiality").alias("label"))
    estimator = LogisticRegression(maxIter=25, regParam=1e-3, standardization=False)
    predictions = with_probability(
        features_df.where(~is_before_cutoff), training_df, estimator
    )
    return predictions.select("id", "theme", "controversiality", "probability")
