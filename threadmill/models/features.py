"""Feature engineering and scoring helpers shared by the predictive models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.scratch import scratch_path

_HASHED_FEATURES = 2**17


def category_token(name: str, value: Column | str) -> Column:
    """Encode a categorical value as a ``name=value`` token, which cannot collide with a word."""
    return F.concat_ws("", F.lit(f"{name}="), value)


def hash_tokens(df: DataFrame) -> DataFrame:
    """Replace the ``tokens`` array with hashed ``features``, so that no vocabulary is needed."""
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df).drop("tokens")


def with_probability(
    scoring_df: DataFrame, training_df: DataFrame, estimator: LogisticRegression
) -> DataFrame:
    """Fit on ``features`` and ``label``, and add the ``probability`` of label 1 to ``scoring_df``.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    example_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, example_count):
        return scoring_df.withColumn(
            "probability", F.lit((positive_count + 1) / (example_count + 2))
        )
    # Save and reload to drop the training summary, which holds the session and is not serializable.
    model_path = scratch_path(scoring_df.sparkSession)
    estimator.fit(training_df).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(scoring_df)
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )
