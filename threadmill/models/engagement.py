"""Predict how many comments a new post will receive."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import words
from threadmill.functions.times import HOUR, day_number, period_number
from threadmill.models.features import category_token, hash_tokens
from threadmill.operators.dedup import get_dated_first_records
from threadmill.scratch import materialize

# Ridge penalty, expressed as the number of examples at which a feature's weight is shrunk by half.
_PRIOR_EXAMPLES = 100


def predict_post_comments(posts: DataFrame, cutoff: int) -> DataFrame:
    """Predict ``ln(1 + num_comments)`` for posts created at or after ``cutoff``.

    Trains a ridge regression on earlier posts, using only features available at posting time.
    """
    deduplicated = get_dated_first_records(
        posts,
        "theme",
        "num_comments",
        "title",
        "selftext",
        "is_self",
        "domain",
        "over_18",
    )
    output_columns = ["id", "theme", "num_comments"]
    features_df = materialize(
        hash_tokens(
            deduplicated.select(
                *output_columns, "created_utc", _build_post_tokens().alias("tokens")
            )
        )
    )

    is_before_cutoff = F.col("created_utc") < cutoff
    training_df = features_df.where(
        is_before_cutoff & (F.col("num_comments") >= 0)
    ).select("features", F.log1p("num_comments").alias("label"))
    example_count, min_label, max_label = training_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return features_df.where(~is_before_cutoff).select(
            *output_columns, F.lit(min_label or 0.0).alias("prediction")
        )
    estimator = LinearRegression(
        maxIter=25, regParam=_PRIOR_EXAMPLES / example_count, standardization=False
    )
    return (
        estimator.fit(training_df)
        .transform(features_df.where(~is_before_cutoff))
        .select(*output_columns, "prediction")
    )


def _build_post_tokens() -> Column:
    def length_bucket(text_col: str) -> Column:
        return F.floor(F.log2(F.length(text_col) + 1))

    context_tokens = F.array(
        *(category_token(name, name) for name in ("theme", "is_self", "over_18")),
        category_token("domain", F.lower("domain")),
        category_token("hour", period_number(HOUR) % 24),
        category_token("quarter_of_day", period_number(6 * HOUR) % 4),
        category_token("weekday", day_number() % 7),
        category_token("asks", F.col("title").contains("?")),
        category_token("title_size", length_bucket("title")),
        category_token("text_size", length_bucket("selftext")),
    )
    title_tokens = F.transform(
        words(F.col("title")), lambda word: category_token("title", word)
    )
    return F.concat(context_tokens, title_tokens, words(F.col("selftext")))
