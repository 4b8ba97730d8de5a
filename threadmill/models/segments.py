"""Cluster users by the three activity counts in the ranked summary."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators import activity
from threadmill.scratch import materialize, materialize_with_count
from threadmill.session import map_concurrently

_NUM_RESTARTS = 3


def segment_users(
    comments: DataFrame, posts: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return each user's counts across all themes and their k-means ``segment``.

    Features are log-scaled counts. Most users share the same few small counts, so the model is
    fitted to distinct points weighted by frequency. The best of several seeded restarts is used.
    """
    keys = activity.ALL_THEMES_KEYS
    users = materialize(
        activity.user_summary(
            activity.comment_counts(comments, keys),
            activity.post_counts(posts, keys),
            keys,
        )
    )
    points, point_count = materialize_with_count(
        users.groupBy(*activity.COUNT_COLUMNS).count()
    )
    if point_count <= num_segments:
        segment_id = F.row_number().over(Window.orderBy(*activity.COUNT_COLUMNS)) - 1
        labeled = F.broadcast(points.withColumn("segment", segment_id))
        return users.join(labeled, list(activity.COUNT_COLUMNS)).select(
            *users.columns, "segment"
        )

    features = array_to_vector(F.array(*map(F.log1p, activity.COUNT_COLUMNS)))
    training_df = points.withColumn("features", features)

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments, weightCol="count", predictionCol="segment", tol=0.01
        )
        return estimator.setSeed(seed).fit(training_df)

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        empty_segments = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return empty_segments, model.summary.trainingCost

    best_model = min(map_concurrently(fit, range(_NUM_RESTARTS)), key=evaluate_model)
    return best_model.transform(users.withColumn("features", features)).drop("features")
