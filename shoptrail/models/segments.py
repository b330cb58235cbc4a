"""Behavioral segmentation of shoppers."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.commerce import count_type
from shoptrail.operators.enrich import filter_not_null
from shoptrail.plans.scratch import materialize
from shoptrail.schema import CART_ADD, PAGE_VIEW, PRODUCT_VIEW, PURCHASE, SEARCH
from shoptrail.session import run_concurrently

ACTIVITIES = {
    "page_views": PAGE_VIEW,
    "searches": SEARCH,
    "product_views": PRODUCT_VIEW,
    "cart_adds": CART_ADD,
    "purchases": PURCHASE,
}


def shopper_segments(
    events: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each user's activity counts and k-means ``segment``, numbered from least to most active.

    Counts are scaled as ``ln(1 + count)`` so that crawlers do not dominate the clusters. Users with identical counts
    are clustered as one weighted point. Event time is not used.
    """
    users = materialize(
        filter_not_null(events, "user_id")
        .groupBy("user_id")
        .agg(
            *(
                count_type(event_type).alias(name)
                for name, event_type in ACTIVITIES.items()
            )
        )
    )
    features = [F.log1p(name) for name in ACTIVITIES]
    points = materialize(users.groupBy(*ACTIVITIES).count()).select(
        F.array(*features).alias("point"), "count"
    )

    def compute_squared_distance(center: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, center, strict=True)
        )

    distances = F.array(
        *map(
            compute_squared_distance,
            sorted(_fit_centers(points, num_segments, seed), key=sum),
        )
    ).cast("array<double>")
    return users.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centers(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return weighted k-means centers, or the points themselves if there are too few to cluster."""
    first_points = [row.point for row in points.head(k + 1)]
    if len(first_points) <= k:
        return first_points
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    # Try both init modes: k-means|| tends to give a single outlier its own cluster, and random centers can start too
    # close together.
    estimators = (
        KMeans(
            k=k,
            weightCol="count",
            initMode=mode,
            initSteps=k,
            seed=seed,
            maxIter=100,
            tol=5e-3,
        )
        for mode in ("k-means||", "random")
    )
    models = run_concurrently(
        points.sparkSession,
        (partial(estimator.fit, vectors) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [center.tolist() for center in best_model.clusterCenters()]
