"""Detect anomalous sessions, such as crawlers, shared ids and test orders."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import evaluate_once
from shoptrail.functions.commerce import count_type, sum_or_zero
from shoptrail.functions.times import seconds_between
from shoptrail.operators.enrich import filter_not_null
from shoptrail.operators.sessions import session_bounds_aggregates
from shoptrail.plans.scratch import materialize
from shoptrail.schema import FUNNEL, PAGE_VIEW, SEARCH

ACTIONS = (PAGE_VIEW, SEARCH, *FUNNEL)
# Added to each feature's variance, so the score stays finite when a feature is constant across all inliers.
_VARIANCE_FLOOR = 1e-3


def unusual_sessions(events: DataFrame, inlier_fraction: float = 0.99) -> DataFrame:
    """Score each session by how far its pace, action mix and spending deviate from those of typical sessions.

    The score is the Mahalanobis distance, so it also detects unusual combinations of typical feature values. The model
    is fitted to all sessions, then refitted to the closest ``inlier_fraction`` so that outliers do not inflate the
    covariance. ``main_trait`` names the feature that contributes most to the distance.
    """
    sessions = materialize(
        filter_not_null(events, "session_id")
        .groupBy("session_id")
        .agg(
            *session_bounds_aggregates(),
            sum_or_zero("revenue").alias("revenue"),
            *(count_type(name).alias(name) for name in ACTIONS),
        )
        .withColumn("seconds", seconds_between("first_ts", "last_ts"))
        .select(
            "session_id",
            "events",
            "seconds",
            "revenue",
            *(value.alias(name) for name, value in _session_features().items()),
        )
    )
    feature_cols = list(_session_features())
    initial_scores = _with_mahalanobis_distance(sessions, sessions, feature_cols)
    threshold = initial_scores.agg(
        F.percentile_approx("score", inlier_fraction)
    ).first()[0]
    scored = _with_mahalanobis_distance(
        sessions,
        initial_scores.filter(F.col("score") <= F.lit(threshold)),
        feature_cols,
    )
    top_feature = F.element_at(
        F.lit(feature_cols),
        F.array_position("shares", F.array_max("shares")).cast("int"),
    )
    return scored.select(
        "session_id",
        "events",
        "seconds",
        "revenue",
        "score",
        top_feature.alias("main_trait"),
    )


def _session_features() -> dict[str, Column]:
    """Build the feature expressions. Log and square-root transforms reduce skew, as the distance assumes normality."""
    events = F.col("events")
    revenue = F.col("revenue")
    return {
        "length": F.log(events),
        "pace": F.log1p(F.col("seconds") / events),
        "spending": F.signum(revenue) * F.log1p(F.abs(revenue)),
        **{f"{name}_share": F.sqrt(F.col(name) / events) for name in ACTIONS},
    }


def _with_mahalanobis_distance(
    df: DataFrame, reference_df: DataFrame, feature_cols: list[str]
) -> DataFrame:
    """Add ``score``, the Mahalanobis distance based on the mean and covariance of ``reference_df``.

    Also add ``shares``, each feature's contribution to the squared distance.
    """
    product_means = (
        F.avg(F.col(left) * F.col(right))
        for index, left in enumerate(feature_cols)
        for right in feature_cols[index:]
    )
    moments = np.nan_to_num(
        np.array(
            reference_df.agg(*map(F.avg, feature_cols), *product_means).first(),
            dtype=float,
        )
    )
    mean = moments[: len(feature_cols)]
    second_moments = np.zeros((len(feature_cols), len(feature_cols)))
    upper_indices = np.triu_indices(len(feature_cols))
    second_moments[upper_indices] = second_moments.T[upper_indices] = moments[
        len(feature_cols) :
    ]
    precision = np.linalg.inv(
        second_moments
        - np.outer(mean, mean)
        + _VARIANCE_FLOOR * np.eye(len(feature_cols))
    )

    deviations = [
        F.col(name) - feature_mean
        for name, feature_mean in zip(feature_cols, mean.tolist(), strict=True)
    ]
    contributions = (
        deviation
        * sum(weight * other for weight, other in zip(weights, deviations, strict=True))
        for deviation, weights in zip(deviations, precision.tolist(), strict=True)
    )
    squared_distance = sum(F.col("shares")[index] for index in range(len(feature_cols)))
    return df.withColumn("shares", evaluate_once(F.array(*contributions))).withColumn(
        "score", F.sqrt(F.abs(squared_distance))
    )
