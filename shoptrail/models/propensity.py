"""Predict a session's purchase probability from its earliest events."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import nulls_last_sort_keys
from shoptrail.functions.commerce import count_type, event_time_if_type
from shoptrail.functions.times import SECOND, shift
from shoptrail.models.holdout import HOLDOUT_DAYS, holdout_start
from shoptrail.operators.enrich import filter_not_null
from shoptrail.operators.sessions import session_bounds_aggregates
from shoptrail.plans.groups import join_skewed_lookup
from shoptrail.plans.scratch import materialize, new_scratch_path, temporary_folder
from shoptrail.schema import (
    CART_ADD,
    CHECKOUT,
    PAGE_VIEW,
    PRODUCT_VIEW,
    PURCHASE,
    SEARCH,
    SESSION_START,
)

OBSERVATION_WINDOW = 30 * SECOND
DEFAULT_SCORE = 0.5

_COUNTED_TYPES = (SESSION_START, PAGE_VIEW, SEARCH, PRODUCT_VIEW, CART_ADD, CHECKOUT)
_ENTRY_FIELDS = ("page", "device_type", "country")
_FEATURES = [*_COUNTED_TYPES, *_ENTRY_FIELDS, "last_type"]


def purchase_propensity(
    events: DataFrame,
    opening: timedelta = OBSERVATION_WINDOW,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return the propensity score and ``purchased`` label for each session that starts in the holdout period.

    A logistic regression is trained only on events before that period, with features from each session's initial
    observation window (``opening``). Sessions that purchase within that window are excluded, since their outcome is
    already known.
    """
    with temporary_folder(events.sparkSession, "openings") as folder:
        session_events = filter_not_null(events, "session_id").select(
            "session_id", "event_ts", "event_type", *_ENTRY_FIELDS
        )
        sessions = materialize(
            _build_early_session_features(materialize(session_events, folder), opening)
        )
    cutoff = holdout_start(sessions, "last_ts", holdout_days)
    observation_end = shift("first_ts", opening)
    eligible_sessions = sessions.filter(
        F.isnull("purchase_ts") | (F.col("purchase_ts") > observation_end)
    )
    # All features are categorical, so sessions with the same features and label collapse into one weighted example.
    training_examples = materialize(
        eligible_sessions.filter(observation_end < cutoff)
        .groupBy(
            *_FEATURES,
            F.when(F.col("purchase_ts") < cutoff, 1.0).otherwise(0.0).alias("label"),
        )
        .count()
    )
    scored = _with_scores(
        eligible_sessions.filter(F.col("first_ts") >= cutoff), training_examples
    )
    return scored.select(
        "session_id", F.isnotnull("purchase_ts").alias("purchased"), "score"
    )


def _build_early_session_features(events: DataFrame, opening: timedelta) -> DataFrame:
    """Return one row per session with its time bounds, first purchase time and observation window features."""
    sessions = events.groupBy("session_id").agg(
        *session_bounds_aggregates(),
        F.min(event_time_if_type(PURCHASE)).alias("purchase_ts"),
    )
    first_event = F.min(F.struct("event_ts", *nulls_last_sort_keys(*_ENTRY_FIELDS)))
    return (
        join_skewed_lookup(events, sessions, ["session_id"], demand="events")
        .filter(F.col("event_ts") <= shift("first_ts", opening))
        .groupBy("session_id", "first_ts", "last_ts", "purchase_ts")
        .agg(
            *(
                F.ceil(F.log2(count_type(event_type) + 1)).alias(event_type)
                for event_type in _COUNTED_TYPES
            ),
            *(first_event[field].alias(field) for field in _ENTRY_FIELDS),
            F.max(F.struct("event_ts", "event_type"))["event_type"].alias("last_type"),
        )
    )


def _with_scores(sessions: DataFrame, training_examples: DataFrame) -> DataFrame:
    min_label, max_label = training_examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return sessions.withColumn(
            "score", F.lit(DEFAULT_SCORE if min_label is None else min_label)
        )
    # Feature hashing keeps the model size fixed regardless of page cardinality.
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_FEATURES,
        outputCol="features",
        numFeatures=1 << 13,
    )
    # Save and reload to drop the training summary, whose SparkSession reference can break task serialization.
    path = new_scratch_path(training_examples.sparkSession, "propensity-model")
    LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(
        hasher.transform(training_examples)
    ).save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(hasher.transform(sessions)).withColumn(
        "score", vector_to_array(F.col("probability"))[1]
    )
