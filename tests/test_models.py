"""Tests for model holdout accuracy, data leakage and agreement with brute-force implementations."""

import zlib
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoptrail.functions.commerce import is_type
from shoptrail.jobs import predictions
from shoptrail.models import recommendations
from shoptrail.models.forecast import traffic_forecast
from shoptrail.models.outliers import unusual_sessions
from shoptrail.models.propensity import purchase_propensity
from shoptrail.models.segments import ACTIVITIES, shopper_segments
from shoptrail.operators.enrich import filter_not_null, enrich_timestamped
from shoptrail.sources.tables import shop_events
from tests.compare import run_sql, values
from tests.made_up import at, event


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def get_holdout_cutoff(timestamps: pd.Series) -> pd.Timestamp:
    return timestamps.max().floor("D") - timedelta(days=1)


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, data_dir):
    scored = predictions.purchase_propensity(spark, data_dir).toPandas()
    positives = scored.purchased.sum()
    negatives = (~scored.purchased).sum()
    auc = (
        scored.score.rank()[scored.purchased].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert scored.session_id.is_unique and scored.score.between(0, 1).all()
    assert auc >= 0.72
    assert scored.score.mean() == pytest.approx(scored.purchased.mean(), abs=0.03)


def test_propensity_does_not_leak_holdout_labels_or_events_after_feature_window(events):
    def make_session(session_id, day, *steps):
        return [
            event(at(event_time, day), event_type, session_id=session_id)
            for event_time, event_type in steps
        ]

    cart_add = ("10:00", "cart_add")
    search = ("10:00", "search")
    purchase = ("10:00:30.000001", "purchase")
    train_rows = [
        row
        for n in range(20)
        for row in make_session(f"a{n}", 0, cart_add, purchase)
        + make_session(f"b{n}", 0, search)
    ]
    scored = purchase_propensity(
        events(
            *train_rows,
            *(row for n in range(20) for row in make_session(f"b{n}", 1, purchase)),
            *make_session("leaves", 2, cart_add),
            *make_session("looks", 2, search),
            *make_session("surprises", 2, search, ("10:01", "cart_add"), purchase),
            *make_session("too quick", 2, search, ("10:00:30", "purchase")),
        )
    )
    abandoned, browsed, converted = values(scored)
    assert (abandoned[:2], browsed[:2], converted[:2]) == (
        ("leaves", False),
        ("looks", False),
        ("surprises", True),
    )
    assert abandoned[2] > 0.9 and browsed[2] == converted[2] < 0.1


def test_propensity_defaults_to_one_half_without_training_data(events):
    assert values(purchase_propensity(events(event("10:00")))) == [("s", False, 0.5)]


def test_forecast_outperforms_mean_baseline(spark, data_dir):
    history = (
        filter_not_null(enrich_timestamped(shop_events(spark, data_dir)), "country")
        .select("country", "event_ts")
        .toPandas()
    )
    cutoff = get_holdout_cutoff(history.event_ts)
    train_hours = (cutoff - history.event_ts.min().floor("D")) / timedelta(hours=1)
    baseline = history[history.event_ts < cutoff].country.value_counts() / train_hours
    result = predictions.traffic_forecast(spark, data_dir).toPandas()
    assert (
        len(result) == 48 * len(baseline)
        and result.events.sum() == (history.event_ts >= cutoff).sum()
    )
    assert (result.forecast - result.events).abs().sum() <= 0.7 * (
        result.country.map(baseline) - result.events
    ).abs().sum()


def test_forecast_ignores_single_spike_and_holdout_days(events):
    counts = [2, 2, 50, 2, 2, 30, 0]
    rows = [
        event(at("10:00", day))
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    result = traffic_forecast(events(*rows, event(at("05:00", day=6), country="new")))
    assert result.count() == 48
    assert values(result.where("forecast > 0")) == [
        ("US", at("10:00", 5), 30, 2.0),
        ("US", at("10:00", 6), 0, 2.0),
    ]


def test_forecast_is_robust_to_isolated_old_events(spark, data_dir, events):
    history = enrich_timestamped(shop_events(spark, data_dir))
    with_outliers = history.union(
        events(*(event(at("10:00", day=-100 * i)) for i in range(1, 7)))
    )
    before, after = (
        traffic_forecast(df).agg(F.sum("forecast")).first()[0]
        for df in (history, with_outliers)
    )
    assert after == pytest.approx(before, rel=0.002)


@pytest.mark.parametrize(
    ("counts", "level"), [([6], 6), ([3, 9], 6), ([9, 18, 36], 20), ([1, 2, 4, 17], 4)]
)
def test_trimmed_mean_handles_any_history_length(events, counts, level):
    rows = [
        event(at("10:00", day))
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    result = traffic_forecast(events(*rows), hours=24, holdout_days=0)
    assert values(result.where("forecast > 0"), "forecast") == [(pytest.approx(level),)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_converge_with_low_within_cluster_variance(spark, data_root, scale):
    users = (
        predictions.shopper_segments(spark, str(data_root / scale))
        .toPandas()
        .sort_values("user_id")
    )
    count_exprs = ", ".join(
        f"count(*) FILTER (event_type = '{event_type}')"
        for event_type in ACTIVITIES.values()
    )
    sql = f"SELECT user_id, {count_exprs} FROM shop_events WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 1"
    assert (
        users.drop(columns="segment").to_numpy()
        == run_sql(sql, data_root / scale).to_pandas().to_numpy()
    ).all()
    features = np.log1p(users[list(ACTIVITIES)].to_numpy())
    labels = users.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.stack([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98


def test_segments_handle_fewer_distinct_feature_vectors_than_clusters(raw):
    df = raw(
        event("10:00", None, user_id="idle"),
        event("10:00", user_id="a"),
        event("10:00", user_id="b"),
    )
    assert values(shopper_segments(df), "user_id", "segment") == [
        ("a", 1),
        ("b", 1),
        ("idle", 0),
    ]


def split_user_products(
    spark, data_dir
) -> tuple[dict[str, list[str]], dict[str, set[str]]]:
    """Return each user's training products, ordered by first interaction, and their holdout products."""
    df = filter_not_null(
        enrich_timestamped(shop_events(spark, data_dir)), "user_id", "product_id"
    )
    interactions = df.where(is_type("product_view", "cart_add", "purchase")).select(
        "user_id", "event_ts", "product_id"
    )
    interactions = interactions.toPandas().sort_values(["event_ts", "product_id"])
    is_train = interactions.event_ts < get_holdout_cutoff(interactions.event_ts)
    train = (
        interactions[is_train]
        .drop_duplicates(["user_id", "product_id"])
        .groupby("user_id")
        .product_id.agg(list)
    )
    return (
        train.to_dict(),
        interactions[~is_train].groupby("user_id").product_id.agg(set).to_dict(),
    )


def collect_recommendations(spark, data_dir) -> dict[str, list[str]]:
    recs_by_user = defaultdict(list)
    for user, rank_no, product in values(
        predictions.product_recommendations(spark, data_dir)
    ):
        recs_by_user[user].append(product)
        assert rank_no == len(recs_by_user[user])
    return recs_by_user


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    (train, holdout), recs_by_user = split_user_products(
        spark, data_dir
    ), collect_recommendations(spark, data_dir)
    popular = [
        product
        for product, _ in Counter(
            p for products in train.values() for p in products
        ).most_common()
    ]
    hits = baseline_hits = 0
    for user in train.keys() & holdout.keys():
        seen = set(train[user])
        hits += bool(holdout[user].intersection(recs_by_user[user]))
        baseline_hits += bool(
            holdout[user].intersection(
                [product for product in popular if product not in seen][:10]
            )
        )
    assert hits >= 1.5 * baseline_hits > 0


@pytest.mark.parametrize("tables", ["stored", "awkward"])
def test_recommendations_match_brute_force_scoring(
    spark, data_root, awkward_dir, tables
):
    data_dir = awkward_dir if tables == "awkward" else str(data_root / "sf0.01")
    train, _ = split_user_products(spark, data_dir)
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    edges = defaultdict(Counter)
    for src, dst in (
        pair for products in train.values() for pair in pairwise(products)
    ):
        edges[src][dst] += 1
        edges[dst][src] += 1
    recs_by_user = collect_recommendations(spark, data_dir)
    for user, products in train.items():
        scores = {product: -1 / count for product, count in user_counts.items()}
        for anchor in products:
            for product, weight in edges[anchor].items():
                scores[product] = max(
                    scores[product],
                    weight / (edges[anchor].total() + recommendations.SMOOTHING),
                )
        ranked = sorted(
            (-scores[p], zlib.crc32(p.encode()) % 32, p)
            for p in scores.keys() - set(products)
        )
        assert recs_by_user[user] == [product for *_, product in ranked[:10]]


def test_injected_anomalies_score_in_top_two_percent(spark, data_root, raw):
    def make_session(session_id, event_type, count, interval_seconds, **fields):
        timestamps = (
            at("10:00") + timedelta(seconds=interval_seconds * i) for i in range(count)
        )
        return [
            event(ts, event_type, session_id=session_id, **fields) for ts in timestamps
        ]

    anomalies = raw(
        *make_session("planted crawler", "page_view", 2000, 0.2),
        *make_session("planted spender", "purchase", 2, 20, price=1e9),
        *make_session("planted shared id", "search", 3, 300_000),
    )
    scored = unusual_sessions(
        enrich_timestamped(
            shop_events(spark, str(data_root / "sf0.01")).union(anomalies)
        )
    )
    assert scored.where(
        F.isnull("score") | F.isnan("score") | (F.col("score") < 0)
    ).isEmpty()
    top = {
        row.session_id: row.main_trait
        for row in scored.orderBy(F.desc("score")).head(scored.count() // 50)
    }
    expected = {
        "planted crawler": "length",
        "planted spender": "spending",
        "planted shared id": "pace",
    }
    assert expected.items() <= top.items()
