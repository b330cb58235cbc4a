"""Jobs that fit a model to the stored events and apply it."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import forecast, outliers, propensity, recommendations, segments
from shoptrail.operators.enrich import enrich_timestamped
from shoptrail.sources.tables import shop_events


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability of each session in the last two days from its first 30 seconds."""
    return propensity.purchase_propensity(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly traffic per country for the last two days, training on earlier days."""
    return forecast.traffic_forecast(enrich_timestamped(shop_events(spark, data_dir)))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by browsing, search, add-to-cart and purchase activity."""
    return segments.shopper_segments(shop_events(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per user, training on all but the last two days."""
    return recommendations.recommend_products(
        enrich_timestamped(shop_events(spark, data_dir))
    )


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score for each session from its event rate, mix of event types and spending."""
    return outliers.unusual_sessions(enrich_timestamped(shop_events(spark, data_dir)))
