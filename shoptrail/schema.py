"""Clickstream event schema and the event types used by the metrics."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The twelve event fields, in the order producers write them.
EVENT_FIELDS = (
    "event_id",
    "event_time",
    "user_id",
    "session_id",
    "event_type",
    "page",
    "product_id",
    "category",
    "device_type",
    "country",
    "price",
    "quantity",
)
PRODUCT_FIELDS = ("product_id", "category", "price", "quantity")
REQUIRED_FIELDS = tuple(name for name in EVENT_FIELDS if name not in PRODUCT_FIELDS)
_NUMERIC_FIELD_TYPES = {"price": DoubleType(), "quantity": IntegerType()}

# All fields are nullable because files cannot enforce NOT NULL. ``operators.quality`` reports missing required fields.
EVENT_SCHEMA = StructType(
    [
        StructField(name, _NUMERIC_FIELD_TYPES.get(name, StringType()))
        for name in EVENT_FIELDS
    ]
)
STORED_EVENT_SCHEMA = StructType(
    [*EVENT_SCHEMA, StructField("landed_at", TimestampType())]
)

# Event types, in customer journey order.
SESSION_START = "session_start"
PAGE_VIEW = "page_view"
SEARCH = "search"
PRODUCT_VIEW = "product_view"
WISHLIST_ADD = "wishlist_add"
CART_ADD = "cart_add"
CHECKOUT = "checkout"
PURCHASE = "purchase"

FUNNEL = (PRODUCT_VIEW, CART_ADD, CHECKOUT, PURCHASE)
