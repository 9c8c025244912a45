"""Schemas and shared key columns for all tables and files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()

# A search is one search config entry on one date; multiple entries can map to the same product.
SEARCH_KEYS = ["search_date", "item_id"]
PRODUCT_KEYS = ["product_category", "product_name"]
PRODUCT_DAY_KEYS = ["search_date", *PRODUCT_KEYS]
ENTRY_LABELS = ["search_terms", *PRODUCT_KEYS]

# Daily price metrics; each is stored as ``price_<metric>`` and referenced by a rule's ``alert_type``.
METRICS = ("count", "mean", "median", "min")

# Labels a review can assign to a search result; the first denotes the product itself.
KINDS = ("single", "bundle", "accessory", "unrelated")

# Maximum lengths of the warehouse's text columns, in UTF-8 bytes.
BYTE_LIMITS = {
    "listing_id": 50,
    "title": 256,
    "seller_id": 50,
    "search_terms": 256,
    "product_category": 50,
    "product_name": 100,
}


def make_struct(**fields: DataType) -> StructType:
    """Build a struct with the given nullable fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given fields appended."""
    return StructType(schema.fields + make_struct(**fields).fields)


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a copy of ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


SEARCH_CONFIG = make_struct(
    item_id=LONG,
    search_terms=TEXT,
    keywords=ArrayType(TEXT),
    product_category=TEXT,
    product_name=TEXT,
)

ALERT_CONFIG = make_struct(
    rule_id=LONG,
    product_category=TEXT,
    product_name=TEXT,
    alert_period=INT,
    alert_type=TEXT,
    alert_threshold=DOUBLE,
)

SEARCH_PAGES = make_struct(
    page_id=LONG,
    item_id=LONG,
    search_date=DATE,
    page_offset=INT,
    http_status=INT,
    fetched_at=TIMESTAMP,
    body=TEXT,
)

# Fields retained from each search result.
LISTING = make_struct(
    listing_id=TEXT,
    title=TEXT,
    item_condition=TEXT,
    price=DOUBLE,
    installments_rate=DOUBLE,
    seller_id=TEXT,
    shipping_free=BOOLEAN,
)

RAW_LISTINGS = StructType(
    make_struct(item_id=LONG, search_date=DATE, saved_at=TIMESTAMP).fields
    + LISTING.fields
)

FILTERED_LISTINGS = make_struct(
    search_date=DATE,
    item_id=LONG,
    listing_id=TEXT,
    title=TEXT,
    price=DOUBLE,
    seller_id=TEXT,
    search_terms=TEXT,
    product_category=TEXT,
    product_name=TEXT,
)

PRODUCTS_FILTERED = make_struct(
    listing_id=TEXT,
    title=TEXT,
    price=DOUBLE,
    seller_id=TEXT,
    search_date=DATE,
    load_date=DATE,
    search_terms=TEXT,
    product_category=TEXT,
    product_name=TEXT,
)

# Input schema for the warehouse load, which adds the load date.
LOADABLE_LISTINGS = drop_fields(PRODUCTS_FILTERED, "load_date")

STAGED_LISTINGS = StructType(
    make_struct(batch_id=LONG).fields + LOADABLE_LISTINGS.fields
)

PRICE_ANALYSIS = make_struct(
    search_date=DATE,
    load_date=DATE,
    product_category=TEXT,
    product_name=TEXT,
    price_count=INT,
    price_mean=DOUBLE,
    price_median=DOUBLE,
    price_min=DOUBLE,
)

DAILY_FIGURES = drop_fields(PRICE_ANALYSIS, "load_date")

ALERTS = make_struct(
    search_date=DATE,
    rule_id=LONG,
    alert_type=TEXT,
    alert_period=INT,
    alert_threshold=DOUBLE,
    product_category=TEXT,
    product_name=TEXT,
    category_and_name=TEXT,
    new_value=DOUBLE,
    old_value=DOUBLE,
    variation=DOUBLE,
)

LISTING_REVIEWS = make_struct(
    review_id=LONG, item_id=LONG, listing_id=TEXT, reviewed_on=DATE, verdict=TEXT
)
MATCH_REVIEWS = make_struct(
    match_id=LONG,
    item_id=LONG,
    listing_a=TEXT,
    listing_b=TEXT,
    reviewed_on=DATE,
    same_product=BOOLEAN,
)
