"""Parse raw search responses with an explicit schema."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pricetrail.functions.logic import with_pushdown_barrier
from pricetrail.schemas import BOOLEAN, DOUBLE, LONG, TEXT, extend_schema, make_struct
from pricetrail.session import ensure_parallelism

# Schema of a single search result, using the marketplace's field names.
RESULT = make_struct(
    id=TEXT,
    title=TEXT,
    condition=TEXT,
    price=DOUBLE,
    installments=make_struct(rate=DOUBLE),
    seller=make_struct(id=TEXT),
    shipping=make_struct(free_shipping=BOOLEAN),
    attributes=ArrayType(make_struct(id=TEXT, value_name=TEXT)),
)
LISTING_FIELDS = (
    "id",
    "title",
    "condition",
    "price",
    "installments",
    "seller",
    "shipping",
)

# The key is random so that a response body cannot forge the sentinel and close its envelope early.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_pages(pages: DataFrame, result_fields: Sequence[str] = ("id",)) -> DataFrame:
    """Parse each page body, adding ``readable``, the response's header fields and its ``results``.

    Only ``result_fields`` are extracted from each result. Unless the body is exactly one complete, valid
    JSON value, ``readable`` is false and all parsed fields are null.
    """
    response_schema = make_struct(
        site_id=TEXT,
        query=TEXT,
        paging=make_struct(total=LONG, primary_results=LONG),
        results=ArrayType(StructType([RESULT[name] for name in result_fields])),
    )
    # Spark ignores content after the first JSON value, so wrap the body in an array and require the sentinel next.
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), "body", F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    array_schema = ArrayType(extend_schema(response_schema, **{_SENTINEL: BOOLEAN}))
    parsed = F.from_json(
        envelope,
        make_struct(**{_SENTINEL: array_schema}, damaged=TEXT),
        _STRICT_JSON_OPTIONS,
    )
    elements = F.col("parsed")[_SENTINEL]
    is_readable = (
        F.get(elements, 1)[_SENTINEL].isNotNull() & F.col("parsed.damaged").isNull()
    )

    def get_field(*path: str) -> Column:
        return F.when(is_readable, reduce(Column.getField, path, F.get(elements, 0)))

    return (
        ensure_parallelism(pages)
        .withColumn("parsed", with_pushdown_barrier(parsed))
        .select(
            *pages.columns,
            is_readable.alias("readable"),
            get_field("site_id").alias("site_id"),
            get_field("query").alias("query_text"),
            get_field("paging", "total").alias("total_results"),
            get_field("paging", "primary_results").alias("primary_results"),
            get_field("results").alias("results"),
        )
    )


def listing_columns(result: Column) -> list[Column]:
    """Flatten a parsed result into listing columns. A null or missing field at any level yields null."""
    return [
        result["id"].alias("listing_id"),
        result["title"].alias("title"),
        result["condition"].alias("item_condition"),
        result["price"].alias("price"),
        result["installments"]["rate"].alias("installments_rate"),
        result["seller"]["id"].alias("seller_id"),
        result["shipping"]["free_shipping"].alias("shipping_free"),
    ]


def result_count() -> Column:
    """Return the size of a parsed page's ``results`` array, or null if the array is null."""
    return F.when(F.col("results").isNotNull(), F.size("results"))
