"""Extract and aggregate search result attributes, such as brand, colour or units per pack."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.extraction import HTTP_OK, explode_page_results
from pricetrail.operators.medians import aggregate_with_median
from pricetrail.session import materialise


def explode_attributes(results: DataFrame) -> DataFrame:
    """Explode ``attributes`` into one row per distinct id, with its last value and number of ``occurrences``."""
    other_columns = [name for name in results.columns if name != "attributes"]
    ids = F.col("ids")
    values = F.col("values")
    attribute_id = F.col("attribute_id")
    reversed_attrs = F.reverse("attributes")
    return (
        results.select(
            *other_columns,
            reversed_attrs["id"].alias("ids"),
            reversed_attrs["value_name"].alias("values"),
        )
        .withColumn("attribute_id", F.explode(F.array_distinct(ids)))
        .filter(attribute_id.isNotNull())
        .select(
            *other_columns,
            attribute_id,
            F.element_at(values, F.array_position(ids, attribute_id).cast("int")).alias(
                "attribute_value"
            ),
            (F.size(ids) - F.size(F.array_remove(ids, attribute_id))).alias(
                "occurrences"
            ),
        )
    )


def extract_listing_attributes(pages: DataFrame) -> DataFrame:
    """Return one row per readable page, result and attribute. Duplicates keep the last value, even if null."""
    results = explode_page_results(pages, "id", "attributes").select(
        "page_id",
        "result_pos",
        F.col("result.id").alias("listing_id"),
        "result.attributes",
    )
    return explode_attributes(results).select(
        "page_id",
        "result_pos",
        "attribute_id",
        "listing_id",
        "attribute_value",
        "occurrences",
    )


def attribute_prices(pages: DataFrame) -> DataFrame:
    """Compute the offer count, median price and minimum price per entry and attribute value.

    Only offers in new condition that match all search terms are included, deduplicated to their latest fetch.
    """
    results = explode_page_results(
        pages.filter(F.col("http_status") == HTTP_OK),
        "id",
        "condition",
        "price",
        "attributes",
    )
    is_offer = (
        F.col("result.id").isNotNull()
        & (F.col("result.condition") == "new")
        & (F.col("result.price") > 0)
    )
    latest_fetch = F.max(
        F.struct(
            "fetched_at",
            "page_id",
            -F.col("result_pos"),
            "result.price",
            "result.attributes",
        )
    )
    offers = (
        results.filter(F.col("is_primary") & is_offer)
        .groupBy("item_id", "result.id")
        .agg(latest_fetch.alias("last"))
        .select("item_id", "last.price", "last.attributes")
    )
    attribute_prices = explode_attributes(offers).select(
        "item_id",
        "attribute_id",
        F.trim(F.lower("attribute_value")).alias("attribute_value"),
        "price",
    )
    keys = ["item_id", "attribute_id", "attribute_value"]
    return aggregate_with_median(
        materialise(attribute_prices.dropna(), "attribute-values"),
        keys,
        "price",
        "price_median",
        F.count("*").alias("listings"),
        F.min("price").alias("price_min"),
    ).select(*keys, "listings", "price_median", "price_min")
