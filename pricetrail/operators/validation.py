"""Validate configuration files, and validate batches against the warehouse table schema."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetrail.functions.keywords import is_valid_pattern
from pricetrail.functions.logic import null_as_false
from pricetrail.operators.rules import WILDCARD, invalid_rule_reason
from pricetrail.schemas import (
    ALERT_CONFIG,
    BYTE_LIMITS,
    ENTRY_LABELS,
    LOADABLE_LISTINGS,
)

ENTRY_FLAGS = (
    "missing_field",
    "too_long",
    "bad_keyword",
    "upper_case_keyword",
    "repeated_entry",
)


class TableDefinitionError(ValueError):
    """A batch is missing a required column or has a column of the wrong type."""


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise unless ``df`` has every column in ``schema`` with the expected type. Reads no data."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise TableDefinitionError("; ".join(errors))


def is_too_long(name: str) -> Column:
    return (
        null_as_false(F.octet_length(name) > BYTE_LIMITS[name])
        if name in BYTE_LIMITS
        else F.lit(False)
    )


def violates_definition(schema: StructType = LOADABLE_LISTINGS) -> Column:
    """Return a predicate for rows the warehouse would reject: any column is null or exceeds its byte limit."""
    return reduce(
        or_, (F.col(name).isNull() | is_too_long(name) for name in schema.names)
    )


def get_valid_rows(df: DataFrame, schema: StructType = LOADABLE_LISTINGS) -> DataFrame:
    require_columns(df, schema)
    return df.filter(~violates_definition(schema))


def get_invalid_rows(
    df: DataFrame, schema: StructType = LOADABLE_LISTINGS
) -> DataFrame:
    """Return the rows the warehouse would reject, listing every violated constraint in ``reason``."""
    require_columns(df, schema)
    reasons = (
        F.when(F.col(name).isNull(), f"{name} is null").when(
            is_too_long(name), f"{name} is too long"
        )
        for name in schema.names
    )
    return df.filter(violates_definition(schema)).withColumn(
        "reason", F.concat_ws("; ", *reasons)
    )


def check_table_definition(
    batches: DataFrame, schema: StructType = LOADABLE_LISTINGS
) -> DataFrame:
    """Count null and over-length values per batch and column, in a single pass."""
    require_columns(batches, schema)

    def build_column_stats(name: str) -> Column:
        max_bytes = (
            F.max(F.octet_length(name))
            if name in BYTE_LIMITS
            else F.lit(None).cast("int")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_rows"),
            F.count_if(is_too_long(name)).alias("too_long_rows"),
            max_bytes.alias("max_bytes"),
        )

    return (
        batches.groupBy("batch_id")
        .agg(F.array(*map(build_column_stats, schema.names)).alias("findings"))
        .select("batch_id", F.inline("findings"))
        .withColumn("passed", (F.col("null_rows") == 0) & (F.col("too_long_rows") == 0))
    )


def check_search_config(entries: DataFrame) -> DataFrame:
    """Flag entries that would fail to load or would not filter as intended."""
    keywords = F.coalesce("keywords", F.array())
    blank_checks = [F.coalesce(F.trim(name), F.lit("")) == "" for name in ENTRY_LABELS]
    return _mark_duplicates(entries, "item_id", ENTRY_LABELS).select(
        "item_id",
        "file_pos",
        F.size(keywords).alias("keyword_count"),
        reduce(or_, blank_checks, F.col("keywords").isNull()).alias("missing_field"),
        reduce(or_, map(is_too_long, ENTRY_LABELS)).alias("too_long"),
        F.exists(
            keywords,
            lambda keyword: ~is_valid_pattern(keyword) | null_as_false(keyword == ""),
        ).alias("bad_keyword"),
        # Titles are lower-cased before matching and keywords are not, so these never match.
        F.exists(
            keywords, lambda keyword: null_as_false(keyword != F.lower(keyword))
        ).alias("upper_case_keyword"),
        F.col("is_repeat").alias("repeated_entry"),
    )


def is_flagged_entry() -> Column:
    return reduce(or_, map(F.col, ENTRY_FLAGS))


def check_alert_config(rules: DataFrame) -> DataFrame:
    """Return each rule's first validation error (or ``ok``) and its scope."""
    any_category = F.col("product_category") == WILDCARD
    any_name = F.col("product_name") == WILDCARD
    scope = (
        F.when(any_category & any_name, "everything")
        .when(~any_category & any_name, "category")
        .when(any_category & ~any_name, "name")
        .when(~any_category & ~any_name, "product")
    )
    verdict = F.coalesce(
        invalid_rule_reason(), F.when(F.col("is_repeat"), "repeated").otherwise("ok")
    )
    return _mark_duplicates(rules, "rule_id", ALERT_CONFIG.names[1:]).select(
        "rule_id", "file_pos", verdict.alias("verdict"), scope.alias("rule_scope")
    )


def is_flagged_rule() -> Column:
    return F.col("verdict") != "ok"


def _mark_duplicates(
    df: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``is_repeat``, true if a row with a lower id has the same values in ``columns`` (null-safe)."""
    first_ids_df = df.groupBy(*columns).agg(F.min(id_column).alias(id_column))
    marked_df = df.join(
        first_ids_df.select(id_column, F.lit(True).alias("is_original")),
        id_column,
        "left",
    )
    return marked_df.withColumn("is_repeat", F.col("is_original").isNull())
