"""Read and write the hand-edited search list and alert rules, stored as ordered multi-line JSON arrays.

A path is either a single file or a folder of part files that form one array in filename order. IDs are
optional: either give every entry a unique ID, or omit them all to use each entry's position as its ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pricetrail.schemas import ALERT_CONFIG, SEARCH_CONFIG
from pricetrail.sources.json_arrays import read_array, write_array

# Maps table column names to the shorter JSON keys used in the files.
FILE_KEYS = {
    "product_category": "category",
    "product_name": "name",
    "alert_period": "period",
    "alert_type": "type",
    "alert_threshold": "threshold",
}


def read_search_config(spark: SparkSession, path: str) -> DataFrame:
    """Read the search list, adding each entry's zero-based position as ``file_pos``."""
    return _read_entries(spark, path, SEARCH_CONFIG)


def read_alert_config(spark: SparkSession, path: str) -> DataFrame:
    """Read the alert rules, adding each rule's zero-based position as ``file_pos``."""
    return _read_entries(spark, path, ALERT_CONFIG)


def write_search_config(entries: DataFrame, path: str) -> None:
    """Write the search list as editable JSON to the new folder ``path``, ordered by ``item_id``."""
    _write_entries(entries, path, SEARCH_CONFIG)


def write_alert_config(rules: DataFrame, path: str) -> None:
    """Write the alert rules as editable JSON to the new folder ``path``, ordered by ``rule_id``."""
    _write_entries(rules, path, ALERT_CONFIG)


def _read_entries(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse each entry separately, so that a type mismatch nulls only the affected field.

    Raises ValueError if the file is not a JSON array, since continuing would silently monitor nothing,
    or if IDs are duplicated or partially missing, since listings would be attributed to the wrong product.
    """
    file_schema = StructType(
        [
            StructField(FILE_KEYS.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
    parsed_df = read_array(spark, path).select(
        F.from_json("text", file_schema).alias("entry"), "position"
    )
    entries = parsed_df.select("entry.*", "position").toDF(*schema.names, "file_pos")
    id_column = schema.names[0]
    total, with_id, distinct = entries.agg(
        F.count("*"), F.count(id_column), F.count_distinct(id_column)
    ).first()
    if with_id and distinct < total:
        raise ValueError(
            f"{path}: {total - with_id} entries lack an {id_column} and {with_id - distinct} repeat one"
        )
    return entries.withColumn(id_column, F.coalesce(id_column, "file_pos"))


def _write_entries(entries: DataFrame, path: str, schema: StructType) -> None:
    entry_json = F.to_json(
        F.struct(
            *(F.col(name).alias(FILE_KEYS.get(name, name)) for name in schema.names)
        )
    )
    write_array(
        entries.select(schema.names[0], entry_json.alias("text")),
        schema.names[0],
        "text",
        path,
    )
