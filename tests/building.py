"""Test data builders. Each returns a row of defaults, so a test overrides only the fields it cares about."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetrail import schemas
from pricetrail.sources.inputs import TABLES

_page_ids = count(1)

_DEFAULT_PRODUCT = {"product_category": "kitchen", "product_name": "kettle"}
_DEFAULT_OFFER = {
    "listing_id": "L1",
    "title": "Steel kettle",
    "price": 10000.0,
    "seller_id": "007",
}


def day(number: int) -> date:
    """Return the date ``number`` days after 2024-01-01. Day 0 is a Monday."""
    return date(2024, 1, 1) + timedelta(days=number)


def make_timestamp(hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_search_entry(**values: object) -> dict:
    return {
        "item_id": 1,
        "search_terms": "steel kettle",
        "keywords": [],
        **_DEFAULT_PRODUCT,
    } | values


def make_alert_rule(**values: object) -> dict:
    scope = {"product_category": "all", "product_name": "all"}
    return {
        "rule_id": 1,
        **scope,
        "alert_period": 1,
        "alert_type": "mean",
        "alert_threshold": 0.0,
    } | values


def result(**values: object) -> dict:
    sale_terms = {
        "installments": {"rate": 12.5},
        "seller": {"id": "007"},
        "shipping": {"free_shipping": False},
    }
    return {
        "id": "L1",
        "title": "Steel kettle",
        "condition": "new",
        "price": 10000,
        **sale_terms,
    } | values


def make_response_body(results: list | None, primary_results: int | None) -> str:
    paging = {"total": 999, "primary_results": primary_results}
    return json.dumps(
        {"site_id": "XX", "query": "steel kettle", "paging": paging, "results": results}
    )


def page(**values: object) -> dict:
    search_fields = {"item_id": 1, "search_date": day(0), "page_offset": 0}
    response_fields = {
        "http_status": 200,
        "fetched_at": make_timestamp(6),
        "body": make_response_body([result()], 1),
    }
    return {"page_id": next(_page_ids), **search_fields, **response_fields} | values


def raw(**values: object) -> dict:
    sale_terms = {
        "item_condition": "new",
        "installments_rate": 12.5,
        "shipping_free": False,
    }
    return {
        "item_id": 1,
        "search_date": day(0),
        "saved_at": make_timestamp(7),
        **_DEFAULT_OFFER,
        **sale_terms,
    } | values


def stored(**values: object) -> dict:
    return {
        **_DEFAULT_OFFER,
        "search_date": day(0),
        "load_date": day(0),
        "search_terms": "steel kettle",
        **_DEFAULT_PRODUCT,
    } | values


def staged(**values: object) -> dict:
    return stored(batch_id=1) | values


def make_price_stats(number: int, price: float, **values: object) -> dict:
    stats = {
        "price_count": 1,
        "price_mean": price,
        "price_median": price,
        "price_min": price,
    }
    return {
        "search_date": day(number),
        "load_date": day(number),
        **_DEFAULT_PRODUCT,
        **stats,
    } | values


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table to ``folder`` as Parquet. Those missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: object, name: str) -> list[Row]:
    """Read a table's rows from a data folder without using Spark."""
    return [
        Row(**row) for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def list_data_files(folder: object) -> list[Path]:
    """Recursively list the non-hidden files under ``folder``, sorted by path."""
    root = Path(getattr(folder, "path", folder))
    files = (path for path in root.rglob("*") if path.is_file())
    return sorted(
        path
        for path in files
        if not any(part[0] in "._" for part in path.relative_to(root).parts)
    )


def read_json_lines(folder: object) -> list[dict]:
    return [
        json.loads(line)
        for path in list_data_files(folder)
        for line in path.read_bytes().splitlines()
    ]


class DataFrameFactory:
    """Create DataFrames from test rows using the input table schemas."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def of(self, schema: StructType, rows: Iterable[dict]) -> DataFrame:
        return self.spark.createDataFrame(make_arrow_table(schema, rows), schema)

    def tuples(self, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        return self.of(schema, (dict(zip(schema.names, row)) for row in rows))

    def entries(self, *rows: dict) -> DataFrame:
        return self.of(schemas.SEARCH_CONFIG, rows)

    def rules(self, *rows: dict) -> DataFrame:
        return self.of(schemas.ALERT_CONFIG, rows)

    def pages(self, *rows: dict) -> DataFrame:
        return self.of(schemas.SEARCH_PAGES, rows)

    def raw(self, *rows: dict) -> DataFrame:
        return self.of(schemas.RAW_LISTINGS, rows)

    def staged(self, *rows: dict) -> DataFrame:
        return self.of(schemas.STAGED_LISTINGS, rows)

    def stored(self, *rows: dict) -> DataFrame:
        return self.of(schemas.PRODUCTS_FILTERED, rows)

    def figures(self, *rows: dict) -> DataFrame:
        return self.of(schemas.PRICE_ANALYSIS, rows)
