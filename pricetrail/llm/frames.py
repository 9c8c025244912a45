"""Helpers that corpus operators use to read documents and attach results to them.

A document has a ``doc_id`` and a ``text``. Both are nullable and neither has to be unique. Other
columns pass through unchanged, unless a result column of the same name overwrites them.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pricetrail.operators.groups import join_totals

# Target bytes of text per batch, which bounds Python worker memory.
BATCH_BYTES = 2 << 20


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, with nulls replaced by empty bytes."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def document_key(*extra_cols: str) -> Column:
    """Build the key that joins results to documents: ``doc_id`` plus a hash of ``text`` and ``extra_cols``."""
    return F.struct("doc_id", F.xxhash64("text", *extra_cols).alias("digest"))


def with_struct_fields(docs: DataFrame, results: Column) -> DataFrame:
    """Add the fields of the ``results`` struct to the documents as top-level columns."""
    struct_name = _unique_column_name(docs, "results")
    return _flatten_struct(docs.withColumn(struct_name, results), struct_name)


def join_by_document_key(
    docs: DataFrame, results: DataFrame, key: Column | None = None, how: str = "left"
) -> DataFrame:
    """Join ``results`` to the documents, matching its ``key`` column to ``key`` (default: `document_key`)."""
    name = _unique_column_name(docs, "found")
    keyed, key_name = _with_key_column(docs, document_key() if key is None else key)
    nested = results.select(
        F.col("key").alias(key_name), F.struct(*results.drop("key").columns).alias(name)
    )
    return _flatten_struct(
        join_totals(keyed, nested, [key_name], how).select(
            *_columns_without_key(keyed, key_name), name
        ),
        name,
    )


def deduplicate_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents whose `document_key` is in ``keys``, deduplicated to one row per key."""
    # Cast before joining: a cast in the join condition would make dropDuplicates shuffle the documents again.
    keyed, key_name = _with_key_column(
        docs, document_key().cast(keys.schema["key"].dataType)
    )
    matched = keyed.join(
        keys.select(F.col("key").alias(key_name)), key_name, "left_semi"
    )
    return matched.dropDuplicates([key_name]).select(
        *_columns_without_key(keyed, key_name)
    )


def map_text_batches(
    schema: str,
    func: Callable[[Iterator[list[bytes]]], Iterable[Sequence]],
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Compute one struct per text with an Arrow UDF. ``func`` yields one array per field for each batch in a task."""
    spark_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(spark_schema))

    def evaluate(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in func(text_batches(arrays, batch_bytes)):
            field_arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(field_arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so that a filter on one field doesn't make Spark evaluate it twice.
    return F.arrow_udf(evaluate, spark_schema).asNondeterministic()(text_bytes())


def map_text_partitions(
    docs: DataFrame,
    schema: str,
    func: Callable[[Iterator[list[bytes]]], Iterable[Sequence]],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to the text batches of each partition. It yields output batches as sequences of columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(spark_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(text_batches((batch[0] for batch in batches), batch_bytes)):
            yield pa.record_batch(list(columns), arrow_schema)

    return docs.select(text_bytes().alias("text")).mapInArrow(
        process_partition, spark_schema
    )


def text_batches(
    arrays: Iterable[pa.Array], batch_bytes: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield the texts in order, in non-empty batches of about ``batch_bytes``. Texts are never split."""
    for array in arrays:
        batch, size = [], 0
        for value in array:
            batch.append(value.as_py())
            size += len(batch[-1])
            if size >= batch_bytes:
                yield batch
                batch, size = [], 0
        if batch:
            yield batch
    # Release unused Arrow memory because the worker is reused for other tasks.
    pa.default_memory_pool().release_unused()


def build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build a list array of structs, where list i holds the elements ``offsets[i]:offsets[i + 1]``."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def _with_key_column(docs: DataFrame, key: Column) -> tuple[DataFrame, str]:
    key_name = _unique_column_name(docs, "key")
    return docs.withColumn(key_name, key), key_name


def _columns_without_key(df: DataFrame, key_name: str) -> list[Column]:
    """Return the non-key columns. Read ``doc_id`` from the key if present, so joins with and without it share a shuffle."""
    key_cols = {"doc_id"} & set(getattr(df.schema[key_name].dataType, "names", ()))
    return [
        F.col(key_name)[name].alias(name) if name in key_cols else _quoted_column(name)
        for name in df.columns[:-1]
    ]


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    replaced = {
        name.lower() for name in (struct_name, *df.schema[struct_name].dataType.names)
    }
    return df.select(
        *(_quoted_column(name) for name in df.columns if name.lower() not in replaced),
        f"{struct_name}.*",
    )


def _unique_column_name(df: DataFrame, name: str) -> str:
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
