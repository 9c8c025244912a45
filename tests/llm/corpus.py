"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "key Results found row count host lines first id score shard slot kept n_words a.b".split()

_SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po ra se ti vo ña ül".split()


def generate_text(num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blank and very long texts, duplicate rows and duplicate IDs."""
    typical_text = generate_text(80, "ordinary")
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, typical_text),
        (4, typical_text),
        (5, generate_text(60, "one")),
        (5, generate_text(60, "another")),
        (None, generate_text(70, "nameless")),
        (None, None),
        (6, "One"),
        (7, "ONE  two\n"),
        (-8, "Ñandú straße 語 \U0001f600 #*$ a|b \x00\x1c x\n\nx\nx"),
        (9, "la " * 400),
        (2**40, generate_text(40_000, "long") + "\n" + typical_text),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def encoded(text: str | None) -> bytes:
    return (text or "").encode()
