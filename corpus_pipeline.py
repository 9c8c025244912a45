"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output,
texts are never truncated, and ids may be null or duplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.boilerplate import drop_boilerplate_lines
from pricetrail.llm.decontamination import flag_contamination
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.queries import (
    END_OF_DOCUMENT_ID,
    TOXIC_FROM,
    piece_digests,
    tokenizer_file,
    toxicity_model,
)
from pricetrail.llm.simhash import drop_near_duplicates
from pricetrail.llm.tables import open_table, prepare_session
from pricetrail.llm.toxicity import score_toxicity
from pricetrail.session import materialise, ensure_parallelism


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts have no terms. Duplicate rows get the same result, and a score of 0.5 counts as toxic.
    """
    input_df = ensure_parallelism(_pack_unused_columns(spark, docs, "doc_id", "text"))
    scored = score_toxicity(input_df, toxicity_model(spark, sf_dir))
    return scored.filter(F.col("toxicity") < TOXIC_FROM).select(
        _unpack_columns(docs, input_df)
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its texts without dropping any documents.

    Null texts stay null, null sources are grouped together, and each duplicate row counts as a page.
    """
    input_df = _pack_unused_columns(spark, docs, "doc_id", "text", "source", "n_chars")
    cleaned = drop_boilerplate_lines(input_df).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return cleaned.select(_unpack_columns(docs, input_df))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null and blank texts are duplicates of each other, null ids sort last, and identical rows are deduplicated.
    """
    prepare_session(spark)
    return drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=3, max_distance=2
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    input_df = ensure_parallelism(_pack_unused_columns(spark, docs, "doc_id", "text"))
    flagged = flag_contamination(input_df, open_table(spark, sf_dir, "benchmark"))
    return flagged.filter(~F.col("contaminated")).select(
        _unpack_columns(docs, input_df)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in 2048-token sequences.

    A null or empty text yields only the end-of-document token, and every duplicate row is packed.
    """
    prepare_session(spark)
    return piece_digests(
        pack_documents(docs, tokenizer_file(), END_OF_DOCUMENT_ID), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared directory."""
    docs = open_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def _pack_unused_columns(
    spark: SparkSession, docs: DataFrame, *used_cols: str
) -> DataFrame:
    """Select the columns a stage uses and nest the rest in a struct so its output can't overwrite them."""
    prepare_session(spark)
    present_cols = [name for name in used_cols if name in docs.columns]
    return docs.select(
        *present_cols, F.struct(docs.drop(*used_cols)["*"]).alias("others")
    )


def _unpack_columns(docs: DataFrame, packed_df: DataFrame) -> list[Column | str]:
    return [
        name if name in packed_df.columns[:-1] else F.col("others")[name].alias(name)
        for name in docs.columns
    ]
