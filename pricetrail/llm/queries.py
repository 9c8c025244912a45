"""Predefined corpus jobs. Each takes a SparkSession and a data directory and applies an operator to a full table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.boilerplate import drop_boilerplate_lines
from pricetrail.llm.context_mixing import score_context_mixing, train_context_mixing
from pricetrail.llm.decontamination import flag_contamination
from pricetrail.llm.frames import document_key, text_bytes
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.repetition import flag_repetition
from pricetrail.llm.sharding import assign_shards, even_layout, shard_for_key
from pricetrail.llm.simhash import near_duplicate_groups
from pricetrail.llm.substring_dedup import remove_repeated_strings
from pricetrail.llm.tables import open_table
from pricetrail.llm.toxicity import ToxicityModel, score_toxicity
from pricetrail.llm.toxicity_fit import fit_toxicity
from pricetrail.llm.unigrams import count_tokens, score_unigrams
from pricetrail.llm.wrappers import extract_main_text
from pricetrail.session import ensure_parallelism

TOXIC_FROM = 0.5
END_OF_DOCUMENT_ID = 1
SHARDS = 40

# Per-document storage overhead in a shard, in bytes, excluding the text.
RECORD_OVERHEAD = 16


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-mixing model and a unigram baseline, holding out one of seven folds."""
    docs = _load_texts(spark, data_dir).withColumns(
        {"key": document_key(), "held_out": _in_fold(2, of=7)}
    )
    train_docs = docs.filter(~F.col("held_out"))
    # Score in two passes so each task needs one Python worker; a single pass would need two.
    mixing_scores = score_context_mixing(docs, train_context_mixing(train_docs)).select(
        "key", "score", "bits_per_byte"
    )
    scored = score_unigrams(docs, count_tokens(train_docs)).join(
        mixing_scores.dropDuplicates(["key"]), "key"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings repeated in the corpus and return per-document counts and a hash of the result."""
    return remove_repeated_strings(_load_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return piece_digests(
        pack_documents(
            open_table(spark, data_dir, "documents"),
            tokenizer_file(),
            END_OF_DOCUMENT_ID,
        )
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = extract_main_text(ensure_parallelism(open_table(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_load_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document."""
    cleaned = drop_boilerplate_lines(open_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "source",
        "text",
        "n_lines",
        F.size("dropped_lines").alias("n_dropped"),
    )


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards by id, and report its shard after a 41st is added."""
    records = open_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = assign_shards(records, even_layout(SHARDS), content="text_crc32")
    return assigned.withColumn(
        "grown_shard", shard_for_key("doc_id", even_layout(SHARDS + 1))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of one of five folds."""
    return score_toxicity(
        _load_texts(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        "n_terms",
        "n_misspelled",
        "n_quoted",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match for each."""
    flagged = flag_contamination(
        _load_texts(spark, data_dir), open_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "score",
        "item_id",
        "match_start",
        "match_end",
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as ``kept`` if they have at least ten words and are within the repetition thresholds."""
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    return flag_repetition(_load_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("repetitive")).alias("kept"),
        "covered_fraction",
        "longest_repeat",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``, excluding the held-out fold."""
    return fit_toxicity(
        _load_texts(spark, data_dir),
        open_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5)),
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def piece_digests(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's position, a checksum of its token ids, and any ``extra_cols``."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        open_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id`` as a string. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
