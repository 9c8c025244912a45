"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code bucket keys to find candidate pairs."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricetrail.llm.frames import document_key, deduplicate_by_keys, map_text_batches
from pricetrail.llm.golay import MAX_DISTANCE, GolayDecoder
from pricetrail.operators.graph import connected_components
from pricetrail.operators.groups import join_totals
from pricetrail.session import materialise

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 64,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. A text with fewer than ``shingle_words`` words is a single shingle. Null and blank
    texts have fingerprint 0. Duplicate rows are preserved. Null ids are grouped as usual but ignored when
    choosing ``component_id``, which is null only if every id in the group is null. Empty input yields
    empty output, and other columns are ignored.

    ``max_bucket_size`` limits the comparisons per fingerprint and bucket key without affecting recall.
    """
    components = _assign_components(docs, shingle_words, max_distance, max_bucket_size)
    component_ids = components.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return join_totals(components, component_ids, ["root"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 64,
) -> DataFrame:
    """Keep exactly one full row per group from `near_duplicate_groups`, choosing the smallest id."""
    components = _assign_components(docs, shingle_words, max_distance, max_bucket_size)
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    return deduplicate_by_keys(
        docs, components.groupBy("root").agg(min_key.alias("key"))
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer. A bit is set if more than half of the shingle hashes set it."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    ).astype(">u8")
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, hashes.size, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > hashes.size).tobytes(), signed=True
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Build edges (``node``, ``other``) between distinct fingerprints within ``max_distance`` bits.

    The edges yield the same connected components as the full set of such pairs. Each fingerprint is
    indexed under its three nearest-codeword keys and probes the index with all of its keys. Fingerprints
    that probe a bucket larger than ``max_bucket_size`` are linked without pairwise comparison.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    index = fingerprints.select(
        F.col("fingerprint").alias("other"),
        F.explode(_keys(codewords=1)).alias("bucket"),
    )
    probes = fingerprints.select(
        F.col("fingerprint").alias("node"),
        F.explode(_keys(codewords=6)).alias("bucket"),
    )
    skewed_buckets = materialise(
        index.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_bucket_size)
        .drop("count"),
        "crowded",
    )

    candidates = probes.join(
        index.join(skewed_buckets, "bucket", "left_anti"), "bucket"
    ).filter(F.col("node") > F.col("other"))
    edges = candidates.filter(
        F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_distance
    ).drop("bucket")
    if not max_distance or skewed_buckets.isEmpty():
        return edges
    skewed_nodes = (
        probes.join(skewed_buckets, "bucket", "left_semi").select("node").distinct()
    )
    return edges.unionByName(_edges_by_midpoints(skewed_nodes, max_distance))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (the smallest fingerprint in its component)."""

    def compute_fingerprints(batches: Iterator[list[bytes]]) -> Iterator[list]:
        for texts in batches:
            yield [[fingerprint(text, shingle_words) for text in texts]]

    hashed_docs = docs.select(
        document_key().alias("key"),
        map_text_batches("fingerprint long", compute_fingerprints).alias("hashed"),
    )
    hashed_docs = materialise(hashed_docs.select("key", "hashed.*"), "prints")
    distinct_fingerprints = materialise(
        hashed_docs.select("fingerprint").distinct(), "distinct-prints"
    )
    roots = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance, max_bucket_size)
    )
    components = hashed_docs.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return components.withColumn("root", F.coalesce("root", "fingerprint"))


def _keys(codewords: int) -> Column:
    """Return the distinct bucket keys for the nearest ``codewords`` codewords of each fingerprint segment."""
    decoder = GolayDecoder()

    def compute_golay_keys(fingerprints: pa.Array) -> pa.Array:
        keys = decoder.keys(fingerprints.to_numpy())[..., :codewords]
        offsets = np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1] * codewords
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    return F.array_distinct(
        F.arrow_udf(compute_golay_keys, "array<long>")("fingerprint")
    )


def _edges_by_midpoints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that share a midpoint, a value within one bit of both.

    Two fingerprints are within Hamming distance 2 if and only if they share a midpoint. At most 65
    fingerprints share each midpoint, and all are linked to one representative. For distance 1, the
    representative must be the midpoint itself.
    """
    flip_masks = F.array(
        F.lit(0).cast("long"),
        *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)),
    )
    midpoints = nodes.withColumn("flip", F.explode(flip_masks)).withColumn(
        "point", F.col("node").bitwiseXOR(F.col("flip"))
    )
    candidate = (
        F.col("node")
        if max_distance == 2
        else F.when(F.col("flip") == 0, F.col("node"))
    )
    return midpoints.select(
        "node", F.min(candidate).over(Window.partitionBy("point")).alias("other")
    ).filter("node != other")
