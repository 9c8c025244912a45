"""Sharding with a weighted hash tree of regions, racks and shards, based on CRUSH (Weil et al., 2006).

Keys are routed down the tree by weighted rendezvous hashing. At each level, every child hashes the key
and its own name to an exponential arrival time, using its capacity as the rate, and the earliest is
selected. A shard rejects a fraction ``1 - weight / capacity`` of its keys. On rejection, the selected
region advances to its next arrival time while the other regions keep theirs. Each shard therefore
receives keys in proportion to its weight, and:

- changing a shard's weight, or activating a reserved shard, moves keys only to or from that shard;
- adding or removing a region moves keys only to or from that region;
- changing capacities in a region moves no keys between shards outside it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricetrail.llm.arrays import splitmix64

# Hash buckets ("lanes") per shard. Rows in each bucket are numbered independently.
_LANES = 1024


@dataclass(frozen=True)
class Shard:
    """A leaf of the hash tree. A weight of 0 marks a shard reserved for future growth."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    capacity: float = 1.0


def even_layout(
    n_shards: int, racks_per_region: int = 4, shards_per_rack: int = 4
) -> list[Shard]:
    """Fill racks and regions in order with equal-weight shards, padding the last region with reserved shards."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
            number,
            float(number < n_shards),
        )
        for number in range(n_shards + -n_shards % shards_per_region)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null is treated as a regular key."""
    tree = HashTree(layout)

    def lookup_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(tree.place(hashes.to_numpy().view(np.uint64)))

    return F.arrow_udf(lookup_shards, "int")(F.xxhash64(key))


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard in pseudorandom order.

    The shard depends only on ``key`` and the layout, so rows with the same key, including null, share a
    shard. ``content`` salts and orders rows with the same key, and may be null or of any length. Rows
    equal in both columns get distinct slots in arbitrary order. No single task numbers an entire shard.
    Empty input yields empty output. Other columns are preserved unless an output column has the same name.
    """
    payload = df.drop("shard", "slot")
    sharded = df.select(
        F.struct(payload["*"]).alias("row"),
        shard_for_key(key, layout).alias("shard"),
        F.xxhash64(key, content).alias("draw"),
    ).withColumn("lane", F.pmod("draw", F.lit(_LANES)))
    bucket_sizes = sharded.groupBy("shard", "lane").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    with_offsets = sharded.join(
        bucket_sizes.select("shard", "lane", bucket_offset.alias("before")),
        ["shard", "lane"],
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy("draw")) - 1
    )
    return with_offsets.select(
        "row.*", "shard", (F.col("before") + index_in_bucket).alias("slot")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard, with a range of slots in each file."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class HashTree:
    """A shard layout stored as arrays indexed by region, rack and shard. Padding entries have zero capacity."""

    def __init__(self, layout: Sequence[Shard]):
        if not all(0 <= shard.weight <= shard.capacity for shard in layout) or not any(
            s.weight for s in layout
        ):
            raise ValueError(
                "weights must lie between 0 and the capacity, and one must be positive"
            )
        if len({shard.number for shard in layout}) < len(layout):
            raise ValueError("shard numbers must be unique")
        regions: dict[str, dict[str, list[Shard]]] = {}
        for shard in layout:
            regions.setdefault(shard.region, {}).setdefault(shard.rack, []).append(
                shard
            )
        max_rack_size = max(
            len(rack) for racks in regions.values() for rack in racks.values()
        )
        shape = (len(regions), max(map(len, regions.values())), max_rack_size)

        self._seeds = [np.zeros(shape[:depth], np.uint64) for depth in (1, 2, 3)]
        self._numbers = np.zeros(shape, np.int32)
        self._weights = np.zeros(shape)
        capacities = np.zeros(shape)
        for region_index, racks in enumerate(regions.values()):
            for rack_index, shards in enumerate(racks.values()):
                for leaf_index, shard in enumerate(shards):
                    path = (region_index, rack_index, leaf_index)
                    names = (shard.region, shard.rack, str(shard.number))
                    self._numbers[path], self._weights[path] = (
                        shard.number,
                        shard.weight,
                    )
                    capacities[path] = shard.capacity
                    for depth, seeds in enumerate(self._seeds, 1):
                        seeds[path[:depth]] = xxh64_intdigest(
                            "/".join(names[:depth]).encode()
                        )
        self._capacities = [
            capacities.sum(axis=(1, 2)),
            capacities.sum(axis=2),
            capacities,
        ]

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard number for each unsigned 64-bit key."""
        shard_numbers = np.zeros(keys.size, np.int32)
        pending = np.arange(keys.size)
        region_hashes = splitmix64(keys[:, None] ^ self._seeds[0])
        arrival_times = _hash_to_exponential(region_hashes, self._capacities[0])
        while pending.size:
            region = arrival_times[pending].argmin(axis=1)
            hashes = region_hashes[pending, region]
            path = (region,)
            for seeds, capacities in zip(self._seeds[1:], self._capacities[1:]):
                path += (
                    _hash_to_exponential(
                        splitmix64(hashes[:, None] ^ seeds[path]), capacities[path]
                    ).argmin(axis=1),
                )
            shard_numbers[pending] = self._numbers[path]
            rejected = (
                _hash_to_uniform(splitmix64(~hashes)) * self._capacities[2][path]
                > self._weights[path]
            )
            pending = pending[rejected]
            region = region[rejected]
            hashes = splitmix64(hashes[rejected] + 1)
            region_hashes[pending, region] = hashes
            arrival_times[pending, region] += _hash_to_exponential(
                hashes, self._capacities[0][region]
            )
        return shard_numbers


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to uniform values in the open interval (0, 1)."""
    return ((hashes >> 12) + 0.5) / 2.0**52


def _hash_to_exponential(hashes: np.ndarray, rates: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return -np.log(_hash_to_uniform(hashes)) / rates
