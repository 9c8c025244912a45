"""Skew-tolerant aggregation, row numbering and algorithm dispatch per group.

A window sends all rows of a group to one task, which is fastest for regular groups. These functions
therefore first detect groups above `get_group_limit` and use an equivalent distributed strategy only
for those. Keys must not be null.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pricetrail.functions.dates import on_dates, value_on_date
from pricetrail.session import materialise

GROUP_LIMIT_SETTING = "spark.pricetrail.maxGroupRows"
DEFAULT_GROUP_LIMIT = 250_000

TASK_ROWS_SETTING = "spark.pricetrail.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000

_MAX_LISTED_GROUPS = 10_000

# The number of distinct values that approx_top_k tracks individually, and so counts exactly.
_MAX_DATE_COUNTERS = 10_000

# A (value, count) pair is much smaller than a full row, so a task can hold this many times more of them.
_VALUES_PER_ROW = 8


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for a task to hold at once."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def repartition_for_load(
    df: DataFrame, keys: Sequence[str], estimated_rows: float, *, by_range: bool = False
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions to process ``estimated_rows`` in total.

    Spark sizes tasks by their compressed input, however much it expands, and never exceeds the session's
    shuffle partitions. The partition count is left to Spark only if all rows would fit into one task.
    """
    spark = df.sparkSession
    repartition = df.repartitionByRange if by_range else df.repartition
    num_tasks = estimated_rows / get_rows_per_task(spark)
    cores = spark.sparkContext.defaultParallelism
    return (
        repartition(*keys)
        if num_tasks <= 1
        else repartition(cores * math.ceil(num_tasks / cores), *keys)
    )


def observe_date_counts(
    df: DataFrame, date_col: str = "search_date"
) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an attached observation of its row counts per date, for `count_rows_by_date`.

    The counts are populated when the DataFrame is written, unless it spans too many dates to count exactly.
    """
    observation = Observation()
    max_counters = F.lit(_MAX_DATE_COUNTERS)
    counts = F.call_function(
        "approx_top_k", F.col(date_col), max_counters, max_counters
    )
    is_exact = F.datediff(F.max(date_col), F.min(date_col)) + 1 < max_counters
    return (
        df.observe(observation, F.when(is_exact, F.to_json(counts)).alias("counts")),
        observation,
    )


def count_rows_by_date(
    df: DataFrame, date_col: str = "search_date", observation: Observation | None = None
) -> dict[date, int]:
    """Return the row count per date. Only one row per date is collected to the driver.

    If the rows were written through `observe_date_counts`, pass its ``observation`` to avoid a scan.
    """
    if observation and (counts := observation.get["counts"]):
        return {
            date.fromisoformat(record["item"]): record["count"]
            for record in json.loads(counts)
            if record.get("item")
        }
    return dict(df.groupBy(date_col).count().dropna().collect())


def repartition_by_date(
    materialised: DataFrame,
    date_col: str = "search_date",
    sizes: Mapping[date, int] | None = None,
) -> DataFrame:
    """Repartition a ``materialised`` table to at most about `get_rows_per_task` rows each, regardless of compression.

    Small dates share a partition. A date is split only if it exceeds both the task target and the group limit.
    Pass the result of `count_rows_by_date` as ``sizes`` to avoid recounting.
    """
    spark = materialised.sparkSession
    dates = F.col(date_col)
    sizes = count_rows_by_date(materialised, date_col) if sizes is None else sizes
    capacity = min(
        get_rows_per_task(spark),
        sum(sizes.values()) / spark.sparkContext.defaultParallelism,
    )
    max_split_size = max(get_rows_per_task(spark), get_group_limit(spark))
    split_counts = {
        day: math.ceil(size / max_split_size) for day, size in sizes.items()
    }
    first_partition = {}
    num_partitions = 0
    current_size = math.inf
    for day, size in sorted(sizes.items()):
        if current_size + size > capacity:
            num_partitions = num_partitions + split_counts[day]
            current_size = 0
        first_partition[day], current_size = (
            num_partitions - split_counts[day],
            current_size + size,
        )

    # Salt by row id to spread identical rows. Ids from a materialised table are stable across task retries.
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), value_on_date(split_counts, dates)
    )
    partition_id = (value_on_date(first_partition, dates) + salt).cast("int")
    return (
        materialised.withColumn("_task", partition_id)
        .repartitionById(max(1, num_partitions), "_task")
        .drop("_task")
    )


def build_oversized_predicate(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> Column | None:
    """Return a predicate matching the rows of every group above ``limit``, or None if there is no such group.

    Groups are counted by a hash of their keys, so only hashes are shuffled. The predicate may also
    match regular groups, and matches all rows if there are too many oversized groups to list.
    """
    key_hash = F.xxhash64(*keys)
    sizes = df.groupBy(key_hash.alias("group")).count()
    oversized = sizes.filter(
        F.col("count") > (limit or get_group_limit(df.sparkSession))
    )
    oversized_hashes = [
        row.group for row in oversized.orderBy("group").take(_MAX_LISTED_GROUPS + 1)
    ]
    return _is_listed(key_hash, oversized_hashes)


def count_and_find_oversized(
    df: DataFrame, keys: Sequence[str], limit: int | None = None
) -> tuple[int, Column | None]:
    """Return the row count and the same predicate as `build_oversized_predicate`, in a single scan."""
    key_hash = F.xxhash64(*keys)
    total_key = F.lit(None).cast("long")
    is_oversized = F.col("count") > (limit or get_group_limit(df.sparkSession))
    rollup_key = F.explode(
        F.when(is_oversized, F.array(total_key, "group")).otherwise(F.array(total_key))
    )
    sizes = (
        df.groupBy(key_hash.alias("group"))
        .count()
        .select(rollup_key.alias("group"), "count")
    )
    totals = dict(
        sizes.groupBy("group")
        .sum("count")
        .orderBy("group")
        .take(_MAX_LISTED_GROUPS + 2)
    )
    return totals.pop(None, 0), _is_listed(key_hash, list(totals))


def sum_and_find_oversized(
    sizes: Mapping[date, int], limit: int
) -> tuple[int, Column | None]:
    """Derive the `count_and_find_oversized` result for date groups from the output of `count_rows_by_date`."""
    oversized_dates = [day for day, size in sizes.items() if size > limit]
    return sum(sizes.values()), on_dates(oversized_dates) if oversized_dates else None


def join_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping keys, while allowing Spark to split a hot key.

    Skew join optimisation applies only if both sides come straight from a shuffle. Spark would otherwise
    reuse the aggregate's partitioning, so that smaller side is rebalanced to force another shuffle.
    """
    return df.join(totals.hint("rebalance"), list(keys), how)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    is_oversized: Column | None,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to every row, using a join where ``is_oversized`` holds and a window elsewhere."""
    window_columns = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    if is_oversized is None:
        return df.withColumns(window_columns)
    oversized = df.filter(is_oversized)
    totals = oversized.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return (
        df.filter(~is_oversized)
        .withColumns(window_columns)
        .unionByName(join_totals(oversized, totals, keys))
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    position_col: str,
    size_col: str,
    weight: str | None = None,
    counted: tuple[int, Column | None] | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group as ``position_col``, and the group size as ``size_col``.

    Rows are numbered in ascending ``order_by`` order. A row with a ``weight`` spans that many positions
    and is assigned the last. If any group is oversized, the rows are range-partitioned and each
    partition's numbers are offset by the preceding partitions. Otherwise each group is output by a
    single task, in order. Pass the result of `count_and_find_oversized` as ``counted`` to avoid recounting.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    group_window = Window.partitionBy(*keys)
    row_count, is_oversized = counted or count_and_find_oversized(df, keys)
    if is_oversized is None:
        running_window = group_window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        window_columns = {
            position_col: F.sum(row_weight).over(running_window),
            size_col: F.sum(row_weight).over(group_window),
        }
        return repartition_for_load(df, keys, row_count).withColumns(window_columns)

    # Break ties by row id to spread identical rows. Ids from a materialised table are stable across task retries.
    with_ids = materialise(df, "unnumbered").withColumn(
        "_copy", F.monotonically_increasing_id()
    )
    partitioned = repartition_for_load(
        with_ids, [*keys, *order_by, "_copy"], row_count, by_range=True
    )
    partitioned = materialise(
        partitioned.withColumn("_slice", F.spark_partition_id()).drop("_copy"), "sliced"
    )
    sizes = partitioned.groupBy(*keys, "_slice").agg(F.sum(row_weight).alias("_rows"))
    offset = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_rows")
    offsets = sizes.select(
        *keys,
        "_slice",
        offset.alias("_before"),
        F.sum("_rows").over(group_window).alias(size_col),
    )
    partition_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, [*keys, "_slice"]).select(
        *df.columns,
        (F.col("_before") + F.sum(row_weight).over(partition_window)).alias(
            position_col
        ),
        size_col,
    )


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    superset: DataFrame,
    single_task_fn: Callable[[DataFrame], DataFrame],
    distributed_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``single_task_fn`` to groups that fit into one task and ``distributed_fn`` to the rest.

    Both receive the values in ``df`` with a ``rows`` column holding the number of rows each represents.
    Oversized groups are first pre-aggregated to value counts, which is often enough to make them fit.
    """
    weighted = df.withColumn("rows", F.lit(1).cast("long"))
    is_oversized = build_oversized_predicate(superset, keys)
    if is_oversized is None:
        return single_task_fn(weighted)

    value_counts = materialise(
        df.filter(is_oversized).groupBy(df.columns).agg(F.count("*").alias("rows")),
        "reduced",
    )
    is_still_oversized = build_oversized_predicate(
        value_counts, keys, _VALUES_PER_ROW * get_group_limit(df.sparkSession)
    )
    if is_still_oversized is None:
        return single_task_fn(weighted.filter(~is_oversized).unionByName(value_counts))
    within_limit = weighted.filter(~is_oversized).unionByName(
        value_counts.filter(~is_still_oversized)
    )
    return single_task_fn(within_limit).unionByName(
        distributed_fn(value_counts.filter(is_still_oversized))
    )


def _is_listed(key_hash: Column, hashes: Sequence[int]) -> Column | None:
    if not hashes:
        return None
    return key_hash.isin(hashes) if len(hashes) <= _MAX_LISTED_GROUPS else F.lit(True)
