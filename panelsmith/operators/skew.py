"""Skew-tolerant window functions and joins for groups that may be too large for one task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from panelsmith.scratch import materialize, materialize_with_total

SLICE_ROWS_SETTING = "spark.panelsmith.sliceRows"
_DEFAULT_SLICE_ROWS = 200_000

TASK_ROWS_SETTING = "spark.panelsmith.taskRows"
_DEFAULT_TASK_ROWS = 400_000

# Together these cap the sample used to pick slice boundaries at about a million rows.
_SAMPLES_PER_SLICE = 16
_MAX_SLICES = 2**16

# A ``fan_out_join`` shard produces one slice of output if each of its rows has this many matches.
_TYPICAL_FAN_OUT = 1000
_N_SALTS = 32

HOT_KEYS_SETTING = "spark.panelsmith.hotKeys"
_DEFAULT_HOT_KEYS = 20_000
_MAX_BROADCAST_KEYS = 1_000_000
_MAX_BROADCAST_BYTES = 64 << 20


def slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single group."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def get_hot_key_limit(spark: SparkSession) -> int:
    """Return the maximum number of join keys to treat as hot keys."""
    return int(spark.conf.get(HOT_KEYS_SETTING, str(_DEFAULT_HOT_KEYS)))


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results over two row ranges can be combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_min(value: Column | str) -> RunningAggregate:
    """Return a running minimum aggregate."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum aggregate."""
    return RunningAggregate(value, F.max, greatest)


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum aggregate."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows that each fit in one task. Created by ``build_ordered_groups``."""

    frame: DataFrame
    groups: Sequence[str]
    order: Sequence[str]
    descending: bool

    def rank(self, name: str) -> "OrderedGroups":
        """Add each row's 1-based rank within its group, with gaps after ties."""
        return self._with({name: F.rank().over(self._window()).cast("bigint")})

    def preceding(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add aggregates over the group's preceding rows. The sort order must have no ties."""
        preceding_window = self._window().rowsBetween(Window.unboundedPreceding, -1)
        return self._with(
            {
                name: agg.aggregate(agg.value).over(preceding_window)
                for name, agg in aggregates.items()
            }
        )

    def overall(self, **aggregates: Column) -> "OrderedGroups":
        """Add aggregates over the whole group."""
        group_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._with(
            {name: value.over(group_window) for name, value in aggregates.items()}
        )

    def reordered(
        self, order: Sequence[str], descending: bool = False
    ) -> "OrderedGroups":
        """Return the same groups with a different sort order."""
        return replace(self, order=order, descending=descending)

    def dealt_as(self, partitioned: DataFrame, key: str) -> "OrderedGroups":
        """Switch to a pre-partitioned copy of the same rows. This is a no-op for sliced groups.

        ``partitioned`` must be partitioned by a subset of the group columns plus ``key``, which
        must be constant within each group.
        """
        return replace(self, frame=partitioned, groups=[*self.groups, key])

    def rows(self) -> DataFrame:
        """Return the rows with the added columns."""
        return self.frame

    def _task_keys(self) -> list[str]:
        return list(self.groups)

    def _sorted(self, columns: Sequence[str]) -> list[Column]:
        return [desc(name) if self.descending else asc(name) for name in columns]

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._task_keys()).orderBy(*self._sorted(self.order))

    def _with(self, columns: dict[str, Column]) -> "OrderedGroups":
        return replace(self, frame=self.frame.withColumns(columns))


@dataclass(frozen=True)
class _SlicedGroups(OrderedGroups):
    """Ordered groups in which large groups are range-partitioned into consecutive slices.

    Each window is evaluated within a slice, then combined with partial aggregates from a small
    table with one row per slice. Small groups have a null ``_slice`` and need no combine step.
    """

    row_key: Sequence[str]
    rows_per_slice: int

    def rank(self, name: str) -> OrderedGroups:
        return super().rank(name)._carry({name: total(lit(1))})

    def preceding(self, **aggregates: RunningAggregate) -> OrderedGroups:
        return super().preceding(**aggregates)._carry(aggregates)

    def overall(self, **aggregates: Column) -> OrderedGroups:
        agg_exprs = [
            value.alias(f"_whole_{name}") for name, value in aggregates.items()
        ]
        group_aggregates = materialize(
            self._large_groups().groupBy(*self.groups).agg(*agg_exprs)
        )
        frame = (
            super()
            .overall(**aggregates)
            .frame.join(group_aggregates, list(self.groups), "left")
        )
        for name in aggregates:
            group_agg_column = f"_whole_{name}"
            frame = frame.withColumn(name, coalesce(group_agg_column, name)).drop(
                group_agg_column
            )
        return replace(self, frame=frame)

    def reordered(
        self, order: Sequence[str], descending: bool = False
    ) -> OrderedGroups:
        sliced = _slice(
            self.rows(), self.groups, order, self.row_key, self.rows_per_slice
        )
        return replace(
            self, frame=materialize(sliced), order=order, descending=descending
        )

    def dealt_as(self, partitioned: DataFrame, key: str) -> OrderedGroups:
        return self

    def rows(self) -> DataFrame:
        return self.frame.drop("_slice", "_salt")

    def _task_keys(self) -> list[str]:
        return [*self.groups, "_slice", "_salt"]

    def _large_groups(self) -> DataFrame:
        return self.frame.where(col("_slice").isNotNull())

    def _carry(self, aggregates: dict[str, RunningAggregate]) -> OrderedGroups:
        """Combine each within-slice result with the aggregate of all preceding slices."""
        keys = [*self.groups, "_slice"]
        partial_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        preceding_window = (
            Window.partitionBy(*self.groups)
            .orderBy(*self._sorted(["_slice"]))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = [
            agg.aggregate(n).over(preceding_window).alias(f"_before_{n}")
            for n, agg in aggregates.items()
        ]
        slices = (
            self._large_groups()
            .groupBy(*keys)
            .agg(*partial_aggs)
            .select(*keys, *prefix_aggs)
        )
        frame = self.frame.join(materialize(slices), keys, "left")
        for name, agg in aggregates.items():
            prefix_column = f"_before_{name}"
            frame = frame.withColumn(
                name, agg.combine(col(prefix_column), col(name))
            ).drop(prefix_column)
        return replace(self, frame=frame)


def build_ordered_groups(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    row_key: Sequence[str],
    descending: bool = False,
) -> OrderedGroups:
    """Prepare exact window functions over groups of any size.

    ``row_key`` must uniquely identify rows within a group, and the group and order columns must be
    non-null. Group sizes are estimated from a sample. If all groups are small, a plain window is
    used. Otherwise large groups are range-partitioned into slices by the sort order. The estimate
    only affects partitioning, never the result.
    """
    target_rows = slice_rows(rows.sparkSession)
    step = _sampling_step(target_rows)
    sample_counts = (
        _sample_by_key(step, rows, [*groups, *row_key]).groupBy(*groups).count()
    )
    max_group_size, n_rows = sample_counts.agg(
        F.max("count") * step, F.sum("count") * step
    ).collect()[0]
    if (max_group_size or 0) <= 2 * target_rows:
        return OrderedGroups(rows, groups, order, descending)
    rows_per_slice = max(target_rows, n_rows // _MAX_SLICES)
    sliced = materialize(_slice(rows, groups, order, row_key, rows_per_slice))
    return _SlicedGroups(sliced, groups, order, descending, row_key, rows_per_slice)


def repartition_for_rows(
    rows: DataFrame, keys: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``n_rows``, and at least one per core.

    ``n_rows`` is the current or expected downstream row count. Without an explicit partition count,
    Spark would coalesce partitions based on their current compressed size.
    """
    spark = rows.sparkSession
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, n_partitions), *keys
    )


def fan_out_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    size: str,
    row_key: str,
    n_output_rows: int | None = None,
) -> DataFrame:
    """Run a high fan-out inner join, spreading each hot key's output across tasks.

    Both sides must have the ``size`` column, which holds the number of ``rows`` with that key. A hot
    key's rows are hashed into shards, and only its matches in ``other`` are replicated, once per
    shard. Tasks are sized by ``n_output_rows``; if omitted, ``other`` is materialized to compute it.
    """
    if n_output_rows is None:
        other, n_output_rows = materialize_with_total(other, F.sum(size))
    n_shards = ceil(col(size) / _get_rows_per_shard(rows.sparkSession))
    sharded = rows.withColumn("_shard", pmod(xxhash64(row_key), n_shards))
    replicated = other.withColumn("_shard", explode(sequence(lit(0), n_shards - 1)))
    shard_keys = [*keys, "_shard"]
    left, right = (
        repartition_for_rows(side, shard_keys, n_output_rows)
        for side in (sharded, replicated.drop(size))
    )
    # The sides are co-partitioned, so a broadcast would only make every task hold one in full.
    return left.join(right.hint("merge"), shard_keys).drop("_shard")


@dataclass(frozen=True)
class KeyCounts:
    """Row counts per key of a table, reusable across joins of that table or its subsets."""

    counts: DataFrame
    n_keys: int
    most_rows: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "KeyCounts":
        """Eagerly count the rows per key and materialize the counts."""
        observation = Observation()
        metrics = count("*").alias("n_keys"), zeroifnull(F.max("_n_rows")).alias(
            "most_rows"
        )
        return cls(
            materialize(_count_rows_by_key(rows, keys).observe(observation, *metrics)),
            **observation.get,
        )

    def distinct(self) -> DataFrame:
        """Return the distinct keys."""
        return self.counts.drop("_n_rows")


def sharded_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str],
    how: str = "inner",
    counted: KeyCounts | None = None,
) -> DataFrame:
    """Run an inner or left join where one key, such as a popular ticker, may hold most rows.

    Rows are counted per key and the hottest keys are broadcast, up to the hot key limit. Their rows
    are hashed into shards by ``row_key``, and only their matches in ``other`` are replicated.
    ``rows`` is scanned twice unless ``counted`` provides counts by all or some of the join keys. If
    those counts show no hot keys, a plain join is used.
    """
    spark, keys = rows.sparkSession, list(keys)
    if counted and counted.most_rows <= _get_rows_per_shard(spark):
        return rows.join(other, keys, how)
    counts = counted.counts if counted else _count_rows_by_key(rows, keys)
    *count_keys, count_column = counts.columns
    shard_counts = counts.select(
        *count_keys,
        ceil(col(count_column) / _get_rows_per_shard(spark)).alias("_n_shards"),
    )
    skewed_keys = shard_counts.where("_n_shards > 1").orderBy(
        desc("_n_shards"), *count_keys
    )
    hot_keys = broadcast(skewed_keys.limit(get_hot_key_limit(spark)))
    n_shards = greatest("_n_shards", lit(1))

    def with_shard(side: DataFrame, shard: Column) -> DataFrame:
        return (
            side.join(hot_keys, count_keys, "left")
            .withColumn("_shard", shard)
            .drop("_n_shards")
        )

    sharded = with_shard(rows, pmod(xxhash64(*row_key), n_shards))
    replicated = with_shard(other, explode(sequence(lit(0), n_shards - 1)))
    return sharded.join(replicated, [*keys, "_shard"], how).drop("_shard")


def salted_join(
    rows: DataFrame,
    small_side: DataFrame,
    keys: Sequence[str],
    row_key: Column | str,
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Join to a small table, salting the keys to spread a large index or sheet across tasks.

    ``small_side`` is replicated for every salt, which needs no key counts and still leaves it the
    smaller side. Passing ``n_rows`` forces a sort-merge join in fixed-size tasks, so ``small_side``
    is never broadcast.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(row_key), lit(_N_SALTS)))
    replicated = small_side.withColumn(
        "_salt", explode(sequence(lit(0), lit(_N_SALTS - 1)))
    )
    salted_keys = [*keys, "_salt"]
    if n_rows is not None:
        salted = repartition_for_rows(salted, salted_keys, n_rows)
        replicated = repartition_for_rows(replicated, salted_keys, n_rows).hint("merge")
    return salted.join(replicated, salted_keys, how).drop("_salt")


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: str | list[str],
    weight: str,
    max_row_bytes: int = 256,
    max_keys: int | None = None,
) -> DataFrame:
    """Left-join a lookup table with unique keys, where one key may hold most of ``rows``.

    The table's ``weight`` column indicates how frequent each key is in ``rows``. The N hottest keys
    are broadcast, so their rows avoid the shuffle and no shuffled key holds more than 1/N of the
    rows. Both sides may be scanned twice. Pass ``max_keys``, an upper bound on the table's row
    count, to skip counting it.
    """
    max_hot_keys = min(
        get_hot_key_limit(rows.sparkSession),
        max(1, _MAX_BROADCAST_BYTES // max_row_bytes),
    )
    if (table.count() if max_keys is None else max_keys) <= max_hot_keys:
        return rows.join(broadcast(table), keys, "left")
    hot_lookup = broadcast(materialize(table.orderBy(desc(weight)).limit(max_hot_keys)))
    cold_joined = rows.join(hot_lookup, keys, "left_anti").join(table, keys, "left")
    return rows.join(hot_lookup, keys).unionByName(cold_joined)


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, n_keys: int | None = None
) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` if the keys are small enough to broadcast, else keep all rows.

    Use this only to prune rows that a later step ignores anyway. With many keys, the pruning is not
    worth shuffling the raw rows. Pass ``n_keys`` to skip counting the keys.
    """
    if (keys.count() if n_keys is None else n_keys) > _MAX_BROADCAST_KEYS:
        return rows
    return rows.join(broadcast(keys), keys.columns, "left_semi")


def _count_rows_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias("_n_rows"))


def _get_rows_per_shard(spark: SparkSession) -> int:
    return max(1, slice_rows(spark) // _TYPICAL_FAN_OUT)


def _sampling_step(rows_per_slice: int) -> int:
    return max(1, rows_per_slice // _SAMPLES_PER_SLICE)


def _sample_by_key(step: int, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sample deterministically by key hash, so Spark can push the filter below aggregations."""
    return rows.where(pmod(xxhash64(*key), lit(step)) == 0)


def _slice(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    row_key: Sequence[str],
    rows_per_slice: int,
) -> DataFrame:
    """Add ``_slice``, a range partition ID that increases with the sort order, and ``_salt``.

    Even slices hold the rows between two boundaries, and odd slices hold the rows equal to a
    boundary. A very frequent value is always a boundary, and its rows can be salted because they
    all tie.
    """
    step = _sampling_step(rows_per_slice)
    sort_key = struct(*order)
    stride = rows_per_slice // step
    boundaries = F.filter(sort_array("sample"), lambda _, i: (i + 1) % stride == 0)
    group_boundaries = materialize(
        _sample_by_key(step, rows, [*groups, *row_key])
        .groupBy(*groups)
        .agg(collect_list(sort_key).alias("sample"))
        .where(F.size("sample") > stride)
        .select(*groups, boundaries.alias("_cuts"))
    )
    max_boundaries = group_boundaries.agg(F.max(F.size("_cuts"))).collect()[0][0] or 0

    # Binary search over the boundaries, unrolled so that it stays in whole-stage codegen.
    bucketed = rows.join(group_boundaries, list(groups), "left").withColumn(
        "_below", lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        probe = col("_below") + 2**bit
        is_above_boundary = get("_cuts", probe - 1) < sort_key
        bucketed = bucketed.withColumn(
            "_below", when(is_above_boundary, probe).otherwise(col("_below"))
        )

    is_on_boundary = get("_cuts", "_below").eqNullSafe(sort_key)
    slice_id = when(
        col("_cuts").isNotNull(), 2 * col("_below") + is_on_boundary.cast("int")
    )
    salt = when(is_on_boundary, pmod(F.hash(*row_key), F.size("_cuts")))
    return bucketed.withColumns({"_slice": slice_id, "_salt": salt}).drop(
        "_cuts", "_below"
    )
