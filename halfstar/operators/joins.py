"""Skew-aware joins that keep partitions balanced when a hot key holds a large share of the rows."""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import cached_property, partial, reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_exprs
from halfstar.operators.lanes import (
    ROWS_PER_CACHED_PARTITION,
    ROWS_PER_LANE,
    CachedPartitionedLookup,
    PartitionedLookup,
)
from halfstar.session import run_concurrently
from halfstar.sources.scratch import (
    fits_broadcast,
    is_small,
    materialise,
    measured,
    estimate_task_count,
    release,
    prepare_for_join,
)

RATING_KEYS = ("movie_id", "user_id")
SAMPLE_FRACTION = 0.02

_log = logging.getLogger(__name__)


def _normalise_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


class HotKeys:
    """Detects and salts hot keys: values of `on` that would fill more than half a shuffle partition.

    Hot keys are estimated once from a sample of `rows`, and only if a shuffle needs them. There are at
    most two per partition. The estimate affects how work is distributed, never the result.
    If the key is expensive to compute, pass `derive` to compute it on the sample only.
    With `n_partitions`, lookups shuffle into at least that many partitions, which Spark won't coalesce.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        n_partitions: int | None = None,
    ) -> None:
        self._rows = rows
        self._derive = derive
        self._lock = Lock()
        self.n_partitions = n_partitions
        self._key = f"xxhash64({', '.join(_normalise_join_keys(on))})"

    @property
    def pieces(self) -> str | None:
        """SQL expression for the number of salt buckets for a row's key, or None if no key is hot."""
        with self._lock:
            return self._pieces

    def _counts(self) -> DataFrame | None:
        if is_small(self._rows):
            return None
        sample = self._derive(self._rows.sample(SAMPLE_FRACTION, seed=0))
        return sample.groupBy(F.expr(f"{self._key} AS key")).count()

    @cached_property
    def _pieces(self) -> str | None:
        if (counts := self._counts()) is None:
            return None
        n_half_partitions = 2 * int(
            self.n_partitions
            or self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_loads = counts.select(
            "key",
            (
                F.col("count") * n_half_partitions / counts.agg(F.sum("count")).scalar()
            ).alias("load"),
        )
        keys_by_bucket_count = defaultdict(list)
        for key, load in sorted(key_loads.filter("load > 1").collect()):
            keys_by_bucket_count[2 ** math.ceil(math.log2(load))].append(f"{key}L")
        _log.info(
            "%d hot values of %s",
            sum(map(len, keys_by_bucket_count.values())),
            self._key,
        )
        cases = [
            f"WHEN {self._key} IN ({', '.join(keys)}) THEN {n_buckets}"
            for n_buckets, keys in keys_by_bucket_count.items()
        ]
        return f"CASE {' '.join(cases)} ELSE 1 END" if cases else None

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add `_salt` from the input partition ID, which spreads even identical rows and is stable on retry."""
        return rows.selectExpr("*", f"spark_partition_id() % {self.pieces} AS _salt")

    def copies(self, table: DataFrame) -> DataFrame:
        """Replicate each row of `table` for every possible `_salt` of its key."""
        return table.selectExpr(
            "*", f"explode(sequence(0, {self.pieces} - 1)) AS _salt"
        )


class CountedHotKeys(HotKeys):
    """Detects hot keys from a table with an exact `count` per key, avoiding a scan of the source rows."""

    def _counts(self) -> DataFrame:
        return self._rows.selectExpr(f"{self._key} AS key", "count")


class HotRatings(NamedTuple):
    """Hot key estimates for `movies` and `users`, reusable across joins on similarly distributed ratings."""

    movies: HotKeys
    users: HotKeys

    @classmethod
    def among(cls, *dfs: DataFrame) -> "HotRatings":
        """Create hot key estimates for the union of `dfs`."""
        ratings = reduce(DataFrame.union, [df.select(*RATING_KEYS) for df in dfs])
        return cls(HotKeys(ratings, "movie_id"), HotKeys(ratings, "user_id"))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row, or a small bounded number of rows, per key.

    A small table is broadcast. Otherwise both sides are shuffled, with hot keys salted. Pass `hot`
    to reuse an estimate across joins, or to compute it from a cheaper upstream DataFrame.
    For tables with unbounded rows per key, use `join_many_to_many`.
    """
    table, can_broadcast = prepare_for_join(table)
    if can_broadcast:
        return rows.join(F.broadcast(table), _normalise_join_keys(on), how)
    # The planner also relies on file size, so hint a sort-merge join to prevent an automatic broadcast.
    table, hot = table.hint("merge") if is_small(table) else table, hot or HotKeys(
        rows, on
    )
    keys = _normalise_join_keys(on)
    if hot.pieces:
        rows, table, keys = hot.salt(rows), hot.copies(table), [*keys, "_salt"]
    if hot.n_partitions:
        rows, table = (
            side.repartition(hot.n_partitions, *keys) for side in (rows, table)
        )
    joined = rows.join(table, keys, how)
    return joined.drop("_salt") if hot.pieces else joined


def join_many_to_many(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have any number of rows per key.

    A small table is broadcast. Otherwise each key is weighted by its input and output row counts,
    estimated from a sample of `rows` and all of `table`. For a key that would fill over half a partition,
    the side with more rows is salted and the other is replicated to each salt bucket.
    """
    keys = _normalise_join_keys(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys)
    sampled = rows.sample(SAMPLE_FRACTION, seed=0).selectExpr(
        *keys, f"{1 / SAMPLE_FRACTION}D AS m", "0D AS n"
    )
    key_counts = (
        sampled.union(table.selectExpr(*keys, "0D", "1D"))
        .groupBy(*keys)
        .agg(*aliased_exprs(m="sum(m)", n="sum(n)"))
    )
    key_weights = materialise(
        key_counts.selectExpr("*", "m * n + m + n AS count"), "key-weights"
    )
    if (n_buckets_sql := CountedHotKeys(key_weights, keys).pieces) is None:
        release(key_weights)
        return rows.join(table.hint("merge"), keys)
    key_hash = F.xxhash64(*keys)
    split_left = key_hash.isin(
        [
            hashed
            for (hashed,) in key_weights.filter(f"{n_buckets_sql} > 1 AND m > n")
            .select(key_hash)
            .collect()
        ]
    )
    release(key_weights)

    def salt_and_repartition(side: DataFrame, should_split: Column) -> DataFrame:
        row_salt = F.array(
            F.pmod(F.hash("*", F.spark_partition_id()), F.expr(n_buckets_sql))
        )
        side = side.withColumn(
            "_salt",
            F.when(should_split, row_salt).otherwise(
                F.expr(f"sequence(0, {n_buckets_sql} - 1)")
            ),
        )
        # An explicit partition count stops AQE from coalescing small partitions.
        n_partitions = int(side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return side.withColumn("_salt", F.explode("_salt")).repartition(
            n_partitions, *keys, "_salt"
        )

    joined = salt_and_repartition(rows, split_left).join(
        salt_and_repartition(table, ~split_left).hint("merge"), [*keys, "_salt"]
    )
    return joined.drop("_salt")


def lookup_wide_totals(
    rows: DataFrame,
    source: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    on: Sequence[str],
    how: str,
    hot: HotKeys,
) -> DataFrame:
    """Join `rows` to `aggregate_fn(source)`, which has one row per key and is much wider than `source`.

    Only narrow rows are shuffled: the inputs are co-partitioned by key, and aggregates are computed and
    joined within each partition. The few hot keys are aggregated separately and joined with `lookup`.
    """
    keys = list(on)

    def join_copartitioned(rows: DataFrame, source: DataFrame) -> DataFrame:
        return rows.join(aggregate_fn(source.repartition(*keys)), keys, how)

    if hot.pieces is None:
        return join_copartitioned(rows, source)
    is_cold = f"{hot.pieces} = 1"
    is_hot = f"{hot.pieces} > 1"
    hot_totals = materialise(aggregate_fn(source.filter(is_hot)), "hot-totals")
    hot_rows = lookup(rows.filter(is_hot), hot_totals, keys, how, hot)
    return join_copartitioned(rows.filter(is_cold), source.filter(is_cold)).union(
        hot_rows
    )


def aggregate_in_partitions(
    rows: DataFrame,
    by: str,
    aggregate_fn: Callable[[DataFrame, PartitionedLookup | None], DataFrame],
) -> DataFrame:
    """Partition `rows` on the column `by` and apply `aggregate_fn(rows, partitioned)`.

    The callback should join other tables through `partitioned`, then group by `_lane`, `by` and any other keys.
    Rows are shuffled once, while still narrow, and no task aggregates more than one partition. The few hot
    keys are aggregated separately, with `partitioned` set to None, so each can span any number of tasks.
    """
    n_partitions = estimate_task_count(rows, ROWS_PER_LANE)
    n_buckets_sql = HotKeys(rows, by, n_partitions=n_partitions).pieces
    partitioned = PartitionedLookup(
        rows.filter(f"{n_buckets_sql} = 1") if n_buckets_sql else rows, by, n_partitions
    )
    aggregated = aggregate_fn(partitioned.rows, partitioned)
    if n_buckets_sql:
        aggregated = aggregated.union(
            aggregate_fn(
                rows.filter(f"{n_buckets_sql} > 1").selectExpr("*", "0 AS _lane"), None
            )
        )
    return aggregated.drop("_lane")


class RepeatedLookups(AbstractContextManager):
    """Context manager for repeated lookup joins against the same `rows`, as in an iterative fit.

    Once a table is too large to broadcast, the rows are partitioned by their first column and cached
    in `lanes`, so later joins shuffle only the lookup tables, whatever the join key. When summing by that
    column, each task then emits one row per value. Materialise results before exiting the context.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._lanes: CachedPartitionedLookup | None = None

    @property
    def lanes(self) -> CachedPartitionedLookup:
        """The rows, partitioned and cached on first use. Keys that would fill over half a partition are salted."""
        if not self._lanes:
            by = self._rows.columns[0]
            n_partitions = estimate_task_count(self._rows, ROWS_PER_CACHED_PARTITION)
            self._lanes = CachedPartitionedLookup(
                self._rows,
                by,
                n_partitions,
                HotKeys(self._rows, by, n_partitions=n_partitions).pieces,
            )
        return self._lanes

    def join(
        self, table: DataFrame, key: str | list[str], how: str = "inner"
    ) -> DataFrame:
        """Join the rows to a lookup `table` with one row per `key`."""
        if not self._lanes and fits_broadcast(table):
            return self._rows.join(F.broadcast(table), key, how)
        return self.lanes.lookup(self.lanes.rows, table, key, how).drop("_lane")

    def join_and_sum(self, table: DataFrame, key: str, **terms: str) -> DataFrame:
        """Join like `join`, then add the sums of `terms` grouped by the first column, dropping rows where it is null.

        Large inputs are summed within their partitions. Only the few keys that span partitions are aggregated separately.
        """
        by = self._rows.columns[0]
        sum_exprs = [F.sum(F.expr(term)).alias(name) for name, term in terms.items()]
        if not self._lanes and is_small(self._rows):
            joined = self.join(table, key)
            return lookup(joined, joined.groupBy(by).agg(*sum_exprs), by, "inner")
        joined = self.lanes.lookup(self.lanes.rows, table, key, "inner").filter(
            F.col(by).isNotNull()
        )
        sum_columns = {
            name: F.sum(F.expr(term)).over(Window.partitionBy("_lane", by))
            for name, term in terms.items()
        }
        if self.lanes.pieces:
            # Safe to broadcast: there are at most two hot keys per partition.
            hot_totals = (
                joined.filter(f"{self.lanes.pieces} > 1").groupBy(by).agg(*sum_exprs)
            )
            joined = joined.join(F.broadcast(hot_totals), by, "left")
            sum_columns = {
                name: F.coalesce(name, window_sum)
                for name, window_sum in sum_columns.items()
            }
        return joined.withColumns(sum_columns).drop("_lane")

    def __exit__(self, *error: object) -> None:
        if self._lanes:
            self._lanes.close()


def _get_distinct_keys(
    reference: DataFrame, keys: Sequence[str]
) -> dict[str, DataFrame]:
    actions = [
        partial(measured, reference.select(key).distinct(), "known-keys")
        for key in keys
    ]
    return dict(
        zip(keys, run_concurrently(reference.sparkSession, *actions), strict=True)
    )


def keep_known_keys(
    rows: DataFrame, reference: DataFrame, keys: Sequence[str] = RATING_KEYS
) -> DataFrame:
    """Filter to rows whose keys all occur in `reference`, checking each key column independently."""
    matched = rows
    for key, distinct_keys in _get_distinct_keys(reference, keys).items():
        matched = lookup(matched, distinct_keys, key, "left_semi", HotKeys(rows, key))
    return matched.select(*rows.columns)


def mark_known(
    rows: DataFrame, reference: DataFrame, keys: Sequence[str] = RATING_KEYS
) -> DataFrame:
    """Add an `is_known` flag that is true for rows that `keep_known_keys` would keep."""
    flagged = rows
    for key, distinct_keys in _get_distinct_keys(reference, keys).items():
        flagged = lookup(
            flagged,
            distinct_keys.selectExpr(key, f"true AS _seen_{key}"),
            key,
            "left",
            HotKeys(rows, key),
        )
    all_matched = " AND ".join(f"_seen_{key} IS NOT NULL" for key in keys)
    return flagged.selectExpr(*rows.columns, f"{all_matched} AS is_known")


def get_unmatched_rows(
    rows: DataFrame, reference: DataFrame, keys: Sequence[str] = RATING_KEYS
) -> DataFrame:
    """Return the rows that `keep_known_keys` drops, including duplicates."""
    return mark_known(rows, reference, keys).filter("NOT is_known").drop("is_known")
