"""Co-partitioned lookup joins: shuffle the rows once, then repartition each lookup table to match."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.sources.scratch import prepare_for_join

ROWS_PER_LANE = 2_000_000
# Fewer partitions mean less replication of a lookup table, which matters more when it is shuffled repeatedly.
ROWS_PER_CACHED_PARTITION = 6_000_000


class PartitionedLookup:
    """Hash-partitions `rows` on the column `by` into `n_partitions`, storing the partition ID in `_lane`.

    A lookup on any key sends each partition only the entries its rows need. Grouping the result by `_lane` and
    other columns needs no shuffle. `pieces` is a SQL expression for the number of salt buckets per `by` value.
    """

    _join_strategy = "merge"

    def __init__(
        self, rows: DataFrame, by: str, n_partitions: int, pieces: str | None = None
    ) -> None:
        self._by, self._n_lanes = by, n_partitions
        self.pieces = pieces and f"least({pieces}, {n_partitions})"
        salt_sql = (
            f"pmod(xxhash64(*, spark_partition_id()), {self.pieces})" if pieces else "0"
        )
        self._numbered = rows.selectExpr("*", self._lane(salt_sql))
        self.rows = self._numbered.repartitionById(n_partitions, "_lane")

    def _lane(self, salt_sql: str) -> str:
        return f"int((pmod(hash({self._by}), {self._n_lanes}) + {salt_sql}) % {self._n_lanes}) AS _lane"

    def _needs(self, keys: Sequence[str]) -> DataFrame:
        return self._numbered.select("_lane", *keys).distinct()

    def _entries(self, table: DataFrame, keys: list[str]) -> DataFrame:
        """Replicate each row of `table` to every partition that contains its key."""
        # The partition ID can be derived from the key, provided both sides hash it as the same data type.
        if (
            keys == [self._by]
            and table.schema[self._by].dataType == self.rows.schema[self._by].dataType
        ):
            replicated = table.selectExpr(
                "*", f"explode(sequence(0, {self.pieces or 1} - 1)) AS _salt"
            )
            replicated = replicated.selectExpr(*table.columns, self._lane("_salt"))
        else:
            replicated = self._needs(keys).join(table.hint("merge"), keys)
        return replicated.repartitionById(self._n_lanes, "_lane")

    def lookup(
        self,
        rows: DataFrame,
        table: DataFrame,
        on: str | Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join `rows`, which must derive from `self.rows`, to a lookup `table` with one row per key."""
        keys = [on] if isinstance(on, str) else list(on)
        table, can_broadcast = prepare_for_join(table)
        if can_broadcast:
            return rows.join(table.hint("broadcast"), keys, how)
        return rows.join(
            self._entries(table, keys).hint(self._join_strategy), ["_lane", *keys], how
        )

    def apply(
        self,
        cogroup_fn: Callable[[pa.Table, pa.Table], pa.Table],
        table: DataFrame,
        key: str,
        schema: str,
    ) -> DataFrame:
        """Call `cogroup_fn` with each partition's rows and the rows of `table` that match them on `key`."""
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
        left, right = (
            side.toDF(*side.columns).groupBy("_lane")
            for side in (self.rows, self._entries(table, [key]))
        )
        return left.cogroup(right).applyInArrow(cogroup_fn, schema)


def _cache_eagerly(df: DataFrame, *sort_keys: str) -> DataFrame:
    """Sort within partitions and cache eagerly. Spark uses a cache's partitioning only once it is materialised."""
    cached = df.sortWithinPartitions(*sort_keys).persist()
    cached.count()
    return cached


class CachedPartitionedLookup(PartitionedLookup):
    """Caches the rows and each partition's distinct keys until `close`, for repeated lookups of narrow tables."""

    _join_strategy = "shuffle_hash"

    def __init__(
        self, rows: DataFrame, by: str, n_partitions: int, pieces: str | None = None
    ) -> None:
        super().__init__(rows, by, n_partitions, pieces)
        self.rows = self._numbered = _cache_eagerly(self.rows, "_lane", by)
        self._needed: dict[tuple[str, ...], DataFrame] = {}

    def _needs(self, keys: Sequence[str]) -> DataFrame:
        if (keys := tuple(keys)) not in self._needed:
            self._needed[keys] = _cache_eagerly(
                super()._needs(keys).repartition(self._n_lanes, *keys), *keys
            )
        return self._needed[keys]

    def close(self) -> None:
        """Unpersist the cached rows and keys."""
        for cached in (*self._needed.values(), self.rows):
            cached.unpersist()
