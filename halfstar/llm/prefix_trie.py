"""Prefix trie of conversations, with the savings from deduplicating each shared prefix.

Totals are aggregated bottom-up by time-forward processing (Chiang et al., 1995): Spark sorts the nodes
by descending depth, and each node pushes its totals onto a priority queue, to be popped when its parent
is processed. The number of jobs is therefore independent of the depth, and a node's children never have
to be in memory all at once.

The few hot nodes shared by too many conversations form the top of the trie, called the crown. Each subtree
below it is a shard, aggregated by one task. A final pass over the crown starts from the summed shard totals.
Very long conversations are split into bands of turns. A shard also ends at a band boundary, where it is
seeded with the totals of the deeper bands.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_exprs
from halfstar.llm.batches import map_rows
from halfstar.llm.conversation_paths import (
    TURNS_PER_BAND,
    ROOT_HASH,
    conversation_paths,
)
from halfstar.llm.spilling_queue import SpillingQueue
from halfstar.operators.joins import CountedHotKeys, lookup
from halfstar.sources.folders import qualify_path
from halfstar.sources.scratch import materialise, materialise_result, shared_folder

QUEUE_CAPACITY = 1 << 18

_LINK_FIELDS = {"node": pa.binary(), "parent": pa.binary()}
_NUMERIC_COLUMNS = [
    "depth",
    "conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
]
_NODES_SCHEMA = pa.schema(
    _LINK_FIELDS | dict.fromkeys([*_NUMERIC_COLUMNS, "parent_conv_id"], pa.int64())
)


class PrefixTrie(NamedTuple):
    """A trie's `nodes`, and its `endings`, which map each `conv_id` to its terminal `node`.

    Each node has its hash (`node`), its `parent` hash, its `depth`, the number of conversations through it
    (`n_convs`), their minimum id (`conv_id`), the parent's minimum id (`parent_conv_id`) and `n_children`.
    `n_leaves` and `saved_bytes` cover the subtree, including the node itself: the leaf count, and the
    bytes of text saved by storing or processing every node only once.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the digest of the sorted, comma-separated ids that end at each.

        Ids are first concatenated per id range. Hashing is sequential, so a node's ranges are then streamed in order.
        """
        ranges = self.endings.groupBy(
            "node", F.shiftright("conv_id", 16).alias("range")
        )
        id_lists = ranges.agg(
            *aliased_exprs(
                ids="array_join(CAST(sort_array(collect_list(conv_id)) AS ARRAY<STRING>), ',')"
            )
        )
        sorted_ids = (
            id_lists.repartition("node")
            .sortWithinPartitions("node", "range")
            .select("node", "ids")
        )
        digests = map_rows(
            sorted_ids,
            _digest_ids,
            pa.schema({"node": pa.binary(), "ends_sha256": pa.string()}),
        )
        return self.nodes.join(digests.hint("merge"), "node", "left").fillna(
            hashlib.sha256().hexdigest()
        )


def _digest_ids(ranges: Iterable[tuple[bytes, str]]) -> Iterator[tuple[bytes, str]]:
    for node, node_ranges in groupby(ranges, itemgetter(0)):
        digest = hashlib.sha256(next(node_ranges)[1].encode())
        for _, ids in node_ranges:
            digest.update(f",{ids}".encode())
        yield node, digest.hexdigest()


def _merged(paths: DataFrame, *keys: str) -> DataFrame:
    """Aggregate paths to one row per node, with the metrics that don't depend on its subtree."""
    node_aggs = aliased_exprs(
        conv_id="min(conv_id)",
        n_convs="count(*)",
        saved_bytes="sum(n_bytes) - max(n_bytes)",
    )
    return paths.groupBy(*keys, "node", "parent", "depth", "band").agg(
        *node_aggs, *aliased_exprs(is_leaf="every(is_last)")
    )


def _later_band_totals(
    nodes: DataFrame, paths: DataFrame, band_turns: int
) -> DataFrame:
    """Compute descendant totals for each node that ends a band. A node counts on the path of its minimum `conv_id`."""
    is_band_start = f"depth = band * {band_turns} + 1"
    band_aggs = aliased_exprs(
        n_children=f"count_if({is_band_start})",
        n_leaves="count_if(is_leaf)",
        saved_below="sum(saved_bytes)",
    )
    band_totals = nodes.filter("band > 0").groupBy("conv_id", "band").agg(*band_aggs)
    boundary_nodes = paths.filter(f"band > 0 AND {is_band_start}").selectExpr(
        "conv_id", "band", "parent AS node"
    )
    band_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    running_totals = {
        name: F.sum(name).over(band_window) for name in ("n_leaves", "saved_below")
    }
    path_totals = boundary_nodes.join(
        band_totals, ["conv_id", "band"], "left"
    ).withColumns(running_totals)
    return path_totals.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("n_children", *running_totals))
    )


def _with_subtree_totals(nodes: DataFrame, subtree_totals: DataFrame) -> DataFrame:
    """Seed the nodes with the `n_children`, `n_leaves` and `saved_below` of subtrees aggregated in another pass."""
    seeded_nodes = lookup(
        nodes, materialise(subtree_totals, "subtree-totals"), "node"
    ).fillna(0)
    return seeded_nodes.withColumn(
        "saved_bytes", F.col("saved_bytes") + F.col("saved_below")
    )


def _propagate_totals(nodes: Iterable[tuple], queue: SpillingQueue) -> Iterator[tuple]:
    """Yield `_NODES_SCHEMA` rows with subtree totals, given nodes sorted by descending depth.

    A subtree root doesn't propagate its totals, and its `parent_conv_id` is null.
    """
    for (
        is_subtree_root,
        node,
        parent,
        depth,
        conv_id,
        n_convs,
        n_children,
        n_leaves,
        saved_bytes,
    ) in nodes:
        for _, _, child, *metrics in queue.pop_all(-depth, node):
            n_children = n_children + 1
            n_leaves = n_leaves + metrics[-2]
            saved_bytes = saved_bytes + metrics[-1]
            yield child, node, *metrics, conv_id
        metrics = depth, conv_id, n_convs, n_children, n_leaves or 1, saved_bytes
        if is_subtree_root:
            yield node, parent, *metrics, None
        else:
            queue.push((1 - depth, parent, node, *metrics))


def _sweep(nodes: DataFrame, root_predicate: str, queue_items: int) -> DataFrame:
    """Aggregate subtrees bottom-up within each partition, stopping at the nodes that match `root_predicate`."""
    spill_dir = qualify_path(
        nodes.sparkSession, f"{shared_folder(nodes.sparkSession)}/halfstar"
    )

    def aggregate_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        with SpillingQueue(spill_dir, queue_items) as queue:
            yield from _propagate_totals(rows, queue)

    sorted_nodes = nodes.sortWithinPartitions(F.desc("depth"), "node")
    return map_rows(
        sorted_nodes.selectExpr(
            f"{root_predicate} AS is_top", *_LINK_FIELDS, *_NUMERIC_COLUMNS
        ),
        aggregate_partition,
        _NODES_SCHEMA,
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int | None = None,
    queue_items: int = QUEUE_CAPACITY,
    band_turns: int = TURNS_PER_BAND,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, from rows of `conv_id`, `turn`, `role` and `text`.

    The root has depth 0 and no text. It also counts any `conv_id` in `conversations` that has no turns.
    A shard has at most `band_turns` turns per conversation. A shard with several conversations has at most
    `shard_turns` turns in total, by default half the average rows per shuffle partition. Each queue keeps
    `queue_items` in memory and spills the rest to the shared folder. These three settings don't affect results.

    A null role or text is treated as empty, and texts of any length are compared in full, by SHA-256. Null
    turns sort first, ties are broken by hash, and a duplicate row counts as an additional turn. Rows with a
    null `conv_id` are dropped and other columns are ignored. Empty input produces no nodes, not even a root.
    """
    paths = materialise_result(
        lambda: conversation_paths(turns, conversations, band_turns), "paths"
    )
    [(n_rows, last_band)] = paths.selectExpr("count(*)", "max(band)").collect()
    n_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = (F.col("count") > 1) & (
        F.col("weight") > (shard_turns or n_rows // (2 * n_partitions))
    )
    node_loads = paths.groupBy("node").agg(
        *aliased_exprs(count="count(*)", weight="sum(weight)")
    )
    crown = materialise(
        node_loads.filter(is_hot | (F.col("node") == ROOT_HASH)).drop("weight"), "crown"
    )
    tagged_paths = lookup(paths, crown, "node", hot=CountedHotKeys(crown, "node"))

    shard_key = F.first("node").over(
        Window.partitionBy("conv_id", "band").orderBy("depth")
    )
    shard_nodes = _merged(
        tagged_paths.filter("count IS NULL")
        .withColumn("shard", shard_key)
        .repartition("shard"),
        "shard",
    )
    if last_band:
        shard_nodes = materialise(shard_nodes, "shard-nodes")
        shard_nodes = _with_subtree_totals(
            shard_nodes, _later_band_totals(shard_nodes, paths, band_turns)
        ).repartition("shard")
    else:
        shard_nodes = shard_nodes.selectExpr("*", "0 AS n_children", "0 AS n_leaves")
    aggregated_shards = materialise(
        _sweep(shard_nodes, "node = shard", queue_items), "shards"
    )

    shard_roots = aggregated_shards.filter("parent_conv_id IS NULL").drop(
        "parent_conv_id"
    )
    child_aggs = aliased_exprs(
        n_children="count(*)", n_leaves="sum(n_leaves)", saved_below="sum(saved_bytes)"
    )
    crown_nodes = materialise(
        _merged(tagged_paths.filter("count IS NOT NULL")), "crown-nodes"
    )
    seeded_crown = _with_subtree_totals(
        crown_nodes, shard_roots.groupBy(F.col("parent").alias("node")).agg(*child_aggs)
    )
    boundary_nodes = aggregated_shards.filter(f"depth % {band_turns} = 0").select(
        "node", "conv_id"
    )
    parents = (
        crown_nodes.select("node", "conv_id").union(boundary_nodes)
        if last_band
        else crown_nodes.select("node", "conv_id")
    )
    nodes = (
        _sweep(seeded_crown.repartition(1), "depth = 0", queue_items)
        .unionByName(
            lookup(shard_roots, parents.toDF("parent", "parent_conv_id"), "parent")
        )
        .unionByName(aggregated_shards.filter("parent_conv_id IS NOT NULL"))
    )
    return PrefixTrie(nodes, paths.filter("is_last").select("conv_id", "node"))
