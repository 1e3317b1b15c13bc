"""Represent conversations as hash chains, so that identical prefixes have identical hashes.

Turns are hashed map-side to avoid shuffling text, and the hashes are then chained in turn order. Very long
conversations are split into bands of consecutive turns that are chained in parallel. Each band after the
first is then linked to the preceding bands by hashing their final node into each of its nodes.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import map_rows, to_utf8_bytes
from halfstar.operators.joins import CountedHotKeys, lookup
from halfstar.operators.ranking import with_positions
from halfstar.sources.scratch import materialise, materialise_with_metrics

NODE_HASH_BYTES = 16
ROOT_HASH = bytes(NODE_HASH_BYTES)
TURNS_PER_BAND = 1 << 14

_NUMERIC_FIELDS = dict.fromkeys(
    ["depth", "conv_id", "band", "n_bytes", "weight"], pa.int64()
)
_PATHS_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "parent": pa.binary(),
        **_NUMERIC_FIELDS,
        "is_last": pa.bool_(),
    }
)
_BASE_HASHES_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "band": pa.int64(), "base": pa.binary()}
)


def _hash_columns(*columns: Column | str) -> Column:
    return F.unhex(F.sha2(F.concat(*columns), 256)).substr(1, NODE_HASH_BYTES)


def _chain_hash(node: bytes, content: bytes) -> bytes:
    return hashlib.sha256(node + content).digest()[:NODE_HASH_BYTES]


def split_by_turn_count(
    turns_df: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into conversations with at most `max_turns` turns and longer ones (None if there are none)."""
    counts_df = turns_df.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    counts_df, metrics = materialise_with_metrics(
        counts_df, "long-conversations", n="count(*)"
    )
    if not metrics["n"]:
        return turns_df, None
    hot_keys = CountedHotKeys(counts_df, "conv_id")
    return lookup(turns_df, counts_df, "conv_id", "left_anti", hot_keys), lookup(
        turns_df, counts_df, "conv_id", "left_semi", hot_keys
    )


def _hash_band_paths(hashed_turns_df: DataFrame, turns_per_band: int) -> DataFrame:
    """Return `_PATHS_SCHEMA` rows, chaining each band from `ROOT_HASH`. Rows with null content don't count as turns."""

    def build_paths(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, band, is_last_band), band_rows in groupby(
            rows, itemgetter(0, 1, 2)
        ):
            turns = [row[3:] for row in band_rows if row[3] is not None]
            nodes = list(
                accumulate(
                    (content for content, _ in turns), _chain_hash, initial=ROOT_HASH
                )
            )
            weight = turns_per_band if band else len(turns)
            if not band:
                yield ROOT_HASH, None, 0, conv_id, 0, 0, weight, not turns
            for position, (_, size) in enumerate(turns, 1):
                is_last = is_last_band and position == len(turns)
                yield nodes[position], nodes[
                    position - 1
                ], band * turns_per_band + position, conv_id, band, size, weight, is_last

    sorted_df = hashed_turns_df.repartition("conv_id", "band").sortWithinPartitions(
        "conv_id", "band", "turn", "content"
    )
    return map_rows(
        sorted_df.select("conv_id", "band", "is_last_band", "content", "size"),
        build_paths,
        _PATHS_SCHEMA,
    )


def _band_base_hashes(
    closings: Iterable[tuple[int, bytes]],
) -> Iterator[tuple[int, int, bytes]]:
    for conv_id, band_ends in groupby(closings, itemgetter(0)):
        for band, base_hash in enumerate(
            accumulate((node for _, node in band_ends), _chain_hash), 1
        ):
            yield conv_id, band, base_hash


def _chain_bands(paths_df: DataFrame, turns_per_band: int) -> DataFrame:
    band_ends_df = paths_df.filter(
        f"depth = (band + 1) * {turns_per_band}"
    ).repartition("conv_id")
    base_hashes_df = map_rows(
        band_ends_df.sortWithinPartitions("conv_id", "band").select("conv_id", "node"),
        _band_base_hashes,
        _BASE_HASHES_SCHEMA,
    )
    later_bands_df = lookup(
        paths_df.filter("band > 0"),
        materialise(base_hashes_df, "band-bases"),
        ["conv_id", "band"],
    )
    parent_hash = F.when(F.col("parent") == ROOT_HASH, F.col("base")).otherwise(
        _hash_columns("base", "parent")
    )
    later_bands_df = later_bands_df.withColumns(
        {"node": _hash_columns("base", "node"), "parent": parent_hash}
    )
    return paths_df.filter("band = 0").unionByName(later_bands_df.drop("base"))


def conversation_paths(
    turns_df: DataFrame, conversations_df: DataFrame | None, turns_per_band: int
) -> DataFrame:
    """Return a root row and one row per turn for each conversation, using the turn order of `build_prefix_trie`.

    The columns are the `node` and `parent` hashes, `depth`, `conv_id`, `band`, `n_bytes` (text size),
    `is_last`, and `weight` (the conversation's maximum number of turns in one band).
    """
    role = to_utf8_bytes("role")
    text = to_utf8_bytes("text")
    conv_id = F.col("conv_id").cast("long")
    content_hash = _hash_columns(to_utf8_bytes(F.length(role)), F.lit(b":"), role, text)
    hashed_turns_df = turns_df.select(
        conv_id, "turn", content_hash.alias("content"), F.length(text).alias("size")
    )
    short_df, long_df = split_by_turn_count(
        materialise(hashed_turns_df.filter("conv_id IS NOT NULL"), "steps"),
        turns_per_band,
    )
    if conversations_df is not None:
        conv_ids_df = conversations_df.select(conv_id).dropna().distinct()
        conv_ids_df = (
            conv_ids_df
            if long_df is None
            else conv_ids_df.join(
                long_df.select("conv_id").distinct(), "conv_id", "left_anti"
            )
        )
        short_df = short_df.unionByName(conv_ids_df, allowMissingColumns=True)
    short_df = short_df.selectExpr("*", "0L AS band", "true AS is_last_band")
    if long_df is None:
        return _hash_band_paths(short_df, turns_per_band)
    # Add a unique tiebreaker so that even duplicates of one turn can be ranked across multiple tasks.
    long_df = materialise(
        long_df.withColumn("serial", F.monotonically_increasing_id()), "long-steps"
    )
    bands_df = with_positions(
        long_df, ["conv_id"], ["turn", "content", "serial"]
    ).selectExpr(
        *hashed_turns_df.columns,
        f"(position - 1) DIV {turns_per_band} AS band",
        f"band = (group_size - 1) DIV {turns_per_band}",
    )
    return _chain_bands(
        materialise(
            _hash_band_paths(short_df.union(bands_df), turns_per_band), "bands"
        ),
        turns_per_band,
    )
