"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and multi-index hashing.

Fingerprints are split into m segments. If two differ in at most d bits, at least one segment differs in
at most d // m bits (Norouzi, Punjani and Fleet, 2012). Each fingerprint is therefore bucketed by its
segments. Candidates are found by probing a small Hamming ball around each segment, then verified against
the full distance. Fingerprints are deduplicated first, so exact duplicates add no search cost.
Near-duplicates cause skewed buckets (slots), which are split into tiles with a common bit prefix so that
a single comparison can prune an entire tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from halfstar.functions.sql import array, aliased_exprs
from halfstar.llm.batches import (
    sizes_to_offsets,
    expand_ranges,
    to_list_array,
    map_texts,
    unpack,
)
from halfstar.llm.components import connected_components
from halfstar.llm.rows import drop_rows_by_key, with_row_keys
from halfstar.llm.words import WHITESPACE, Words
from halfstar.operators.joins import join_many_to_many, lookup
from halfstar.sources.scratch import materialise, release

SEED = 42
TILE_SIZE = 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(texts, WHITESPACE, fold_case=True)
    joined_words = unpack(words.phrases(words.bounds[:1], words.bounds[-1:]))[
        0
    ].tobytes()
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    text_indexes, starts = expand_ranges(
        words.bounds[:-1], words.bounds[:-1] + n_shingles
    )
    slices = map(
        slice,
        memoryview(offsets[starts]),
        memoryview(offsets[starts + shingle_sizes[text_indexes]] - 1),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(joined_words.__getitem__, slices), repeat(SEED)),
        "<u8",
        len(starts),
    )
    bit_counts = [
        np.bincount(text_indexes << 8 | byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _build_tiles(
    batches: Iterator[pa.RecordBatch], tile_size: int
) -> Iterator[pa.RecordBatch]:
    """Group sorted fingerprints into tiles by slot, splitting oversized tiles at their highest differing bit."""
    for batch in filter(len, batches):
        slots = batch["slot"].to_numpy()
        members = batch["fingerprint"].to_numpy()
        bit_diffs = (members[:-1] ^ members[1:]).view(np.uint64)
        bounds = np.flatnonzero(np.diff(slots, prepend=-1, append=-1))
        while len(oversized := np.flatnonzero(np.diff(bounds) > tile_size)):
            split_points = [
                bounds[tile]
                + bit_diffs[bounds[tile] : bounds[tile + 1] - 1].argmax()
                + 1
                for tile in oversized
            ]
            bounds = np.insert(bounds, oversized + 1, split_points)
        starts = bounds[:-1]
        shared_bits = np.bitwise_and.reduceat(
            members, starts
        ) | np.bitwise_and.reduceat(~members, starts)
        yield pa.record_batch(
            {
                "slot": slots[starts],
                "members": to_list_array(members, bounds),
                "shared_bits": shared_bits,
            }
        )


@dataclass(frozen=True)
class SimHash:
    """Links texts whose fingerprints are within a Hamming distance of `max_distance`.

    The number of `segments` affects only performance. Two 32-bit segments keep random collisions rare
    across billions of texts. Use more segments for larger distances to keep the Hamming balls small.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 2 <= self.segments <= 64
        ):
            raise ValueError(
                "Shingles need a word, the distance can't be negative, and segments number 2 to 64."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the bitwise majority of the XXH64 hashes of all shingles in a text. Tied bits are 0.

        Words are split on ASCII whitespace, lowercased (A-Z only) and joined with spaces to form shingles.
        A text with too few words forms a single shingle. Null or blank text has a fingerprint of zero.
        """
        shingle_words = self.shingle_words
        return map_texts(
            text, lambda texts: _compute_fingerprints(texts, shingle_words), "BIGINT"
        )

    def _slots(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each `fingerprint` by `segment`, with a `slot` key that packs the segment's index and value."""
        slot_exprs = [
            f"{segment << 32}L | (shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L)"
            for segment, (low, high) in enumerate(self._bit_ranges())
        ]
        return fingerprints.selectExpr(
            "fingerprint", f"posexplode({array(slot_exprs)}) AS (segment, slot)"
        )

    def _bit_ranges(self) -> list[tuple[int, int]]:
        return list(
            pairwise(
                64 * segment // self.segments for segment in range(self.segments + 1)
            )
        )

    def _probes(self, slots: DataFrame) -> DataFrame:
        """Generate probes in each slot's Hamming ball. Only the higher of two neighbouring slots needs to probe."""
        radii = range(self.max_distance // self.segments + 1)
        flip_masks = [
            array(
                f"{sum(1 << bit for bit in bits)}L"
                for n in radii
                for bits in combinations(range(high - low), n)
            )
            for low, high in self._bit_ranges()
        ]
        exploded = slots.selectExpr(
            "fingerprint", "slot", f"explode({array(flip_masks)}[segment]) AS flips"
        )
        return exploded.filter("slot ^ flips <= slot").selectExpr(
            "fingerprint", "slot ^ flips AS slot"
        )

    @staticmethod
    def _table(slots: DataFrame) -> DataFrame:
        """Index each slot as tiles of `members` with a mask of their `shared_bits`. A slot may span partitions."""
        sort_keys = "slot", "fingerprint"
        sorted_slots = (
            slots.select(*sort_keys)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        schema = "slot BIGINT, members ARRAY<BIGINT>, shared_bits BIGINT"
        return sorted_slots.mapInArrow(
            partial(_build_tiles, tile_size=TILE_SIZE), schema
        )

    def link(self, fingerprints: DataFrame) -> DataFrame:
        """Map each linked `fingerprint` to `root`, the smallest in its connected component. Expects distinct input."""
        slots = self._slots(fingerprints)
        tiles = materialise(self._table(slots), "slots")
        edges = (
            join_many_to_many(self._probes(slots), tiles, "slot")
            .filter(
                f"bit_count((members[0] ^ fingerprint) & shared_bits) <= {self.max_distance}"
            )
            .selectExpr("fingerprint", "explode(members) AS other")
            .filter(f"bit_count(other ^ fingerprint) BETWEEN 1 AND {self.max_distance}")
        )
        roots = connected_components(
            edges.selectExpr("fingerprint AS node", "array(other) AS neighbours")
        )
        release(tiles)
        return roots.withColumnRenamed("node", "fingerprint")

    def _grouped(self, texts: DataFrame) -> DataFrame:
        """Return each row's `key`, `doc_id`, `fingerprint` and group representative `first` (null for singletons)."""
        rows = materialise(
            texts.select(
                "key", "doc_id", self.fingerprint("text").alias("fingerprint")
            ),
            "fingerprints",
        )
        agg_exprs = aliased_exprs(
            n_rows="count(*)",
            first="min(struct(doc_id IS NULL AS is_nameless, doc_id, fingerprint, key))",
        )
        distinct = materialise(
            rows.groupBy("fingerprint").agg(*agg_exprs), "distinct-fingerprints"
        )
        members = (
            distinct.join(
                self.link(distinct.select("fingerprint")), "fingerprint", "left"
            )
            .filter("n_rows > 1 OR root IS NOT NULL")
            .selectExpr("fingerprint", "coalesce(root, fingerprint) AS root", "first")
        )
        members = materialise(members, "members")
        representatives = members.groupBy("root").agg(
            *aliased_exprs(first="min(first)")
        )
        return lookup(
            rows,
            lookup(members.drop("first"), representatives, "root").drop("root"),
            "fingerprint",
        )

    def groups(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

        Null and blank texts are linked like any other. Rows with null or duplicate ids are each grouped by
        their own text, and a group with only null ids has a null `component_id`. Other columns are ignored.
        Empty input gives an empty result.
        """
        grouped = self._grouped(
            docs.select(F.lit(0), id_column, text_column).toDF("key", "doc_id", "text")
        )
        return grouped.selectExpr(
            "doc_id", "fingerprint", "coalesce(first.doc_id, doc_id) AS component_id"
        )

    def filter(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Deduplicate `docs`, keeping only the row with the smallest id in each group, with all columns unchanged.

        Null ids sort last, ties are broken by fingerprint, and only one copy of a duplicate row is kept.
        """
        keyed_docs = with_row_keys(docs, id_column, text_column)
        return drop_rows_by_key(
            keyed_docs, self._grouped(keyed_docs).filter("key != first.key")
        )
