"""Benchmark decontamination using a prefix-filtered set similarity join.

Each benchmark window is represented as a set of (word shingle, offset) pairs. A document span that meets
the containment threshold must contain one of the window's rarest shingles, known as its prefix. The corpus
is scanned twice: once to count benchmark shingles and once to locate prefix shingles. Only the matching
positions and their surrounding words enter the join, and neither side has to fit in memory.

The join uses the longest shingles the threshold allows, so keys stay selective even in numeric or templated
text. Skewed keys, shared by many windows and corpus positions, are split across several tasks.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_exprs
from halfstar.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    expand_ranges,
    to_list_array,
    map_texts,
    to_struct_array,
    to_utf8_bytes,
)
from halfstar.llm.bloom import BloomFilter
from halfstar.llm.rows import drop_rows_by_key, with_row_keys
from halfstar.llm.words import NOT_ALPHANUMERIC, Words
from halfstar.operators.joins import join_many_to_many, lookup
from halfstar.sources.scratch import materialise, materialise_with_metrics, release

# Shingle size, in words, used to measure containment.
SHINGLE_WORDS = 3
# Longer shingle sizes available as join keys. Each size in use costs one hashing pass.
JOIN_SHINGLE_WORDS = (8, 5)
_WINDOW = "STRUCT<phrase: STRING, size: BIGINT, needed: BIGINT, n_prefix: BIGINT, shingles: ARRAY<BIGINT>>"
_PROBE = "STRUCT<shingle: BIGINT, place: BIGINT, words_before: BIGINT, excerpt: STRING>"


def _words(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, fold_case=True)


def _extract_phrases(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return words.phrases(starts, ends).cast(pa.binary()).view(pa.string())


def _prefix_filter_params(size: int, threshold: Fraction) -> tuple[int, int, int]:
    """Return the minimum overlap, join shingle size and prefix length for a window of `size` words.

    A mismatched short shingle only invalidates the long shingles containing it, so a prefix one longer than
    the number that can be invalidated must contain a match. Uses the largest shingle size whose prefix
    covers at most half of the long shingles, rounded up.
    """
    base_size = min(size, SHINGLE_WORDS)
    min_overlap = math.ceil(threshold * (size - base_size + 1))
    max_mismatches = size - base_size + 1 - min_overlap
    for length in JOIN_SHINGLE_WORDS:
        if (n_prefix := max_mismatches * (length - base_size + 1) + 1) <= math.ceil(
            (size - length + 1) / 2
        ):
            return min_overlap, length, n_prefix
    return min_overlap, base_size, max_mismatches + 1


def _build_windows(
    items: DataFrame, window_words: int, threshold: Fraction
) -> DataFrame:
    """Explode items into sliding windows: `item_id`, `phrase`, `size` in words, `needed`, `n_prefix`, ordered `shingles`."""
    params_by_size = np.array(
        [_prefix_filter_params(size, threshold) for size in range(window_words + 1)]
    )

    def extract_windows(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        item_sizes = np.minimum(words.counts, window_words)
        n_windows = np.where(words.counts > 0, words.counts - item_sizes + 1, 0)
        item_indices, starts = expand_ranges(
            words.bounds[:-1], words.bounds[:-1] + n_windows
        )
        sizes = item_sizes[item_indices]
        min_overlap, shingle_sizes, n_prefix = params_by_size[sizes].T
        window_indices, positions = expand_ranges(
            starts, starts + sizes - shingle_sizes + 1
        )
        hashes = np.zeros(len(positions), np.uint64)
        for size in np.unique(shingle_sizes):
            size_mask = shingle_sizes[window_indices] == size
            hashes[size_mask] = words.shingle_hashes(size)[positions[size_mask]]
        shingles = to_list_array(
            hashes.view(np.int64), sizes_to_offsets(sizes - shingle_sizes + 1)
        )
        phrases = _extract_phrases(words, starts, starts + sizes)
        windows = to_struct_array(
            phrase=phrases,
            size=sizes,
            needed=min_overlap,
            n_prefix=n_prefix,
            shingles=shingles,
        )
        return to_list_array(windows, sizes_to_offsets(n_windows))

    windows = items.select(
        "item_id",
        map_texts("text", extract_windows, f"ARRAY<{_WINDOW}>").alias("windows"),
    )
    return windows.selectExpr("item_id", "inline(windows)")


def _find_shingles(
    words: Words, bloom_filter: BloomFilter, shingle_sizes: Iterable[int]
) -> tuple[np.ndarray, ...]:
    """Return the start position, size and hash of each shingle that passes the Bloom filter, sorted by position."""
    parts = [(np.empty(0, np.int64),) * 3]
    for size in shingle_sizes:
        hashes = words.shingle_hashes(size)
        positions = words.within_text(bloom_filter.candidates(hashes), size)
        parts.append(
            (positions, np.full(len(positions), size), hashes[positions].view(np.int64))
        )
    positions, sizes, hashes = map(np.concatenate, zip(*parts))
    order = np.argsort(positions, kind="stable")
    return positions[order], sizes[order], hashes[order]


def _count_corpus_shingles(
    texts: DataFrame, bloom_filter: BloomFilter, shingle_sizes: Iterable[int]
) -> DataFrame:
    """Return the corpus frequency (`in_corpus`) of each `shingle` that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch[0]):
                shingles, counts = np.unique(
                    _find_shingles(_words(chunk), bloom_filter, shingle_sizes)[2],
                    return_counts=True,
                )
                yield pa.record_batch({"shingle": shingles, "n": counts})

    partial_counts = texts.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        count_shingles, "shingle BIGINT, n BIGINT"
    )
    return partial_counts.groupBy("shingle").agg(*aliased_exprs(in_corpus="sum(n)"))


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, shingle_sizes: Iterable[int]
) -> DataFrame:
    """Select each window's `n_prefix` shingles with the fewest join pairs, then drop those absent from the corpus."""
    tokens = windows.selectExpr("*", "posexplode(shingles) AS (offset, shingle)")
    corpus_counts = _count_corpus_shingles(
        texts, BloomFilter(tokens, "shingle"), shingle_sizes
    )
    benchmark_counts = tokens.groupBy("shingle").agg(
        *aliased_exprs(in_benchmark="count(*)")
    )
    counts = benchmark_counts.join(corpus_counts, "shingle", "left")
    pair_counts = materialise(
        counts.selectExpr("shingle", "double(in_corpus) * in_benchmark AS pairs"),
        "shingle-counts",
    )
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy("pairs", "shingle", "offset")
    )
    # Force a sort-merge join: the planner's size estimate ignores exploded rows, so it might broadcast them.
    ranked = lookup(
        tokens.drop("shingles").hint("merge"), pair_counts, "shingle", "inner"
    ).withColumn("rank", rank)
    prefixes = materialise(
        ranked.filter("rank <= n_prefix AND pairs > 0").drop(
            "rank", "pairs", "n_prefix"
        ),
        "prefixes",
    )
    release(pair_counts)
    return prefixes


def _scan_corpus(
    texts: DataFrame, bloom_filter: BloomFilter, max_window_sizes: Mapping[int, int]
) -> DataFrame:
    """Return each text's `n_words` and `probes`: Bloom filter hits with enough context to verify any window.

    `max_window_sizes` maps each shingle size to the size of the longest window that joins on it.
    """
    context_by_size = np.array(
        [
            max_window_sizes.get(size, 0)
            for size in range(max(max_window_sizes, default=0) + 1)
        ]
    )

    def extract_probes(chunk: pa.Array) -> pa.Array:
        words = _words(chunk)
        positions, sizes, hashes = _find_shingles(words, bloom_filter, max_window_sizes)
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        context_sizes = context_by_size[sizes]
        starts = np.maximum(
            positions + sizes - context_sizes, words.bounds[text_indices]
        )
        probes = to_struct_array(
            shingle=hashes,
            place=positions - words.bounds[text_indices],
            words_before=positions - starts,
            excerpt=_extract_phrases(
                words,
                starts,
                np.minimum(positions + context_sizes, words.bounds[text_indices + 1]),
            ),
        )
        return to_struct_array(
            n_words=words.counts,
            probes=to_list_array(probes, np.searchsorted(positions, words.bounds)),
        )

    scan_column = map_texts(
        "text", extract_probes, f"n_words BIGINT, probes ARRAY<{_PROBE}>"
    ).alias("scan")
    return materialise(
        texts.select("key", "doc_id", scan_column).select("key", "doc_id", "scan.*"),
        "probes",
    )


def _join_candidates(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join probes to window prefixes on `shingle`, keeping pairs where the aligned window fits within the text."""
    pairs = join_many_to_many(
        scanned.selectExpr("key", "n_words", "inline(probes)"), prefixes, "shingle"
    )
    return pairs.filter("size <= n_words").filter(
        "place - offset BETWEEN 0 AND n_words - size"
    )


def _occurrences(candidates: DataFrame) -> DataFrame:
    """Verify candidates by comparing words rather than hashes, and return each match's word range [`start`, `end`)."""
    aligned = candidates.selectExpr(
        "*",
        "slice(split(excerpt, ' '), words_before - offset + 1, size) AS span",
        "split(phrase, ' ') AS words",
        f"greatest(size - {SHINGLE_WORDS - 1}, 1) AS n_shingles",
    )
    same_shingle = "slice(span, at, size - n_shingles + 1) = slice(words, at, size - n_shingles + 1)"
    overlap = f"size(filter(sequence(1, n_shingles), at -> {same_shingle}))"
    verified = aligned.filter(
        f"IF(needed = n_shingles, span = words, {overlap} >= needed)"
    )
    return verified.selectExpr(
        "key", "window", "place - offset AS start", "place - offset + size AS end"
    )


def _merge_hit_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each text's occurrences into disjoint `spans` and count the words they cover as `n_hit`."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = (
        occurrences.select("key", "start", "end")
        .distinct()
        .withColumn("opens", F.col("start") > prev_max_end)
    )
    spans = flagged.withColumn("span", F.count_if("opens").over(window_spec)).groupBy(
        "key", "span"
    )
    return (
        spans.agg(*aliased_exprs(start="min(start)", end="max(end)"))
        .groupBy("key")
        .agg(
            *aliased_exprs(
                n_hit="sum(end - start)",
                spans="sort_array(collect_list(struct(start, end)))",
            )
        )
    )


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items to check a corpus against, given as a DataFrame of `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a span of the
    same length if the fraction of its three-word shingles found at the same offsets is at least `threshold`;
    the default requires an exact match. A document is contaminated if it has a match and the fraction of its
    words covered by matches is at least `min_hit_share`. Items without words have no windows. Items with a
    null id still match but are omitted from `item_ids`, and duplicate ids are listed once.
    """

    items: DataFrame
    window_words: int = 13
    threshold: float = 1.0
    min_hit_share: float = 0.05

    def __post_init__(self) -> None:
        if self.window_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A window needs a word, and the threshold must lie in (0, 1]."
            )

    def _findings(self, texts: DataFrame) -> DataFrame:
        """Return the output of `find` plus `key`, given rows with a unique `key`, a `doc_id` and a `text`."""
        containment = Fraction(str(self.threshold))
        hit_share = Fraction(str(self.min_hit_share))
        windows, metrics = materialise_with_metrics(
            _build_windows(self.items, self.window_words, containment).selectExpr(
                "*", "unhex(sha2(phrase, 256)) AS window"
            ),
            "windows",
            sizes="collect_set(struct(size - size(shingles) + 1 AS shingle, size))",
        )
        max_window_sizes = dict(sorted(metrics["sizes"]))
        prefixes = _select_prefix_shingles(
            windows.drop("item_id").distinct(), texts, max_window_sizes
        )
        scanned = _scan_corpus(
            texts, BloomFilter(prefixes, "shingle"), max_window_sizes
        )
        occurrences = materialise(
            _occurrences(_join_candidates(scanned, prefixes)), "occurrences"
        )
        matched_items = join_many_to_many(
            occurrences.select("key", "window").distinct(),
            windows.select("window", "item_id"),
            "window",
        )
        item_ids = matched_items.groupBy("key").agg(
            *aliased_exprs(item_ids="sort_array(collect_set(item_id))")
        )
        hits = materialise(_merge_hit_spans(occurrences).join(item_ids, "key"), "hits")
        release(windows, prefixes, occurrences)
        is_contaminated = (
            f"n_hit * {hit_share.denominator}BD >= n_words * {hit_share.numerator}BD"
        )
        return lookup(scanned, hits, "key").selectExpr(
            "key",
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce({is_contaminated}, false) AS contaminated",
        )

    def find(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each row of `docs`.

        Spans are zero-based word ranges [`start`, `end`). Texts are searched in full; null or empty texts
        have no words and are never contaminated. Rows with null or duplicate ids are evaluated
        independently. Other columns are ignored, and empty input produces empty output.
        """
        texts = docs.select(
            F.monotonically_increasing_id(), id_column, text_column
        ).toDF("key", "doc_id", "text")
        return self._findings(texts).drop("key")

    def filter(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Drop contaminated rows, leaving all columns unchanged."""
        keyed_docs = with_row_keys(docs, id_column, text_column)
        return drop_rows_by_key(
            keyed_docs, self._findings(keyed_docs).filter("contaminated")
        )
