"""License detection as an exact set-similarity join between text blocks and license templates.

Uses the PPJoin filters (Xiao, Wang, Lin and Yu, 2008), adapted for containment. They only prune
blocks that cannot reach the threshold, so the result equals a brute-force comparison of every block
with every template. Overlapping blocks share sliding-window counts, so a full license costs no more
per word than a phrase. Templates are passed as a parameter and sent to the tasks; texts are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    expand_ranges,
    split_by_size,
    to_list_array,
    map_texts,
    to_struct_array,
    to_utf8_bytes,
)
from halfstar.llm.license_templates import TEMPLATES, LicenseTemplate
from halfstar.llm.words import NOT_ALPHANUMERIC, Words

MATCH_SCHEMA = "STRUCT<template: INT, label: STRING, first_word: BIGINT, last_word: BIGINT, score: DOUBLE, verbatim: BOOLEAN>"
WORDS_VERIFIED_AT_ONCE = 1 << 20


def _words(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, fold_case=True)


def _find_tokens(words: Words, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the words that appear in `tokens`, and their indexes into `tokens`."""
    candidates = np.flatnonzero(
        pc.is_in(words.hashes, pa.array(_words(tokens).hashes)).to_numpy(
            zero_copy_only=False
        )
    )
    indexes = pc.index_in(words.values(candidates), tokens).fill_null(-1).to_numpy()
    return candidates[indexes >= 0], indexes[indexes >= 0]


def _sort_tokens_by_frequency(
    docs: DataFrame, text_column: str, tokens: pa.Array
) -> pa.Array:
    """Sort `tokens` by ascending corpus frequency."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(tokens), np.int64)
        for batch in batches:
            for texts in iter_chunks(batch[0]):
                counts += np.bincount(
                    _find_tokens(_words(texts), tokens)[1], minlength=len(tokens)
                )
        yield pa.record_batch({"token": np.arange(len(tokens)), "n": counts})

    counts_df = docs.select(to_utf8_bytes(text_column).alias("text")).mapInArrow(
        count_tokens, "token BIGINT, n BIGINT"
    )
    totals = dict(counts_df.groupBy("token").sum("n").collect())
    return tokens.take(
        np.argsort(
            [totals.get(token, 0) for token in range(len(tokens))], kind="stable"
        )
    )


class _OccurrenceIndex:
    """An inverted index from template tokens' frequency `ranks` to their word positions (`places`) in `texts`."""

    def __init__(self, texts: pa.Array, tokens: pa.Array) -> None:
        self.words = _words(texts)
        self.places, self.ranks = _find_tokens(self.words, tokens)
        self.owners = np.searchsorted(self.words.bounds, self.places, "right") - 1
        self._by_rank = np.argsort(self.ranks, kind="stable")
        self._rank_bounds = np.searchsorted(
            self.ranks[self._by_rank], np.arange(len(tokens) + 1)
        )

    def around(self, prefix: np.ndarray, width: int) -> np.ndarray:
        """Return the sorted indexes of occurrences that share a block of `width` words with a `prefix` token."""
        anchors = np.sort(
            self._by_rank[
                expand_ranges(self._rank_bounds[prefix], self._rank_bounds[prefix + 1])[
                    1
                ]
            ]
        )
        min_positions = np.maximum(
            self.places[anchors] - width + 1, self.words.bounds[self.owners[anchors]]
        )
        starts, ends = np.searchsorted(
            self.places, [min_positions, self.block_ends(anchors, width)]
        )
        return expand_ranges(np.maximum(starts, np.append(0, ends)[:-1]), ends)[1]

    def block_ends(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the exclusive end position of the block beginning at each occurrence in `starts`."""
        return np.minimum(
            self.places[starts] + width, self.words.bounds[self.owners[starts] + 1]
        )


def _distinct_counts(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the distinct tokens in each range. `starts` and `ends` must be non-decreasing.

    A token is counted in the ranges that contain it but not its previous occurrence. These ranges are consecutive.
    """
    positions = np.arange(len(tokens))
    order = np.argsort(tokens, kind="stable")
    previous = np.full(len(tokens), -1)
    previous[order[1:]] = np.where(np.diff(tokens[order]) == 0, order[:-1], -1)
    lower = np.maximum(
        np.searchsorted(starts, previous, "right"),
        np.searchsorted(ends, positions, "right"),
    )
    upper = np.maximum(np.searchsorted(starts, positions, "right"), lower)
    return np.cumsum(
        np.bincount(lower, None, len(starts) + 1)
        - np.bincount(upper, None, len(starts) + 1)
    )[:-1]


class _TemplateMatcher:
    """Matches text blocks against one template, represented by the frequency ranks of its words."""

    def __init__(
        self, template_ranks: np.ndarray, threshold: float, slack: float
    ) -> None:
        self._wording = template_ranks
        self._tokens = np.unique(template_ranks)
        self._needed = math.ceil(Fraction(str(threshold)) * len(self._tokens))
        self._prefix = self._tokens[: len(self._tokens) - self._needed + 1]
        self._width = len(template_ranks) + math.floor(
            Fraction(str(slack)) * len(template_ranks)
        )

    def matches(self, occurrences: _OccurrenceIndex) -> tuple[np.ndarray, ...]:
        """Return the first and last shared occurrence, score and verbatim flag of each matching block."""
        candidates = occurrences.around(self._prefix, self._width)
        if not len(candidates):
            return candidates, candidates, np.empty(0), np.empty(0, bool)
        shared = candidates[np.isin(occurrences.ranks[candidates], self._tokens)]
        ranks = occurrences.ranks[shared]
        starts = np.arange(len(shared))
        ends = np.searchsorted(
            occurrences.places[shared], occurrences.block_ends(shared, self._width)
        )
        cumulative_hits = sizes_to_offsets(ranks <= self._prefix[-1])
        prefix_hits = cumulative_hits[ends] - cumulative_hits[starts]
        lengths = ends - starts
        # Positional filter: in frequency order, the overlap after the prefix is bounded by the shorter suffix.
        max_overlap = np.minimum(prefix_hits, len(self._prefix)) + np.minimum(
            lengths - prefix_hits, self._needed - 1
        )
        starts = np.flatnonzero(
            (prefix_hits > 0)
            & (lengths >= self._needed)
            & (max_overlap >= self._needed)
        )
        overlaps = _distinct_counts(ranks, starts, ends[starts])
        starts = starts[overlaps >= self._needed]
        overlaps = overlaps[overlaps >= self._needed]
        is_verbatim = self._verbatim(
            occurrences.places[shared], ranks, starts, ends[starts]
        )
        return (
            shared[starts],
            shared[ends[starts] - 1],
            overlaps / len(self._tokens),
            is_verbatim,
        )

    def _verbatim(
        self,
        positions: np.ndarray,
        ranks: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        size = len(self._wording)
        last_indexes = np.minimum(starts + size, ends) - 1
        is_verbatim = (last_indexes - starts == size - 1) & (
            positions[last_indexes] - positions[starts] == size - 1
        )
        is_verbatim &= ranks[starts] == self._wording[0]
        candidates = np.flatnonzero(is_verbatim)
        for group in split_by_size(
            np.full(len(candidates), size), WORDS_VERIFIED_AT_ONCE
        ):
            batch = candidates[group]
            is_verbatim[batch] = (
                ranks[starts[batch, None] + np.arange(size)] == self._wording
            ).all(axis=1)
        return is_verbatim


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.9,
    slack: float = 0.2,
    id_column: str = "doc_id",
    text_column: str = "text",
    name_words: int = 8,
) -> DataFrame:
    """Scan `docs` for licenses, returning `doc_id`, `n_words`, `matches`, `labels` and `score` for each row.

    Words are runs of ASCII letters, digits and characters of other scripts, with A-Z lowercased. A block
    starts at any template word and spans the template's length plus a `slack` fraction for inserted
    words, truncated at the end of the text. It matches if it contains at least a `threshold` fraction of
    the template's distinct words. `matches` lists all such blocks, including overlapping ones, sorted by
    position and template. Each has the `template` index and `label`, zero-based `first_word` and `last_word`,
    the containment fraction as its `score`, and a `verbatim` flag set if it begins with the exact template.

    Templates of up to `name_words` words are treated as license names. Their words can co-occur by chance,
    so only verbatim matches of a name qualify. The sorted `labels` and the maximum `score` (0 if there is
    none) are computed from qualifying matches only.

    Null or empty text has no words and no matches. Null and duplicate ids pass through unchanged, other
    columns are ignored, and empty input gives empty output. The texts are fully scanned twice.
    """
    template_words = _words(
        pa.array([template.text for template in templates], pa.string())
    )
    if not (
        0 < threshold <= 1
        and slack >= 0
        and len(templates)
        and template_words.counts.all()
    ):
        raise ValueError(
            "The threshold must lie in (0, 1], the slack can't be negative, and templates need words."
        )
    tokens = _sort_tokens_by_frequency(
        docs, text_column, template_words.values().unique()
    )
    ranks = np.split(
        _find_tokens(template_words, tokens)[1], template_words.bounds[1:-1]
    )
    matchers = [
        _TemplateMatcher(template_ranks, threshold, slack) for template_ranks in ranks
    ]
    labels = pa.array([template.label for template in templates])

    def scan_batch(texts: pa.Array) -> pa.Array:
        occurrences = _OccurrenceIndex(texts, tokens)
        results = [matcher.matches(occurrences) for matcher in matchers]
        template_indexes = np.repeat(
            np.arange(len(results), dtype=np.int32),
            [len(result[0]) for result in results],
        )
        columns = [template_indexes, *map(np.concatenate, zip(*results))]
        template, first, last, score, is_verbatim = (
            column[np.lexsort(columns[:2])] for column in columns
        )
        doc_starts = occurrences.words.bounds[occurrences.owners[first]]
        matches = to_struct_array(
            template=template,
            label=labels.take(template),
            first_word=occurrences.places[first] - doc_starts,
            last_word=occurrences.places[last] - doc_starts,
            score=score,
            verbatim=is_verbatim,
        )
        offsets = np.searchsorted(occurrences.places[first], occurrences.words.bounds)
        return to_struct_array(
            n_words=occurrences.words.counts, matches=to_list_array(matches, offsets)
        )

    scan_column = map_texts(
        text_column, scan_batch, f"n_words BIGINT, matches ARRAY<{MATCH_SCHEMA}>"
    )
    is_name = F.lit((template_words.counts <= name_words).tolist())
    valid_matches = F.filter(
        "matches", lambda match: match["verbatim"] | ~is_name[match["template"]]
    )
    scan_df = docs.select(
        F.col(id_column).alias("doc_id"), scan_column.alias("scan")
    ).select("doc_id", "scan.*")
    max_score = F.coalesce(F.array_max(valid_matches["score"]), F.lit(0.0))
    return scan_df.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(valid_matches["label"])),
            "score": max_score,
        }
    )
