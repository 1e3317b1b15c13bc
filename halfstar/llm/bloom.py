"""A size-bounded blocked Bloom filter, built with Spark and probed in tasks to pre-filter rows before a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_PER_KEY = 4
MAX_WORDS = 1 << 22
_BIT_FIELD_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """Bloom filter over a column of 64-bit hashes. Past the 32 MiB cap, more hashes only add false positives."""

    def __init__(self, hashes_df: DataFrame, column: str) -> None:
        n_words = min(
            1 << (WORDS_PER_KEY * max(hashes_df.count(), 1024)).bit_length(), MAX_WORDS
        )
        mask = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({column}, {shift}) & 63))"
            for shift in _BIT_FIELD_SHIFTS
        )
        nonzero_words = (
            hashes_df.groupBy(F.expr(f"int({column} & {n_words - 1})"))
            .agg(F.expr(f"bit_or({mask})"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        self._words = hashes_df.sparkSession.sparkContext.broadcast(
            words.view(np.uint64)
        )

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that match the filter, which may include false positives."""
        words = self._words.value
        probed_words = words[hashes.view(np.int64) & (len(words) - 1)]
        indices = np.flatnonzero(probed_words)
        for shift in _BIT_FIELD_SHIFTS:
            indices = indices[
                probed_words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices


def apply_bloom_filter(df: DataFrame, column: str, hashes_df: DataFrame) -> DataFrame:
    """Keep rows whose `xxhash64(column)` is in `hashes_df.hash`, plus a few false positives, without shuffling `df`."""
    bloom_filter = BloomFilter(hashes_df, "hash")

    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(
                bloom_filter.candidates(hashes.to_numpy().view(np.uint64)),
                minlength=len(hashes),
            )
            > 0
        )

    return df.filter(
        F.arrow_udf(might_contain, "BOOLEAN").asNondeterministic()(F.xxhash64(column))
    )
