"""Document statistics used as features for training and applying the quality models."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import map_texts, to_struct_array, segment_sums
from halfstar.llm.words import WHITESPACE, Words
from halfstar.sources.scratch import materialise, scratch_scope

REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 30
MAX_TRAINING_ROWS = 50_000
# Small enough for a chunk's hash tables to fit in the CPU cache.
STATISTICS_CHUNK_BYTES = 1 << 18

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}
# Word- and line-level features. These alone cannot reliably distinguish gibberish from prose.
LAYOUT_FEATURES = ("n_words", *RATIOS)
LAYOUT_FIELDS = ", ".join(
    [*(f"{name} BIGINT" for name in COUNTS), *(f"{name} DOUBLE" for name in RATIOS)]
)
# Character-level features that describe how words are spelled.
SPELLING_FEATURES = (
    "vowel_share",
    "letter_entropy",
    "doubled_share",
    "long_word_share",
)
FEATURES = (*LAYOUT_FEATURES, *SPELLING_FEATURES)
STATISTICS_FIELDS = ", ".join(
    [LAYOUT_FIELDS, *(f"{name} DOUBLE" for name in SPELLING_FEATURES)]
)

_CONTINUATION_BYTES = range(0x80, 0xC0)
_CHARACTER_CLASSES = {
    "word_chars": bytes(
        code
        for code in range(256)
        if code not in WHITESPACE and code not in _CONTINUATION_BYTES
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}


def _byte_histograms(words: Words) -> np.ndarray:
    n_texts = len(words.counts)
    bins = np.repeat(np.arange(n_texts) * 256, np.diff(words.byte_bounds)) + words.data
    return np.bincount(bins, minlength=n_texts * 256).reshape(n_texts, 256)


def _spelling_features(words: Words, histograms: np.ndarray) -> dict[str, np.ndarray]:
    letter_counts = sum(
        histograms[:, list(case.encode())]
        for case in (string.ascii_lowercase, string.ascii_uppercase)
    )
    n_letters = np.maximum(letter_counts.sum(axis=1), 1)
    probs = letter_counts / n_letters[:, None]
    is_doubled = np.concatenate([[False], words.data[1:] == words.data[:-1], [False]])
    is_doubled[words.byte_bounds] = False
    return {
        "vowel_share": histograms[:, list(b"aeiouAEIOU")].sum(axis=1) / n_letters,
        # Use cumsum so that the floating-point summation order does not depend on the batch size.
        "letter_entropy": np.cumsum(
            probs * np.log2(1 / np.where(probs > 0, probs, 1)), axis=1
        )[:, -1].copy(),
        "doubled_share": segment_sums(is_doubled, words.byte_bounds)
        / np.maximum(np.diff(words.byte_bounds), 1),
        "long_word_share": words.per_text(words.ends - words.starts > LONG_WORD_BYTES)
        / np.maximum(words.counts, 1),
    }


def _factorise_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode distinct pairs as zero-based integer codes, in order of first appearance."""
    return pd.factorize(first << 32 | second)[0]


def _factorise_words_per_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes that identify each (text, word) pair, and a mask of first occurrences."""
    codes = _factorise_pairs(
        words.owners, words.values().dictionary_encode().indices.to_numpy()
    )
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _repeated_window_mask(codes: np.ndarray, text_indexes: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams using prefix doubling: both halves of a repeated n-gram must also repeat."""
    starts, size = np.arange(len(codes)), 1
    while True:
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
        if size == REPEAT_WINDOW:
            break
        step = min(size, REPEAT_WINDOW - size)
        code_by_start = np.full(len(text_indexes) + step, -1)
        code_by_start[starts] = codes
        paired = np.flatnonzero(code_by_start[starts + step] >= 0)
        paired = paired[
            text_indexes[starts[paired]] == text_indexes[starts[paired] + step]
        ]
        starts, size = starts[paired], size + step
        codes = _factorise_pairs(codes[paired], code_by_start[starts + step])
    mask = np.zeros(len(text_indexes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    codes, is_first = _factorise_words_per_text(words)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_counts, words.owners[is_first], np.bincount(codes))
    return {
        "n_words": words.counts,
        "n_short_words": words.per_text(words.ends - words.starts <= SHORT_WORD_BYTES),
        "n_distinct_words": words.per_text(is_first),
        "n_top_word": top_word_counts,
        "n_repeat_words": words.per_text(_repeated_window_mask(codes, words.owners)),
    }


def _line_counts(lines: Words, words: Words) -> dict[str, np.ndarray]:
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    _, is_first = _factorise_words_per_text(lines)
    return {
        "n_lines": lines.per_text(has_word),
        "n_dup_lines": lines.per_text(has_word & ~is_first),
    }


def compute_statistics(
    texts: pa.Array, with_spelling: bool = True
) -> dict[str, np.ndarray]:
    """Compute the `text_statistics` fields for a binary array, or only `LAYOUT_FIELDS` if `with_spelling` is False."""
    histograms = _byte_histograms(words := Words(texts, WHITESPACE))
    counts = {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _CHARACTER_CLASSES.items()
    }
    counts |= _word_counts(words) | _line_counts(Words(texts, b"\n"), words)
    ratios = {
        name: counts[numerator] / np.maximum(counts[denominator], 1)
        for name, (numerator, denominator) in RATIOS.items()
    }
    return (
        {name: counts[name] for name in COUNTS}
        | ratios
        | (_spelling_features(words, histograms) if with_spelling else {})
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `COUNTS`, `RATIOS` and `SPELLING_FEATURES` for the full text; all zero if null or empty.

    Words are split on ASCII whitespace. `word_chars` counts their code points, and `n_symbols` counts the
    characters `#*$%&|<>`. `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words inside 8-grams that occur more than once in the text. Vowel share and
    entropy (in bits) use ASCII letters only. `doubled_share` is the fraction of bytes equal to the previous byte.
    """
    return map_texts(
        text,
        lambda texts: to_struct_array(**compute_statistics(texts)),
        STATISTICS_FIELDS,
        STATISTICS_CHUNK_BYTES,
    )


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `FEATURES` and 0/1 labels of up to `max_rows` labelled documents, sampled by id hash.

    Features are computed only for sampled texts. Rows with a null id or a label other than 0 or 1 are dropped.
    Rows are deduplicated, and an id with conflicting labels is labelled 0. Row order is deterministic.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    sampled_labels = (
        doc_labels.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"))
        .limit(max_rows)
    )
    stats = texts.join(F.broadcast(sampled_labels), "id").select(
        "id", "label", text_statistics("text").alias("of")
    )
    with scratch_scope():
        features = materialise(
            stats.select("id", "label", *(f"of.{name}" for name in FEATURES)),
            "labelled",
        )
        table = (
            features.distinct()
            .orderBy(F.xxhash64(*features.columns))
            .limit(max_rows)
            .toArrow()
        )
    return (
        np.column_stack([table[name].to_numpy() for name in FEATURES]),
        table["label"].to_numpy(),
    )
