"""Audit vocabulary divergence between the sources of a corpus, within each language.

Terms are counted within each partition by sorting pointers to words. The counts give each source a
smoothed frequency per term, stored as integer parts per billion so that arithmetic is exact and results
don't depend on summation order. Frequencies are compared using the chi-square term (p - q)^2 / q.

Counts are sparse: terms a source never uses have no rows and take its smoothed zero-count frequency.
Sources are compared in tiles of bounded size, so a large source or language can't overload a task.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_exprs
from halfstar.llm.batches import split_by_size, segment_sums, to_utf8_bytes
from halfstar.llm.pointer_sort import sort_words
from halfstar.llm.words import Words
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import top_k_per_group, with_positions
from halfstar.sources.scratch import materialise

NOT_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
WHOLE = 1_000_000_000
SHARD_BYTES = 1 << 21
TERMS_PER_TILE = 1 << 14
SOURCES_PER_BLOCK = 32

_SEPARATOR = re.compile(b"[%s]" % re.escape(NOT_LETTERS))
_COUNTS = "lang STRING, term BINARY, source STRING, n BIGINT, n_docs BIGINT"
_TILE = ["lang", "stripe", "low", "high"]


class SourceAudit(NamedTuple):
    """Two DataFrames of `lang, source, item, value, rank`, ranked from 1 by descending value, then by item.

    In `pairs`, `item` is another source in the same language and `value` is the divergence from it.
    In `terms`, `item` is a term the source overuses relative to its language and `value` is that term's divergence.
    """

    pairs: DataFrame
    terms: DataFrame


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.diff(values, prepend=-1) != 0


def _count_shard_terms(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Count terms per group of consecutive texts, as (representative text index, term, count, document count) arrays."""
    words = Words(texts, NOT_LETTERS, fold_case=True)
    order, is_new_term = sort_words(words)
    text_indices = words.owners[order]
    starts = np.flatnonzero(is_new_term | _run_start_mask(group_ids[text_indices]))
    bounds = np.append(starts, len(order))
    terms = words.values(order[starts]).cast(pa.binary())
    return (
        text_indices[starts],
        terms,
        np.diff(bounds),
        segment_sums(is_new_term | _run_start_mask(text_indices), bounds),
    )


def _count_long_text_terms(text: pa.Buffer) -> pa.Table:
    """Return each `term` and its count `n` for an oversized text, splitting it into shards at word boundaries."""
    totals, start = [], 0
    while start < len(text):
        end = (
            match.start()
            if (match := _SEPARATOR.search(text, start + SHARD_BYTES))
            else len(text)
        )
        _, terms, n, _ = _count_shard_terms(
            pa.array([text[start:end].to_pybytes()]), np.zeros(1, np.int64)
        )
        combined = pa.concat_tables([*totals, pa.table({"term": terms, "n": n})])
        totals = [
            combined.group_by("term", False)
            .aggregate([("n", "sum")])
            .rename_columns(["term", "n"])
        ]
        start = end
    return totals[0]


def _count_batch_terms(docs: pa.RecordBatch) -> Iterator[tuple]:
    """Yield term counts per shard in the format of `_count_shard_terms`, grouping documents by language and source."""
    sizes = pc.binary_length(docs["text"]).to_numpy()
    for index in np.flatnonzero(sizes > SHARD_BYTES):
        terms, n = _count_long_text_terms(docs["text"][index].as_buffer()).columns
        yield np.full(len(n), index), terms, n, np.ones(len(n), np.int64)
    lang_ids, source_ids = (
        docs[name].dictionary_encode().indices.to_numpy() for name in ("lang", "source")
    )
    group_ids = lang_ids.astype(np.int64) << 32 | source_ids
    order = np.argsort(group_ids, kind="stable")
    order = order[sizes[order] <= SHARD_BYTES]
    for shard in (order[part] for part in split_by_size(sizes[order], SHARD_BYTES)):
        text_indices, *counts = _count_shard_terms(
            docs["text"].take(shard), group_ids[shard]
        )
        yield shard[text_indices], *counts


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        for text_indices, terms, n, n_docs in _count_batch_terms(docs):
            lang, source = (
                docs[name].take(text_indices) for name in ("lang", "source")
            )
            yield from pa.table(
                {
                    "lang": lang,
                    "term": terms,
                    "source": source,
                    "n": n,
                    "n_docs": n_docs,
                }
            ).to_batches()


def term_counts(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Return the term frequency `n` and document frequency `n_docs` for each `lang`, `term` and `source`.

    Terms are UTF-8 encoded runs of ASCII letters and non-ASCII characters, with A-Z lowercased.
    """
    lang, source = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in (language_column, source_column)
    )
    rows = docs.select(
        lang.alias("lang"),
        source.alias("source"),
        to_utf8_bytes(text_column).alias("text"),
    )
    partial_counts = rows.mapInArrow(_count_partition_terms, _COUNTS)
    return partial_counts.groupBy("lang", "term", "source").agg(
        *aliased_exprs(n="sum(n)", n_docs="sum(n_docs)")
    )


def _smoothed_frequency(count: str, total: str) -> str:
    """Build the SQL for a term's frequency with add-one smoothing, falling back to decimals on 64-bit overflow."""
    denominator = f"greatest({total} + n_terms, 1)"
    return f"1 + coalesce(try_multiply({count} + 1, {WHOLE}L) DIV {denominator}, ({count} + 1) * {WHOLE}BD DIV {denominator})"


def _vocabulary_counts(counts: DataFrame, min_docs: int) -> DataFrame:
    """Keep terms found in at least `min_docs` documents of their language, adding the language-wide count `in_lang`."""
    term_window = Window.partitionBy("lang", "term")
    with_totals = counts.withColumns(
        {
            "in_lang": F.sum("n").over(term_window),
            "n_docs": F.sum("n_docs").over(term_window),
        }
    )
    return with_totals.filter(F.col("n_docs") >= min_docs).drop("n_docs")


def _source_totals(counts: DataFrame, all_sources: DataFrame) -> DataFrame:
    """Return each source's zero-based `number` and `source_total`, plus `lang_total`, `n_terms` and `n_sources`."""
    source_totals = counts.groupBy("lang", "source").agg(
        *aliased_exprs(source_total="sum(n)")
    )
    lang_totals = counts.groupBy("lang").agg(
        *aliased_exprs(lang_total="sum(n)", n_terms="count(DISTINCT term)")
    )
    sources = (
        all_sources.join(source_totals, ["lang", "source"], "left")
        .join(lang_totals, "lang", "left")
        .fillna(0)
    )
    numbered = with_positions(
        materialise(sources, "source-totals"), ["lang"], ["source"]
    )
    return numbered.selectExpr(
        *sources.columns, "position - 1 AS number", "group_size AS n_sources"
    )


def _chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // q


def _tile_divergences(tile: pa.Table) -> pa.Table:
    """Compute partial divergences for one hash bucket of terms, between two blocks of sources or within one.

    Rows with a null term hold source metadata: the zero-count frequency `p` and the number of terms (`charged`)
    in a baseline that assumes neither source uses them. Rows with a term correct that baseline.
    """
    has_term = tile["term"].is_valid()
    sources = tile.filter(~has_term.to_numpy()).sort_by("number")
    term_rows = tile.filter(has_term)
    source_ids, unseen_freqs, n_baseline_terms = (
        sources[name].to_numpy() for name in ("number", "p", "charged")
    )
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    freqs = np.tile(unseen_freqs, (len(terms.dictionary), 1))
    freqs[
        terms.indices.to_numpy(),
        np.searchsorted(source_ids, term_rows["number"].to_numpy()),
    ] = term_rows["p"].to_numpy()
    baseline = _chi_square(unseen_freqs[:, None], unseen_freqs)
    divergences = baseline * n_baseline_terms[:, None]
    for source, unseen_freq in enumerate(unseen_freqs):
        seen_freqs = freqs[freqs[:, source] != unseen_freq]
        source_freqs = seen_freqs[:, [source]]
        divergences[source] += (
            _chi_square(source_freqs, seen_freqs) - _chi_square(unseen_freq, seen_freqs)
        ).sum(axis=0)
        unique_freqs, counts = np.unique(source_freqs, return_counts=True)
        divergences[:, source] += (
            _chi_square(unseen_freqs[:, None], unique_freqs) - baseline[:, [source]]
        ) @ counts
    blocks = sources["block"].to_numpy()
    group_ids = source_ids if blocks[0] == blocks[-1] else blocks
    left, right = np.nonzero(group_ids[:, None] != group_ids)
    keys = {
        "lang": sources["lang"].take(left),
        "source": sources["source"].take(left),
        "item": sources["source"].take(right),
    }
    return pa.table(keys | {"value": divergences[left, right]})


def _pair_divergences(freqs: DataFrame, sources: DataFrame) -> DataFrame:
    n_buckets = f"(n_terms DIV {TERMS_PER_TILE} + 1)"
    term_rows = freqs.selectExpr(
        "lang",
        "number",
        "n_sources",
        "p",
        "term",
        f"pmod(xxhash64(term), {n_buckets}) AS stripe",
    )
    source_rows = sources.selectExpr(
        "*", f"explode(sequence(0, {n_buckets} - 1)) AS stripe"
    ).selectExpr(
        *["lang", "number", "n_sources", "stripe", "source"],
        f"{_smoothed_frequency('0L', 'source_total')} AS p",
        "IF(stripe = 0, n_terms, 0) AS charged",
    )
    tiles = (
        term_rows.unionByName(source_rows, allowMissingColumns=True)
        .selectExpr("*", f"number DIV {SOURCES_PER_BLOCK} AS block")
        .selectExpr(
            "*",
            f"explode(sequence(0, (n_sources - 1) DIV {SOURCES_PER_BLOCK})) AS other",
        )
        .selectExpr(
            "* EXCEPT (n_sources, other)",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .repartition(
            int(freqs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_TILE
        )
    )
    partial_sums = tiles.groupBy(*_TILE).applyInArrow(
        _tile_divergences, "lang STRING, source STRING, item STRING, value BIGINT"
    )
    return partial_sums.groupBy("lang", "source", "item").agg(
        *aliased_exprs(value="sum(value)")
    )


def audit_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> SourceAudit:
    """Compare each source with the others in its language, and find its `top_terms` most overrepresented terms.

    A language's vocabulary is the V terms that appear in at least `min_docs` of its documents. For a source
    or language with N total occurrences of these terms, a term occurring n times has the smoothed frequency
    1 + floor(10^9 (n + 1) / (N + V)). A term's divergence is floor((p - q)^2 / q), where p is the source's
    frequency. A pair's divergence is the sum over the vocabulary, or 0 if the vocabulary is empty.

    A null text, language or source is treated as an empty string. Sources with no terms still appear in `pairs`.
    Texts are read in full, and duplicate rows count as separate documents. Ties are broken by item in UTF-8
    order. Other columns are ignored, and empty input produces empty output.
    """
    counts = term_counts(docs, text_column, language_column, source_column)
    counts = materialise(_vocabulary_counts(counts, min_docs), "term-counts")
    source_keys = docs.select(
        *(F.col(name).cast("string") for name in (language_column, source_column))
    )
    sources = materialise(
        _source_totals(
            counts, source_keys.toDF("lang", "source").fillna("").distinct()
        ),
        "sources",
    )
    freqs = lookup(counts, sources, ["lang", "source"], "inner").selectExpr(
        "*",
        f"{_smoothed_frequency('n', 'source_total')} AS p",
        f"{_smoothed_frequency('in_lang', 'lang_total')} AS q",
    )
    overrepresented = freqs.filter("p > q").selectExpr(
        "lang", "source", "string(term) AS item", "(p - q) * (p - q) DIV q AS value"
    )
    group_keys = ["lang", "source"]
    order = [F.desc("value"), "item"]
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return SourceAudit(
        _pair_divergences(freqs, sources).withColumn("rank", rank),
        top_k_per_group(
            overrepresented, group_keys, order, top_terms
        ).withColumnRenamed("place", "rank"),
    )
