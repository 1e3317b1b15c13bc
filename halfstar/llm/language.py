"""Language identification using subword unigram models, marginalised over all segmentations.

Each language assigns a probability to every piece in a fixed public vocabulary, as in Kudo (2018). A
text's likelihood is the sum over all its segmentations. Texts are split into words at byte pairs that no
piece spans, so the sum factorises exactly over words and the forward algorithm runs only once per
distinct word. Words of any length are processed in bounded memory.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    iter_chunks,
    split_by_size,
    map_texts,
    pack,
    broadcast_with_cache,
    to_struct_array,
    segment_sums,
    unpack,
    to_utf8_bytes,
)
from halfstar.llm.lattice import Lattice, LongWordLattice, PieceTrie
from halfstar.llm.pieces import (
    PIECE_CHUNK_BYTES,
    PieceCache,
    cut,
    normal_piece_ids,
    build_split_rule,
)
from halfstar.models.vectors import matrix_to_lists, lists_to_matrix
from halfstar.sources.scratch import materialise, scratch_scope

UNDETERMINED = "und"
LATTICE_BYTES = 1 << 16
LONG_WORD_BYTES = 1 << 11
# Enough for 1,000 languages with a 32,000-piece vocabulary.
MAX_MODEL_BYTES = 128 << 20

_LETTER = regex.compile(r"\p{L}")


def read_pieces(model_path: str) -> list[bytes]:
    """Return the pieces of a SentencePiece vocabulary plus all 256 single bytes, sorted."""
    pieces = normal_piece_ids(
        sentencepiece.SentencePieceProcessor(model_file=model_path)
    )
    return sorted({*pieces, *(byte.to_bytes() for byte in range(256))})


def _word_counts(
    labelled: DataFrame, pieces: list[bytes], languages: list[str]
) -> DataFrame:
    """Count occurrences of each `word` per `language`, which is an index into `languages`."""
    split_rule = build_split_rule(pieces)
    labels = pa.array(languages, pa.string())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_ids = pc.index_in(batch["lang"], labels).to_numpy()
            for lang_id in np.unique(lang_ids):
                for texts in iter_chunks(
                    batch["text"].filter(lang_ids == lang_id), 4 * PIECE_CHUNK_BYTES
                ):
                    words, word_indices, _ = cut(texts, split_rule)
                    columns = (
                        np.full(len(words), lang_id),
                        words.cast(pa.binary()),
                        np.bincount(word_indices),
                    )
                    yield pa.record_batch(list(columns), ["language", "word", "n"])

    partial_counts = labelled.mapInArrow(
        count_words, "language INT, word BINARY, n BIGINT"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _is_long(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() > LONG_WORD_BYTES


def _expected_counts(
    word_counts: DataFrame,
    get_trie: Callable[[], PieceTrie],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Compute expected piece counts per language under the current probabilities (the E-step)."""
    log_probs_bc = word_counts.sparkSession.sparkContext.broadcast(log_probabilities)
    n_languages = log_probabilities.shape[1]

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        is_long = _is_long(batch["word"])
        for row in (
            batch.slice(index, 1).to_pylist()[0] for index in np.flatnonzero(is_long)
        ):
            counts = LongWordLattice(get_trie(), row["word"]).expected_uses(
                log_probs_bc.value[:, row["language"]]
            )
            yield np.flatnonzero(counts) * n_languages + row["language"], counts[
                counts > 0
            ] * row["n"]
        batch = batch.filter(~is_long)
        for chunk in split_by_size(
            pc.binary_length(batch["word"]).to_numpy(), LATTICE_BYTES
        ):
            rows = batch[chunk]
            lattice = Lattice(get_trie(), rows["word"])
            cells = (
                lattice.pieces * n_languages
                + rows["language"].to_numpy()[lattice.words]
            )
            counts = (
                lattice.posteriors(log_probs_bc.value.ravel()[cells])
                * rows["n"].to_numpy()[lattice.words]
            )
            codes, unique_cells = pd.factorize(cells)
            yield unique_cells, np.bincount(codes, counts).astype(float)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch({"cell": cells, "uses": counts})
                for cells, counts in count_batch(batch)
            )

    totals = (
        word_counts.mapInArrow(count_partition, "cell BIGINT, uses DOUBLE")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    log_probs_bc.unpersist()
    expected = np.zeros_like(log_probabilities)
    expected.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    return expected


class _LanguageScorer:
    """Computes per-language log likelihoods of texts, caching the scores of frequent words."""

    def __init__(self, pieces: list[bytes], log_probabilities: np.ndarray) -> None:
        self._trie = PieceTrie(pieces)
        self._rule = build_split_rule(pieces)
        self._log_probabilities = log_probabilities
        self._width = log_probabilities.shape[1]
        self._words = PieceCache(self._score_words)

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = np.empty((len(words), self._width), np.float32)
        is_long = _is_long(words)
        for index in np.flatnonzero(is_long):
            scores[index] = LongWordLattice(
                self._trie, words[index].as_py()
            ).log_likelihoods(self._log_probabilities)
        short_indices = np.flatnonzero(~is_long)
        for chunk in split_by_size(
            pc.binary_length(words).to_numpy()[short_indices],
            _scale_budget(LATTICE_BYTES, self._width),
        ):
            lattice = Lattice(self._trie, words.take(short_indices[chunk]))
            scores[short_indices[chunk]] = lattice.log_likelihoods(
                self._log_probabilities[lattice.pieces]
            )
        return pack(scores.ravel(), np.arange(len(words) + 1) * self._width)

    def score(self, texts: pa.Array) -> np.ndarray:
        unique_words, word_indices, bounds = cut(texts, self._rule)
        scores = unpack(self._words(unique_words), np.float32)[0].reshape(
            -1, self._width
        )
        return segment_sums(scores.take(word_indices, axis=0), bounds, np.float64)


def _scale_budget(budget: int, n_languages: int) -> int:
    """Scale down a byte budget beyond eight languages to keep memory usage constant."""
    return max(budget * 8 // max(n_languages, 8), 1)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model. `log_probabilities` has one row per piece and one column per language."""

    languages: list[str]
    log_priors: np.ndarray
    pieces: list[bytes]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pieces: list[bytes],
        iterations: int = 2,
        smoothing: float = 0.1,
        text_column: str = "text",
        language_column: str = "lang",
        max_model_bytes: int = MAX_MODEL_BYTES,
    ) -> Self:
        """Fit on the full text of all labelled documents using expectation-maximisation with uniform initialisation.

        Word counts are computed once, and each iteration runs a Spark job over them. Rows with a null or
        empty text or a null language are skipped; duplicate rows are all counted. `smoothing` is a pseudocount
        added to every piece. The model is broadcast and takes four bytes per piece per language.
        Raises `ValueError` if its size would exceed `max_model_bytes`.
        """
        labelled = docs.select(
            F.col(language_column).cast("string").alias("lang"),
            to_utf8_bytes(text_column).alias("text"),
        )
        labelled = labelled.where("lang IS NOT NULL AND length(text) > 0")
        max_languages = max_model_bytes // (4 * len(pieces))
        doc_counts = dict(
            labelled.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(max_languages + 1)
            .collect()
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"{language_column} has over {max_languages} values; if all are languages, raise max_model_bytes."
            )
        log_probabilities = np.full(
            (len(pieces), len(doc_counts)), -np.log(len(pieces)), np.float32
        )
        get_trie = broadcast_with_cache(docs.sparkSession, pieces, PieceTrie)
        with scratch_scope():
            word_counts = materialise(
                _word_counts(labelled, pieces, list(doc_counts)), "word-counts"
            )
            for _ in range(iterations):
                piece_counts = (
                    _expected_counts(word_counts, get_trie, log_probabilities)
                    + smoothing
                )
                log_probabilities = np.log(
                    piece_counts / piece_counts.sum(axis=0, dtype=np.float64)
                ).astype(np.float32)
        return cls(
            list(doc_counts),
            np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values())),
            pieces,
            log_probabilities,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model under `path` as the Parquet tables `pieces`, then `languages`. Neither may already exist."""
        tables = {
            "pieces": {"piece": pa.array(self.pieces, pa.binary())},
            "languages": {
                "language": pa.array(self.languages, pa.string()),
                "log_prior": self.log_priors,
                "log_probabilities": matrix_to_lists(self.log_probabilities.T),
            },
        }
        for name, columns in tables.items():
            table = pa.table(columns)
            numbered = table.append_column("number", pa.array(np.arange(len(table))))
            spark.createDataFrame(numbered).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        pieces = (
            spark.read.parquet(f"{path}/pieces")
            .toArrow()
            .sort_by("number")["piece"]
            .to_pylist()
        )
        languages = spark.read.parquet(f"{path}/languages").toArrow().sort_by("number")
        log_probabilities = lists_to_matrix(
            languages["log_probabilities"].combine_chunks(), len(pieces)
        ).T.copy()
        return cls(
            languages["language"].to_pylist(),
            languages["log_prior"].to_numpy(),
            pieces,
            log_probabilities,
        )

    def identify(
        self, spark: SparkSession, text: Column | str, other_odds: float = 0.0
    ) -> Column:
        """Return a struct column with the most likely `language` of the full text and its posterior probability `score`.

        `other_odds` is the prior odds of an unknown language, modelled as a uniform distribution over pieces.
        A positive value lowers the score of texts that fit even their most likely language poorly.

        Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
        languages. Ties are broken by language name. A long text needs about twenty times its size in memory,
        regardless of content. Rows are scored independently without a shuffle, so duplicate rows, empty
        tables and other columns need no special handling.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
            )
        labels, log_priors, log_probs = (
            pa.array([*self.languages, UNDETERMINED]),
            self.log_priors,
            self.log_probabilities,
        )
        if other_odds:
            log_priors = np.append(log_priors, np.log(other_odds))
            log_probs = np.pad(
                log_probs, [(0, 0), (0, 1)], constant_values=-np.log(len(self.pieces))
            )
        get_scorer = broadcast_with_cache(
            spark, (self.pieces, log_probs), lambda model: _LanguageScorer(*model)
        )

        def identify_batch(texts: pa.Array) -> pa.Array:
            scores = get_scorer().score(texts) + log_priors
            known_scores = scores[:, : len(labels) - 1]
            posteriors = np.exp(
                -np.logaddexp.reduce(
                    scores - known_scores.max(axis=1, keepdims=True), axis=1
                )
            )
            has_letter = [
                bool(_LETTER.search(data.decode(errors="replace")))
                for data in texts.to_pylist()
            ]
            predictions = np.where(
                has_letter, known_scores.argmax(axis=1), len(labels) - 1
            )
            return to_struct_array(
                language=labels.take(predictions),
                score=np.where(has_letter, posteriors, 0.0),
            )

        return map_texts(
            text,
            identify_batch,
            "language STRING, score DOUBLE",
            _scale_budget(PIECE_CHUNK_BYTES, len(labels)),
        )
