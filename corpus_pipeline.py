"""Corpus pipeline from raw documents to token ids: two quality filters, near-deduplication, decontamination and BPE.

Each stage takes a SparkSession, the previous stage's output and the data directory. The quality models
are trained on that directory's labelled documents, which still include the low-quality ones.

Stages never truncate text, and return an empty result for empty input. The four filters pass all
columns through unchanged, regardless of column names or null values.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.batches import to_utf8_bytes
from halfstar.llm.bpe import ByteBpe
from halfstar.llm.decontamination import Benchmark
from halfstar.llm.pieces import vocabulary_path
from halfstar.llm.quality_classifier import RuleEnsemble
from halfstar.llm.quality_rules import QualityRules
from halfstar.llm.queries import BYTE_RANKS, load_quality_examples, read_table
from halfstar.llm.simhash import SimHash
from halfstar.sources.scratch import materialise_result, release

TrainingExamples = tuple[np.ndarray, np.ndarray] | None


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str, examples: TrainingExamples = None
) -> DataFrame:
    """Keep documents that pass the length and repetition rules and the boosted-tree model on layout features.

    Null and empty texts are dropped. Thresholds are inclusive, and duplicate rows are all kept or all dropped.
    """
    return QualityRules.fit(*examples or load_quality_examples(spark, sf_dir)).filter(
        docs
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str, examples: TrainingExamples = None
) -> DataFrame:
    """Keep documents classified as high quality by the rule ensemble, which also uses spelling features.

    Null text is scored as an empty string. The threshold is inclusive, and duplicate rows are all kept or all dropped.
    """
    return RuleEnsemble.fit(*examples or load_quality_examples(spark, sf_dir)).filter(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Null and empty texts form one cluster. Null ids sort last, ties on id are broken by fingerprint, and
    identical rows are deduplicated.
    """
    return SimHash(shingle_words=3, max_distance=3).filter(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover 5% or more of the words.

    Null and empty texts are kept. Each row, including duplicates, is evaluated independently on its own text.
    """
    return Benchmark(read_table(spark, sf_dir, "benchmark")).filter(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens`, `ids` and `round_trips` (whether the ids decode to its text).

    Token ids are little-endian 32-bit integers, as expected by `write_token_files`. Null and empty texts have
    no tokens. Null document ids and duplicate rows are preserved, and other columns are dropped.
    """
    codec = ByteBpe(spark, vocabulary_path(BYTE_RANKS))
    encoded_df = docs.select(
        "doc_id",
        to_utf8_bytes("text").alias("text"),
        codec.round_trip("text").alias("trip"),
    )
    return encoded_df.selectExpr(
        "doc_id",
        "length(trip.ids) DIV 4 AS n_tokens",
        "trip.ids",
        "binary(trip.decoded) = text AS round_trips",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result in the shared scratch directory.

    Both quality models are trained on the same sample. A stage's intermediate data is deleted as soon as its
    result is written. The first stage drops null and empty texts, and the third removes duplicate rows and keeps
    the smallest id among identical texts. Long texts are never truncated, and empty input gives an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    examples = load_quality_examples(spark, sf_dir)
    for name, stage in STAGES:
        training_args = (
            [examples]
            if stage in (apply_quality_rules, apply_quality_classifier)
            else []
        )
        previous_docs = docs
        docs = materialise_result(
            partial(stage, spark, docs, sf_dir, *training_args), name
        )
        release(previous_docs)
    return docs
