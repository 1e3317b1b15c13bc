"""Queries that run each operator, with its standard settings, on a full table in a data directory.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `conversations` as `<name>.parquet`.
Vocabularies are loaded from `tokenizer_dir`, which defaults to TOKENIZER_DIR.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import to_utf8_bytes
from halfstar.llm.bpe import ByteBpe
from halfstar.llm.decontamination import Benchmark
from halfstar.llm.divergence import audit_sources
from halfstar.llm.language import LanguageModel, read_pieces
from halfstar.llm.license_templates import BASE_PHRASES
from halfstar.llm.licenses import scan_licenses
from halfstar.llm.pieces import vocabulary_path
from halfstar.llm.prefix_trie import build_prefix_trie
from halfstar.llm.quality_classifier import RuleEnsemble
from halfstar.llm.quality_rules import QualityRules
from halfstar.llm.secret_patterns import BASE_DETECTORS
from halfstar.llm.secret_scans import SecretScanner
from halfstar.llm.simhash import SimHash
from halfstar.llm.statistics import COUNTS, text_statistics, training_sample
from halfstar.llm.token_counts import token_count
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.llm.tokenising import packed_token_ids
from halfstar.llm.warc_pages import page_inventory, write_pages
from halfstar.sources.scratch import new_scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_MODEL = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 4096
OTHER_LANGUAGE_ODDS = 0.01
# The 20% holdout split, excluded from all model training.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_quality_examples(
    spark: SparkSession, data_dir: str
) -> tuple[np.ndarray, np.ndarray]:
    """Load the `training_sample` of the labelled documents, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({HELD_OUT})")
    return training_sample(read_table(spark, data_dir, "documents"), labels)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with duplicate payloads as revisit records, and list the files' contents."""
    warc_dir = output_dir or new_scratch_path(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages"), warc_dir)
    return page_inventory(spark, warc_dir)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, and the positions of verbatim base phrase matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches_expr = f"filter(matches, found -> found.verbatim AND found.template < {len(BASE_PHRASES)}) AS base"
    return scanned.selectExpr("*", base_matches_expr).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with a rule ensemble trained on the labels."""
    model = RuleEnsemble.fit(*load_quality_examples(spark, data_dir))
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id", text_statistics("text").alias("of")
    )
    scored = doc_stats.select(
        "doc_id",
        F.expr(HELD_OUT).alias("held_out"),
        model.score(F.col("of")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= model.min_score).cast("int")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the thresholds and trees."""
    rules = QualityRules.fit(*load_quality_examples(spark, data_dir))
    evaluated = read_table(spark, data_dir, "documents").select(
        "doc_id", rules.verdict("text").alias("verdict")
    )
    return evaluated.select(
        "doc_id",
        *(f"verdict.{name}" for name in (*COUNTS, "base_failed", "kept", "score")),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec = ByteBpe(spark, vocabulary_path(BYTE_RANKS, tokenizer_dir))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return encoded.selectExpr(
        "doc_id",
        "length(trip.ids) DIV 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    return benchmark.find(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component of near duplicates."""
    groups = SimHash().groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_files_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token files, and read back each document's offset, length and checksum."""
    tokens_dir = output_dir or new_scratch_path(spark, "tokens")
    ids = packed_token_ids(
        spark, "text", vocabulary_path(BYTE_MODEL, tokenizer_dir), END_OF_DOCUMENT
    )
    write_token_files(
        read_table(spark, data_dir, "documents").select("doc_id", ids.alias("ids")),
        tokens_dir,
    )
    return read_token_files(spark, tokens_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(
        docs.filter(f"NOT ({HELD_OUT})"),
        read_pieces(vocabulary_path(PIECE_MODEL, tokenizer_dir)),
    )
    predictions = docs.select(
        "doc_id", model.identify(spark, "text", OTHER_LANGUAGE_ODDS).alias("guess")
    )
    return predictions.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "guess.language AS lang_pred",
        "guess.score",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    n_tokens = token_count(spark, "text", vocabulary_path(PIECE_MODEL, tokenizer_dir))
    size_columns = F.length(to_utf8_bytes("text")).cast("long").alias(
        "n_bytes"
    ), n_tokens.alias("n_tokens")
    counts = read_table(spark, data_dir, "documents").select("doc_id", *size_columns)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary divergence between same-language sources, and each source's 200 most distinctive terms."""
    audit = audit_sources(read_table(spark, data_dir, "documents"))
    report = audit.pairs.withColumn("part", F.lit("pair")).union(
        audit.terms.withColumn("part", F.lit("term"))
    )
    return report.select("lang", "source", "part", "item", "value", "rank")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret and linked credential spans, with counts and a digest for the base detectors."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = tuple(detector.kind for detector in BASE_DETECTORS)
    scanner = SecretScanner(whole_matches=kinds)
    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", scanner.scan("text").alias("found")
    )
    return scanned.selectExpr(
        "*", f"filter(found.spans, span -> span.kind IN {kinds}) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('found.spans')} AS spans",
        "bigint(size(found.credentials)) AS n_credentials",
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return the `build_prefix_trie` nodes keyed by minimum `conv_id` and depth, counting each byte as a token."""
    return (
        build_prefix_trie(turns, conversations)
        .with_ending_digests()
        .withColumnRenamed("saved_bytes", "saved_tokens")
        .select(
            *"conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
        )
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with its conversation count and its subtree's deduplication savings."""
    return trie_report(read_table(spark, data_dir, "conversations"))
