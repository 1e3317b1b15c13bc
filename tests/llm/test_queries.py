"""Test the corpus queries on a data directory against SQL, brute force, tokenizer libraries and held-out labels."""

import base64
import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
import xxhash

import corpus_pipeline
from halfstar.llm import __main__ as command_line
from halfstar.llm import queries, queries_sql
from halfstar.llm.pieces import vocabulary_path
from halfstar.llm.token_files import read_token_files
from tests.llm.made_up import sort_rows
from tests.llm.test_decontamination import tokenise
from tests.support import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "pages", "conversations")
QUERIES = [corpus_pipeline.run, *command_line.QUERIES]


def run_all(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, data_dir).toArrow(), QUERIES),
            )
        )


def index_by_id(table):
    return table.to_pandas().set_index(table.column_names[0]).sort_index()


@pytest.fixture(scope="module")
def results(spark, medium_data):
    return run_all(spark, medium_data)


@pytest.fixture(scope="module")
def tables(medium_data):
    return {name: pq.read_table(f"{medium_data}/{name}.parquet") for name in TABLES}


@pytest.fixture(scope="module")
def docs(tables):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(queries.BYTE_MODEL))
    docs = index_by_id(tables["documents"])
    return docs.assign(
        ids=[tokenizer.encode(text, add_special_tokens=False).ids for text in docs.text]
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.decontamination, queries_sql.CONTAMINATION),
        (queries.license_scan, queries_sql.BASE_LICENSE_PLACES),
        (queries.quality_rules, queries_sql.BASE_QUALITY_COUNTS),
        (queries.source_divergence, queries_sql.SOURCE_DIVERGENCE),
    ],
    ids=["contamination", "licenses", "quality", "divergence"],
)
def test_query_matches_reference_sql(query, sql, results, tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(results[query].select(expected.column_names), expected)


def test_quality_models_agree_with_held_out_labels(results, tables):
    scored = index_by_id(results[queries.quality_classifier])
    rule_results = index_by_id(results[queries.quality_rules])
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.index
    ]
    assert scored.predicted.eq(scored.score >= 0.3).all()
    assert not (rule_results.kept & rule_results.base_failed).any()
    held_out = scored[scored.held_out].join(
        [index_by_id(tables["labels"]), rule_results.drop(columns="score")], how="inner"
    )
    assert held_out.predicted.eq(held_out.quality).mean() > 0.95
    assert held_out.kept.eq(held_out.quality)[~held_out.base_failed].mean() > 0.95


def test_language_id_is_accurate_on_held_out_documents(results, docs):
    predictions = index_by_id(results[queries.language_id])
    assert predictions.lang_pred.eq(docs.lang)[predictions.held_out].mean() > 0.97


def test_tokens_match_reference_tokenizers(results, docs):
    def pack_ids(ids):
        return np.array(ids, "<u4").tobytes()

    assert index_by_id(results[queries.bpe_round_trip]).to_numpy().tolist() == [
        [
            len(ids),
            hashlib.sha256(pack_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        ]
        for text, ids in zip(docs.text, docs.ids)
    ]
    offsets = accumulate((len(ids) + 1 for ids in docs.ids), initial=0)
    assert index_by_id(results[queries.token_files_round_trip]).to_numpy().tolist() == [
        [offset, len(ids) + 1, zlib.crc32(pack_ids([*ids, 2]))]
        for offset, ids in zip(offsets, docs.ids)
    ]
    processor = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_MODEL)
    )
    assert index_by_id(results[queries.token_counts]).to_numpy().tolist() == [
        [len(text.encode()), n, n > 4096]
        for text, n in zip(docs.text, map(len, processor.encode(list(docs.text))))
    ]


def test_every_page_is_archived(results, tables):
    sizes = index_by_id(tables["pages"]).html.map(lambda html: len(html.encode()))
    assert index_by_id(results[queries.warc_round_trip]).payload_bytes.equals(sizes)


def test_duplicate_pages_become_revisit_records_referencing_max_page_id(
    spark, tables, tmp_path
):
    # Inject synthetic duplicates because the input pages contain none.
    source_html = index_by_id(tables["pages"]).html
    html_by_id = {
        page_id: [html, source_html.iloc[page_id % 7], None][page_id % 3]
        for page_id, html in source_html.items()
    }
    pages = pa.table(
        {
            "page_id": list(html_by_id),
            "url": pa.nulls(len(html_by_id), pa.string()),
            "html": list(html_by_id.values()),
        }
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    payloads = {page_id: (html or "").encode() for page_id, html in html_by_id.items()}
    response_ids = {payload: page_id for page_id, payload in payloads.items()}
    assert sort_rows(
        queries.warc_round_trip(spark, str(tmp_path)).drop("url").collect()
    ) == sort_rows(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        for page_id, payload in payloads.items()
    )


def test_license_positions_match_brute_force(results, docs):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    phrases = {tokenise(phrase): label for phrase, label in phrases.items()}
    for row in results[queries.license_scan].to_pylist():
        words = tokenise(docs.text[row["doc_id"]])
        matches = {
            i: phrases[p]
            for p in phrases
            for i in range(len(words))
            if words[i : i + len(p)] == p
        }
        bounds = [agg(matches, default=None) for agg in (min, max)]
        labels = sorted(set(matches.values()))
        assert list(row.values())[1:6] == [
            len(words),
            len(matches),
            *bounds,
            ",".join(labels),
        ]
        assert set(labels) <= set(row["labels"].split(","))
        assert bool(matches) <= row["score"] <= 1


def test_contamination_matches_brute_force(results, tables, docs):
    ngram_index = {}
    for item_id, text in index_by_id(tables["benchmark"]).text.items():
        for i in range(max(len(words := tokenise(text)) - 12, bool(words))):
            ngram_index.setdefault(words[i : i + 13], set()).add(str(item_id))
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, *metrics in index_by_id(results[queries.decontamination]).itertuples():
        words = tokenise(docs.text[doc_id])
        spans = [
            (i, i + n)
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        n_matched_words = len({i for span in spans for i in range(*span)})
        items = sorted(
            {item for span in spans for item in ngram_index[words[slice(*span)]]}
        )
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert metrics == [
            len(words),
            n_matched_words,
            len(items),
            digest,
            0 < len(words) <= 20 * n_matched_words,
        ]


def test_simhash_groups_match_all_pairs_comparison(results, docs):
    def compute_fingerprint(text):
        words = text.encode().lower().split()
        shingles = [
            b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
        )
        return sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )

    fingerprints = np.array(list(map(compute_fingerprint, docs.text)), np.uint64)
    components = docs.index.to_numpy(copy=True)
    for a, b in np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    ):
        components[np.isin(components, components[[a, b]])] = components[[a, b]].min()
    expected = [
        [f"{value:016x}", component]
        for value, component in zip(fingerprints, components)
    ]
    assert index_by_id(results[queries.simhash_groups]).to_numpy().tolist() == expected


def test_held_out_labels_and_languages_do_not_leak_into_training(
    spark, results, tables, tmp_path
):
    for name, column, corrupt in (
        ("labels", "quality", lambda label: 1 - label),
        ("documents", "lang", lambda _: "xx"),
    ):
        rows = tables[name].to_pylist()
        for row in rows:
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0:
                row[column] = corrupt(row[column])
        pq.write_table(
            pa.Table.from_pylist(rows, tables[name].schema),
            tmp_path / f"{name}.parquet",
        )
    for query in (queries.quality_classifier, queries.language_id):
        assert_same_rows(query(spark, str(tmp_path)), results[query])


def test_pipeline_tokenises_documents_that_pass_all_filters(results, docs):
    actual = index_by_id(results[corpus_pipeline.run])
    quality_mask = index_by_id(results[queries.quality_rules]).kept & index_by_id(
        results[queries.quality_classifier]
    ).predicted.eq(1)
    fingerprints = index_by_id(results[queries.simhash_groups]).fingerprint[
        quality_mask
    ]
    fingerprints = np.array([int(digits, 16) for digits in fingerprints], np.uint64)
    reachable = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    for _ in range(6):
        reachable = reachable.astype(np.float32) @ reachable > 0
    deduped_ids = quality_mask.index[quality_mask][
        reachable.argmax(axis=1) == np.arange(len(fingerprints))
    ]
    clean_ids = deduped_ids[
        ~index_by_id(results[queries.decontamination]).contaminated[deduped_ids]
    ]
    assert (
        len(docs)
        > quality_mask.sum()
        > len(deduped_ids)
        > len(clean_ids)
        > 0.7 * len(docs)
    )
    assert actual.ids.map(lambda ids: np.frombuffer(ids, "<u4").tolist()).equals(
        docs.ids[clean_ids]
    )
    assert actual.round_trips.all()


def test_empty_tables_return_empty_results_with_same_columns(
    spark, results, tables, tmp_path
):
    for name, table in tables.items():
        pq.write_table(table.slice(0, 0), tmp_path / f"{name}.parquet")
    for query, result in run_all(spark, str(tmp_path)).items():
        assert (result.num_rows, result.column_names) == (
            0,
            results[query].column_names,
        )


def test_cli_writes_result_alongside_token_files(spark, small_data, tmp_path, capsys):
    command_line.main(
        ["token_files_round_trip", "--data", small_data, "--output", str(tmp_path)]
    )
    assert "ids_crc32" in capsys.readouterr().out
    assert (
        pq.read_table(tmp_path / "result").num_rows
        == read_token_files(spark, f"{tmp_path}/files").count()
        > 0
    )
