"""Tests for Huffman coding and Huffman-encoded token files."""

from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from halfstar.llm.batches import sizes_to_offsets
from halfstar.llm.huffman import BLOCK_IDS, HuffmanCode, split_into_blocks, code_lengths
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.sources.tables import create_small_df
from tests.llm.made_up import sort_rows


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_sequences_df(spark, rows):
    return create_small_df(spark, rows, "doc_id BIGINT, ids BINARY").selectExpr(
        "*", "1 AS data", "2 AS n_tokens"
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.integers(1, 10**12) | st.integers(1, 9), min_size=2, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert lengths.max() <= max_bits
    assert (0.5**lengths).sum() == 1
    assert (
        lengths @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([7, 5, 9, 2]), np.array([3, 1, 2, 3]))
    data, _, _ = code.encode(np.array([5, 9, 2, 7]), np.array([0, 4]))
    assert (
        "".join(map(str, np.unpackbits(data))) == "0" + "10" + "110" + "111" + "0" * 7
    )


def test_code_lengths_rejects_too_many_ids_for_max_bits():
    with pytest.raises(ValueError, match="9 different ids"):
        code_lengths(np.ones(9, np.int64), 3)


@pytest.mark.parametrize(("n_ids", "max_bits"), [(1, 20), (2, 1), (40, 6), (40, 25)])
def test_blocks_decode_independently_from_checkpoints(n_ids, max_bits):
    code = HuffmanCode.from_counts(
        np.arange(n_ids) * 1000, 2 ** np.arange(n_ids), max_bits
    )
    sizes = np.array([0, 1, BLOCK_IDS, 0, BLOCK_IDS + 1, 3 * BLOCK_IDS - 1, 0])
    ids = np.random.default_rng(1).choice(code.ids, sizes.sum())
    offsets = sizes_to_offsets(sizes)
    data, byte_offsets, checkpoints = code.encode(ids, offsets)
    for seq_index, start, checkpoint in zip(
        *split_into_blocks(sizes), checkpoints, strict=True
    ):
        expected = ids[offsets[seq_index] : offsets[seq_index + 1]][
            start : start + BLOCK_IDS
        ]
        actual = code.decode(
            data.tobytes(),
            np.array([8 * byte_offsets[seq_index] + checkpoint]),
            np.array([len(expected)]),
        )
        assert actual.tolist() == expected.tolist()


def test_token_files_round_trip_in_order_and_compress_near_entropy(
    either_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("halfstar.llm.token_files.FRAME_BYTES", 5000)
    rng = np.random.default_rng(2)
    rows = [
        (int(n) * 3 - 50, pack_token_ids(rng.geometric(0.5, rng.integers(900))))
        for n in rng.permutation(400)
    ]
    rows += [
        rows[0],
        (rows[1][0], pack_token_ids([50256])),
        (None, pack_token_ids([1, 2])),
        (None, b""),
        (2**62, None),
    ]
    rows += [(2000, pack_token_ids(rng.geometric(0.5, 300_000)))]
    write_token_files(make_sequences_df(either_spark, rows), f"{tmp_path}/out")

    actual = (
        read_token_files(either_spark, f"{tmp_path}/out")
        .orderBy("doc_id", "start", "n_tokens")
        .collect()
    )
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(
        (doc_id, ids or b"") for doc_id, ids in rows
    )
    assert [row.n_tokens for row in actual] == [len(row.ids) // 4 for row in actual]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    files = list(tmp_path.glob("out/data/*.tok"))
    assert len(files) > 1
    assert 8 * sum(file.stat().st_size for file in files) < 2.5 * sum(
        row.n_tokens for row in actual
    )
    rows_in_range = (
        read_token_files(either_spark, f"{tmp_path}/out", id_range=(1, 7))
        .orderBy("start")
        .collect()
    )
    assert rows_in_range == [row for row in actual if row.doc_id in (1, 4, 7)]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_corpus_without_tokens_writes_readable_output(spark, tmp_path, rows):
    write_token_files(make_sequences_df(spark, rows), f"{tmp_path}/out")
    assert read_token_files(spark, f"{tmp_path}/out").collect() == [
        (None, 0, 0, b"")
    ] * len(rows)


def test_ignores_orphan_files_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    sequences_df = make_sequences_df(spark, [(1, pack_token_ids(range(99)))])
    output_dir = f"{tmp_path}/with space"
    write_token_files(sequences_df, output_dir)
    (file,) = tmp_path.glob("*/data/*.tok")
    file.with_name("part-000000-lost.tok").write_bytes(
        b"made-up remains of a failed task"
    )
    assert read_token_files(spark, output_dir).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(sequences_df, output_dir)
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, output_dir).collect()


def test_id_limit_is_exclusive_upper_bound(spark, tmp_path):
    sequences_df = spark.range(1).selectExpr("id AS doc_id", "X'00000001' AS ids")
    with pytest.raises(PythonException, match="id_limit"):
        write_token_files(sequences_df, f"{tmp_path}/tokens")
    write_token_files(sequences_df, f"{tmp_path}/tokens", id_limit=(1 << 24) + 1)
    assert read_token_files(spark, f"{tmp_path}/tokens").first().ids == (
        1 << 24
    ).to_bytes(4, "little")
