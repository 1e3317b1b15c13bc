"""Tests for how much extracted text a task buffers, using synthetic archives."""

import pyarrow as pa

from halfstar.sources.archives import PIECE_BYTES, RATINGS_MEMBER, unpack
from halfstar.sources.tables import SCHEMAS, create_small_df
from tests.made_up import make_archive_rows, make_export_zip


def test_unpack_bounds_output_batch_size_for_many_small_archives(spark, monkeypatch):
    text = "1::7::4::10\n" * 10_000
    archives_df = create_small_df(
        spark,
        make_archive_rows([make_export_zip(text, "")] * 60),
        SCHEMAS["rating_archives"],
    )
    monkeypatch.setattr(
        type(archives_df),
        "mapInArrow",
        lambda df, func, schema: list(func(df.toArrow().to_batches())),
    )
    batches = unpack(archives_df, [RATINGS_MEMBER])
    assert pa.Table.from_batches(batches)["text"].to_pylist() == [text[:-1]] * 60
    assert max(batch.nbytes for batch in batches) < 2 * PIECE_BYTES
