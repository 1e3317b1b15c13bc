"""Tests for the size of the Arrow input batches a task receives, using synthetic archives."""

import pyarrow as pa

from halfstar.sources import archives


def test_materialise_chunks_bounds_arrow_input_batch_size(spark, monkeypatch):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"first_line": [1], "size": [batch.nbytes]})
            for batch in batches
        )

    monkeypatch.setattr(
        archives,
        "unpack",
        lambda df, *_, **__: df.mapInArrow(
            get_batch_sizes, "first_line LONG, size LONG"
        ),
    )
    archives_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS archive_id", "binary(repeat('x', 100000)) AS zip_bytes"
    )
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    batch_sizes = [
        row.size
        for row in archives.materialise_chunks(
            archives_df, archives.EXPORT_MEMBERS
        ).collect()
    ]
    assert sum(batch_sizes) > 200 * 100_000
    assert max(batch_sizes) < 4 << 20
    assert spark.conf.get(conf_key) == original_value
