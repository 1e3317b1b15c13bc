"""Read and write token ids as Huffman-coded binary files, sorted by ascending document id.

Directory layout:

- `code`: a Parquet table mapping each `token_id` to the length in `bits` of its canonical code.
- `data/*.tok`: frames of complete documents. A frame contains a header (`HTOK`, the CRC-32 of the rest of
  the frame, and the counts of documents, leading null-id documents and blocks), each document's id and
  token count, each block's bit offset, and the encoded bytes. Integers are little-endian and, except for
  the CRC, 64 bits wide. A block holds up to 256 ids from one document and can be decoded independently.
- `index`: a Parquet table with one row per frame, written last. Files not listed in the index are orphans
  from failed tasks and are not part of the dataset.
"""

import math
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import (
    sizes_to_offsets,
    iter_chunks,
    split_by_size,
    pack,
    broadcast_with_cache,
    unpack,
)
from halfstar.llm.huffman import BLOCK_IDS, MAX_BITS, HuffmanCode, split_into_blocks
from halfstar.operators.ranking import with_positions
from halfstar.sources.folders import resolve_hadoop_path, qualify_path, task_storage
from halfstar.sources.scratch import (
    materialise,
    materialise_with_metrics,
    release,
    scratch_scope,
)

FILE_BYTES = 128 << 20
FRAME_BYTES = 1 << 20
ID_LIMIT = 1 << 24

_MAGIC, _SEAL_BYTES = b"HTOK", 8
_FRAME_INDEX_SCHEMA = "shard BIGINT, file STRING, offset BIGINT, size BIGINT, n_tokens BIGINT, first_id BIGINT, last_id BIGINT"


def _build_global_code(
    sequences: DataFrame, max_bits: int, id_limit: int
) -> HuffmanCode:
    def count_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch["ids"])
        ):
            ids, _ = unpack(chunk, "<u4")
            if ids.max(initial=0) >= id_limit:
                raise ValueError(
                    f"Token ids must be below id_limit, which is {id_limit}."
                )
            counts = np.bincount(ids, minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch(
            {"token_id": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    totals = (
        sequences.select("ids")
        .mapInArrow(count_token_ids, "token_id BIGINT, n BIGINT")
        .groupBy("token_id")
        .sum("n")
    )
    return HuffmanCode.from_counts(
        *(column.to_numpy() for column in totals.toArrow().columns), max_bits
    )


def _broadcast_code(
    spark: SparkSession, ids: np.ndarray, lengths: np.ndarray
) -> Callable[[], HuffmanCode]:
    return broadcast_with_cache(
        spark, (ids, lengths), lambda table: HuffmanCode(*table)
    )


def _encode(sequences: DataFrame, code: HuffmanCode) -> DataFrame:
    """Encode each document before the shuffle so that only compressed bytes are sorted."""
    get_code = _broadcast_code(sequences.sparkSession, code.ids, code.lengths)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, "ids"):
            ids, bounds = unpack(batch["ids"], "<u4")
            data, byte_bounds, checkpoints = get_code().encode(
                ids.astype(np.intp), bounds
            )
            sizes = np.diff(bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": sizes,
                    "checkpoints": pack(
                        checkpoints, sizes_to_offsets(-(-sizes // BLOCK_IDS))
                    ).cast(pa.binary()),
                    "data": pack(data, byte_bounds).cast(pa.binary()),
                }
            )

    return sequences.mapInArrow(
        encode_partition,
        "doc_id BIGINT, n_tokens BIGINT, checkpoints BINARY, data BINARY",
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield from (
            batch[group]
            for group in split_by_size(
                pc.binary_length(batch[column]).to_numpy(), FRAME_BYTES
            )
        )


def _frame_header(body: bytes) -> bytes:
    return _MAGIC + zlib.crc32(body).to_bytes(4, "little")


def _encode_frame(batch: pa.RecordBatch) -> bytes:
    sizes, (data, byte_bounds) = batch["n_tokens"].to_numpy(), unpack(batch["data"])
    checkpoints = (
        unpack(batch["checkpoints"], np.int64)[0]
        + 8 * byte_bounds[split_into_blocks(sizes)[0]]
    )
    counts = len(batch), batch["doc_id"].null_count, len(checkpoints)
    metadata = np.concatenate(
        [counts, batch["doc_id"].fill_null(0).to_numpy(), sizes, checkpoints]
    ).astype("<i8")
    body = metadata.tobytes() + data.tobytes()
    return _frame_header(body) + body


def _decode_frame(body: bytes, code: HuffmanCode, start: int) -> pa.RecordBatch:
    n_docs, n_null_ids, n_blocks = np.frombuffer(body, "<i8", 3)
    metadata = np.frombuffer(body, "<i8", 3 + 2 * n_docs + n_blocks)
    doc_ids, sizes, checkpoints = np.split(metadata[3:], [n_docs, 2 * n_docs])
    doc_indexes, block_starts = split_into_blocks(sizes)
    ids = code.decode(
        body[metadata.nbytes :],
        checkpoints,
        np.minimum(sizes[doc_indexes] - block_starts, BLOCK_IDS),
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids),
            "start": start + sizes_to_offsets(sizes)[:-1],
            "n_tokens": sizes,
            "ids": pack(ids, sizes_to_offsets(sizes)).cast(pa.binary()),
        }
    )


def _write_frames(sorted_docs: DataFrame, folder: str) -> DataFrame:
    """Write one file per partition and return the frame index. Each task attempt uses a unique file name."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _split_batches(batches, "data")
        shard = TaskContext.get().partitionId()
        index_entries = []
        if (first := next(frames, None)) is None:
            return
        file_name = f"part-{shard:06d}-{uuid.uuid4().hex}.tok"
        storage, data_dir = task_storage(f"{folder}/data")
        storage.create_dir(data_dir)
        with storage.open_output_stream(f"{data_dir}/{file_name}") as file:
            for batch in chain([first], frames):
                entry = {
                    "shard": shard,
                    "file": file_name,
                    "offset": file.tell(),
                    "size": file.write(_encode_frame(batch)),
                }
                min_id, max_id = pc.min_max(batch["doc_id"]).values()
                index_entries.append(
                    entry
                    | {
                        "n_tokens": pc.sum(batch["n_tokens"]),
                        "first_id": min_id,
                        "last_id": max_id,
                    }
                )
        yield pa.RecordBatch.from_pylist(index_entries)

    return sorted_docs.mapInArrow(write_partition, _FRAME_INDEX_SCHEMA)


def _choose_task_count(
    spark: SparkSession, n_bytes: int, max_bytes_per_task: int
) -> int:
    """Return the shuffle partition count, adjusted so tasks average between one frame and `max_bytes_per_task`."""
    default_count = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // FRAME_BYTES
    )
    return max(default_count, math.ceil(n_bytes / max_bytes_per_task), 1)


def write_token_files(
    sequences: DataFrame,
    path: str,
    max_bits: int = MAX_BITS,
    file_bytes: int = FILE_BYTES,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    id_limit: int = ID_LIMIT,
) -> None:
    """Write a binary column of little-endian 32-bit token ids to a new directory at `path`.

    A single Huffman code is built from token frequencies across all documents. Null document ids sort first,
    ties are broken by content hash, and duplicate rows are preserved. Null sequences are stored as empty, and
    sequences are never truncated. Other columns are ignored. Empty input produces a valid, empty dataset.

    Every task holds lookup tables with one entry per possible token id. An id at or above `id_limit`, which
    usually means the column does not contain token ids, therefore fails the job before any output is written.
    """
    spark = sequences.sparkSession
    folder = qualify_path(sequences.sparkSession, path)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(
            f"{path} exists; token files are written to a new folder."
        )
    columns = F.col(id_column).cast("long").alias("doc_id"), F.coalesce(
        ids_column, F.lit(b"")
    ).alias("ids")
    with scratch_scope():
        options = {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": 1,
            "parquet.enable.dictionary": False,
        }
        raw_sequences = materialise(sequences.select(*columns), "token-ids", options)
        code = _build_global_code(raw_sequences, max_bits, id_limit)
        encoded, metrics = materialise_with_metrics(
            _encode(raw_sequences, code), "coded-ids", n_bytes="sum(length(data))"
        )
        release(raw_sequences)
        n_files = _choose_task_count(spark, metrics["n_bytes"] or 0, file_bytes)
        sort_keys = "doc_id", F.xxhash64("data", "n_tokens")
        frames = _write_frames(
            encoded.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
                *sort_keys
            ),
            folder,
        )
        index = with_positions(
            materialise(frames, "frames"), [], ["shard", "offset"], weight="n_tokens"
        )
        spark.createDataFrame(
            pa.table({"token_id": code.ids, "bits": code.lengths})
        ).write.parquet(f"{folder}/code")
        index.selectExpr(*frames.columns, "position - n_tokens AS start").write.parquet(
            f"{folder}/index"
        )


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and original `ids`.

    If an inclusive `id_range` is given, only overlapping frames are read. A corrupt frame fails the read.
    """
    folder = qualify_path(spark, path)
    get_code = _broadcast_code(
        spark,
        *(
            column.to_numpy()
            for column in spark.read.parquet(f"{folder}/code").toArrow().columns
        ),
    )
    index = spark.read.parquet(f"{folder}/index")
    if id_range:
        index = index.filter(
            (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, data_dir = task_storage(f"{folder}/data")
        for file_name, frames in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["file"],
        ):
            with storage.open_input_file(f"{data_dir}/{file_name}") as file:
                for frame in frames:
                    data = file.read_at(frame["size"], frame["offset"])
                    body = data[_SEAL_BYTES:]
                    if not data.startswith(_frame_header(body)):
                        raise ValueError(
                            f"The frame at byte {frame['offset']} of {file_name} is damaged."
                        )
                    yield _decode_frame(body, get_code(), frame["start"])

    n_tasks = _choose_task_count(
        spark, index.agg(F.sum("size")).first()[0] or 0, FILE_BYTES
    )
    frames = index.repartitionByRange(n_tasks, "shard", "offset").sortWithinPartitions(
        "shard", "offset"
    )
    documents = frames.mapInArrow(
        read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
    return (
        documents.filter(F.col("doc_id").between(*id_range)) if id_range else documents
    )
