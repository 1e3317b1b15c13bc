"""Filter and annotate documents without shuffling them, preserving their columns regardless of name."""

import re
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from typing import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from halfstar.sources.folders import task_storage
from halfstar.sources.scratch import materialise

ROWS_PER_STRETCH = 1 << 20


def filter_by_result(
    docs: DataFrame, result: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return the rows of `docs` whose `result` satisfies `predicate`, evaluating `result` only once."""
    evaluated = docs.select(F.struct("*").alias("row"), result.alias("verdict"))
    return evaluated.where(predicate(F.col("verdict"))).select("row.*")


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether each row of `df` maps deterministically to a distinct row in a Parquet file."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter") and node.deterministic():
        node = node.child()
    is_scan = (
        node.nodeName() == "LogicalRelation"
        and node.relation().toString().lower() == "parquet"
    )
    # A relation lists a file once per read, whereas a DataFrame deduplicates its input files.
    return is_scan and len(node.relation().inputFiles()) == len(df._jdf.inputFiles())


def with_row_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each full `row` as a struct, with its `doc_id`, `text` and a unique `key` from its file and row index.

    Rows that aren't read directly from Parquet files are materialised first, since they will be read again.
    """
    parquet_df = docs if _is_parquet_scan(docs) else materialise(docs, "documents")
    file_path, row_index = (
        parquet_df.metadataColumn("_metadata")[field]
        for field in ("file_path", "row_index")
    )
    key = F.struct(
        F.xxhash64(file_path, F.floor(row_index / ROWS_PER_STRETCH)).alias("stretch"),
        row_index.alias("position"),
    )
    return parquet_df.select(F.struct("*"), id_column, text_column, key).toDF(
        "row", "doc_id", "text", "key"
    )


def lookup_mark(marks: DataFrame) -> Column:
    """Look up the `mark` for each `key` from `with_row_keys`, or null if absent. Keys in `marks` must be unique.

    A join would shuffle every text once the marks are too large to broadcast. Instead, the marks are stored
    by `stretch` (a row range within a file), and each task that scans documents reads only its range's marks.
    """
    n_shards = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded_marks = marks.selectExpr(
        "key.*", "mark", f"int(pmod(key.stretch, {n_shards})) AS shard"
    ).repartition("shard")
    sharded_marks = materialise(
        sharded_marks.sortWithinPartitions("shard", "stretch"), "marks", None, ["shard"]
    )
    files_by_shard = defaultdict(list)
    for uri in sharded_marks.inputFiles():
        files_by_shard[int(re.findall(r"/shard=(\d+)/", uri)[-1])].append(unquote(uri))
    mark_type = sharded_marks.schema["mark"].dataType
    schema = pa.schema(
        {
            "stretch": pa.int64(),
            "position": pa.int64(),
            "mark": to_arrow_type(mark_type),
        }
    )

    def read_marks(range_id: int) -> pa.Table:
        read_options = {
            "schema": schema,
            "filters": [("stretch", "=", range_id)],
            "use_threads": False,
        }
        locations = map(task_storage, files_by_shard[range_id % n_shards])
        tables = [
            pq.read_table(path, filesystem=filesystem, **read_options)
            for filesystem, path in locations
        ]
        return pa.concat_tables([schema.empty_table(), *tables]).combine_chunks()

    def lookup_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_marks_cached = lru_cache(maxsize=2)(read_marks)
        for keys in batches:
            range_ids, positions = (field.to_numpy() for field in keys.flatten())
            for start, end in pairwise(
                [0, *np.flatnonzero(range_ids[1:] != range_ids[:-1]) + 1, len(keys)]
            ):
                range_marks = read_marks_cached(int(range_ids[start]))
                yield range_marks["mark"].take(
                    pc.index_in(positions[start:end], range_marks["position"])
                ).combine_chunks()

    return F.arrow_udf(lookup_batches, mark_type).asNondeterministic()("key")


def drop_rows_by_key(keyed_docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the original rows from `with_row_keys` whose `key` is not in `keys_to_drop`. No text is shuffled."""
    return keyed_docs.where(
        lookup_mark(keys_to_drop.selectExpr("key", "true AS mark")).isNull()
    ).select("row.*")
