"""Write and read result tables with options that ensure a lossless round trip."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import run_concurrently
from halfstar.sources.folders import claim_output_path

# CSV quoting follows RFC 4180. All options that would trim or drop characters are disabled.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {},
}

_log = logging.getLogger(__name__)


def read_results(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by `write_results`."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**FORMAT_OPTIONS[file_format])
    )
    if file_format == "csv":
        # Nulls are written as empty fields and empty strings as "". The reader distinguishes them
        # only if `nullValue` is a sentinel that never occurs in the data.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.load(path)


def write_results(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write `df` to `path` and read it back. Only output previously written by halfstar is overwritten."""
    claim_output_path(df.sparkSession, path)
    writer = (
        df.write.format(file_format)
        .mode("overwrite")
        .options(**FORMAT_OPTIONS[file_format])
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
    writer.save(path)
    _log.info("Stored %s", path)
    written_df = read_results(df.sparkSession, path, df.schema, file_format)
    return written_df.select(*df.columns) if partition_by else written_df


def write_all(tables: Mapping[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Write the tables concurrently to `output_dir/<name>` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_results, table, f"{output_dir}/{name}")
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))
