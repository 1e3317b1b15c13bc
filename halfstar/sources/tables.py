"""Input table schemas and readers. Each table is stored as `<name>.parquet` in a data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "new_ratings": f"message_id BIGINT, {RATING_SCHEMA}, arrived_at TIMESTAMP",
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "rating_archives": "archive_id BIGINT, file_name STRING, arrived_at TIMESTAMP, zip_bytes BINARY",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of age.

    By default Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream."""
    # The file source requires a plain path to be a directory. A glob can also match a single file.
    return file_stream(spark, SCHEMAS[name], files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
