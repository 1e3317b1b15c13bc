"""Readers for directories of headerless `::`-delimited text files."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import aliased_exprs
from halfstar.operators.joins import lookup
from halfstar.operators.parsing import (
    SEPARATOR,
    get_valid_lines,
    parse_movie_lines,
    parse_rating_lines,
)
from halfstar.operators.ranking import with_positions
from halfstar.sources.scratch import measured
from halfstar.sources.tables import RATING_COLUMNS


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as `line_text`. Use when line numbers aren't needed."""
    return spark.read.schema("line_text STRING").text(path)


def read_lines(spark: SparkSession, path: str, first_id: int = 1) -> DataFrame:
    """Read each line as `line_id, file_name, line_text`, numbered from `first_id` in file name order.

    Files are read in parallel blocks. A first pass counts the lines in each block, so ids can be
    assigned without sorting the lines themselves.
    """
    block_keys = ["file_name", "block_start"]
    lines = read_text(spark, path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS read_order",
        "line_text",
    )
    # Materialise, because a second scan could split the files differently if the cluster has been resized.
    lines = measured(lines, "lines")
    block_stats = lines.groupBy(*block_keys).agg(
        *aliased_exprs(n_lines="count(*)", last_read="max(read_order)")
    )
    offsets = with_positions(block_stats, [], block_keys, weight="n_lines").selectExpr(
        *block_keys, f"position - last_read + {first_id - 1}L AS shift"
    )
    lines_with_offsets = lookup(lines, measured(offsets, "block-offsets"), block_keys)
    return lines_with_offsets.selectExpr(
        "read_order + shift AS line_id", "file_name", "line_text"
    )


def scan_ratings(
    spark: SparkSession, path: str, separator: str = SEPARATOR
) -> DataFrame:
    """Parse the valid lines of rating files into typed ratings, in one pass without a shuffle."""
    return get_valid_lines(
        parse_rating_lines(read_text(spark, path), separator)
    ).select(*RATING_COLUMNS)


def scan_movies(
    spark: SparkSession, path: str, separator: str = SEPARATOR
) -> DataFrame:
    """Parse every line of catalogue files into `movie_id, title, genres`, in one pass without a shuffle."""
    return parse_movie_lines(read_text(spark, path), separator).select(
        "movie_id", "title", "genres"
    )
