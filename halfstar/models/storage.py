"""Model persistence: a directory of tables, plus a one-row `summary` that acts as the commit marker."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from halfstar.sources.folders import is_write_complete
from halfstar.sources.sinks import read_results, write_all, write_results
from halfstar.sources.tables import create_small_df


def write_model(
    path: str, tables: Mapping[str, DataFrame], summary: Sequence, schema: str
) -> dict[str, DataFrame]:
    """Write `tables`, then `summary`. Any existing summary is truncated first, so a partial write can't be loaded."""
    spark = next(iter(tables.values())).sparkSession
    if is_write_complete(spark, f"{path}/summary"):
        write_results(create_small_df(spark, [], schema), f"{path}/summary")
    written_tables = write_all(tables, path)
    write_results(create_small_df(spark, [summary], schema), f"{path}/summary")
    return written_tables


def read_summary(spark: SparkSession, path: str, schema: str) -> Row:
    """Read the summary of the model at `path`. Raise FileNotFoundError if the model is missing or incomplete."""
    summary_path = f"{path}/summary"
    summaries = (
        read_results(spark, summary_path, schema).collect()
        if is_write_complete(spark, summary_path)
        else []
    )
    if not summaries:
        raise FileNotFoundError(f"There is no complete model at {path}.")
    return summaries[0]
