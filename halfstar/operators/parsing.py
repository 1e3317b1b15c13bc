"""Parsing of `::`-delimited text lines into typed columns. Malformed lines are flagged, never dropped, and never raise."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.sql import aliased_exprs

# Line format: fields are delimited by two colons, without quoting. Numbers are ASCII digits with an
# optional minus sign and surrounding spaces.
SEPARATOR = "::"
INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"

RATING_FIELDS = {
    "user_id": (INTEGER_PATTERN, "BIGINT"),
    "movie_id": (INTEGER_PATTERN, "BIGINT"),
    "rating": (DECIMAL_PATTERN, "DOUBLE"),
    "rated_at": (INTEGER_PATTERN, "BIGINT"),
}


def _with_fields(lines: DataFrame, separator: str, at_most: int) -> DataFrame:
    return lines.withColumn(
        "fields", F.split("line_text", re.escape(separator), at_most)
    )


def _parse_number_sql(index: int, pattern: str, sql_type: str) -> str:
    """Build SQL to validate and cast a numeric field. A cast alone would also accept `NaN`, `1e3`, `+7` and tabs."""
    field_sql = f"get(fields, {index})"
    return (
        f"IF({field_sql} RLIKE r'{pattern}', try_cast({field_sql} AS {sql_type}), NULL)"
    )


def parse_rating_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse `line_text` into `user_id, movie_id, rating, rated_at`, and add `reason`, null for valid lines.

    The rejection reason is `blank`, `field_count`, or the name of the first non-numeric field.
    """
    field_exprs = [
        f"{_parse_number_sql(index, *spec)} AS {name}"
        for index, (name, spec) in enumerate(RATING_FIELDS.items())
    ]
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in RATING_FIELDS
    )
    reason_sql = f"CASE WHEN trim(line_text) = '' THEN 'blank' WHEN n_fields != 4 THEN 'field_count' {null_checks} END"
    split_lines = _with_fields(lines, separator, at_most=5)
    # The generator blocks predicate pushdown, which would otherwise parse each line several times.
    parsed = split_lines.selectExpr(
        "*",
        f"inline(array(struct({', '.join(field_exprs)}, size(fields) AS n_fields)))",
    )
    return parsed.selectExpr(*lines.columns, *RATING_FIELDS, f"{reason_sql} AS reason")


def parse_movie_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Parse `line_text` into `movie_id, title, genres`, and set `reason` if the ID is invalid.

    Extra separators stay in `genres`, missing fields become empty strings, and quotes are treated literally.
    """
    parsed = _with_fields(lines, separator, at_most=3).selectExpr(
        *lines.columns,
        f"{_parse_number_sql(0, INTEGER_PATTERN, 'BIGINT')} AS movie_id",
        "coalesce(get(fields, 1), '') AS title",
        "coalesce(get(fields, 2), '') AS genres",
    )
    return parsed.selectExpr("*", "IF(movie_id IS NULL, 'movie_id', NULL) AS reason")


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed.filter("reason IS NULL").drop("reason")


def get_quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed to parse, with their `reason`."""
    return parsed.filter("reason IS NOT NULL").drop(*RATING_FIELDS, "title", "genres")


def get_latest_entries(
    parsed: DataFrame, order: str, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate valid movie lines into a catalogue, keeping each ID's latest title and genres by `order`."""
    keys = [*within, "movie_id"]
    latest = (
        get_valid_lines(parsed)
        .groupBy(*keys)
        .agg(*aliased_exprs(entry=f"max_by(struct(title, genres), {order})"))
    )
    return latest.select(*keys, "entry.*")
