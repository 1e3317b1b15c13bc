"""Property-based text tests against plain Python. Each example is a whole table to amortise Spark job overhead."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from halfstar.functions.catalogue import release_year
from halfstar.operators.parsing import get_valid_lines, parse_rating_lines
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.sinks import write_results
from halfstar.sources.tables import create_small_df
from tests.support import rows

property_test_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)

NUMBERS = st.from_regex(r" ?-?[0-9]{1,20} ?", fullmatch=True)
FIELDS = st.one_of(NUMBERS, NUMBERS, NUMBERS, st.text("01.-+e :\t٣", max_size=4))
LINES = st.one_of(
    st.tuples(NUMBERS, NUMBERS, FIELDS, NUMBERS), st.lists(FIELDS, max_size=5)
).map("::".join)


def table_strategy(text_strategy):
    return st.lists(text_strategy, min_size=40, max_size=80).map(
        lambda values: list(enumerate(values))
    )


def parse_numeric_fields(line):
    match = re.fullmatch(
        r" *(-?\d+) *:: *(-?\d+) *:: *(-?\d+(?:\.\d+)?) *:: *(-?\d+) *", line, re.ASCII
    )
    if match and all(-(2**63) <= int(match[group]) < 2**63 for group in (1, 2, 4)):
        return int(match[1]), int(match[2]), float(match[3]), int(match[4])
    return None


@property_test_settings
@given(lines=table_strategy(LINES))
def test_loads_valid_lines_and_rejects_malformed_lines(spark, lines):
    valid_df = get_valid_lines(
        parse_rating_lines(create_small_df(spark, lines, "id INT, line_text STRING"))
    ).drop("line_text")
    assert rows(valid_df) == [
        (row_id, *parse_numeric_fields(line))
        for row_id, line in lines
        if parse_numeric_fields(line)
    ]


@property_test_settings
@given(titles=table_strategy(st.text("0129 ()-é🎬\t", max_size=8)))
def test_release_year_matches_python_slicing(spark, titles):
    years = create_small_df(spark, titles, "id INT, title STRING").select(
        "id", release_year("title")
    )
    year_slices = [(row_id, title[-5:-1].strip(" ")) for row_id, title in titles]
    assert rows(years) == [
        (row_id, int(text) if text.isdigit() else None) for row_id, text in year_slices
    ]


@property_test_settings
@given(texts=table_strategy(st.none() | st.text('a,"\\\n\r\t #\x00') | st.text()))
def test_csv_round_trip_preserves_arbitrary_text(spark, texts):
    df = create_small_df(spark, texts, "id INT, text STRING").selectExpr(
        "*", "text AS last"
    )
    assert rows(write_results(df, new_scratch_path(spark, "csv"), "csv")) == [
        (*row, row[1]) for row in texts
    ]
