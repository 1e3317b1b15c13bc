from datetime import date

from pyspark.sql import functions as F

from halfstar.functions.catalogue import genre_list, release_year
from halfstar.functions.dates import nearest_sunday, utc_day
from halfstar.functions.numeric import round_to_multiple
from halfstar.functions.sql import double
from halfstar.models.tuning import param_grid
from halfstar.sources.tables import create_small_df


def check(spark, column_fn, sql_type, expected):
    input_df = create_small_df(
        spark, [(value,) for value in expected], f"value {sql_type}"
    )
    assert (
        dict(input_df.select("value", column_fn(F.col("value"))).collect()) == expected
    )


def test_release_year_is_parsed_by_position_only(spark):
    expected = {
        "Alpha (1995)": 1995,
        "Alpha (1993-1995)": 1995,
        "Tram 2049": 204,
        "🎬🎬 (2001)": 2001,
        "12)": 12,
        "Alpha (1995) ": None,
        "Alpha (199\n)": None,
        "Alpha (-199)": None,
        "Wide（２０１２）": None,
        "Untitled": None,
        "7": None,
        "": None,
        None: None,
    }
    check(spark, release_year, "STRING", expected)


def test_genre_list_drops_only_the_placeholder(spark):
    expected = {
        "Noir|Noir| noir|": ["Noir", "Noir", " noir", ""],
        "(no genres listed)|Farce": ["Farce"],
        "(no genres listed)": [],
        "": [""],
        None: None,
    }
    check(spark, genre_list, "STRING", expected)


def test_week_boundary_is_wednesday_noon_utc(spark_at_scale):
    expected = {
        978_523_199: date(2000, 12, 31),
        978_523_200: date(2001, 1, 7),
        978_825_600: date(2001, 1, 7),
        -172_800: date(1969, 12, 28),
        2**63 - 1: None,
        -(2**63): None,
        None: None,
    }
    check(spark_at_scale, nearest_sunday, "BIGINT", expected)


def test_day_boundary_is_midnight_utc(spark_at_scale):
    check(
        spark_at_scale,
        utc_day,
        "BIGINT",
        {-1: date(1969, 12, 31), 0: date(1970, 1, 1), 86_399: date(1970, 1, 1)},
    )


def test_round_to_multiple_rounds_half_to_even(spark):
    check(
        spark,
        lambda n: round_to_multiple(n, 10),
        "BIGINT",
        {5: 0, 6: 10, 15: 20, 25: 20, 35: 40},
    )
    check(
        spark,
        lambda mean: round_to_multiple(mean, 0.5),
        "DOUBLE",
        {3.25: 3.0, 3.26: 3.5, 3.75: 4.0},
    )


def test_double_literals_are_exact(spark):
    values = (0.1 + 0.2, -1e-300, 13, None)
    assert (
        tuple(
            spark.range(1)
            .selectExpr(*[f"0 -{double(value)} * -1" for value in values])
            .first()
        )
        == values
    )


def test_param_grid_includes_both_endpoints():
    assert param_grid(11.5, 12.25) == (11.5, 11.75, 12.0, 12.25)
    assert len(param_grid(0, 0.3, step=0.1)) == 4
