"""Test data generators. All data is synthetic, including the corrupt lines and archives."""

import io
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from halfstar.sources.tables import SCHEMAS

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)

_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

EDGE_CASE_TITLES = [
    *[None, "", "7)", "Untitled", "Tram 2049", "Wide（２０１２）"],
    *[" Padded (1999) ", '"Quoted", A\\ (1980)', "灯🎬 (2001)"],
]
EDGE_CASE_GENRES = [
    None,
    "",
    "Noir|",
    "Noir|Noir",
    "noir| Noir",
    "(no genres listed)",
    "(no genres listed)|Épopée",
]
BAD_RATING_LINES = {
    "": "blank",
    "   ": "blank",
    "1::2::3": "field_count",
    "1::2::3::4::": "field_count",
    "1,2,3,4": "field_count",
    "user::movie::stars::time": "user_id",
    "9223372036854775808::2::3::4": "user_id",
    "+1::2::3::4": "user_id",
    "1:::2::3::4": "movie_id",
    "1::\t2::3::4": "movie_id",
    "1::2::NaN::4": "rating",
    "1::2::3,5::4": "rating",
    "1::2::3.::4": "rating",
    "1::2::1e1::4": "rating",
    "1::2::４::4": "rating",
    "1::2::3::": "rated_at",
    "1::2::3::4.0": "rated_at",
    "1::2::3::4\u2028": "rated_at",
}


def write_part(
    data_dir: Path, table_name: str, rows: list[tuple], part: int = 0
) -> None:
    """Write one Parquet part file for `table_name` under `data_dir`."""
    schema = pa.schema(
        [
            (column, _TYPES[sql_type])
            for column, sql_type in map(str.split, SCHEMAS[table_name].split(", "))
        ]
    )
    (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, data_dir / f"{table_name}.parquet" / f"part-{part}.parquet")


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every table to `data_dir` as two part files. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        for part in range(2):
            write_part(data_dir, table_name, tables.get(table_name, [])[part::2], part)
    return str(data_dir)


def zip_bytes(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_export_zip(
    ratings: str | bytes, movies: str | bytes, compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    return zip_bytes({RATINGS_MEMBER: ratings, MOVIES_MEMBER: movies}, compression)


def make_archive_rows(contents: list[bytes | None]) -> list[tuple]:
    return [
        (archive_id, f"export-{archive_id}.zip", NEW_YEAR, content)
        for archive_id, content in enumerate(contents, 1)
    ]


def _format_lines(rows: list[tuple]) -> list[str]:
    return [
        "::".join("" if value is None else str(value) for value in row) for row in rows
    ]


def _make_line_rows(lines: list[str]) -> list[tuple]:
    return [
        (line_no, f"file-{line_no // 50}.dat", line)
        for line_no, line in enumerate(lines, 1)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small tables with skewed user and movie keys, a heavily duplicated row, nulls and edge-case strings."""
    rng = random.Random(7)
    genre_names = ["Noir", "Farce", "Western", "Épopée", "Musical", "Fable"]
    movie_ids = [-3, 2**40, *range(1, 89)]

    def make_movies() -> list[tuple]:
        titles = EDGE_CASE_TITLES + [
            f"Movie {n} ({rng.randint(1985, 2005)})"
            for n in movie_ids[len(EDGE_CASE_TITLES) :]
        ]
        genres = [
            "|".join(rng.sample(genre_names, rng.randint(1, 3)))
            for _ in movie_ids[len(EDGE_CASE_GENRES) :]
        ] + EDGE_CASE_GENRES
        return list(zip(movie_ids, titles, genres, strict=True))

    def make_rating(n_users: int) -> tuple:
        user_id = (
            2**62 if rng.random() < 1 / 3 else int(n_users * rng.random() ** 3) - 1
        )
        movie_id = (
            12
            if rng.random() < 1 / 3
            else rng.choice([*movie_ids, 900 + rng.randrange(n_users)])
        )
        rating = min(
            max(
                round(2 * rng.gauss(3 + movie_id % 3 / 2 + user_id % 2 / 2, 0.8)) / 2, 0
            ),
            5,
        )
        rating = (
            rng.choice([None, -1.0, 3.75, 10.0])
            if rng.random() < 0.04
            else float(rating)
        )
        edge_case_timestamp = rng.choice([None, 0, -172_800, 978_523_199, 978_523_200])
        return (
            user_id,
            movie_id,
            rating,
            (
                edge_case_timestamp
                if rng.random() < 0.05
                else 1_500_000_000 + rng.randrange(10**8)
            ),
        )

    ratings = [make_rating(150) for _ in range(1800)]
    ratings += ratings[:40] + [(5, 20, 4.0, 1_550_000_000)] * 700
    new_ratings = [make_rating(200) for _ in range(700)] + ratings[:30]
    new_ratings += new_ratings[:20]
    rng.shuffle(ratings)
    rng.shuffle(new_ratings)
    movies = make_movies()

    exports = [
        make_export_zip(
            newline.join([*_format_lines(ratings[n::6]), *BAD_RATING_LINES]),
            newline.join(_format_lines(make_movies()[n:])),
        )
        for n, newline in enumerate(["\n", "\r\n", "\n"])
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "new_ratings": [
            (n, *row, NEW_YEAR + timedelta(minutes=17 * n))
            for n, row in enumerate(new_ratings)
        ],
        "rating_lines": _make_line_rows(
            [
                *_format_lines(ratings[:200]),
                *BAD_RATING_LINES,
                " 007 :: -3 ::-0.50:: -9 ",
            ]
        ),
        "movie_lines": _make_line_rows(
            [
                *_format_lines(make_movies()[:30] + movies[:15]),
                "",
                "id::title",
                "501",
                "502::A::B::C",
            ]
        ),
        "rating_archives": make_archive_rows(
            [*exports, exports[0], exports[1][:300], None]
        ),
    }


def make_dense_ratings(spark, n_users=600, n_movies=40):
    """Build ratings where each user rates about two thirds of the movies, with timestamps spread over five years."""
    user_movie_pairs_df = spark.range(n_users * n_movies).filter(
        "pmod(hash(id, 1), 3) > 0"
    )
    return user_movie_pairs_df.selectExpr(
        f"id DIV {n_movies} AS user_id",
        f"id % {n_movies} AS movie_id",
        "pmod(hash(id), 11) / 2D AS rating",
        "pmod(hash(id, 2), 5) * 32000000L AS rated_at",
    )


def make_dense_movies(spark, n_movies=40):
    """Build the movies table for `make_dense_ratings`, with three genres per movie."""
    genres_expr = "concat('A', id % 3, '|B', id % 4, '|C', id % 5) AS genres"
    return spark.range(n_movies).selectExpr(
        "id AS movie_id", "'Some Title (1999)' AS title", genres_expr
    )
