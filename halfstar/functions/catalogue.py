"""Column expressions for parsing movie catalogue fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalogue format: genres are pipe-delimited, and a placeholder marks movies with no genre.
GENRE_SEPARATOR = r"\|"
NO_GENRE = "(no genres listed)"


def release_year(title: Column | str) -> Column:
    """Extract the year from a title such as `Some Title (1995)`, or return null.

    Parsing is purely positional: the four characters before the last must be digits after trimming.
    """
    digits = F.trim(F.substring(title, -5, 4))
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("int"))


def genre_list(genres: Column | str) -> Column:
    """Split genres into an array of verbatim names, keeping empty and duplicate names and removing `NO_GENRE`."""
    return F.array_remove(F.split(genres, GENRE_SEPARATOR), NO_GENRE)
