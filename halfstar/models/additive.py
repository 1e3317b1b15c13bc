"""The additive rating model: prediction = global mean + movie + user + genre + release-year effect."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import double, aliased_exprs
from halfstar.models.storage import read_summary, write_model
from halfstar.operators.catalogue import get_catalogue_join_keys, build_genre_catalogue
from halfstar.operators.joins import HotKeys, lookup
from halfstar.operators.lanes import PartitionedLookup
from halfstar.sources.sinks import read_results

TERM_KEYS = {
    "movie": ("movie_id", "BIGINT"),
    "user": ("user_id", "BIGINT"),
    "genre": ("genre", "STRING"),
    "year": ("release_year", "INT"),
}
SUMMARY_SCHEMA = "mu DOUBLE, n_ratings BIGINT, lam DOUBLE, terms ARRAY<STRING>"

# Movies without a year share an effect. Use a sentinel, because a null join key would match nothing.
_YEAR_KEY = "coalesce(release_year, -1) AS _year"


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with a global mean `mu` and one table per term holding its key, row count `n` and `effect`."""

    mu: float | None
    n_ratings: int
    lam: float | None
    effects: Mapping[str, DataFrame]

    def lookup_effects(
        self,
        rows: DataFrame,
        movies: DataFrame | None = None,
        partitioned_lookup: PartitionedLookup | None = None,
    ) -> DataFrame:
        """Add a `b_<term>` column for each term, null for keys not seen in training.

        A model with a genre term requires the `movies` catalogue and explodes each row by genre.
        If `partitioned_lookup` is given, the joins preserve the partitioning of `rows`.
        """
        joined, columns = rows, rows.columns
        join_by_user = partitioned_lookup.lookup if partitioned_lookup else lookup
        join_by_movie = (
            partitioned_lookup.lookup
            if partitioned_lookup
            else partial(lookup, hot=HotKeys(rows, "movie_id"))
        )
        if "user" in self.effects:
            joined = join_by_user(joined, self._effect("user"), "user_id")
        if "genre" in self.effects:
            catalogue_effects = self._genre_rows_by_movie(movies)
            joined = join_by_movie(
                joined,
                catalogue_effects,
                get_catalogue_join_keys(catalogue_effects),
                "inner",
            )
            joined = joined.selectExpr("*", "inline(_genre_rows)")
            columns = [*columns, "genre", "release_year"]
        else:
            joined = join_by_movie(joined, self._effect("movie"), "movie_id")
        return joined.selectExpr(*columns, *[f"b_{term}" for term in self.effects])

    def _effect(self, term: str, key: str | None = None) -> DataFrame:
        return self.effects[term].selectExpr(
            key or TERM_KEYS[term][0], f"effect AS b_{term}"
        )

    def _genre_rows_by_movie(self, movies: DataFrame | None) -> DataFrame:
        """Pre-join the movie, genre and year effects to the catalogue, so ratings need only one join for them."""
        if movies is None:
            raise ValueError(
                "A model with a genre term needs the movie catalogue to score rows."
            )
        join_keys = get_catalogue_join_keys(movies)
        rows = build_genre_catalogue(movies).selectExpr(
            *join_keys, "release_year", "explode(genre_list) AS genre"
        )
        rows = lookup(rows, self._effect("genre"), "genre")
        if "year" in self.effects:
            rows = lookup(
                rows.selectExpr("*", _YEAR_KEY),
                self._effect("year", _YEAR_KEY),
                "_year",
            ).drop("_year")
        struct_fields = ", ".join(
            name for name in rows.columns if name not in join_keys
        )
        by_movie = rows.groupBy(*join_keys).agg(
            *aliased_exprs(_genre_rows=f"collect_list(struct({struct_fields}))")
        )
        return lookup(
            by_movie, self._effect("movie"), "movie_id", hot=HotKeys(movies, "movie_id")
        )

    def predict(
        self,
        rows: DataFrame,
        movies: DataFrame | None = None,
        partitioned_lookup: PartitionedLookup | None = None,
    ) -> DataFrame:
        """Add the effect columns and an unclipped, unrounded `prediction`, which is null if any effect is null."""
        prediction_expr = " + ".join(
            [double(self.mu), *[f"b_{term}" for term in self.effects]]
        )
        return self.lookup_effects(rows, movies, partitioned_lookup).selectExpr(
            "*", f"{prediction_expr} AS prediction"
        )

    def effect_rows(
        self, key_name: str = "term_key", key_type: str = "STRING"
    ) -> DataFrame:
        """Union all effect tables into (`term`, key, `n`, `effect`) rows. With string keys, a null year is `none`."""
        tables = [
            table.selectExpr(
                f"'{term}' AS term",
                f"CAST({TERM_KEYS[term][0]} AS {key_type}) AS {key_name}",
                "n",
                "effect",
            )
            for term, table in self.effects.items()
        ]
        return reduce(DataFrame.union, tables).fillna("none", [key_name])

    def save(self, path: str) -> "AdditiveModel":
        """Save the model and return a copy backed by the saved tables."""
        tables = {f"{term}_effects": table for term, table in self.effects.items()}
        saved_tables = write_model(
            path,
            tables,
            (self.mu, self.n_ratings, self.lam, list(self.effects)),
            SUMMARY_SCHEMA,
        )
        return replace(
            self, effects=dict(zip(self.effects, saved_tables.values(), strict=True))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Load a model written by `save`."""
        mu, n_ratings, lam, terms = read_summary(spark, path, SUMMARY_SCHEMA)
        schemas = {
            term: f"{' '.join(TERM_KEYS[term])}, n BIGINT, effect DOUBLE"
            for term in terms
        }
        effects = {
            term: read_results(spark, f"{path}/{term}_effects", schemas[term])
            for term in terms
        }
        return cls(mu, n_ratings, lam, effects)
