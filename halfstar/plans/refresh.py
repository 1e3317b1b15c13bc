"""Incrementally refresh a saved movie and user model so it matches a full refit on all ratings to date."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.sql import double, aliased_exprs
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import MOVIE_USER_LAMBDA
from halfstar.operators.catalogue import rated
from halfstar.operators.joins import lookup
from halfstar.operators.totals import with_global_mean
from halfstar.sources.folders import GlobListing, is_write_complete
from halfstar.sources.sinks import read_results
from halfstar.sources.versioned import VersionedTable

_EVIDENCE_COLUMNS = ["user_id", "movie_id", "rating"]
_EVIDENCE_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, message_id BIGINT"


class RefreshableModel:
    """A versioned model under `path/models`, numbered by the last batch in `path/evidence` that it includes.

    Movie totals are updated incrementally from the previous version. User effects depend on the new
    effect of every movie the user rated, so they require one full scan of the evidence table. Readers
    get the latest complete version, and an interrupted refresh is completed by the next one.
    """

    def __init__(
        self, spark: SparkSession, path: str, lam: float = MOVIE_USER_LAMBDA
    ) -> None:
        self._spark = spark
        self._path = path
        self._lam = lam
        self._evidence = VersionedTable(spark, f"{path}/evidence", _EVIDENCE_SCHEMA)

    def start_from(self, history: DataFrame) -> None:
        """Fit and save the initial model from the rating history, unless one already exists."""
        self._evidence.add(
            rated(history).selectExpr(
                *_EVIDENCE_COLUMNS, "CAST(NULL AS BIGINT) AS message_id"
            ),
            0,
        )
        self._catch_up()

    def refresh(self, messages: DataFrame) -> None:
        """Update the model with a batch of messages, deduplicated against earlier batches by `message_id`."""
        if self.version() < 0:
            raise ValueError("There is no model to refresh yet; call start_from first.")
        ingested_ids = self._evidence.added_after(0).select("message_id")
        new_messages = (
            rated(messages)
            .join(ingested_ids, "message_id", "left_anti")
            .select(*_EVIDENCE_COLUMNS, "message_id")
        )
        if not new_messages.isEmpty():
            self._evidence.add(new_messages)
        self._catch_up()

    def version(self) -> int:
        """Return the latest complete model version, or -1 if there is none."""
        versions = map(
            int, reversed(GlobListing(self._spark, f"{self._path}/models/*"))
        )
        return next(
            (
                version
                for version in versions
                if is_write_complete(self._spark, f"{self._folder(version)}/summary")
            ),
            -1,
        )

    def load(self) -> AdditiveModel:
        """Load the latest complete model for scoring."""
        return AdditiveModel.load(self._spark, self._folder(self.version()))

    def effect_rows(self) -> DataFrame:
        """Return the latest model's `term, term_id, n, n_new, effect`; `n_new` counts ratings since the initial load."""
        version = self.version()
        movie_effects, user_effects = (
            self._stored(version, term, "effect").selectExpr(
                f"'{term}' AS term", f"{term}_id AS term_id", "n", "n_new", "effect"
            )
            for term in ("movie", "user")
        )
        return movie_effects.union(user_effects)

    def _folder(self, version: int) -> str:
        return f"{self._path}/models/{version:012d}"

    def _stored(self, version: int, term: str, value_col: str) -> DataFrame:
        schema = f"{term}_id BIGINT, n BIGINT, n_new BIGINT, {value_col} DOUBLE"
        return read_results(
            self._spark, f"{self._folder(version)}/{term}_effects", schema
        )

    def _catch_up(self) -> None:
        model_version = self.version()
        data_version = self._evidence.version()
        if model_version == data_version:
            return
        partial_totals = self._evidence.added_after(model_version).selectExpr(
            "movie_id",
            "1L AS n",
            "IF(message_id IS NULL, 0L, 1L) AS n_new",
            "rating AS total",
        )
        if model_version >= 0:
            partial_totals = partial_totals.unionByName(
                self._stored(model_version, "movie", "total")
            )
        totals, n_ratings, mu = with_global_mean(
            partial_totals.groupBy("movie_id").agg(
                *aliased_exprs(n="sum(n)", n_new="sum(n_new)", total="sum(total)")
            )
        )
        movie_effects = totals.selectExpr(
            "*", f"(total - n * {double(mu)}) / (n + {double(self._lam)}) AS effect"
        )
        user_effect_sql = (
            f"sum(rating - {double(mu)} - effect) / (count(*) + {double(self._lam)})"
        )
        user_effects = (
            lookup(
                self._evidence.read(),
                movie_effects.select("movie_id", "effect"),
                "movie_id",
                "inner",
            )
            .groupBy("user_id")
            .agg(
                *aliased_exprs(
                    n="count(*)", n_new="count(message_id)", effect=user_effect_sql
                )
            )
        )
        model = AdditiveModel(
            mu, n_ratings, self._lam, {"movie": movie_effects, "user": user_effects}
        )
        model.save(self._folder(data_version))
