"""Streaming jobs that update a model incrementally and monitor a fixed model's prediction error."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import utc_day
from halfstar.functions.sql import double, aliased_exprs
from halfstar.models.additive import AdditiveModel
from halfstar.models.evaluation import TARGET_RMSE, with_rmse
from halfstar.models.fitting import MOVIE_LAMBDA
from halfstar.operators.catalogue import rated
from halfstar.operators.totals import TOTALS_SCHEMA, merge_totals, aggregate_by_movie
from halfstar.sources.versioned import VersionedTable
from halfstar.streaming.job import StreamingJob


class MovieEffects(StreamingJob):
    """Maintains `movie_id, n, mu, effect` incrementally, initialised from the rating history.

    Each rating changes the global mean and therefore every effect, so `output/movie_totals` stores
    additive totals and the effects are computed at read time.
    """

    @property
    def _totals(self) -> VersionedTable:
        combine = partial(merge_totals, by=["movie_id"])
        return self._table(
            "movie_totals", f"movie_id BIGINT, {TOTALS_SCHEMA}", combine=combine
        )

    def start(self, stream: DataFrame, history: DataFrame) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._totals.add(aggregate_by_movie(batch), version=batch_id + 1)

        self._totals.add(aggregate_by_movie(history), version=0)
        return self._for_each_batch(stream.select("movie_id", "rating"), process_batch)

    def read(self, lam: float = MOVIE_LAMBDA) -> DataFrame:
        totals = self._totals.read()
        with_mean = totals.withColumn(
            "mu", totals.selectExpr("sum(total) / sum(n)").scalar()
        )
        return with_mean.selectExpr(
            "movie_id", "n", "mu", f"(total - n * mu) / (n + {double(lam)}) AS effect"
        )


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    sums = aliased_exprs(
        n_rows="sum(n_rows)",
        n_scored="sum(n_scored)",
        squared_error="sum(squared_error)",
    )
    return rows.groupBy("arrival_day").agg(*sums)


class ErrorMonitor(StreamingJob):
    """Appends each message's prediction to `output/predictions`, and tracks the error per day in `output/days`."""

    @property
    def _predictions(self) -> VersionedTable:
        return self._table(
            "predictions",
            "message_id BIGINT, arrived_at TIMESTAMP, rating DOUBLE, prediction DOUBLE",
        )

    @property
    def _days(self) -> VersionedTable:
        schema = (
            "arrival_day DATE, n_rows BIGINT, n_scored BIGINT, squared_error DOUBLE"
        )
        return self._table(
            "days", schema, combine=_aggregate_daily_totals, max_folders=1
        )

    def start(self, stream: DataFrame, model: AdditiveModel) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            scored = model.predict(batch).select(
                "message_id", "arrived_at", "rating", "prediction"
            )
            self._predictions.add(scored, batch_id)
            errors = rated(self._predictions.added_after(batch_id - 1)).select(
                utc_day(F.unix_seconds("arrived_at")).alias("arrival_day"),
                *aliased_exprs(n_rows="1L", n_scored="bigint(prediction IS NOT NULL)"),
                *aliased_exprs(squared_error="pow(rating - prediction, 2)"),
            )
            self._days.add(errors, batch_id)

        return self._for_each_batch(stream.drop("rated_at"), process_batch)

    def read(self) -> DataFrame:
        return with_rmse(self._days.read()).selectExpr(
            "*", f"rmse < {double(TARGET_RMSE)} AS meets_target"
        )

    def read_predictions(self) -> DataFrame:
        """Return all processed messages with their predictions."""
        return self._predictions.read()
