"""Streaming jobs that incrementally update rating profiles.

The catalogue is joined inside each batch rather than to the stream, so that skewed movie keys can be
pre-aggregated or salted as in the batch queries.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.sql import aliased_exprs
from halfstar.operators.genres import compute_genre_stats
from halfstar.operators.profiles import build_user_profile
from halfstar.operators.totals import (
    TOTALS_SCHEMA,
    aggregate_genre_rows,
    merge_totals,
    aggregate_by_movie,
    aggregate_by_user,
    aggregate_by_week,
)
from halfstar.operators.trends import compute_trend_stats
from halfstar.sources.versioned import VersionedTable
from halfstar.streaming.job import StreamingJob


class WeeklyTrend(StreamingJob):
    """Maintains `rating_week, n, mean_rating` in `output/weeks`. Late ratings update their event-time week."""

    @property
    def _weeks(self) -> VersionedTable:
        combine = partial(merge_totals, by=["rating_week"])
        return self._table(
            "weeks",
            f"rating_week DATE, {TOTALS_SCHEMA}",
            combine=combine,
            max_folders=1,
        )

    def start(self, stream: DataFrame, movies: DataFrame) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._weeks.add(aggregate_by_week(batch, movies), batch_id)

        timestamped_ratings = stream.filter("rated_at IS NOT NULL").select(
            "movie_id", "rating", "rated_at"
        )
        return self._for_each_batch(timestamped_ratings, process_batch)

    def read(self) -> DataFrame:
        return compute_trend_stats(self._weeks.read(), "rating_week")


class GenreStats(StreamingJob):
    """Maintains `genre, n, mean_rating, se` in `output/genres`."""

    @property
    def _genres(self) -> VersionedTable:
        combine = partial(merge_totals, by=["genre"])
        return self._table(
            "genres", f"genre STRING, {TOTALS_SCHEMA}", combine=combine, max_folders=1
        )

    def start(self, stream: DataFrame, movies: DataFrame) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._genres.add(
                aggregate_genre_rows(aggregate_by_movie(batch), movies, "genre"),
                batch_id,
            )

        return self._for_each_batch(stream.select("movie_id", "rating"), process_batch)

    def read(self) -> DataFrame:
        return compute_genre_stats(self._genres.read())


def _get_latest_profiles(versions: DataFrame) -> DataFrame:
    """Return the latest profile for each user. Rating counts only increase, so it is the one with the highest `n`."""
    latest = versions.groupBy("user_id").agg(
        *aliased_exprs(profile="max(struct(n, activity, mean_rating, se))")
    )
    return latest.select("user_id", "profile.*")


class UserProfiles(StreamingJob):
    """Maintains user profiles in `output/profiles`. Totals are kept in the state store; only changes are written."""

    @property
    def _profiles(self) -> VersionedTable:
        schema = (
            "user_id BIGINT, n BIGINT, activity BIGINT, mean_rating DOUBLE, se DOUBLE"
        )
        return self._table(
            "profiles", schema, combine=_get_latest_profiles, keys=["user_id"]
        )

    def start(self, stream: DataFrame) -> StreamingQuery:
        # A replayed batch must not be skipped here: the state store only advances when the batch runs.
        # Writing its profiles twice is safe because they are deduplicated on read.
        updated_profiles = build_user_profile(aggregate_by_user(stream))
        return self._for_each_batch(
            updated_profiles, lambda batch, _: self._profiles.add(batch)
        )

    def read(self) -> DataFrame:
        return self._profiles.read()
