"""Streaming ingestion of lines, archives and rating messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.parsing import (
    get_valid_lines,
    parse_rating_lines,
    get_quarantined_lines,
)
from halfstar.plans.ingest import (
    ARCHIVE_QUARANTINE_SCHEMA,
    ARCHIVE_RATINGS_SCHEMA,
    parse_archives,
)
from halfstar.plans.upserts import CurrentRatings
from halfstar.session import run_concurrently
from halfstar.sources.archives import EXPORT_MEMBERS, ArchiveMembers
from halfstar.sources.downloads import stream_archives
from halfstar.sources.tables import LINE_SCHEMA, RATING_COLUMNS, RATING_SCHEMA
from halfstar.streaming.job import StreamingJob


class _BaseIngest(StreamingJob):
    """Appends valid records to `output/ratings` and invalid records to `output/quarantine`."""

    schemas: dict[str, str]

    def read(self) -> DataFrame:
        return self._table("ratings", self.schemas["ratings"]).read()

    def read_quarantine(self) -> DataFrame:
        """Return all quarantined records with their rejection reasons."""
        return self._table("quarantine", self.schemas["quarantine"]).read()

    def _append(self, ratings: DataFrame, quarantine: DataFrame, batch_id: int) -> None:
        run_concurrently(
            ratings.sparkSession,
            lambda: self._table("ratings", self.schemas["ratings"]).add(
                ratings, batch_id
            ),
            lambda: self._table("quarantine", self.schemas["quarantine"]).add(
                quarantine, batch_id
            ),
        )


class LineIngest(_BaseIngest):
    """Loads rating lines into a typed table."""

    schemas = {
        "ratings": f"line_id BIGINT, {RATING_SCHEMA}",
        "quarantine": f"{LINE_SCHEMA}, reason STRING",
    }

    def start(self, stream: DataFrame) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            parsed = parse_rating_lines(batch)
            self._append(
                get_valid_lines(parsed).select("line_id", *RATING_COLUMNS),
                get_quarantined_lines(parsed),
                batch_id,
            )

        return self._for_each_batch(stream, process_batch)


class ArchiveIngest(_BaseIngest):
    """Loads archives into a table of ratings with their titles and genres."""

    schemas = {
        "ratings": ARCHIVE_RATINGS_SCHEMA,
        "quarantine": ARCHIVE_QUARANTINE_SCHEMA,
    }

    def watch(
        self, path: str, glob: str = "*", files_per_batch: int = 10_000
    ) -> DataFrame:
        """Stream the archives in a directory, storing the journal next to this job's checkpoint."""
        return stream_archives(
            self.spark, path, f"{self.output}/journal", glob, files_per_batch
        )

    def start(
        self, stream: DataFrame, members: ArchiveMembers = EXPORT_MEMBERS
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            parsed = parse_archives(batch, members)
            self._append(
                parsed.ratings_with("title", "genres"), parsed.quarantine, batch_id
            )

        return self._for_each_batch(stream, process_batch)


class LatestRatings(StreamingJob):
    """Upserts the latest rating for each user and movie into `output/current_ratings`."""

    @property
    def _current(self) -> CurrentRatings:
        return CurrentRatings(self.spark, f"{self.output}/current_ratings")

    def start(self, stream: DataFrame) -> StreamingQuery:
        return self._for_each_batch(stream, self._current.merge)

    def read(self) -> DataFrame:
        return self._current.read().drop("outcome")
