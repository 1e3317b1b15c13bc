"""Command-line interface. See `python -m halfstar --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import ingest
from halfstar.plans.datasets import Splits, write_dataset
from halfstar.plans.report import count_table_rows
from halfstar.plans.study import write_archive_report, run_study, study_dataset
from halfstar.queries.registry import all_queries
from halfstar.session import build_session
from halfstar.sources.archives import (
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    ArchiveMembers,
    read_archives,
)
from halfstar.sources.downloads import list_incomplete_archives
from halfstar.sources.sinks import write_results
from halfstar.sources.tables import read_tables
from halfstar.streaming.ingest import ArchiveIngest


def _archive_members(args: argparse.Namespace) -> ArchiveMembers:
    return ArchiveMembers(args.ratings_member, args.movies_member)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query on a folder of tables."""
    query = all_queries()[args.query]
    folders = {"output": args.output, "sets": args.sets}
    query_kwargs = {
        name: folder
        for name, folder in folders.items()
        if name in inspect.signature(query).parameters
    }
    if args.sets and "sets" not in query_kwargs:
        raise SystemExit(f"{args.query} doesn't read stored sets.")
    result_df = query(spark, args.data, **query_kwargs)
    return (
        write_results(result_df, f"{args.output}/result") if args.output else result_df
    )


def _run_analysis(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the whole analysis on a folder of zip archives."""
    return run_study(
        read_archives(spark, args.archives), args.output, _archive_members(args)
    )


def _write_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the report tables from a folder of zip archives."""
    return count_table_rows(
        write_archive_report(
            read_archives(spark, args.archives), args.output, _archive_members(args)
        )
    )


def _store_dataset(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split a data folder's ratings once, and write the splits with their genre rows and catalogue."""
    write_dataset(*read_tables(spark, args.data, "ratings", "movies"), args.output)
    return Splits.load(spark, args.output).stored.groupBy("split_name").count()


def _analyse_dataset(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run profiling, tuning and scoring on a dataset written by store-dataset."""
    return study_dataset(spark, args.dataset, args.output)


def _ingest_archives(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of zip archives into one table of ratings."""
    return ingest.ingest_archive_folder(
        spark, args.archives, args.output, _archive_members(args)
    )


def _ingest_new_archives(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load the zip archives added to a folder since the last run, and list incomplete archives."""
    job = ArchiveIngest(spark, args.output)
    ratings_df = job.run(job.watch(args.archives), _archive_members(args))
    write_results(
        list_incomplete_archives(spark, args.archives), f"{args.output}/unfinished"
    )
    return ratings_df


def _ingest_text(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load folders of rating and catalogue text files into one table of ratings."""
    return ingest.ingest_text_folders(spark, args.ratings, args.movies, args.output)


def _load_ratings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of rating text files into a typed table."""
    return ingest.load_rating_folder(spark, args.ratings, args.output)


def _load_movies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of catalogue text files into a typed table."""
    return ingest.load_movie_folder(spark, args.movies, args.output)


_FOLDER_JOBS = {
    "study": (_run_analysis, ["archives"]),
    "report": (_write_report, ["archives"]),
    "store-dataset": (_store_dataset, ["data"]),
    "study-dataset": (_analyse_dataset, ["dataset"]),
    "ingest-archives": (_ingest_archives, ["archives"]),
    "ingest-new-archives": (_ingest_new_archives, ["archives"]),
    "ingest-text": (_ingest_text, ["ratings", "movies"]),
    "load-ratings": (_load_ratings, ["ratings"]),
    "load-movies": (_load_movies, ["movies"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Analyse and predict star ratings with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    run_parser = subparsers.add_parser("run", help=_run_query.__doc__)
    run_parser.add_argument("query", choices=all_queries(), metavar="query")
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument(
        "--output",
        help="folder for the result and for the tables that the query stores",
    )
    run_parser.add_argument(
        "--sets",
        help="output folder of an earlier split, to use instead of splitting again",
    )
    run_parser.set_defaults(job=_run_query)

    for name, (job, inputs) in _FOLDER_JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__)
        for folder in [*inputs, "output"]:
            subparser.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if "archives" in inputs:
            subparser.add_argument("--ratings-member", default=RATINGS_MEMBER)
            subparser.add_argument("--movies-member", default=MOVIES_MEMBER)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__}")
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("halfstar").setLevel(logging.INFO)
        args.job(build_session(), args).show(truncate=60)
