"""Command-line interface for corpus queries. See `python -m halfstar.llm --help`."""

import argparse
from collections.abc import Sequence

from halfstar.llm import queries
from halfstar.session import build_session
from halfstar.sources.sinks import write_results

QUERIES = (
    queries.warc_round_trip,
    queries.license_scan,
    queries.quality_classifier,
    queries.quality_rules,
    queries.bpe_round_trip,
    queries.decontamination,
    queries.simhash_groups,
    queries.token_files_round_trip,
    queries.language_id,
    queries.token_counts,
    queries.source_divergence,
    queries.secret_scan,
    queries.conversation_trie,
)
_WRITING_FILES = (queries.warc_round_trip, queries.token_files_round_trip)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, writing its rows to `<output>/result` and any archives or token files to `<output>/files`."""
    parser = argparse.ArgumentParser(
        prog="halfstar.llm", description="Prepare a text corpus with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument("--output", required=True, help="folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    folders = (
        [args.data, f"{args.output}/files"]
        if args.query in _WRITING_FILES
        else [args.data]
    )
    write_results(args.query(build_session(), *folders), f"{args.output}/result").show(
        truncate=60
    )


if __name__ == "__main__":
    main()
