"""The command line: import raw files, study and draw a city, run a query or a streaming job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from giftgraph.plans.importing import import_election
from giftgraph.plans.study import analyze_files, export_study_dot
from giftgraph.queries import QUERIES
from giftgraph.queries.election import CITY, ElectionDataset
from giftgraph.sources.delimited import DEFAULT_OPTIONS, FileOptions
from giftgraph.sources.stored import StoredTable
from giftgraph.streaming.ingest import DonationFileIngest
from giftgraph.streaming.job import read_donation_stream
from giftgraph.streaming.network import VertexDegrees, WeakComponents
from giftgraph.streaming.receipts import LatestReceipts, ReturnedDonations
from giftgraph.streaming.totals import DailyPartyReceipts, EdgeTotals
from giftgraph.support.session import build_session

DONATION_JOBS = {
    "edge_totals": EdgeTotals,
    "latest_receipts": LatestReceipts,
    "returned_donations": ReturnedDonations,
    "vertex_degrees": VertexDegrees,
    "weak_components": WeakComponents,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of each resulting DataFrame."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    for df in arguments.run(spark, arguments):
        df.show(arguments.rows, truncate=80)


def _run_study(
    spark: SparkSession, arguments: argparse.Namespace
) -> Sequence[DataFrame]:
    input_paths = arguments.candidates, arguments.donations
    return analyze_files(
        spark,
        *input_paths,
        arguments.city,
        arguments.output,
        _build_file_options(arguments),
    )


def _run_import(
    spark: SparkSession, arguments: argparse.Namespace
) -> Sequence[DataFrame]:
    import_election(
        spark,
        arguments.candidates,
        arguments.donations,
        arguments.output,
        _build_file_options(arguments),
    )
    election = ElectionDataset(spark, arguments.output)
    return [election.candidates, election.donations]


def _run_dot_export(
    spark: SparkSession, arguments: argparse.Namespace
) -> Sequence[DataFrame]:
    return [export_study_dot(spark, arguments.study, arguments.output)]


def _run_query(
    spark: SparkSession, arguments: argparse.Namespace
) -> Sequence[DataFrame]:
    query = QUERIES[arguments.name]
    query_params = inspect.signature(query).parameters
    if arguments.city and "city" not in query_params:
        raise SystemExit(f"{arguments.name} is not about one city")
    if "output" in query_params and not arguments.output:
        raise SystemExit(f"{arguments.name} stores what it builds, and needs --output")
    options = {"city": arguments.city, "output": arguments.output}
    result = query(
        spark,
        arguments.tables,
        **{k: v for k, v in options.items() if v and k in query_params},
    )
    if arguments.output and "output" not in query_params:
        result = StoredTable(spark, arguments.output).replace(result)
    return [result]


def _run_ingest(
    spark: SparkSession, arguments: argparse.Namespace
) -> Sequence[DataFrame]:
    job = DonationFileIngest(spark, arguments.output, _build_file_options(arguments))
    return [job.catch_up(job.follow(arguments.inbox, arguments.files_per_batch))]


def _run_stream(
    spark: SparkSession, arguments: argparse.Namespace
) -> Sequence[DataFrame]:
    if arguments.name in DONATION_JOBS:
        job = DONATION_JOBS[arguments.name](spark, arguments.output)
    elif arguments.tables:
        people = ElectionDataset(spark, arguments.tables).people("partido")
        job = DailyPartyReceipts(spark, arguments.output, people)
    else:
        raise SystemExit(f"{arguments.name} needs --tables for the candidates")
    return [
        job.catch_up(
            read_donation_stream(spark, arguments.inbox, arguments.files_per_batch)
        )
    ]


def _build_file_options(arguments: argparse.Namespace) -> FileOptions:
    return FileOptions(
        arguments.encoding,
        arguments.header,
        tuple(arguments.null_ids),
        arguments.strict,
    )


def _build_parser() -> argparse.ArgumentParser:
    file_options_parser = argparse.ArgumentParser(add_help=False)
    file_options_parser.add_argument("--encoding", default=DEFAULT_OPTIONS.encoding)
    file_options_parser.add_argument(
        "--header", action="store_true", help="skip each file's first line"
    )
    file_options_parser.add_argument(
        "--null-ids", nargs="*", default=DEFAULT_OPTIONS.null_ids, metavar="ID"
    )
    file_options_parser.add_argument(
        "--strict", action="store_true", help="fail on a bad line"
    )

    parser = argparse.ArgumentParser(prog="giftgraph", description=__doc__)
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every query")

    study_parser = subparsers.add_parser(
        "study", parents=[file_options_parser], help="study one city from raw files"
    )
    study_parser.add_argument("--city", default=CITY)
    study_parser.set_defaults(run=_run_study)
    import_parser = subparsers.add_parser(
        "import",
        parents=[file_options_parser],
        help="turn raw files into tables for queries",
    )
    import_parser.set_defaults(run=_run_import)
    for subparser in (study_parser, import_parser):
        subparser.add_argument("candidates", help="the raw candidate files")
        subparser.add_argument("donations", help="the raw donation files")
        subparser.add_argument("output", help="the folder for all tables")

    dot_parser = subparsers.add_parser(
        "dot", help="write the graph of a study as a DOT document"
    )
    dot_parser.add_argument("study", help="the output folder of the study")
    dot_parser.add_argument("output", help="a new folder for the document's parts")
    dot_parser.set_defaults(run=_run_dot_export)

    query_parser = subparsers.add_parser(
        "query", help="run one query on an election's Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument("tables", help="the folder of the tables")
    query_parser.add_argument(
        "--city", help=f"for queries about one city; {CITY} by default"
    )
    query_parser.add_argument("--output", help="the folder in which to keep the result")
    query_parser.set_defaults(run=_run_query)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[file_options_parser], help="load new raw donation files"
    )
    ingest_parser.set_defaults(run=_run_ingest)
    stream_parser = subparsers.add_parser(
        "stream", help="update a table from new Parquet files of donations"
    )
    stream_parser.add_argument("name", choices=[*DONATION_JOBS, "daily_party_receipts"])
    stream_parser.add_argument("--tables", help="the folder of the candidates table")
    stream_parser.set_defaults(run=_run_stream)
    for subparser in (ingest_parser, stream_parser):
        subparser.add_argument("inbox", help="where the files land")
        subparser.add_argument(
            "output", help="the folder for the job's tables and checkpoint"
        )
        subparser.add_argument("--files-per-batch", type=int)
    return parser
