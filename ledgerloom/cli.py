"""Ingest, decode and analyse token transactions of EVM chains on Apache Spark."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.operators.cursors import DEFAULT_BUDGETS, Budgets
from ledgerloom.operators.decoding import STANDARD_FIELD_NAMES, EXTENDED_FIELD_NAMES
from ledgerloom.plans import (
    compaction,
    ingest,
    merge,
    pages,
    process,
    profile,
    report,
    workflow,
)
from ledgerloom.queries import (
    decoding,
    ingestion,
    network,
    predictions,
    reports,
    streams,
    wallets,
)
from ledgerloom.session import build_session
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.lake import Lake, get_landing_table
from ledgerloom.sources.scratch import scratch_space
from ledgerloom.sources.tables import Table
from ledgerloom.streaming.analytics import (
    stream_ledger,
    stream_monthly_metrics,
    stream_wallet_stats,
)
from ledgerloom.streaming.decoding import stream_transfers
from ledgerloom.streaming.ingestion import (
    stream_bronze,
    stream_cursors,
    stream_daily_counts,
)

_SOURCE_STREAMS = {"cursors": stream_cursors, "daily-counts": stream_daily_counts}
_TRANSFER_STREAMS = {
    "monthly": stream_monthly_metrics,
    "wallets": stream_wallet_stats,
    "ledger": stream_ledger,
}


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in query functions, keyed by name."""
    return {
        name: query_fn
        for module in (
            ingestion,
            decoding,
            reports,
            wallets,
            streams,
            network,
            predictions,
        )
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so that a scheduler sees a non-zero exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark_conf = dict(entry.split("=", 1) for entry in args.conf)
    args.command(
        SparkSession.getActiveSession() or build_session(args.master, spark_conf), args
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the ingest, process, report and profile stages in order."""
    options = workflow.RunOptions(
        Budgets(*args.budgets),
        args.tip,
        not args.partial_feed,
        args.catch_up,
        args.names,
    )
    workflow.run_workflow(
        Inputs(spark, args.input), Lake(spark, args.lake), args.stages, options
    )


def _import(spark: SparkSession, args: Namespace) -> None:
    """Initialize a lake from previously loaded bronze calls and cursors."""
    workflow.import_history(Inputs(spark, args.input), Lake(spark, args.lake))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the feed into bronze and advance the cursors."""
    inputs = Inputs(spark, args.input)
    lake = Lake(spark, args.lake)
    ingest.ingest(
        inputs,
        lake,
        Budgets(*args.budgets),
        args.tip,
        not args.partial_feed,
        args.catch_up,
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the bronze table."""
    compaction.compact(Lake(spark, args.lake).bronze, args.tokens, args.file_bytes)


def _ingest_pages(spark: SparkSession, args: Namespace) -> None:
    """Parse block explorer responses from the landing zone into bronze."""
    pages.ingest_landing_zone(args.landing, Lake(spark, args.lake))


def _process(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and decode bronze into silver and its exports."""
    process.process(
        Lake(spark, args.lake),
        Inputs(spark, args.input).tokens(),
        args.tokens,
        args.names,
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge bronze transfers into silver by transaction and refresh the downstream tables."""
    merge.merge_bronze(
        Lake(spark, args.lake),
        Inputs(spark, args.input).tokens(),
        args.tokens,
        args.names,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish each token's overview, leaderboard, heatmap and monthly metrics."""
    report.report(
        Lake(spark, args.lake), Inputs(spark, args.input).tokens(), args.tokens
    )


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Publish wallet statistics, the daily ledger and the holder dashboard's tables."""
    profile.profile(
        Lake(spark, args.lake), Inputs(spark, args.input).tokens(), args.tokens
    )


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show each token's stored data, cursors and ingestion backlog."""
    workflow.run_status(
        Lake(spark, args.lake), Inputs(spark, args.input).tokens()
    ).orderBy("token").show(args.rows)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates one lake table, resuming from its last checkpoint."""
    lake = Lake(spark, args.lake)
    if args.name in ("bronze", *_SOURCE_STREAMS) and not args.landing:
        raise SystemExit(f"The {args.name} stream needs --landing.")
    if args.name == "bronze":
        query = stream_bronze(
            get_landing_table(spark, args.landing).read_stream(args.max_files),
            lake,
            args.interval,
        )
    else:
        if args.name in _SOURCE_STREAMS:
            job = _SOURCE_STREAMS[args.name]
            source = Table(spark, args.landing, schemas.FEED)
        elif args.name in _TRANSFER_STREAMS:
            job = _TRANSFER_STREAMS[args.name]
            source = lake.transfers
        else:
            job = partial(stream_transfers, names=args.names)
            source = lake.bronze
        query = job(
            source.read_stream(args.max_files),
            Inputs(spark, args.input).tokens(),
            lake,
            args.interval,
        )
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on the input tables and show or write its result."""
    with scratch_space(spark):
        result_df = get_query_registry()[args.name](spark, args.input)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(args.rows, truncate=44)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; by default the one of spark-submit",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, needs_input: bool = True, needs_lake: bool = True
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        if needs_input:
            sub.add_argument(
                "--input",
                required=True,
                help="the folder with tokens.parquet and other input tables",
            )
        if needs_lake:
            sub.add_argument(
                "--lake", required=True, help="the root folder of the stored tables"
            )
        return sub

    stages = tuple(workflow.STAGES)
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "--stages", nargs="+", choices=stages, default=stages, help="only these stages"
    )
    add_command("import", _import)

    for sub in (run_parser, add_command("ingest", _ingest)):
        sub.add_argument(
            "--catch-up",
            action="store_true",
            help="repeat until the whole feed is loaded",
        )
        sub.add_argument(
            "--tip", type=int, help="the last block that has landed completely"
        )
        sub.add_argument(
            "--partial-feed", action="store_true", help="old blocks are still landing"
        )
        sub.add_argument(
            "--budgets",
            nargs=3,
            type=int,
            default=(
                DEFAULT_BUDGETS.bootstrap,
                DEFAULT_BUDGETS.forward,
                DEFAULT_BUDGETS.backfill,
            ),
            metavar=("BOOTSTRAP", "FORWARD", "BACKFILL"),
            help="rows for each token and run",
        )
    compact_parser = add_command("compact", _compact, needs_input=False)
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="the size to aim for",
    )
    pages_parser = add_command("ingest-pages", _ingest_pages, needs_input=False)
    pages_parser.add_argument(
        "--landing", required=True, help="the folder with the responses"
    )

    decode_parsers = add_command("process", _process), add_command("merge", _merge)
    stream_parser = add_command("stream", _stream)
    for sub in (run_parser, *decode_parsers, stream_parser):
        sub.add_argument(
            "--wide-names",
            dest="names",
            action="store_const",
            const=EXTENDED_FIELD_NAMES,
            default=STANDARD_FIELD_NAMES,
            help="also accept parameter names such as _to and recipient",
        )
    for sub in (
        compact_parser,
        *decode_parsers,
        add_command("report", _report),
        add_command("profile", _profile),
    ):
        sub.add_argument(
            "--tokens", nargs="+", metavar="SYMBOL", help="only these tokens"
        )

    stream_parser.add_argument(
        "name", choices=["bronze", *_SOURCE_STREAMS, "transfers", *_TRANSFER_STREAMS]
    )
    stream_parser.add_argument(
        "--landing", help="the folder in which responses or feed files land"
    )
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; by default the stream ends once it has caught up",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files in one batch"
    )

    query_parser = add_command("query", _query, needs_lake=False)
    query_parser.add_argument(
        "name",
        choices=sorted(get_query_registry()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    for sub in (query_parser, add_command("status", _status)):
        sub.add_argument("--rows", type=int, default=50, help="how many rows to show")
    return parser
