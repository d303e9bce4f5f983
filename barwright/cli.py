"""Command-line interface for loads, table maintenance, reports, streaming jobs and built-in queries."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from inspect import getdoc, signature

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barwright import schemas
from barwright.functions.clock import to_instant
from barwright.operators.resample import THREE_HOURS, Rollup
from barwright.operators.vwap import get_volume_sources
from barwright.plans.journal import LoadJournal
from barwright.plans.loads import IncompleteLoadError
from barwright.queries import all_queries
from barwright.session import build_session
from barwright.sources.dataset import Dataset
from barwright.store import BarStore
from barwright.streaming import events, views
from barwright.streaming.ingest import LandedIngest
from barwright.streaming.job import read_file_stream

log = logging.getLogger(__name__)

# Streaming jobs whose only input is a folder of feed messages.
_STREAMING_JOBS = {
    "candles": views.LiveCandles,
    "vwap": views.LiveSessionVwap,
    "coverage": views.FeedCoverage,
    "moves": views.LiveLargestMoves,
    "activity": views.ActivityRuns,
    "alerts": events.QualityAlerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status. Any result is printed or written to ``--output``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    if args.command == "list":
        sys.stdout.writelines(
            f"{name}: {_get_docstring_summary(query_fn)}\n"
            for name, query_fn in sorted(all_queries().items())
        )
        return 0

    try:
        result_df = args.run(build_session(args.master, dict(args.conf)), args)
    except (ValueError, OSError, IncompleteLoadError) as error:
        sys.stderr.write(f"barwright: {error}\n")
        return 1
    except AnalysisException as error:
        sys.stderr.write(f"barwright: {str(error).splitlines()[0]}\n")
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=False)
    return 0


def load_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load historical index bars from the landing folder and derive three-hour bars."""
    loader = BarStore(spark, args.store).loader(args.landing, args.after_load)
    if args.journal:
        loader.resume_history(LoadJournal(spark, args.journal), args.symbol)
        loader.derive_three_hours(args.symbol)
    else:
        loader.load_history(args.symbol)


def load_futures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load minute bars for the front-month futures contracts."""
    BarStore(spark, args.store).loader(args.landing, args.after_load).load_futures(
        args.as_of, args.symbol
    )


def load_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load index history and futures, then report data coverage."""
    load_result = (
        BarStore(spark, args.store)
        .loader(args.landing, args.after_load)
        .load_everything(args.as_of)
    )
    load_result.raise_if_failed()
    return load_result.coverage


def load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV or JSON Lines bar files from the landing folder."""
    BarStore(spark, args.store).loader(args.landing).load_files(args.format)


def apply_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert recorded feed updates into the bars table and refresh VWAP for the affected sessions."""
    dataset = Dataset(spark, args.landing)
    stored_count = BarStore(spark, args.store).apply_updates(
        dataset.bar_updates, get_volume_sources(dataset.instruments)
    )
    log.info("Stored %d bars", stored_count)


def resample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resample stored bars to a coarser timeframe and store the result."""
    derived_count = BarStore(spark, args.store).resample(
        Rollup(args.source, args.target, args.width), args.symbol
    )
    log.info("Derived %d %s bars", derived_count, args.target)


def backfill_vwap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill session VWAP and bands for the given pairs, or for all indices in a landing folder."""
    if bool(args.pair) == bool(args.instruments_in):
        raise ValueError("Give either --pair or --instruments-in")
    volume_sources = dict(args.pair) or get_volume_sources(
        Dataset(spark, args.instruments_in).instruments
    )
    BarStore(spark, args.store).backfill_vwap(volume_sources)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite partitions whose bars are all past the age threshold, compressed and clustered by series."""
    BarStore(spark, args.store).compact(args.age_days, args.as_of)


def overview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report coverage, the latest hourly bars and the hourly bars with the largest range."""
    return (
        BarStore(spark, args.store)
        .market_overview(args.symbol, args.as_of)
        .orderBy("symbol", "section", "row_no")
    )


def quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check two years of daily bars for missing values, invalid prices and extreme moves."""
    report = BarStore(spark, args.store).quality_report(args.symbol, as_of=args.as_of)
    if args.work_dir:
        log.info("Details are in %s", report.save_details(args.work_dir))
    return report.summary.orderBy("symbol")


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the ohlc and vwap tables."""
    return BarStore(spark, args.store).sql(args.statement, dict(args.param))


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on new Parquet files in a folder, resuming from its checkpoint."""
    if args.job == "ingest":
        job = LandedIngest(spark, args.job_folder)
    elif args.job != "basis":
        job = _STREAMING_JOBS[args.job](spark, args.job_folder)
    elif args.instruments_in:
        volume_sources = get_volume_sources(
            Dataset(spark, args.instruments_in).instruments
        )
        job = events.IndexFuturePairs(
            spark,
            args.job_folder,
            volume_sources,
            disorder_seconds=args.disorder_seconds,
        )
    else:
        raise ValueError("The basis job needs --instruments-in")

    stream_df = read_file_stream(
        spark,
        args.inbox,
        schemas.LANDED_BARS if args.job == "ingest" else schemas.BAR_UPDATES,
    )
    if args.every:
        job.run(stream_df, processingTime=args.every)
    else:
        job.catch_up(stream_df)
    return job.result()


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query against a folder of input tables."""
    query_fn = all_queries().get(args.name)
    if query_fn is None:
        raise ValueError(
            f"There is no query {args.name!r}; 'barwright list' names them all"
        )
    options = {
        name: value
        for name in ("as_of", "work_dir")
        if (value := getattr(args, name)) is not None
    }
    if unsupported_options := sorted(
        options.keys() - signature(query_fn).parameters.keys()
    ):
        raise ValueError(
            f"The query {args.name} takes no {' or '.join(unsupported_options)}"
        )
    return query_fn(spark, args.landing, **options)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_KEY_VALUE_OPTIONS = {
    "type": _assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_ARGUMENTS = {
    "store": {"help": "folder of the ohlc and vwap tables"},
    "landing": {"help": "folder of input tables, each named <table>.parquet"},
    "statement": {"help": "the query, with :name markers for its parameters"},
    "name": {"help": "a name from 'barwright list'"},
    "job": {"choices": ["ingest", "basis", *_STREAMING_JOBS]},
    "inbox": {"help": "folder in which the input files appear"},
    "job_folder": {"help": "folder for the job's checkpoint and tables"},
    "--master": {"help": "Spark master URL, unless spark-submit sets it"},
    "--conf": {**_KEY_VALUE_OPTIONS, "help": "a Spark setting; may be repeated"},
    "--output": {"help": "write the whole result to this new Parquet folder"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print without --output (default: 50)",
    },
    "--symbol": {"action": "append", "help": "only this symbol; may be repeated"},
    "--as-of": {
        "type": to_instant,
        "help": "the present moment, as an ISO date or time",
    },
    "--after-load": {
        "type": int,
        "metavar": "LOAD_ID",
        "help": "skip this load and all earlier ones",
    },
    "--journal": {
        "help": "commit timeframe by timeframe, and resume from the record in this folder"
    },
    "--format": {"choices": ["csv", "json"], "required": True},
    "--source": {
        "default": THREE_HOURS.source,
        "help": "timeframe to read (default: %(default)s)",
    },
    "--target": {
        "default": THREE_HOURS.target,
        "help": "label of the new bars (default: %(default)s)",
    },
    "--width": {
        "default": THREE_HOURS.width,
        "help": "length of the new bars (default: %(default)s)",
    },
    "--pair": {
        **_KEY_VALUE_OPTIONS,
        "metavar": "SYMBOL=VOLUME_SYMBOL",
        "help": "may be repeated",
    },
    "--instruments-in": {
        "metavar": "FOLDER",
        "help": "folder that holds instruments.parquet",
    },
    "--age-days": {
        "type": float,
        "default": 7,
        "help": "age from which a bar counts as aged (default: 7)",
    },
    "--param": {
        **_KEY_VALUE_OPTIONS,
        "help": "the text bound to a :name marker; may be repeated",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running with a batch this often, such as '5 minutes'",
    },
    "--disorder-seconds": {
        "type": int,
        "default": 60,
        "help": "how late a message may come and still pair in basis",
    },
    "--work-dir": {
        "help": "folder for the tables, models and side outputs that are written"
    },
}
_COMMON_ARGUMENTS = ("--master", "--conf")
_RESULT_ARGUMENTS = ("--output", "--rows")
_COMMANDS = {
    load_history: ("store", "landing", "--after-load", "--symbol", "--journal"),
    load_futures: ("store", "landing", "--after-load", "--symbol", "--as-of"),
    load_all: ("store", "landing", "--after-load", "--as-of", *_RESULT_ARGUMENTS),
    load_files: ("store", "landing", "--format"),
    apply_updates: ("store", "landing"),
    resample: ("store", "--source", "--target", "--width", "--symbol"),
    backfill_vwap: ("store", "--pair", "--instruments-in"),
    compact: ("store", "--age-days", "--as-of"),
    overview: ("store", "--symbol", "--as-of", *_RESULT_ARGUMENTS),
    quality: ("store", "--symbol", "--as-of", "--work-dir", *_RESULT_ARGUMENTS),
    sql: ("store", "statement", "--param", *_RESULT_ARGUMENTS),
    stream: (
        "job",
        "inbox",
        "job_folder",
        "--every",
        "--instruments-in",
        "--disorder-seconds",
        *_RESULT_ARGUMENTS,
    ),
    query: ("name", "landing", "--as-of", "--work-dir", *_RESULT_ARGUMENTS),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Subcommands take their name and help text from their handler function."""
    parser = argparse.ArgumentParser(
        prog="barwright",
        description="Load, store, check and analyse market price bars.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, argument_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for name in (*argument_names, *_COMMON_ARGUMENTS):
            subparser.add_argument(name, **_ARGUMENTS[name])
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return getdoc(function).splitlines()[0]
