"""Command-line interface. No master is set, so commands run both locally and under spark-submit."""

import argparse
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from namesift.ingest.daily_scores import apply_daily_load
from namesift.ingest.name_counts import merge_name_counts
from namesift.ingest.packets import PACKETS, ingest_captures
from namesift.ingest.validation import validate_packets
from namesift.operators.evidence import export_top_suffixes
from namesift.operators.ranking import RANKING_LENGTH
from namesift.plans.catalogue import list_jobs
from namesift.report import report_on_captures, report_on_packets, report_on_table
from namesift.shared_path import fail_if_exists
from namesift.sources.captures import DamagedCaptureError
from namesift.sources.store import Store
from namesift.sources.tables import TABLE_SCHEMAS, read_with_schema
from namesift.streaming.alerts import BlocklistHits, NameBurstAlerts, NewDomains
from namesift.streaming.capture_report import CaptureReport
from namesift.streaming.entropy import HourlySuffixEntropy, RunningSuffixEntropy
from namesift.streaming.job import StreamJob
from namesift.streaming.packets import PacketDeduplication, UnansweredQueries
from namesift.streaming.sessions import ClientSessions

_STREAMING_JOBS = {
    "running-entropy": RunningSuffixEntropy,
    "hourly-entropy": HourlySuffixEntropy,
    "deduplicate": PacketDeduplication,
    "unanswered": UnansweredQueries,
    "new-domains": NewDomains,
    "bursts": NameBurstAlerts,
    "blocklist": BlocklistHits,
    "sessions": ClientSessions,
}

_HELP = {
    "captures": "a capture file, a folder of them, a pattern, or a comma-separated list of these",
    "folder": "the folder that receives capture files",
    "feed": "the folder that receives Parquet files of packets",
    "table": "a Parquet table of decoded packets",
    "store": "the folder in which the job keeps its tables from run to run",
    "level": "the number of labels in a suffix: 1 for com, 2 for example.com",
    "day": "the date on which the packets arrived, as YYYY-MM-DD",
    "output": "a folder that does not exist yet",
    "data_dir": "the folder with the Parquet tables",
    "job": "one of those that the jobs command lists",
    "stream": f"one of {', '.join(_STREAMING_JOBS)}",
}

_TIMESTAMPED_NAME_SCHEMA = {"ts": "timestamp", "dns_qname": "string"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status. Invalid arguments exit with a usage message."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(args)
    except (OSError, ValueError, PySparkException) as error:
        # Spark wraps task errors in a long stack trace, so extract the relevant message.
        corruption_match = re.search(
            rf"{DamagedCaptureError.__name__}: (.*)", str(error)
        )
        print(
            f"namesift: {corruption_match[1] if corruption_match else error}",
            file=sys.stderr,
        )
        return 1
    return 0


def _report(args: argparse.Namespace) -> None:
    """Print the entropy report of capture files, and save its ranking."""
    options = {
        "length": args.top,
        "strict": args.strict,
        "skip_copies": args.skip_copies,
    }
    report_on_captures(
        _get_spark_session(), args.captures, args.output, args.level, **options
    )


def _report_table(args: argparse.Namespace) -> None:
    """Print the entropy report of a packet table, and save its ranking."""
    report_on_table(
        _get_spark_session(), args.table, args.output, args.level, length=args.top
    )


def _report_store(args: argparse.Namespace) -> None:
    """Print the entropy report of the packets that ingest has stored, and save its ranking."""
    store = Store(_get_spark_session(), args.store)
    if not store.parts(PACKETS):
        raise FileNotFoundError(f"no packets have been ingested into {args.store}")
    report_on_packets(store.read(PACKETS), args.output, args.level, length=args.top)


def _export(args: argparse.Namespace) -> None:
    """Write the packets of the highest-entropy suffixes to new capture files."""
    export_top_suffixes(
        _get_spark_session(), args.captures, args.output, args.level, args.top
    )


def _ingest(args: argparse.Namespace) -> None:
    """Decode a folder's new captures into a stored packet table."""
    print(
        f"loaded {ingest_captures(_get_spark_session(), args.folder, args.store)} new files"
    )


def _validate(args: argparse.Namespace) -> None:
    """Split a packet table into clean and quarantined rows."""
    outcomes = validate_packets(_get_spark_session(), args.table, args.output)
    for outcome, packet_count in sorted(
        outcomes.groupBy("outcome").sum("packets").collect()
    ):
        print(f"{outcome}: {packet_count}")


def _merge_names(args: argparse.Namespace) -> None:
    """Merge one day's arrivals into the stored name frequencies."""
    packets = read_with_schema(
        _get_spark_session(), args.table, _TIMESTAMPED_NAME_SCHEMA
    )
    print(
        "merged"
        if merge_name_counts(packets, args.store, args.day)
        else "merged before"
    )


def _daily_scores(args: argparse.Namespace) -> None:
    """Bring the stored daily suffix scores up to date with one day's arrivals."""
    packets = read_with_schema(
        _get_spark_session(), args.table, _TIMESTAMPED_NAME_SCHEMA
    )
    print(
        "applied"
        if apply_daily_load(packets, args.store, args.day)
        else "applied before"
    )


def _watch(args: argparse.Namespace) -> None:
    """Keep the entropy report current while captures land in a folder."""
    _run_stream(
        CaptureReport(_get_spark_session(), args.folder, args.store, args.level), args
    )


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on a feed of packets."""
    spark = _get_spark_session()
    job_class = _STREAMING_JOBS[args.stream]
    extra_args = []
    if job_class is BlocklistHits:
        if args.lists is None:
            raise ValueError(f"{args.stream} needs --lists")
        extra_args.append(
            read_with_schema(spark, args.lists, TABLE_SCHEMAS["domain_lists"])
        )
    _run_stream(job_class(spark, args.feed, args.store, *extra_args), args)


def _run_stream(job: StreamJob, args: argparse.Namespace) -> None:
    if args.once:
        job.catch_up()
    else:
        job.run(processingTime=args.every)


def _run(args: argparse.Namespace) -> None:
    """Run a ready-made job, and save its result as Parquet."""
    spark = _get_spark_session()
    fail_if_exists(spark, args.output)
    list_jobs()[args.job](spark, args.data_dir).write.parquet(args.output)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in list_jobs().items():
        print(f"{name}: {job.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "namesift", description="Entropy analytics for DNS traffic."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_options = {
        "level": {"type": _count},
        "day": {"type": date.fromisoformat},
        "job": {"choices": list_jobs()},
        "stream": {"choices": _STREAMING_JOBS},
    }

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg in arg_names:
            subparser.add_argument(
                arg, metavar=arg, help=_HELP[arg], **arg_options.get(arg, {})
            )
        return subparser

    report_parser = add_command("report", _report, "captures", "level", "output")
    report_parser.add_argument(
        "--strict", action="store_true", help="fail on a damaged capture"
    )
    report_parser.add_argument(
        "--skip-copies", action="store_true", help="count equal captures once"
    )
    for ranking_parser in (
        report_parser,
        add_command("report-table", _report_table, "table", "level", "output"),
        add_command("report-store", _report_store, "store", "level", "output"),
        add_command("export", _export, "captures", "level", "output"),
    ):
        ranking_parser.add_argument(
            "--top", type=_count, default=RANKING_LENGTH, help="suffixes to rank"
        )
    add_command("ingest", _ingest, "folder", "store")
    add_command("validate", _validate, "table", "output")
    add_command("merge-names", _merge_names, "table", "day", "store")
    add_command("daily-scores", _daily_scores, "table", "day", "store")
    stream_parser = add_command("stream", _stream, "stream", "feed", "store")
    stream_parser.add_argument(
        "--lists", help="the Parquet table of allow and block lists"
    )
    for job_parser in (
        stream_parser,
        add_command("watch", _watch, "folder", "level", "store"),
    ):
        job_parser.add_argument(
            "--every", default="5 minutes", help="time between batches"
        )
        job_parser.add_argument(
            "--once", action="store_true", help="catch up, then stop"
        )
    add_command("run", _run, "job", "data_dir", "output")
    add_command("jobs", _list_jobs)
    return parser


def _count(text: str) -> int:
    if not (text.isascii() and text.isdigit()):
        raise argparse.ArgumentTypeError(f"{text!r} is not a non-negative integer")
    return int(text)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("namesift").getOrCreate()
