"""Turn timesheet PDFs into flat files, a ledger and hour reports."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from sheetmill import commands
from sheetmill.session import build_session
from sheetmill.sources.scratch import scratch_scope

_LISTING_HELP = "a folder of files, or a table of them whose path ends in .parquet"

_OPTIONS = {
    "uploads": {"help": f"the uploaded PDFs: {_LISTING_HELP}"},
    "parsed": {"help": "a Parquet table of documents that a layout parser has read"},
    "flat-files": {
        "help": f"exports or single-record JSON, XML and CSV files: {_LISTING_HELP}"
    },
    "lines": {"help": "a Parquet table of raw day lines"},
    "rules": {"help": "a Parquet table of quality rules"},
    "mapping": {
        "help": "a Parquet table of each field's silver column, in place of learning one"
    },
    "entries": {"help": "a Parquet table of ledger entries"},
    "data": {"help": "a folder with the input tables, each as <name>.parquet"},
    "output": {"help": "the folder for flat files"},
    "warehouse": {"help": "the folder for tables and stream checkpoints"},
    "model": {"help": "the folder of a saved model"},
    "name": {
        "help": "the query",
        "choices": sorted(commands.QUERIES),
        "metavar": "NAME",
    },
    "day": {"help": "any day of the week, as yyyy-mm-dd", "type": date.fromisoformat},
    "cutoff": {
        "help": "learn from sheets that start before this day",
        "type": date.fromisoformat,
    },
    "ledger-table": {
        "help": "a catalog table to use in place of the warehouse's ledger"
    },
    "run-time": {"help": "an ISO time in place of now", "type": datetime.fromisoformat},
    "interval": {"help": "keep running, with a batch every so often, e.g. '5 minutes'"},
    "save-to": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
}

# Command name -> (handler, option spec). "[a]" is optional and "a|b" requires exactly one.
_COMMANDS = {
    "parse": (commands.parse, "uploads warehouse"),
    "pivot": (commands.pivot, "uploads|parsed warehouse"),
    "convert": (
        commands.convert,
        "uploads|parsed output warehouse [ledger-table] [run-time]",
    ),
    "resume": (
        commands.resume,
        "uploads|parsed output warehouse [ledger-table] [run-time]",
    ),
    "reconvert": (commands.reconvert, "uploads|parsed output warehouse [run-time]"),
    "export-files": (
        commands.export_files,
        "uploads|parsed output warehouse [ledger-table] [run-time]",
    ),
    "reconcile": (
        commands.reconcile,
        "uploads flat-files warehouse [ledger-table] [run-time]",
    ),
    "report": (commands.report, "warehouse [ledger-table]"),
    "run": (commands.run_all, "uploads|parsed output warehouse [run-time]"),
    "load-files": (commands.load_files, "flat-files warehouse [run-time]"),
    "enforce": (commands.enforce, "lines rules warehouse"),
    "refresh": (commands.refresh, "lines|uploads|parsed warehouse"),
    "map-labels": (commands.map_labels, "parsed warehouse [mapping]"),
    "merge": (commands.merge, "lines|uploads|parsed warehouse"),
    "compact": (commands.compact, "warehouse"),
    "week": (commands.week, "warehouse day [save-to]"),
    "train": (commands.train, "warehouse cutoff"),
    "score": (commands.score, "warehouse model [save-to]"),
    "watch-documents": (
        commands.watch_documents,
        "uploads|parsed output warehouse [interval]",
    ),
    "watch-files": (commands.watch_files, "flat-files warehouse [interval]"),
    "watch-lines": (commands.watch_lines, "lines|uploads|parsed warehouse [interval]"),
    "watch-ledger": (commands.watch_ledger, "entries warehouse [interval]"),
    "watch-latency": (commands.watch_latency, "uploads entries warehouse [interval]"),
    "query": (commands.query, "name data [save-to]"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="sheetmill", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies one"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="the parts per month of a new warehouse; by default, by size",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, usage) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for token in usage.split():
            if "|" in token:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for option in token.split("|"):
                    exclusive_group.add_argument(f"--{option}", **_OPTIONS[option])
            else:
                option = token.strip("[]")
                subparser.add_argument(
                    f"--{option}", required=option == token, **_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sheetmill").setLevel(logging.INFO)
    job = commands.Job(spark or build_session(options.master), options)
    with scratch_scope():
        return options.function(job) or 0
