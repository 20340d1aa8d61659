"""Run any job from the command line: ``python -m tickloom JOB DATA_DIR [options]``.

Options come from the job function's keyword parameters in ``tickloom.plans``; ``scope`` expands to one option per field.
"""

import argparse
import datetime as dt
import inspect
from collections.abc import Sequence

from tickloom.plans.catalog import JOBS
from tickloom.schemas import FEEDS
from tickloom.session import get_session
from tickloom.sources.scope import FULL_SCOPE, Scope, SeriesSlice


def _parse_epoch_ms(text: str) -> int:
    """Parse an integer or ISO timestamp as epoch milliseconds, assuming UTC if no time zone is given."""
    if text.isdigit():
        return int(text)
    parsed_time = dt.datetime.fromisoformat(text)
    return round(
        parsed_time.replace(tzinfo=parsed_time.tzinfo or dt.UTC).timestamp() * 1_000
    )


def _parse_slice(text: str) -> SeriesSlice:
    *series_key, kind, start, end = text.split(",")
    parse_bound = _parse_epoch_ms if kind == "time" else int
    return SeriesSlice(*series_key, kind, parse_bound(start), parse_bound(end))


_OPTIONS = {
    "days": {
        "type": int,
        "help": "use only each series' most recent DAYS days; 0 means all",
    },
    "output": {"required": True, "help": "the folder that the job writes to"},
    "model": {
        "required": True,
        "help": "the folder of the saved model, which is fitted first if there is none",
    },
    "progress": {"help": "the folder in which a stream keeps its progress and state"},
    "state": {
        "help": "the output of compact_live_state, from which a first start goes on"
    },
    "live": {
        "action": "store_true",
        "help": "keep following the input instead of stopping once caught up",
    },
    "batch_files": {
        "type": int,
        "help": "the most input files that one micro-batch takes",
    },
    "venues": {"nargs": "+", "help": "use only these venues"},
    "symbols": {"nargs": "+", "help": "use only these symbols"},
    "account_ids": {"type": int, "nargs": "+", "help": "use only these accounts"},
    "bus": {"help": "the folder of the message bus"},
    "store": {"help": "the folder of the loader's tables"},
    "loaded": {"help": "the output of a stream_ingest that runs elsewhere"},
    "lake": {"help": "the folder of the daily lake"},
    "overwrite": {
        "action": "store_true",
        "help": "replace the days that the lake has already",
    },
    "date": {"type": dt.date.fromisoformat, "help": "the one UTC day to use"},
    "catch_up": {
        "action": argparse.BooleanOptionalAction,
        "help": "also export the earlier days that are missing",
    },
    "today": {"type": dt.date.fromisoformat, "help": "the present day"},
    "start_ms": {
        "type": _parse_epoch_ms,
        "help": "the earliest time, in epoch milliseconds or ISO format",
    },
    "end_ms": {
        "type": _parse_epoch_ms,
        "help": "the latest time, in epoch milliseconds or ISO format",
    },
    "gap_ms": {"type": int, "help": "the least time between two samples"},
    "max_length": {"type": int, "help": "how many messages each key retains"},
    "table": {"choices": FEEDS, "help": "the feed to read"},
    "columns": {"nargs": "+", "help": "the columns to read"},
    "slices": {
        "type": _parse_slice,
        "nargs": "+",
        "required": True,
        "help": "VENUE,SYMBOL,MARKET,time|id,START,END",
    },
}

# Report tables that each job writes to its output directory, displayed after the main result.
_REPORTS = {
    "journal_trade_report": ("exit_reasons", "latest_closes"),
    "volatility_classifier": ("label_balance", "metrics"),
    "stream_ingest": ("report",),
    "capture_to_lake": ("report",),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market-data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job_name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            job_name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        defaults = {
            param.name: param.default
            for param in list(inspect.signature(job).parameters.values())[2:]
        }
        if "scope" in defaults:
            subparser.set_defaults(scope=defaults.pop("scope"))
            defaults |= vars(FULL_SCOPE)
        for option, default in defaults.items():
            subparser.add_argument(
                "--" + option.replace("_", "-"), default=default, **_OPTIONS[option]
            )
        subparser.add_argument(
            "--save", help="write the whole result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows of each table to print"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv`` and save or print its result."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    if "scope" in options:
        options["scope"] = Scope(
            **{field: options.pop(field) for field in vars(FULL_SCOPE)}
        )

    spark = get_session()
    result = JOBS[job_name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)
    for report in _REPORTS.get(job_name, ()):
        print(report)
        spark.read.parquet(f"{options['output']}/{report}").show(
            num_rows, truncate=False
        )
