"""Command-line interface: `python -m wattledger <job> --source RAW [--warehouse OUT] [options]`.

Each job is a subcommand and accepts the options below that match its function's parameters.
"""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wattledger.catalog import all_jobs
from wattledger.errors import DataCheckError
from wattledger.jobs import Job, Source
from wattledger.operators.imputation import ImputerSetting
from wattledger.operators.low_rank import LOW_RANK_METHODS
from wattledger.operators.periods import FREQUENCIES, Period
from wattledger.plans.reporting.build import BuildSettings
from wattledger.plans.reporting.views import ALL_VIEWS, Analysis
from wattledger.scratch import scratch_scope
from wattledger.session import build_session
from wattledger.streaming.batches import Inbox

_BOOLEAN_FLAG = {"action": argparse.BooleanOptionalAction}
OPTIONS = {
    "settings": {
        "metavar": "FILE",
        "help": "TOML file that chooses datasets, years and states",
    },
    "revision": {"help": "any new text rebuilds tables that are already finished"},
    "years": {"type": int, "nargs": "+", "help": "the report years to load"},
    "states": {"nargs": "+", "help": "the states to load"},
    "plants": {"type": int, "nargs": "+", "help": "the plants to read"},
    "buckets": {
        "type": int,
        "help": "the number of parts in which a streamed table is kept",
    },
    "resampled": {
        "choices": ["monthly", "annual"],
        "help": "also test such sums of fuel against their rows",
    },
    "year": {"type": int, "help": "the report year to read"},
    "fuel_type": {"help": "read the plants that run on this fuel"},
    "folder": {"help": "read loose files from this folder in place of source_files"},
    "encodings": {
        "type": lambda pair: pair.rsplit("=", 1),
        "nargs": "+",
        "metavar": "PATTERN=ENCODING",
        "help": "the archive members that are not in Latin-1",
    },
    "inbox": {"type": Inbox, "help": "the folder in which deliveries arrive"},
    "threshold": {"type": float, "help": "the least similarity of a match"},
    "floor": {"type": float, "help": "fail if a correlation is lower"},
    "margin": {
        "type": float,
        "help": "the share by which a row count may differ from the expected one",
    },
    "undo": {"nargs": "+", "help": "flags to lift after screening"},
    "exclude_states": {"nargs": "+", "help": "states to leave out of copied years"},
    "remove_authorities": {
        "type": int,
        "nargs": "+",
        "help": "authorities whose members move to their parent",
    },
    "strict": {
        **_BOOLEAN_FLAG,
        "help": "end in failure if the job's check finds a problem",
    },
    "replace": {**_BOOLEAN_FLAG, "help": "replace existing output"},
    "consolidate": {
        **_BOOLEAN_FLAG,
        "help": "also write one copy ordered by year and state",
    },
    "allocated": {
        **_BOOLEAN_FLAG,
        "help": "use generation allocated from plant totals",
    },
    "all_generators": {**_BOOLEAN_FLAG, "help": "keep generators that have no results"},
    "distinct": {
        **_BOOLEAN_FLAG,
        "help": "leave out duplicate parts and duplicate ownership",
    },
    "limit_by_state": {
        **_BOOLEAN_FLAG,
        "help": "limit an authority to the states of its links",
    },
    "divide_shared": {
        **_BOOLEAN_FLAG,
        "help": "divide shared counties evenly among their respondents",
    },
}
IMPUTER_OPTIONS = {
    "method": {"choices": list(LOW_RANK_METHODS), "help": "the low-rank model"},
    "lags": {
        "type": int,
        "nargs": "+",
        "help": "the earlier hours to which each hour is tied",
    },
    "cycle_hours": {
        "type": int,
        "help": "the length of the cycles that the series share",
    },
    "blocks": {"type": int, "help": "the number of parts in which a year is fitted"},
}
# These commands are pipeline quality gates, so they fail on violations unless --no-strict is passed.
STRICT_BY_DEFAULT = ("check_foreign_keys",)
MAX_DISPLAY_ROWS = 30


def _add_period_arguments(parser: argparse.ArgumentParser, default: Period) -> None:
    parser.add_argument("--frequency", choices=FREQUENCIES, default=default.frequency)
    parser.add_argument(
        "--start", metavar="YYYY-MM-DD", default=None, help="the first date that counts"
    )
    parser.add_argument(
        "--end", metavar="YYYY-MM-DD", default=None, help="the last date that counts"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Spark jobs on energy filings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--source", required=True, help="the folder of raw tables"
        )
        subparser.add_argument(
            "--warehouse",
            required=name == "export_view",
            help="store results under this folder",
        )
        return subparser

    for name, job in all_jobs().items():
        subparser, parameters = (
            add_command(name, inspect.getdoc(job)),
            inspect.signature(job).parameters,
        )
        for option in filter(OPTIONS.__contains__, parameters):
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
        for option, option_kwargs in (
            IMPUTER_OPTIONS.items() if "setting" in parameters else ()
        ):
            subparser.add_argument(f"--{option.replace('_', '-')}", **option_kwargs)
        if "period" in parameters:
            _add_period_arguments(subparser, parameters["period"].default)
        if name in STRICT_BY_DEFAULT:
            subparser.set_defaults(strict=True)

    export_parser = add_command("export_view", "Write a reporting view as CSV.")
    export_parser.add_argument("view", choices=ALL_VIEWS)
    export_parser.add_argument("--allocated", **OPTIONS["allocated"])
    _add_period_arguments(export_parser, Period("raw"))
    return parser


def _run_job(spark: SparkSession, job: Job, source: Source, options: dict) -> None:
    if options.get("strict") and job.__name__.startswith("check_"):
        # Run in non-strict mode first, so all violations are reported and stored before the strict run raises.
        job(spark, source, **{**options, "strict": False}).show(
            MAX_DISPLAY_ROWS, truncate=60
        )
        job(spark, source, **{**options, "warehouse": None})
    else:
        job(spark, source, **options).show(MAX_DISPLAY_ROWS, truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success or 1 if a data check fails; exit with 2 on a usage error."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    source = options.pop("source")
    try:
        if "settings" in options:
            options["settings"] = BuildSettings.from_file(options["settings"])
        if imputer_kwargs := {
            name: options.pop(name) for name in IMPUTER_OPTIONS if name in options
        }:
            options["setting"] = ImputerSetting(**imputer_kwargs)
        if "frequency" in options:
            options["period"] = Period(
                options.pop("frequency"), options.pop("start"), options.pop("end")
            )
    except (OSError, ValueError) as error:
        parser.error(str(error))

    spark = build_session()
    try:
        with scratch_scope():
            if command == "export_view":
                view = options.pop("view")
                print(Analysis(spark, source, **options).export_csv(view))
            else:
                _run_job(spark, all_jobs()[command], Source(source), options)
    except (DataCheckError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
