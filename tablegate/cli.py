"""Command-line interface. Exits with 0 on success, 1 on rejection and 2 on error."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc, signature
from pathlib import Path

from tablegate.commands import SCENARIOS, Commands
from tablegate.errors import ExitCode, TablegateError
from tablegate.session import get_session
from tablegate.settings import Settings
from tablegate.sources.csv_writer import RECORDS_PER_FILE
from tablegate.sources.store import Store

log = logging.getLogger(__name__)

COMMANDS = (
    Commands.validate,
    Commands.ingest,
    Commands.drift,
    Commands.curate,
    Commands.export,
    Commands.profile,
    Commands.digest,
    Commands.train,
    Commands.register,
    Commands.compare,
    Commands.promote,
    Commands.models,
    Commands.score,
    Commands.decide,
    Commands.run,
    Commands.watch,
    Commands.compact,
    Commands.generate,
)

# Maps each command parameter name to its argparse name or flag, and options.
ARGUMENTS = {
    "source": ("source", {"help": "the file or folder to read"}),
    "files": ("files", {"nargs": "?", "help": "a CSV file, or a folder of them"}),
    "reports": (
        "--reports",
        {"help": "the folder for the reports; default: in the workspace"},
    ),
    "records_per_file": (
        "--records-per-file",
        {"type": int, "default": RECORDS_PER_FILE},
    ),
    "rows": ("--rows", {"help": "Parquet folder of the deliveries' rows"}),
    "baseline": (
        "--baseline",
        {"required": True, "help": "the baseline, as Parquet or CSV"},
    ),
    "holdout": (
        "--holdout",
        {"required": True, "help": "the fixed test set, as Parquet or CSV"},
    ),
    "force": (
        "--force",
        {"action": "store_true", "help": "retrain even without drift"},
    ),
    "version": (
        "--version",
        {"type": int, "help": "a version of the model; default: the latest"},
    ),
    "every": (
        "--every",
        {"help": "keep running and look this often, such as '5 minutes'"},
    ),
    "table": ("table", {"help": "the name of a table in the workspace"}),
    "scenario": ("scenario", {"choices": SCENARIOS}),
    "size": ("--size", {"type": int, "default": 1000, "help": "the number of rows"}),
    "seed": ("--seed", {"type": int, "default": 42}),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tablegate", description=__doc__)
    parser.add_argument(
        "--workspace", required=True, help="the folder that holds all outputs"
    )
    parser.add_argument(
        "--settings", type=Path, help="a JSON file that overrides the defaults"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        doc = getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        for parameter in list(signature(command).parameters)[1:]:
            flag, options = ARGUMENTS[parameter]
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    command, workspace, settings_path = map(
        args.pop, ["command", "workspace", "settings"]
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablegate").setLevel(logging.INFO)
    try:
        settings = Settings.from_overrides(
            json.loads(settings_path.read_text()) if settings_path else {}
        )
        return command(Commands(Store(get_session(), workspace), settings), **args)
    except TablegateError as error:
        log.error("%s", error)
    except Exception:
        # An uncaught exception would exit with 1, which a scheduler would treat as a rejection.
        log.exception("the job failed")
    return ExitCode.ERROR
