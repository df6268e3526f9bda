"""The arguments of the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable
from dataclasses import fields

from shelfrank import commands
from shelfrank.jobs.stages import STAGES
from shelfrank.plans.catalog import all_queries
from shelfrank.schemas import SHARD_COLUMNS
from shelfrank.session import build_session
from shelfrank.settings import MIN_REVIEWS, ListSettings, ModelSettings

FOLDER_HELP = {
    "landing": "folder with reviews_*.csv and product_info.csv",
    "stage": "the stage/ folder of a run",
    "model": "folder with customer_factors.parquet and product_factors.parquet",
    "delivery": "the stage/ folder into which a new delivery was ingested",
    "inbox": "folder in which Parquet files of raw review records appear",
    "store": "folder of the tables that the command keeps current",
    "output": "folder for the results",
}
DEFAULT_HELP = "default: %(default)s"


def build_parser() -> argparse.ArgumentParser:
    """A parser whose result holds the chosen `command` together with its arguments."""
    parser = argparse.ArgumentParser(prog="shelfrank")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    choices = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *folders: str, settings=()) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(command)
        own = choices.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        own.set_defaults(command=command)
        for folder in folders:
            own.add_argument(folder, help=FOLDER_HELP[folder])
        for field in (field for group in settings for field in fields(group)):
            option = f"--{_to_kebab_case(field.name)}"
            own.add_argument(
                option, type=field.type, default=field.default, help=DEFAULT_HELP
            )
        if command.__name__.startswith("watch"):
            own.add_argument(
                "--every", help="such as '5 minutes'; default: catch up and stop"
            )
        if command in (commands.run, commands.watch_shards):
            own.add_argument(
                "--header", default=",".join(SHARD_COLUMNS), help="a shard's header"
            )
        return own

    run = add(commands.run, "landing", "output", settings=[ModelSettings, ListSettings])
    run.add_argument("--min-reviews", type=int, default=MIN_REVIEWS, help=DEFAULT_HELP)
    run.add_argument(
        "--only", choices=STAGES, help="run just this stage, even if it is finished"
    )
    run.add_argument(
        "--by-name", action="store_true", help="take any header with the columns"
    )
    add(commands.load_reviews, "landing", "stage")
    add(commands.publish, "stage", "model", "output", settings=[ListSettings])
    add(commands.fold_in, "stage", "delivery", "model", "output")
    refresh = add(commands.refresh, "stage", "model", "output")
    refresh.add_argument(
        "--iterations", type=int, default=ModelSettings.iterations, help=DEFAULT_HELP
    )
    add(commands.cold_start, "stage", "model", "output")
    add(commands.export_model, "stage", "model", "output")
    add(commands.merge, "delivery", "store")
    add(commands.snapshot, "store", "output")
    add(commands.watch_shards, "landing", "store")
    add(commands.watch_reviews, "inbox", "store")
    add(commands.watch_leaders, "inbox", "store")
    add(
        commands.watch_lists,
        "inbox",
        "store",
        "stage",
        "model",
        settings=[ListSettings],
    )
    add(commands.watch_model, "inbox", "store", "stage", "model")

    query = add(commands.query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of those below"
    )
    query.add_argument(
        "tables", help="folder with the Parquet tables that the query reads"
    )
    query.add_argument(
        "--output", help="new folder for the result as Parquet; default: show it"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {_get_docstring_summary(one)}" for name, one in all_queries().items()
    )
    return parser


def main(argv: list[str] | None = None) -> None:
    """Run the command that the arguments name."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfrank").setLevel(logging.INFO)
    given = build_parser().parse_args(argv)
    given.command(
        build_session(dict(setting.split("=", 1) for setting in given.conf)), given
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
