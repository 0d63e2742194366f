"""Run one job of the achievement pipeline.

Every public library function whose first parameters are ``(spark, data_dir)`` is a command, and its
remaining parameters are that command's options. A few additional commands need only a warehouse.
"""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from trophylake.plans.catalog import LOADED_CATALOG
from trophylake.plans.compaction import compact_by_week
from trophylake.plans.crawling import PAGE_PAUSE_SECONDS, crawl_catalog
from trophylake.plans.fetching import Pace, fetch_responses
from trophylake.plans.gold import build_gold
from trophylake.session import get_or_create_session
from trophylake.settings import SilverRule
from trophylake.sources.response_files import load_response_files
from trophylake.sources.services import HttpService
from trophylake.sources.warehouse import Warehouse
from trophylake.streaming.feed import Cadence
from trophylake.tables import (
    BRONZE_ACHIEVEMENTS,
    BRONZE_CATALOG,
    BRONZE_PLAYER_COUNTS,
    RESPONSES_BY_ENDPOINT,
)

API_KEYS_ENV_VAR = "TROPHYLAKE_API_KEYS"

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("plans", "reports", "streaming", "models")
_BRONZE_TABLES = {
    table.name: table
    for table in (LOADED_CATALOG, BRONZE_PLAYER_COUNTS, BRONZE_ACHIEVEMENTS)
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# Config parameters that are built from one CLI option per field.
_OPTION_GROUPS = {"rule": SilverRule, "cadence": Cadence, "pace": Pace}

_OPTIONS = {
    "achievements_url": {
        "help": "URL template of the achievement service, which may name {appid} and {key}"
    },
    "answered_since": {
        "type": _instant,
        "help": "ask again for games last answered before this UTC time",
    },
    "batches": {"type": int, "help": "number of batches in which the input is taken"},
    "budget": {"type": int, "help": "calls that a day allows"},
    "calls_per_wave": {
        "type": int,
        "help": "calls of each credential after which answers are landed",
    },
    "crawl_ids": {
        "type": int,
        "nargs": "+",
        "help": "crawls to start or to go on with",
    },
    "cutoffs": {
        "type": _instant,
        "nargs": "*",
        "help": "first load what had landed before each of these UTC times",
    },
    "daily_limit": {
        "type": int,
        "help": "calls that a credential may make in 24 hours",
    },
    "endpoint": {
        "choices": list(RESPONSES_BY_ENDPOINT),
        "help": "also add new calls to this service's responses",
    },
    "every": {
        "help": "keep running and look for new files at this interval, such as '1 minute'"
    },
    "file_format": {"help": "file format of the warehouse's tables"},
    "folder": {"help": "folder with one subfolder of JSON lines per day"},
    "load_starts": {
        "type": _instant,
        "nargs": "*",
        "help": "UTC times at which the second and later loads begin",
    },
    "max_files_per_batch": {"type": int, "help": "most files that a batch takes"},
    "min_achievements": {
        "type": int,
        "help": "a game needs at least this many achievements",
    },
    "min_calls": {"type": int, "help": "shortest run of failed calls to report"},
    "min_players": {"type": int, "help": "a row needs a player count above this"},
    "min_similarity": {"type": float, "help": "lowest share of common names to report"},
    "once_per_game": {
        "action": "store_true",
        "help": "look up each game once, however many rows it has",
    },
    "pause_seconds": {"type": float, "help": "wait of each worker after each call"},
    "players_url": {
        "help": "URL template of the player count service, which may name {appid} and {key}"
    },
    "reserve": {
        "type": int,
        "help": "calls of each credential's limit to leave unspent",
    },
    "retention_days": {"type": int, "help": "days for which superseded pulls stay"},
    "rows_per_file": {
        "type": int,
        "help": "most rows in a written file, 0 for no bound",
    },
    "schema_prefix": {"help": "text before each layer's name in the Spark catalog"},
    "seed": {"type": int, "help": "the same seed draws the same games"},
    "silver_table": {
        "help": "name of a registered table to read in place of the warehouse's silver"
    },
    "size": {"type": int, "help": "number of rows to list"},
    "table": {"choices": list(_BRONZE_TABLES), "help": "bronze table"},
    "to_format": {"help": "file format of the new warehouse"},
    "url": {"help": "URL template, which may name {crawl_id} and {page}"},
    "week": {
        "type": date.fromisoformat,
        "help": "redo only the week that starts on this Monday",
    },
    "workers": {"type": int, "help": "calls under way at once"},
}


def crawl(
    warehouse: Warehouse,
    url: str,
    crawl_ids: Sequence[int],
    workers: int = 1,
    pause_seconds: float = PAGE_PAUSE_SECONDS,
) -> DataFrame:
    """Ingest pages from the catalog service, resuming each crawl where it stopped."""
    crawls = warehouse.spark.createDataFrame(
        [(crawl_id,) for crawl_id in crawl_ids], "crawl_id bigint"
    )
    return crawl_catalog(
        warehouse,
        crawls,
        HttpService({"catalog": url}, timeout_seconds=60),
        workers,
        pause_seconds,
    )


def fetch(
    warehouse: Warehouse,
    players_url: str,
    achievements_url: str,
    pace: Pace,
    answered_since: datetime | None = None,
) -> DataFrame:
    """Run the pending API lookups for the warehouse's catalog and store the responses.

    Credentials are read from the comma-separated keys in TROPHYLAKE_API_KEYS. A key's position in
    that list is its ``caller_id``; the key itself is never stored.
    """
    api_keys = dict(enumerate(os.environ.get(API_KEYS_ENV_VAR, "").split(","), start=1))
    service = HttpService(
        {"players": players_url, "achievements": achievements_url}, api_keys
    )
    responses = fetch_responses(
        warehouse,
        warehouse.read(BRONZE_CATALOG),
        service,
        list(api_keys),
        pace,
        answered_since,
    )
    return responses.groupBy("endpoint", "http_status").count()


def compact(warehouse: Warehouse, table: str = BRONZE_ACHIEVEMENTS.name) -> DataFrame:
    """Compact a bronze table's small files into a few large files per week, leaving the data unchanged."""
    return compact_by_week(warehouse, _BRONZE_TABLES[table])


def jobs() -> dict[str, Job]:
    """Discover the jobs that read a data directory, keyed by name."""
    packages = [importlib.import_module(f"trophylake.{name}") for name in _JOB_PACKAGES]
    modules = [
        info.name
        for pkg in packages
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if function.__module__ == module
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trophylake", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in (
        crawl,
        fetch,
        load_response_files,
        compact,
        build_gold,
        *jobs().values(),
    ):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trophylake").setLevel(logging.INFO)

    job = options["job"]
    result = _call_with_options(
        job, {**options, "spark": get_or_create_session(f"trophylake {job.__name__}")}
    )
    if options["output"]:
        result.write.parquet(options["output"])
    else:
        result.show(truncate=40)


def _call_with_options(target: Callable, options: dict[str, object]):
    """Call a job, or construct one of its config objects, with the options that match its signature."""
    groups = (
        {**_OPTION_GROUPS, "warehouse": Warehouse}
        if options.get("root")
        else _OPTION_GROUPS
    )
    names = [
        name
        for name in inspect.signature(target).parameters
        if name in groups or name in options
    ]
    return target(
        **{
            name: (
                _call_with_options(groups[name], options)
                if name in groups
                else options[name]
            )
            for name in names
        }
    )


def _add_parameters(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        required = parameter.default is parameter.empty
        if name == "data_dir":
            parser.add_argument(
                name,
                help="folder of input tables, a warehouse, or 'catalog:' for registered ones",
            )
        elif name == "warehouse":
            help_text = "folder of the stored tables" + (
                "" if required else "; without it none is kept"
            )
            parser.add_argument(
                "--warehouse",
                dest="root",
                metavar="FOLDER",
                required=required,
                help=help_text,
            )
            _add_parameters(parser, Warehouse)
        elif name in _OPTION_GROUPS:
            _add_parameters(parser, _OPTION_GROUPS[name])
        elif name in _OPTIONS:
            option = {
                **_OPTIONS[name],
                "required": required,
                "default": parameter.default,
            }
            if not required and parameter.default and "nargs" not in option:
                option["help"] += " (default: %(default)s)"
            parser.add_argument(f"--{name.replace('_', '-')}", **option)
