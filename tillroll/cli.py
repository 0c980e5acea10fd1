"""The command line. Every command ends with status 1 on any error, for schedulers to act on."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from fractions import Fraction
from pathlib import Path
from types import NoneType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillroll import menu
from tillroll.errors import JobError
from tillroll.jobs.backfill import backfill_fact
from tillroll.jobs.dashboard import publish_to_database
from tillroll.jobs.erasure import erase
from tillroll.jobs.layouts import FACT_BY_DAY, order_buckets
from tillroll.jobs.masking import PII_COLUMNS, mask_tables
from tillroll.jobs.monthly import (
    ANALYTICS,
    SUMMARY_TABLE,
    AnyStore,
    run_monthly,
    set_up,
)
from tillroll.jobs.reload import reload_tables
from tillroll.jobs.replication import compare, mirror, mirror_live, replicate
from tillroll.jobs.star import build_marts, run_warehouse_route
from tillroll.plans.conformed import CHANNELS
from tillroll.shop import Shop
from tillroll.sources.base import Selection, Source, Target
from tillroll.sources.catalog import Catalog, CatalogDatabase, Layout
from tillroll.sources.database import Database
from tillroll.sources.database_store import DatabaseStore
from tillroll.sources.folder import ParquetFolder
from tillroll.sources.layer import Layer, Store
from tillroll.sources.table import Table
from tillroll.streaming.runner import Pace

log = logging.getLogger("tillroll")

_LOCATION_HELP = (
    "a folder of Parquet tables, layer:FOLDER, catalog:DATABASE or a JDBC URL"
)
_MAX_DISPLAY_ROWS = 50

# The types of parameter that --set can give, and how its text is read for each.
_PARAM_PARSERS: dict[type, Callable[[str], object]] = {
    str: str,
    Path: Path,
    int: int,
    float: float,
    Fraction: Fraction,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    timedelta: lambda minutes: timedelta(minutes=float(minutes)),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the status for the process."""
    options = _build_arg_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except JobError as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 0


def _list(options: argparse.Namespace) -> None:
    """List the jobs and reports that `run` knows."""
    for title, queries in menu.SECTIONS.items():
        print(f"\n{title}")
        for query in queries:
            print(f"  {query.__name__:30} {menu.describe_query(query)}")


def _setup(options: argparse.Namespace) -> None:
    """Create the monthly job's layers and tables where they are missing."""
    set_up(_open_store(options))


def _monthly(options: argparse.Namespace) -> None:
    """Land the three sales tables, then rebuild and publish the monthly summary."""
    shop = _open_shop(options)
    sql = options.sql.read_text(encoding="utf-8") if options.sql else None
    run_monthly(shop, _open_store(options), options.loaded_at, options.channel, sql)


def _publish(options: argparse.Namespace) -> None:
    """Copy the stored monthly summary into a database table, in one transaction."""
    target = _open_target(options)
    if not isinstance(target, Database):
        raise JobError("--target must be a JDBC URL")
    summary = _open_store(options).table(ANALYTICS, SUMMARY_TABLE).read()
    publish_to_database(summary, target, options.target_table)


def _mirror(options: argparse.Namespace) -> None:
    """Copy every table of the source unchanged."""
    if not options.consistent:
        mirror(
            _get_spark_session(), _open_selected_tables(options), _open_target(options)
        )
    elif isinstance(
        source := _open_location(options.source, options.source_options), Database
    ):
        mirror_live(source, _open_target(options), options.only, options.work_schema)
    else:
        raise JobError("--consistent needs a JDBC URL as --source")


def _reload(options: argparse.Namespace) -> None:
    """Replace catalog tables with those of the source, and show how each column has changed."""
    report = reload_tables(
        _open_selected_tables(options), _open_catalog_target(options)
    )
    report.show(report.count(), truncate=False)


def _mask(options: argparse.Namespace) -> None:
    """Copy the tables with personal details, with pseudonyms in their place."""
    columns = {
        table: names.split(",") for table, names in options.columns
    } or PII_COLUMNS
    source = _open_location(options.source, options.source_options)
    secret = options.secret_file.read_bytes()
    mask_tables(
        _get_spark_session(), source, _open_target(options), secret.strip(), columns
    )


def _erase(options: argparse.Namespace) -> None:
    """Erase closed accounts from the mirror that --source names, without mirroring again."""
    shop = _open_shop(options)
    if not isinstance(shop.source, Layer):
        raise JobError("--source must be layer:FOLDER")
    erase(shop, shop.source)


def _replicate(options: argparse.Namespace) -> None:
    """Load every table of the source under upper-case names, and verify each row count."""
    replicate(
        _get_spark_session(), _open_selected_tables(options), _open_target(options)
    )


def _verify(options: argparse.Namespace) -> None:
    """Compare every table of the source with its copy row by row, and fail if they differ."""
    _show_and_check_report(
        compare(
            _get_spark_session(), _open_selected_tables(options), _open_target(options)
        ),
        "equal",
    )


def _marts(options: argparse.Namespace) -> None:
    """Build the star schema. Fails if a key test does, but leaves the tables in place."""
    _show_and_check_report(
        build_marts(_open_shop(options), _open_target(options)), "passed"
    )


def _backfill(options: argparse.Namespace) -> None:
    """Rebuild some days of a fact that was built with --fact-by-day, and leave the others."""
    backfill_fact(
        _open_shop(options),
        _open_catalog_target(options),
        options.first_day,
        options.last_day,
    )


def _route(options: argparse.Namespace) -> None:
    """Mirror, replicate and build the star schema. Fails at the end if a key test does."""
    shop = _open_shop(options)
    report = run_warehouse_route(shop, _open_store(options), options.load_number)
    _show_and_check_report(report, "passed")


def _run(options: argparse.Namespace) -> None:
    """Run one of the jobs and reports that `list` shows. Fails at the end after a refusal."""
    query = menu.QUERIES[options.name]
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    refusals: list[JobError] = []
    given = {"store": options.store, "pace": Pace(every=options.every)}
    given["on_refusal"] = refusals.append
    values = {name: value for name, value in given.items() if name in parameters}
    kinds = get_type_hints(query)
    readers = {
        name: _get_param_parser(parameter.default)
        or _get_optional_param_parser(kinds[name])
        for name, parameter in parameters.items()
    }
    for name, text in options.set:
        if not readers.get(name):
            settable = ", ".join(filter(readers.get, readers)) or "nothing"
            raise JobError(
                f"{name} cannot be set for {options.name}, which takes {settable}"
            )
        values[name] = readers[name](text)

    shop = _open_shop(options)
    result = query(shop.spark, shop, **values)
    if options.output:
        Table(shop.spark, options.output).replace(result)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    if refusals:
        raise refusals[0]


def _get_param_parser(default: object) -> Callable[[str], object] | None:
    """How to read text into the type of a parameter's default. Lists are separated by commas."""
    if isinstance(default, tuple):
        read = (
            _get_param_parser(default[0]) if not isinstance(default[0], tuple) else None
        )
        return read and (lambda text: tuple(map(read, text.split(","))))
    return next(
        (read for kind, read in _PARAM_PARSERS.items() if isinstance(default, kind)),
        None,
    )


def _get_optional_param_parser(kind: object) -> Callable[[str], object] | None:
    """How to read text for a parameter that is of the type `X | None`."""
    return _PARAM_PARSERS.get(get_args(kind)[0]) if NoneType in get_args(kind) else None


def _show_and_check_report(report: DataFrame, verdict: str) -> None:
    """Print a report with a row per table or test, and fail unless all have a true `verdict`."""
    report.show(report.count(), truncate=False)
    if failed := [row[0] for row in report.collect() if not row[verdict]]:
        raise JobError(f"not {verdict}: {', '.join(failed)}")


def _get_spark_session() -> SparkSession:
    """The session that `spark-submit` has configured, or else a local one without a web page."""
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ
    settings = {} if submitted else {"spark.ui.enabled": "false"}
    return SparkSession.builder.appName("tillroll").config(map=settings).getOrCreate()


def _open_location(
    place: str,
    options_file: Path | None,
    load_number: int | None = None,
    layouts: dict[str, Layout] | None = None,
) -> Source:
    spark, (kind, _, rest) = _get_spark_session(), place.partition(":")
    if kind == "layer":
        return Layer(spark, rest, load_number)
    if kind == "catalog":
        return CatalogDatabase(spark, rest, layouts=layouts, load_number=load_number)
    if kind == "jdbc":
        settings = json.loads(options_file.read_text()) if options_file else {}
        schema = settings.pop("schema", None)
        connections = int(settings.pop("connections", 8))
        return Database(spark, place, settings, schema, connections, load_number)
    return ParquetFolder(spark, place)


def _open_store(options: argparse.Namespace) -> AnyStore:
    place = options.store
    layouts = _layouts(options, options.store)
    if place.startswith("catalog:"):
        return Catalog(_get_spark_session(), place.removeprefix("catalog:"), layouts)
    if place.startswith("jdbc:"):
        return DatabaseStore(_open_location(place, options.store_options))
    return Store(_get_spark_session(), place)


def _layouts(options: argparse.Namespace, place: str) -> dict[str, Layout]:
    layouts = (
        order_buckets(_open_shop(options), options.buckets) if options.buckets else {}
    )
    layouts |= FACT_BY_DAY if options.fact_by_day else {}
    if layouts and not place.startswith("catalog:"):
        raise JobError("--buckets and --fact-by-day only apply to tables in a catalog")
    return layouts


def _open_shop(options: argparse.Namespace) -> Shop:
    return Shop(
        _get_spark_session(),
        _open_location(options.source, options.source_options),
        dict(options.table),
    )


def _open_selected_tables(options: argparse.Namespace) -> Source:
    source = _open_location(options.source, options.source_options)
    return Selection(source, options.only) if options.only else source


def _open_target(options: argparse.Namespace) -> Target:
    layouts = _layouts(options, options.target)
    target = _open_location(
        options.target, options.target_options, options.load_number, layouts
    )
    if isinstance(target, ParquetFolder):
        return Layer(_get_spark_session(), options.target, options.load_number)
    return target


def _open_catalog_target(options: argparse.Namespace) -> CatalogDatabase:
    if not options.target.startswith("catalog:"):
        raise JobError("--target must be catalog:DATABASE")
    return _open_location(options.target, None, options.load_number)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    repeated = {"action": "append", "default": [], "type": _assignment}
    arguments = {
        "name": {"choices": menu.QUERIES, "metavar": "NAME"},
        "--source": {"required": True, "help": _LOCATION_HELP},
        "--source-options": {
            "type": Path,
            "help": "JSON file of JDBC options, such as the password",
        },
        "--table": {
            **repeated,
            "metavar": "LOGICAL=NAME",
            "help": "as in customers=users",
        },
        "--only": {
            "nargs": "+",
            "metavar": "TABLE",
            "help": "leave out the other tables",
        },
        "--target": {
            "required": True,
            "help": "a layer's folder, catalog:DATABASE or a JDBC URL",
        },
        "--target-options": {
            "type": Path,
            "help": "JSON file of JDBC options for the target",
        },
        "--target-table": {"default": SUMMARY_TABLE},
        "--load-number": {
            "type": int,
            "help": "lets a restart skip the tables that it has finished",
        },
        "--store": {
            "required": True,
            "help": "where the layers lie: a folder, catalog:[PREFIX] or a JDBC URL",
        },
        "--store-options": {
            "type": Path,
            "help": "JSON file of JDBC options for the store",
        },
        "--buckets": {
            "type": int,
            "help": "land headers and lines in so many buckets by order",
        },
        "--fact-by-day": {
            "action": "store_true",
            "help": "give the fact a partition per day",
        },
        "--first-day": {"type": date.fromisoformat, "required": True},
        "--last-day": {"type": date.fromisoformat, "required": True},
        "--consistent": {
            "action": "store_true",
            "help": "copy a live database as of one moment",
        },
        "--work-schema": {
            "help": "where --consistent may create tables, if not in the source's"
        },
        "--secret-file": {
            "type": Path,
            "required": True,
            "help": "holds the key to pseudonyms",
        },
        "--columns": {
            **repeated,
            "metavar": "TABLE=COLUMNS",
            "help": "as in staff=name,email",
        },
        "--loaded-at": {"type": datetime.fromisoformat, "help": "by default now"},
        "--sql": {"type": Path, "help": "a file with your own query for the summary"},
        "--channel": {"choices": CHANNELS, "default": "shop"},
        "--set": {
            **repeated,
            "metavar": "PARAMETER=VALUE",
            "help": "lengths of time are in minutes",
        },
        "--every": {"help": "keep a stream running, with a batch at this interval"},
        "--output": {
            "help": "store the result as the table in this folder instead of showing it"
        },
    }

    def add(
        command: Callable[[argparse.Namespace], None], *names: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__[1:], help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(
            command=command, load_number=None, buckets=None, fact_by_day=False
        )
        for name in names:
            sub.add_argument(name, **arguments[name])
        return sub

    source = ("--source", "--source-options")
    target = ("--target", "--target-options", "--load-number")
    store = ("--store", "--store-options")
    live = ("--consistent", "--work-schema")
    add(_setup, *store)
    add(
        _monthly,
        *source,
        "--table",
        *store,
        "--buckets",
        "--loaded-at",
        "--channel",
        "--sql",
    )
    add(_publish, *store, "--target", "--target-options", "--target-table")
    add(_mirror, *source, "--only", *target, "--table", "--buckets", *live)
    add(_replicate, *source, "--only", *target, "--table", "--buckets")
    add(_verify, *source, "--only", *target)
    add(_reload, *source, "--only", *target)
    add(_mask, *source, *target, "--secret-file", "--columns")
    add(_erase, *source, "--table")
    add(_marts, *source, "--table", *target, "--fact-by-day")
    add(_backfill, *source, "--table", "--target", "--first-day", "--last-day")
    add(
        _route,
        *source,
        "--table",
        *store,
        "--load-number",
        "--buckets",
        "--fact-by-day",
    )
    add(_list)
    run = add(_run, "name", *source, "--table", "--set", "--every", "--output")
    run.add_argument(
        "--store",
        help="where the job keeps its tables; by default a new scratch folder",
    )
    return parser
