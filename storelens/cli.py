"""The command line: build a lake, report from it, keep it up, or run any query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from storelens.catalog import AREAS, all_queries, discover_queries
from storelens.plans import stages, tables
from storelens.plans.export import FILE_PER_SHUFFLE_PARTITION
from storelens.plans.refresh import Refresh
from storelens.plans.trusted import publish_from_silver
from storelens.quality.checks import CheckFailed, ExpectedCounts
from storelens.rules import TRADING_HOURS, Period, TradingHours
from storelens.session import build_session
from storelens.sources.lake import Lake
from storelens.sources.tuning import file_options
from storelens.upkeep.compaction import TARGET_BYTES, HourlyBronze
from storelens.upkeep.migration import migrate
from storelens.upkeep.reports import SOURCE_TABLES, write_reports
from storelens.upkeep.rollback import withdraw

log = logging.getLogger(__name__)

Options = argparse.Namespace

_DATE_RANGE_KWARGS = {
    "type": date.fromisoformat,
    "nargs": 2,
    "metavar": ("FIRST", "LAST"),
}
_HOUR_RANGE_KWARGS = {
    **_DATE_RANGE_KWARGS,
    "type": int,
    "default": (TRADING_HOURS.first, TRADING_HOURS.last),
}
_FILES_HELP = (
    f"files of the export; {FILE_PER_SHUFFLE_PARTITION} is one per shuffle partition"
)


def _open_lake(options: Options) -> Lake:
    return Lake(build_session(), options.root, options.format)


def _to_period(dates: list[date] | None) -> Period | None:
    return dates and Period.spanning(*dates)


def _refresh(options: Options) -> None:
    """Raw CSV to checked Gold, answers and export."""
    refresh = Refresh(
        _open_lake(options),
        options.input,
        strict=options.strict,
        expected=options.expect and ExpectedCounts(*options.expect),
        hours=TradingHours(*options.trading_hours),
        multiline=not options.single_line,
        export_files=options.files,
    )
    if options.stage:
        refresh.redo(options.stage)
    else:
        refresh.run(resume=options.resume)
    refresh.summary().show(truncate=False)


def _trust(options: Options) -> None:
    """Publish the trusted store-hour table from stored Silver."""
    lake = _open_lake(options)
    stages.require_complete(lake, *stages.INPUTS["gold"])
    publish_from_silver(lake, TradingHours(*options.trading_hours))


def _report(options: Options) -> None:
    """Store reports from the two stored store-hour tables alone."""
    expected = {
        tables.GOLD: options.expect_gold,
        tables.TRUSTED: options.expect_trusted,
    }
    period = _to_period(options.period)
    predicted = _to_period(options.predict)
    stored = write_reports(
        _open_lake(options), options.reports, period, expected, predicted
    )
    for name, rows in stored.items():
        print(name)
        rows.show(truncate=40)


def _migrate(options: Options) -> None:
    """Copy the layers to another root and table format, and verify them."""
    migrate(_open_lake(options), Lake(build_session(), options.to, options.to_format))


def _withdraw(options: Options) -> None:
    """Take the deliveries of some dates out of the layers."""
    hours = TradingHours(*options.trading_hours)
    withdraw(_open_lake(options), _to_period(options.received), hours).show(
        truncate=False
    )


def _compact(options: Options) -> None:
    """Merge the small files of hourly Bronze."""
    days = HourlyBronze(_open_lake(options)).compact(
        options.before, options.target_bytes
    )
    log.info("compacted: %s", ", ".join(days) or "nothing")


def _run(options: Options) -> None:
    """Run one query over Parquet feeds."""
    query = all_queries()[options.query]
    names = "root", "cutoff", "start", "at", "table_format", "files"
    offered = {name: getattr(options, name) for name in names} | {
        "period": _to_period(options.period)
    }
    given = {name: value for name, value in offered.items() if value is not None}
    if unknown := given.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.query} takes no {', '.join(sorted(unknown))}")
    rows = query(build_session(), options.data, **given)
    if options.output:
        rows.write.options(**file_options("parquet")).parquet(options.output)
    else:
        rows.show(truncate=40)


def _list(_: Options) -> None:
    """Describe every query."""
    for area in AREAS:
        print(area)
        for name, query in discover_queries(area).items():
            print(f"  {name:<31}{inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storelens", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[[Options], None], on_lake: bool = True
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        own.set_defaults(command=action)
        if on_lake:
            own.add_argument(
                "--root", required=True, help="where the tables are stored"
            )
            own.add_argument(
                "--format", default="parquet", help="their format, such as orc"
            )
        return own

    refresh = command(_refresh)
    add = refresh.add_mutually_exclusive_group().add_argument
    add(
        "--resume",
        action="store_true",
        help="keep the stages that the last run finished",
    )
    add(
        "--stage",
        choices=stages.OUTPUTS,
        help="redo only this stage, from what is stored",
    )
    add = refresh.add_argument
    add(
        "--input",
        help="holds the CSV folders stores, footfall and bills, which Bronze reads",
    )
    add("--strict", action="store_true", help="stop after a failed check")
    add(
        "--expect",
        type=int,
        nargs=3,
        metavar=("ROWS", "USABLE", "UNUSABLE"),
        help="Gold's counts",
    )
    add("--trading-hours", **_HOUR_RANGE_KWARGS)
    add(
        "--single-line",
        action="store_true",
        help="no value spans lines, so big files can split",
    )
    add("--files", type=int, default=FILE_PER_SHUFFLE_PARTITION, help=_FILES_HELP)

    command(_trust).add_argument("--trading-hours", **_HOUR_RANGE_KWARGS)

    add = command(_report).add_argument
    add(
        "reports",
        nargs="+",
        choices=SOURCE_TABLES,
        metavar="REPORT",
        help=", ".join(SOURCE_TABLES),
    )
    add(
        "--period",
        **_DATE_RANGE_KWARGS,
        help="the trading dates to cover; by default all",
    )
    add(
        "--predict",
        **_DATE_RANGE_KWARGS,
        help="the dates that a forecast is to predict",
    )
    add(
        "--expect-gold",
        type=int,
        metavar="ROWS",
        help="fail unless Gold has so many rows",
    )
    add(
        "--expect-trusted",
        type=int,
        metavar="ROWS",
        help="the same for the trusted table",
    )

    add = command(_migrate).add_argument
    add("--to", required=True, help="the second root")
    add("--to-format", required=True)

    add = command(_withdraw).add_argument
    add(
        "--received",
        **_DATE_RANGE_KWARGS,
        required=True,
        help="the dates of arrival to withdraw",
    )
    add("--trading-hours", **_HOUR_RANGE_KWARGS)

    add = command(_compact).add_argument
    add(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first date to leave alone",
    )
    add("--target-bytes", type=int, default=TARGET_BYTES)

    add = command(_run, on_lake=False).add_argument
    add(
        "query",
        choices=all_queries(),
        metavar="QUERY",
        help="a name from the list command",
    )
    add("--data", required=True, help="holds raw_stores.parquet and the other feeds")
    add("--root", help="where a job keeps its tables; by default they are temporary")
    add(
        "--output",
        help="a new folder for the result as Parquet; by default it is shown",
    )
    add(
        "--period",
        **_DATE_RANGE_KWARGS,
        help="the dates to lay out, predict, rebuild or withdraw",
    )
    add(
        "--cutoff",
        type=date.fromisoformat,
        help="the date that parts earlier and later loads",
    )
    add("--start", type=date.fromisoformat, help="the first date to predict")
    add("--at", type=datetime.fromisoformat, help="the time of a load")
    add("--format", dest="table_format", help="the format of the stored tables")
    add("--files", type=int, help=_FILES_HELP)

    command(_list, on_lake=False)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a check failed or a stored input is missing."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("storelens").setLevel(logging.INFO)
    try:
        options.command(options)
    except (CheckFailed, tables.MissingTable) as failure:
        log.error("stopped: %s", failure)
        return 1
    return 0
