"""Command-line interface: ``python -m vouchline <command>``. A failed job exits with status 1."""

import argparse
import logging
import os
import pkgutil
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from vouchline.config import DEFAULT_RULES, DEVELOPMENT, PRODUCTION, Lookback, Rules
from vouchline.plans.build import TABLES, LedgerRefreshRefused, run_build
from vouchline.plans.daily import run_daily
from vouchline.plans.delivery import DeliveryFailed, deliver_payouts
from vouchline.plans.steps import BuildFailed
from vouchline.plans.upkeep import (
    IMPORTABLE_TABLES,
    import_existing_tables,
    compact_warehouse,
)
from vouchline.session import get_spark_session
from vouchline.sources.folders import Folder
from vouchline.sources.inputs import Sources
from vouchline.sources.receivers import HttpReceiver
from vouchline.sources.tables import list_stale_folders
from vouchline.sources.warehouse import Warehouse
from vouchline.streaming.awards import CreditStream, PointStream
from vouchline.streaming.bursts import BurstStream
from vouchline.streaming.orders import HourlyCountStream, TrialStream
from vouchline.streaming.payouts import PayoutStream
from vouchline.streaming.runs import StepHealthStream
from vouchline.streaming.subscriptions import PlanStream
from vouchline.streaming.verdicts import VerdictStream

logger = logging.getLogger(__name__)

TARGETS = {"production": PRODUCTION, "development": DEVELOPMENT}
STREAMS = {
    "trials": TrialStream,
    "verdicts": VerdictStream,
    "plans": PlanStream,
    "points": PointStream,
    "credits": CreditStream,
    "payouts": PayoutStream,
    "hourly-counts": HourlyCountStream,
    "bursts": BurstStream,
    "step-health": StepHealthStream,
}

# Read receiver settings from environment variables to keep the password out of process lists.
RECEIVER_ENV_VARS = (
    "VOUCHLINE_RECEIVER_URL",
    "VOUCHLINE_RECEIVER_USER",
    "VOUCHLINE_RECEIVER_PASSWORD",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vouchline").setLevel(logging.INFO)
    try:
        options.command(
            SparkSession.getActiveSession() or get_spark_session(options.master),
            options,
        )
    except (BuildFailed, DeliveryFailed, LedgerRefreshRefused) as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the reward tables, then deliver the pending payouts."""
    run_daily(
        _sources(spark, options),
        Warehouse(spark, options.warehouse),
        _create_receiver(),
        options.run_at,
        _rules(options),
        max_records=options.max_records,
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and check the reward tables, without paying anyone."""
    run_build(
        _sources(spark, options),
        Warehouse(spark, options.warehouse),
        options.run_at,
        _rules(options),
        select=options.select,
        exclude=options.exclude,
        full_refresh=options.full_refresh,
    )


def _deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deliver the pending payouts, without building."""
    warehouse = Warehouse(spark, options.warehouse)
    deliver_payouts(
        warehouse, _create_receiver(), options.run_at, max_records=options.max_records
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a warehouse from the Parquet exports of an existing program's tables."""
    exports = {
        name: spark.read.parquet(getattr(options, name)) for name in IMPORTABLE_TABLES
    }
    import_existing_tables(Warehouse(spark, options.warehouse), exports)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files of each growing table."""
    compact_warehouse(Warehouse(spark, options.warehouse))


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders of a warehouse or stream that are no longer read."""
    for path in list_stale_folders(Folder(spark, options.root)):
        print(path)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a landing folder."""
    job_cls = STREAMS[options.name]
    receiver_or_rules = (
        _create_receiver() if job_cls is PayoutStream else _rules(options)
    )
    job = job_cls(
        _sources(spark, options), Folder(spark, options.state), receiver_or_rules
    )
    job.run(Folder(spark, options.landing), options.interval)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report, model or drill on a folder of sources."""
    result_df = pkgutil.resolve_name(f"vouchline.{options.name}")(
        spark, options.sources
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    target = replace(TARGETS[options.target], products_location=options.products)
    return Sources(spark, options.sources, dict(options.location), target)


def _rules(options: argparse.Namespace) -> Rules:
    return Rules(**{name: getattr(options, name) for name in vars(DEFAULT_RULES)})


def _create_receiver() -> HttpReceiver:
    if missing := [name for name in RECEIVER_ENV_VARS if name not in os.environ]:
        raise SystemExit(f"Set {', '.join(missing)} to deliver payouts")
    return HttpReceiver(*(os.environ[name] for name in RECEIVER_ENV_VARS))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vouchline", description="Referral rewards on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(command, *option_groups) -> None:
        name = command.__name__.lstrip("_")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)

    add_command(_daily, _source_options, _rule_options, _run_options, _delivery_options)
    add_command(
        _build, _source_options, _rule_options, _run_options, _selection_options
    )
    add_command(_deliver, _run_options, _delivery_options)
    add_command(_stream, _stream_options, _source_options, _rule_options)
    add_command(_job, _job_options)
    add_command(_adopt, _warehouse_option, _export_options)
    add_command(_compact, _warehouse_option)
    add_command(_unused, _root_argument)
    return parser


def _source_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--sources", required=True, help="folder of <table>.parquet")
    parser.add_argument(
        "--location",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PLACE"),
        help="read one table from a Parquet path, a .csv file or table:<catalog name>",
    )
    parser.add_argument("--target", choices=TARGETS, default="production")
    parser.add_argument(
        "--products", help="the target's product list, if it has its own"
    )


def _rule_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("terms of the program")
    group.add_argument("--funnel-id")
    group.add_argument("--shift-hours", type=int)
    group.add_argument("--lookback-months", type=int)
    group.add_argument("--lookback", type=Lookback, choices=list(Lookback))
    group.add_argument("--min-subtotal", type=Decimal)
    group.add_argument(
        "--email-rule", type=pkgutil.resolve_name, metavar="MODULE:FUNCTION"
    )
    group.add_argument(
        "--referrer-rule", type=pkgutil.resolve_name, metavar="MODULE:FUNCTION"
    )
    parser.set_defaults(**vars(DEFAULT_RULES))


def _warehouse_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )


def _root_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("root", help="a warehouse, or the state folder of a stream")


def _run_options(parser: argparse.ArgumentParser) -> None:
    _warehouse_option(parser)
    parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the load time of new rows, in UTC unless it names a zone (default: now)",
    )


def _selection_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--select", nargs="+", choices=TABLES, default=TABLES, metavar="TABLE"
    )
    parser.add_argument(
        "--exclude", nargs="+", choices=TABLES, default=(), metavar="TABLE"
    )
    parser.add_argument(
        "--full-refresh", action="store_true", help="needs --exclude ledger"
    )


def _delivery_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-records", type=int, help="referrers per request (default: all)"
    )


def _export_options(parser: argparse.ArgumentParser) -> None:
    for name in IMPORTABLE_TABLES:
        parser.add_argument(f"--{name}", required=True, metavar="PATH")


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument(
        "--landing", required=True, help="folder with a subfolder per table"
    )
    parser.add_argument(
        "--state", required=True, help="folder of the checkpoint and the result"
    )
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )


def _job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", help="such as reports.referrers.referrer_scorecard")
    parser.add_argument("--sources", required=True, help="folder of <table>.parquet")
    parser.add_argument(
        "--output", help="a new folder for the result; else its top is shown"
    )
