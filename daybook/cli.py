"""Command-line interface: ``python -m daybook <command> --root <lake> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from daybook import commands
from daybook.jobs.audit import MissingInputError
from daybook.jobs.schedule import TODAY, resolve_day, utc_now
from daybook.models.propensity import TRAINING_WEEKS
from daybook.plans import catalog
from daybook.sources.lake import Lake, LayoutError

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Allow adaptive query execution to coalesce partitions in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
}

log = logging.getLogger(__name__)


def parse_args(
    argv: Sequence[str] | None = None, clock: Callable[[], datetime] = utc_now
) -> argparse.Namespace:
    """Parse CLI arguments; ``action`` is the command function and ``days`` the requested dates."""
    common_parser = _create_parent_parser()
    common_parser.add_argument(
        "--root", required=True, help="folder or URI of the lake"
    )
    common_parser.add_argument(
        "--shuffle-partitions", type=int, help="default: the session's setting"
    )
    common_parser.add_argument(
        "--log-file", help="also append the log to this local file"
    )

    days_parser = _create_parent_parser()
    parse_range = partial(_day_range, now=clock())
    days_parser.add_argument(
        "--dt",
        dest="ranges",
        type=parse_range,
        nargs="+",
        default=[parse_range(TODAY)],
        metavar="DAY",
        help="YYYY-MM-DD, today, yesterday, or ranges as FIRST..LAST; default: today in UTC",
    )

    job_parser = _create_parent_parser()
    job_parser.add_argument(
        "--force", action="store_true", help="redo days that are complete"
    )
    job_parser.add_argument(
        "--versioned", action="store_true", help="start a lake of versioned tables"
    )

    policy_parser = _create_parent_parser()
    policy_parser.add_argument(
        "--types", nargs="+", help="the allowed event types, from now on"
    )
    policy_parser.add_argument(
        "--tidy-types",
        action=argparse.BooleanOptionalAction,
        help="trim and lower types first, from now on",
    )
    policy_parser.add_argument(
        "--gate",
        type=float,
        nargs=2,
        metavar=("INVALID", "DUPLICATES"),
        help="hold back days with higher shares than these",
    )

    score_parser = _create_parent_parser()
    score_parser.add_argument("outcome", choices=commands.OUTCOMES)
    score_parser.add_argument(
        "--retrain", action="store_true", help="don't use an older saved model"
    )
    score_parser.add_argument(
        "--weeks", type=int, default=TRAINING_WEEKS, help="weeks to learn from"
    )

    aliases_parser = _create_parent_parser()
    aliases_parser.add_argument(
        "--keys",
        type=_assignment,
        nargs="+",
        metavar="FIELD=KEY",
        help="other spellings of keys",
    )

    fields_parser = _create_parent_parser()
    fields_parser.add_argument(
        "fields", type=_assignment, nargs="+", metavar="COLUMN[=KEY.KEY]"
    )

    retention_parser = _create_parent_parser()
    retention_parser.add_argument(
        "--keep-days", type=int, required=True, help="days that keep events"
    )

    source_parser = _create_parent_parser()
    source_parser.add_argument(
        "--input", required=True, help="folder or URI to read from"
    )

    table_parser = _create_parent_parser()
    table_parser.add_argument(
        "table", help="its folder below the root, such as curated"
    )

    stream_parser = _create_parent_parser()
    stream_parser.add_argument("name", choices=commands.STREAMS)
    stream_parser.add_argument(
        "--input", help="JSON-lines day folders; default: the lake's raw layer"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, help="cut a backlog into batches of this size"
    )

    query_parser = _create_parent_parser()
    query_parser.add_argument(
        "name", choices=catalog(), metavar="NAME", help="a query of daybook.plans"
    )
    query_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(
        prog="daybook", description="The jobs of an event lake."
    )
    parser.set_defaults(ranges=[], versioned=False)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for action, parent_parsers in (
        (commands.run, [days_parser, job_parser, policy_parser]),
        (commands.ingest, [days_parser, job_parser, policy_parser]),
        (commands.aggregate, [days_parser, job_parser]),
        (commands.refresh, []),
        (commands.status, [days_parser]),
        (commands.check, [days_parser]),
        (commands.derive, [days_parser, job_parser]),
        (commands.score, [score_parser, days_parser]),
        (commands.quarantine, [days_parser]),
        (commands.merge, [source_parser]),
        (commands.refile, [days_parser]),
        (commands.repair, [days_parser, aliases_parser]),
        (commands.add_fields, [fields_parser]),
        (commands.erase, [source_parser]),
        (commands.expire, [retention_parser]),
        (commands.compact, [days_parser]),
        (commands.unused, [table_parser]),
        (commands.import_audit, [source_parser]),
        (commands.stream, [stream_parser]),
        (commands.query, [query_parser]),
    ):
        name = action.__name__.replace("_", "-")
        help_text = action.__doc__
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser, *parent_parsers],
            help=help_text,
            description=help_text,
        )
        subparser.set_defaults(action=action)
    options = parser.parse_args(argv)
    options.days = {day for day_range in options.ranges for day in day_range}
    return options


def execute(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command. Return exit code 1 if it needs operator attention, otherwise 0."""
    try:
        options.action(
            Lake.at(spark, options.root, versioned=options.versioned), options
        )
    except (MissingInputError, LayoutError, commands.CommandError) as error:
        log.error("%s", error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the Spark session configured by the environment or ``spark-submit``."""
    options = parse_args(argv)
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if options.log_file:
        handlers.append(logging.FileHandler(options.log_file))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("daybook").setLevel(logging.INFO)

    builder = SparkSession.builder.appName(f"daybook {options.command}").config(
        map=_SETTINGS
    )
    if options.shuffle_partitions:
        builder = builder.config(
            "spark.sql.shuffle.partitions", options.shuffle_partitions
        )
    return execute(builder.getOrCreate(), options)


def _create_parent_parser() -> argparse.ArgumentParser:
    return argparse.ArgumentParser(add_help=False)


def _assignment(text: str) -> tuple[str, str]:
    name, _, key = text.partition("=")
    return name, key or name


def _day_range(text: str, now: datetime) -> list[date]:
    first, _, last = text.partition("..")
    start = resolve_day(first, now)
    end = resolve_day(last or first, now)
    if end < start:
        raise argparse.ArgumentTypeError(f"{text} ends before it starts")
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]
