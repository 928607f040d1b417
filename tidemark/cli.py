"""The command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.batch.capture import CaptureSettings, capture_changes
from tidemark.operators import replay
from tidemark.operators.collection import PREVIEW_ROWS
from tidemark.plans import catalog
from tidemark.session import create_session
from tidemark.sources import database
from tidemark.sources.batch_table import BatchTable, Upkeep
from tidemark.sources.collection import Source, scan_collection, topic_subscribe
from tidemark.sources.stores import scan_tracker, open_tracker_table
from tidemark.streaming import monitor, tracking
from tidemark.streaming.subscription import Subscription, await_termination

Command = Callable[[argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A missing or unusable setting ends the process with a usage message."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except (ValueError, AnalysisException) as error:
        parser.error(str(error).strip().splitlines()[0])


def _follow(args: argparse.Namespace) -> None:
    """Follow a topic and upsert its documents into the tracker."""
    spark = _create_session_from_args(args)
    settings = tracking.FollowSettings(
        **_build_topic_settings(spark, args),
        feed=_source(args, args.feed),
        start_from=Source(args.start_from) if args.start_from else None,
        poll_seconds=None if args.drain else args.poll_seconds,
        preview=args.preview,
    )
    _run_until_signalled(tracking.follow_topic(spark, settings))
    if args.settle_seconds is not None and not settings.database_url:
        open_tracker_table(spark, settings.tracker).settle(args.settle_seconds)


def _capture(args: argparse.Namespace) -> None:
    """Poll a collection that has no feed once, logging and tracking the documents that have changed."""
    spark = _create_session_from_args(args)
    _save_or_show(
        args,
        capture_changes(spark, CaptureSettings(**_build_topic_settings(spark, args))),
    )


def _monitor(args: argparse.Namespace) -> None:
    """Show each batch of the feed beside the snapshot, and keep it as JSON lines."""
    subscription = Subscription(
        args.topic_id, args.checkpoints, None if args.drain else args.poll_seconds
    )
    spark = _create_session_from_args(args)
    feed = topic_subscribe(spark, _source(args, args.feed))
    snapshot = scan_collection(spark, _source(args, args.collection))
    _run_until_signalled(
        monitor.monitor_topic(feed, snapshot, args.lines, subscription)
    )


def _lookup(args: argparse.Namespace) -> None:
    """Look up one file in the replay tracker."""
    _save_or_show(
        args,
        replay.lookup_by_id(
            scan_tracker(_create_session_from_args(args), args.table), args.file_name
        ),
    )


def _search(args: argparse.Namespace) -> None:
    """Find the files, created between two times, that need replaying."""
    _save_or_show(
        args,
        replay.find_replay_candidates(
            scan_tracker(_create_session_from_args(args), args.table),
            args.start,
            args.end,
        ),
    )


def _compact(args: argparse.Namespace) -> None:
    """Merge a tracker's batches, and print the folders that may then be deleted."""
    table = open_tracker_table(_create_session_from_args(args), args.tracker)
    table.compact()
    print("\n".join(table.superseded()))


def _expired(args: argparse.Namespace) -> None:
    """Print the folders of a stored table that no reader needs any more, whichever run wrote them."""
    for folder in BatchTable(
        _create_session_from_args(args), args.table, StructType()
    ).expired(args.grace_seconds):
        print(folder)


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for area in catalog.AREAS:
        print(f"{area}:")
        for name, job in catalog.get_jobs_in_area(area).items():
            print(
                f"  {name}({', '.join(_get_job_defaults(job))})\n      {_summary(job)}"
            )


def _run(args: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder."""
    job = catalog.get_all_jobs()[args.job]
    defaults = _get_job_defaults(job)
    unknown = [name for name, _ in args.set if name not in defaults]
    if unknown:
        raise ValueError(
            f"{args.job} takes no {', '.join(unknown)}; it takes: {', '.join(defaults) or 'nothing'}"
        )
    arguments = {
        name: _parse_job_argument(defaults[name], text) for name, text in args.set
    }
    _save_or_show(args, job(_create_session_from_args(args), args.data, **arguments))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark",
        description="Change feeds, trackers and replay queues on Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        summary = _summary(command)
        options = commands.add_parser(
            command.__name__.strip("_"), help=summary, description=summary
        )
        options.set_defaults(command=command)
        _add_key_value_option(options, "--conf", "a Spark setting")
        return options

    follow, capture = add(_follow), add(_capture)
    _add_subscription_args(follow, tracking.POLL_SECONDS)
    _add_collection_args(capture)
    for options in (follow, capture):
        _add_tracker_args(options)
    follow.add_argument(
        "--start-from",
        help="a Parquet table of existing rows for a tracker that is still empty",
    )
    follow.add_argument(
        "--preview",
        action="store_true",
        help=f"print up to {PREVIEW_ROWS} documents of each batch",
    )
    follow.add_argument(
        "--settle-seconds",
        type=float,
        help="before exiting, merge this run's tracker folders into one, and delete the others after this long",
    )

    watch = add(_monitor)
    _add_subscription_args(watch, monitor.POLL_SECONDS)
    watch.add_argument("--lines", required=True, help="the folder for the JSON lines")

    lookup = add(_lookup)
    search = add(_search)
    run = add(_run)
    for options in (lookup, search):
        options.add_argument(
            "--table", required=True, help="the replay tracker's name in the catalog"
        )
    for options in (lookup, search, run, capture):
        options.add_argument(
            "--save",
            help="write the whole result to this new Parquet folder instead of showing some",
        )
    lookup.add_argument("file_name")
    search.add_argument("start", help="yyyy-MM-dd HH:mm:ss in UTC, excluded")
    search.add_argument("end", help="yyyy-MM-dd HH:mm:ss in UTC, excluded")
    run.add_argument(
        "job",
        choices=catalog.get_all_jobs(),
        metavar="job",
        help="see the jobs command",
    )
    run.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    _add_key_value_option(run, "--set", "an argument of the job")

    add(_compact).add_argument("--tracker", required=True, help="the tracker's folder")
    expired = add(_expired)
    expired.add_argument(
        "--table",
        required=True,
        help="the folder of a tracker, a log or a table of positions",
    )
    expired.add_argument(
        "--grace-seconds",
        type=float,
        default=Upkeep.grace_seconds,
        help="default: %(default)s",
    )
    add(_jobs)
    return parser


def _add_collection_args(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--collection", required=True, help="where the collection's snapshot is"
    )
    options.add_argument(
        "--format", default="parquet", help="the Spark data source (default: parquet)"
    )
    options.add_argument(
        "--schema",
        help="the columns, as in 'id string, ...', if the source can't tell them",
    )
    _add_key_value_option(
        options, "--option", "a reader option, such as maxFilesPerTrigger=500"
    )
    options.add_argument(
        "--checkpoints",
        required=True,
        help="the shared folder in which topics keep their positions",
    )
    options.add_argument("--topic-id", required=True, help="the topic's name")


def _add_tracker_args(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--query",
        required=True,
        help="a Spark SQL condition on the changes, or * for all",
    )
    options.add_argument(
        "--fields",
        required=True,
        help="the payload's fields, joined by commas, or * for all",
    )
    options.add_argument(
        "--tracker",
        help=f"the tracker's folder or table (default: {database.TABLE_SETTING})",
    )
    options.add_argument(
        "--database-url", help=f"a JDBC address (default: {database.URL_SETTING})"
    )


def _add_subscription_args(options: argparse.ArgumentParser, poll_seconds: int) -> None:
    _add_collection_args(options)
    options.add_argument(
        "--feed", required=True, help="where its changes arrive, in the same format"
    )
    options.add_argument(
        "--poll-seconds", type=int, default=poll_seconds, help="default: %(default)s"
    )
    options.add_argument(
        "--drain", action="store_true", help="stop once all that has arrived is handled"
    )


def _add_key_value_option(
    options: argparse.ArgumentParser, flag: str, meaning: str
) -> None:
    options.add_argument(
        flag,
        action="append",
        default=[],
        type=_pair,
        metavar="NAME=VALUE",
        help=meaning,
    )


def _pair(text: str) -> tuple[str, str]:
    name, sign, value = text.partition("=")
    if not sign:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _create_session_from_args(args: argparse.Namespace) -> SparkSession:
    return create_session(settings=dict(args.conf))


def _source(args: argparse.Namespace, path: str) -> Source:
    return Source(path, args.format, dict(args.option), args.schema)


def _build_topic_settings(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, object]:
    url = args.database_url or database.get_database_setting(
        spark, database.URL_SETTING
    )
    return {
        "collection": _source(args, args.collection),
        "query": args.query,
        "doc_fields": args.fields,
        "checkpoint_root": args.checkpoints,
        "topic_id": args.topic_id,
        "tracker": args.tracker
        or (
            database.get_database_setting(spark, database.TABLE_SETTING)
            if url
            else None
        ),
        "database_url": url,
    }


def _run_until_signalled(query: StreamingQuery) -> None:
    """Let Ctrl-C and ``kill`` stop the query cleanly. A batch that they cut short is repeated next time."""
    stop = Event()
    before = {
        number: signal.signal(number, lambda *_: stop.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        await_termination(query, stop)
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)


def _save_or_show(args: argparse.Namespace, result: DataFrame) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _get_job_defaults(job: catalog.Job) -> dict[str, object]:
    """A job's optional arguments with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_job_argument(default: object, text: str) -> object:
    """``text`` as the type of an argument's default. Lists are joined by commas."""
    if isinstance(default, tuple):
        return tuple(name.strip() for name in text.split(","))
    return type(default)(text) if isinstance(default, int | float) else text
