"""The command line: run the live feed, backfill it, or run a ready-made query."""

import argparse
import importlib
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellpulse.functions.geo import WORLD_BOUNDS, BoundingBox
from cellpulse.jobs.backfill import backfill_feed
from cellpulse.models import ModelError, Models
from cellpulse.operators.feed import FeedSettings
from cellpulse.session import ensure_local_checkpoint_dir, build_session
from cellpulse.sources.channels import Broker, ChannelFolders, Sink, redis_client
from cellpulse.sources.tables import Source
from cellpulse.streaming.feed import line_feed, live_feed, plain_line_feed
from cellpulse.streaming.job import StreamJob

_RUN_UNTIL = {
    "stopped": StreamJob.run,
    "caught-up": StreamJob.catch_up,
    "end": StreamJob.finish,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    ensure_local_checkpoint_dir(spark)
    try:
        args.command(spark, args)
    except ModelError as error:
        raise SystemExit(f"cellpulse: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("--source", required=True, help="file or folder of posts")
    input_parser.add_argument(
        "--format", default="parquet", help="its file format (default: parquet)"
    )
    input_parser.add_argument("--topic-model", required=True, metavar="FOLDER")
    input_parser.add_argument("--sentiment-model", required=True, metavar="FOLDER")

    parser = argparse.ArgumentParser(prog="cellpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    feed = subparsers.add_parser(
        "feed", parents=[input_parser], help="publish the two message channels"
    )
    feed.set_defaults(command=_run_feed)
    feed.add_argument(
        "keywords", nargs="*", help="follow only posts with one of these words"
    )
    feed.add_argument("--sink", required=True, help="a folder, or a redis:// URL")
    feed.add_argument("--checkpoint", required=True, metavar="FOLDER")
    feed.add_argument(
        "--monitor", metavar="FOLDER", help="also log each window; - for the console"
    )
    feed.add_argument(
        "--box", nargs=4, type=float, default=WORLD_BOUNDS, metavar=BoundingBox._fields
    )
    feed.add_argument("--until", choices=_RUN_UNTIL, default="stopped")
    feed.add_argument(
        "--files-per-batch", type=int, help="bound the batches of a backlog"
    )
    feed.add_argument(
        "--disorder",
        type=_parse_seconds,
        default="0",
        help="seconds that files overlap",
    )
    feed.add_argument(
        "--step", type=_parse_seconds, default="2", help="seconds published at once"
    )
    feed.add_argument(
        "--once", action="store_true", help="enter a post once, not once per window"
    )
    feed.add_argument(
        "--conflate", action="store_true", help="one summary per cell and instant"
    )
    feed.add_argument(
        "--in-cell-order", action="store_true", help="a broker gets a cell in order"
    )
    feed.add_argument(
        "--wall-clock", action="store_true", help="stamp posts as they are read"
    )
    feed.add_argument(
        "--quarantine", metavar="FOLDER", help="read wire lines; put bad ones here"
    )

    backfill = subparsers.add_parser(
        "backfill", parents=[input_parser], help="rebuild the feed by day"
    )
    backfill.set_defaults(command=_run_backfill)
    backfill.add_argument("--target", required=True, metavar="FOLDER")
    backfill.add_argument("--first-day", type=date.fromisoformat)
    backfill.add_argument("--last-day", type=date.fromisoformat)

    query = subparsers.add_parser(
        "query", help="run a query of cellpulse.plans on a data folder"
    )
    query.set_defaults(command=_run_query)
    query.add_argument(
        "query", type=_find_query, help="such as places.top_cells_hourly"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", metavar="FOLDER", help="write it all here, not show the top"
    )
    return parser


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"cellpulse.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"cellpulse.plans has no query {name}"
        ) from error


def _create_sink(location: str, in_cell_order: bool) -> Sink:
    if location.startswith(("redis://", "rediss://")):
        return Broker(partial(redis_client, location), in_cell_order)
    return ChannelFolders(location)


def _run_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    use_plain_lines = args.quarantine and args.wall_clock
    source_format = "text" if use_plain_lines else args.format
    feed_kwargs = {
        "source": Source(
            args.source, source_format, args.files_per_batch, args.disorder
        ),
        "sink": _create_sink(args.sink, args.in_cell_order),
        "checkpoint": args.checkpoint,
        "topic_model": args.topic_model,
        "sentiment_model": args.sentiment_model,
        "keywords": args.keywords,
        "monitor_log": args.monitor,
        "settings": FeedSettings(
            box=BoundingBox(*args.box),
            replay=not args.once,
            conflate=args.conflate,
            step=args.step,
        ),
    }
    if use_plain_lines:
        job = plain_line_feed(spark, quarantine=args.quarantine, **feed_kwargs)
    elif args.quarantine:
        job = line_feed(spark, quarantine=args.quarantine, **feed_kwargs)
    else:
        job = live_feed(spark, wall_clock=args.wall_clock, **feed_kwargs)
    _RUN_UNTIL[args.until](job)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    models = Models.load(spark, args.topic_model, args.sentiment_model)
    source = Source(args.source, args.format)
    backfill_feed(spark, source, models, args.target, args.first_day, args.last_day)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.query(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
