"""The command line: one subcommand per job. Run ``python -m stocktide --help``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stocktide import catalog
from stocktide.errors import StocktideError
from stocktide.jobs.compaction import ROWS_PER_FILE, compact_archive
from stocktide.jobs.dashboard import refresh_dashboard
from stocktide.jobs.intake import Intake, load_event_lines, load_snapshot_lines
from stocktide.jobs.publish import run_batch
from stocktide.jobs.replay import replay_files
from stocktide.operators.events import snapshots
from stocktide.operators.messages import DEFAULT_KEY_FIELD
from stocktide.plans.registry import get_named_queries
from stocktide.session import build_session
from stocktide.sources.batch import SOURCES, load_events, read_source
from stocktide.sources.jsonl import stream_jsonl, write_jsonl
from stocktide.sources.snapshot_csv import write_snapshot_csv
from stocktide.sources.tables import read_with_schema, stream_log
from stocktide.sources.text import read_lines
from stocktide.sources.topic import FolderTopic, KafkaTopic, Topic, stream_events
from stocktide.streaming.archiving import DailyMetrics, archive_topic
from stocktide.streaming.live_tables import LIVE_TABLES
from stocktide.workspace import scratch_scope

Handler = Callable[[SparkSession, Namespace], None]


def publish(spark: SparkSession, args: Namespace) -> None:
    """Compute the five metric tables and replace them."""
    run_batch(spark, args.source, args.input, args.output)


def tables(spark: SparkSession, args: Namespace) -> None:
    """List the metrics that have been published."""
    print(*catalog.published_metrics(spark, args.metrics), sep="\n")


def top(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a published metric as JSON."""
    print(catalog.top_as_json(spark, args.metrics, args.name, args.limit))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute the ten dashboard panels for every saved view and replace them."""
    with scratch_scope():
        events = load_events(spark, args.source, args.input)
        views = read_with_schema(spark, args.views, "dashboard_views")
        refresh_dashboard(
            events, views, args.output, prune_dates=args.source == "archive"
        )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish JSON-lines event files to a topic."""
    report = replay_files(
        spark,
        args.input,
        _build_topic(args),
        args.key_field,
        args.max_events,
        args.strict,
    )
    print(f"sent: {report.sent}, bad lines: {report.bad_lines}")


def archive(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into the raw archive."""
    from_latest = not args.from_beginning
    archive_topic(
        spark, _build_topic(args), args.output, args.checkpoint, from_latest, args.every
    ).awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Bring a compacted copy of the raw archive up to date."""
    compact_archive(spark, args.archive, args.output, args.rows_per_file)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Recompute each center's daily figures for the dates that the archive has new events of."""
    DailyMetrics(spark, args.output, args.archive).refresh()


def live(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table up to date from a topic, a folder of event files or a folder of log files."""
    job = LIVE_TABLES[args.name](spark, args.folder)
    if args.files:
        events = stream_jsonl(spark, args.files, args.batch_size)
    elif args.log:
        events = stream_log(spark, args.log, args.batch_size)
    else:
        events = stream_events(spark, _build_topic(args), job.event_types)
    job.start(events, args.every).awaitTermination()


def read_live(spark: SparkSession, args: Namespace) -> None:
    """Show or save a live table as of its last finished batch."""
    job = LIVE_TABLES[args.name](spark, args.folder)
    _write_or_show(job.read(), args.output)
    if (quarantined := job.quarantined()) is not None:
        print(f"quarantined: {quarantined.count()}")


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a live table that nothing reads any more, for a retention job to remove."""
    print(*LIVE_TABLES[args.name](spark, args.folder).superseded(), sep="\n")


def load_lines(spark: SparkSession, args: Namespace) -> None:
    """Check JSON-lines event files; load the valid lines and quarantine the others."""
    centers = read_with_schema(spark, args.centers, "fulfillment_centers")
    _print_load_counts(
        load_event_lines(read_lines(spark, args.input), centers, args.output)
    )


def load_counts(spark: SparkSession, args: Namespace) -> None:
    """Check CSV stock counts; load the sound lines and quarantine the others."""
    _print_load_counts(load_snapshot_lines(read_lines(spark, args.input), args.output))


def export_events(spark: SparkSession, args: Namespace) -> None:
    """Export events as JSON lines, ready for replay."""
    write_jsonl(read_source(spark, args.source, args.input), args.output)


def export_counts(spark: SparkSession, args: Namespace) -> None:
    """Export the stock updates that belong to a snapshot as CSV."""
    write_snapshot_csv(
        snapshots(read_source(spark, args.source, args.input)), args.output
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables, and show or save its result."""
    _write_or_show(get_named_queries()[args.name](spark, args.data), args.output)


def _build_topic(args: Namespace) -> Topic:
    if args.topic_folder:
        return FolderTopic(args.topic_folder, files_per_batch=args.batch_size)
    return KafkaTopic(
        args.servers, args.topic, args.batch_size, args.keep_key_order, dict(args.kafka)
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _print_load_counts(intake: Intake) -> None:
    print(f"loaded: {intake.loaded.count()}, quarantined: {intake.quarantined.count()}")


def _add_source_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        choices=SOURCES,
        default="jsonl",
        help="kind of input (default: %(default)s)",
    )
    parser.add_argument(
        "--input", required=True, help="the event files, archive or event table"
    )


def _add_topic_args(parser: ArgumentParser, **other_feeds: str) -> None:
    feed = parser.add_mutually_exclusive_group(required=True)
    feed.add_argument("--topic", help="name of the Kafka topic")
    feed.add_argument(
        "--topic-folder", help="folder of messages that stands in for a topic"
    )
    for name, meaning in other_feeds.items():
        feed.add_argument(f"--{name}", help=meaning)
    parser.add_argument(
        "--servers",
        default="localhost:9092",
        help="Kafka brokers (default: %(default)s)",
    )
    parser.add_argument(
        "--kafka",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Kafka client property",
    )
    parser.set_defaults(batch_size=None, keep_key_order=False)


def _add_trigger_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        default="1 minute",
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="stop after catching up",
    )
    parser.add_argument(
        "--batch-size", type=int, help="most Kafka messages, or files, per batch"
    )


def _add_output_args(parser: ArgumentParser, names: Sequence[str]) -> None:
    parser.add_argument(
        "name", choices=names, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )


def build_parser() -> ArgumentParser:
    """All subcommands. Each is named after its handler and described by that one's docstring."""
    root = ArgumentParser(
        prog="stocktide", description="Stock and order-fulfillment analytics on Spark."
    )
    root.add_argument(
        "--web-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def command(handler: Handler, **paths: str) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        parser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(handler=handler)
        for option, meaning in paths.items():
            parser.add_argument(f"--{option}", required=True, help=meaning)
        return parser

    _add_source_args(command(publish, output="folder of the metric tables"))
    command(tables, metrics="folder of the metric tables")

    parser = command(top, metrics="folder of the metric tables")
    parser.add_argument("name", help=f"one of: {', '.join(catalog.METRICS)}")
    parser.add_argument(
        "--limit",
        type=int,
        default=catalog.DEFAULT_LIMIT,
        help=f"from 1 to {catalog.MAX_LIMIT}",
    )

    _add_source_args(
        command(
            dashboard,
            views="Parquet table of saved views",
            output="folder of the panel tables",
        )
    )

    parser = command(replay, input="JSON-lines file, glob or folder")
    _add_topic_args(parser)
    parser.add_argument(
        "--key-field",
        default=DEFAULT_KEY_FIELD,
        help="member to key by (default: %(default)s)",
    )
    parser.add_argument(
        "--max-events", type=int, default=0, help="send only this many; 0 sends all"
    )
    parser.add_argument(
        "--strict", action="store_true", help="send nothing if a line is no JSON object"
    )
    parser.add_argument(
        "--keep-key-order",
        action="store_true",
        help="send each key's messages to Kafka in order",
    )

    parser = command(
        archive,
        output="root of the archive",
        checkpoint="folder of the stream's checkpoint",
    )
    _add_topic_args(parser)
    _add_trigger_args(parser)
    parser.add_argument(
        "--from-beginning",
        action="store_true",
        help="include the backlog at the first start",
    )

    parser = command(
        compact, archive="root of the archive", output="root of its compacted copy"
    )
    parser.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, help="default: %(default)s"
    )

    command(
        daily,
        archive="root of the archive",
        output="folder of the daily table and its checkpoint",
    )

    parser = command(live, folder="folder of the table and its checkpoint")
    parser.add_argument(
        "name", choices=LIVE_TABLES, metavar="name", help="one of: %(choices)s"
    )
    _add_topic_args(
        parser,
        files="growing folder of JSON-lines files",
        log="growing folder of Parquet log files",
    )
    _add_trigger_args(parser)

    _add_output_args(
        command(read_live, folder="folder of the live table"), list(LIVE_TABLES)
    )
    parser = command(superseded, folder="folder of the live table")
    parser.add_argument(
        "name", choices=LIVE_TABLES, metavar="name", help="one of: %(choices)s"
    )

    command(
        load_lines,
        input="JSON-lines files",
        centers="Parquet table of centers",
        output="folder of both tables",
    )
    command(load_counts, input="CSV files", output="folder of both tables")
    _add_source_args(command(export_events, output="folder of the export"))
    _add_source_args(command(export_counts, output="folder of the export"))
    _add_output_args(
        command(query, data="folder of the input tables"), list(get_named_queries())
    )
    return root


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand. A request that cannot be met ends with a message and exit status 2."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.handler(
            spark or build_session(f"stocktide {args.handler.__name__}", args.web_ui),
            args,
        )
    except StocktideError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
