"""Command-line interface: run a feed, ingest or backfill a topic, export trades, or run any job."""

from __future__ import annotations

import argparse
import inspect
import json
import pathlib
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tradeloom import plans
from tradeloom.operators import publishing
from tradeloom.operators.envelopes import TRADES_TOPIC
from tradeloom.operators.export import export_trades, get_export_folder
from tradeloom.operators.vocabularies import warn_unexpected_roots
from tradeloom.session import build_session
from tradeloom.sources.dataset import Dataset
from tradeloom.sources.topics import DEFAULT_FLUSH, FileTopics, FlushPolicy, KafkaTopics
from tradeloom.sources.workspace import materialize
from tradeloom.streaming.backfill import publish_backfill_then_live
from tradeloom.streaming.derived import read_derived
from tradeloom.streaming.feed import TRADES_FOLDER, Feed, RoutedFeed
from tradeloom.streaming.feed_status import get_partition_status
from tradeloom.streaming.ingest import Ingest, TopicIngest, TopicRouter
from tradeloom.vocabulary import DEFAULT_VOCABULARY, Vocabulary

Job = Callable[[SparkSession, str], DataFrame]

_DEFAULT_SHOW_ROWS = 20


def available_jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = [import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name[0] != "_"
        and _get_parameter_names(function)[:2] == ["spark", "data_dir"]
    }


def _get_parameter_names(job: Job) -> list[str]:
    return list(inspect.signature(job).parameters)


def _vocabulary_file(path: str) -> tuple[str, Vocabulary]:
    """Load a vocabulary from a JSON config file, using the file stem as its name."""
    file = pathlib.Path(path)
    return file.stem, Vocabulary(**json.loads(file.read_text(encoding="utf-8")))


def _get_vocabulary(options: argparse.Namespace) -> Vocabulary:
    return options.vocabulary[-1][1] if options.vocabulary else DEFAULT_VOCABULARY


def _route(text: str) -> tuple[str, str]:
    topic, table = text.split("=")
    return topic, table


def _create_topics(
    spark: SparkSession, options: argparse.Namespace
) -> FileTopics | KafkaTopics:
    return (
        KafkaTopics(spark, options.kafka)
        if options.kafka
        else FileTopics(spark, options.files)
    )


def _create_source(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, dict]:
    """Return the source stream and the settings shared by all ingest jobs."""
    limits = options.flush_records, options.flush_seconds, options.flush_bytes
    flush = FlushPolicy(*limits, poll_seconds=1 if options.kafka else None)
    settings = {
        "flush": flush,
        "schematize": options.schematize,
        "recover": options.catch_up,
    }
    topics = list(dict(options.route)) or [options.topic]
    if options.files:
        return FileTopics(spark, options.files).stream(topics), settings
    return KafkaTopics(spark, options.kafka).stream(topics, flush), settings


def _run_stream(
    spark: SparkSession, job: Feed | RoutedFeed | Ingest, once: bool
) -> None:
    if once:
        job.drain()
    else:
        job.start()
        spark.streams.awaitAnyTermination()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    records, settings = _create_source(spark, options)
    paths = options.table, options.progress
    if options.route:
        job = TopicRouter(records, dict(options.route), *paths, **settings)
    else:
        job = TopicIngest(records, *paths, options.topic, **settings)
    _run_stream(spark, job, options.once)


def _feed(spark: SparkSession, options: argparse.Namespace) -> None:
    records, settings = _create_source(spark, options)
    settings |= {"vocabulary": _get_vocabulary(options), "strict": options.strict}
    if options.route:
        feed = RoutedFeed(records, options.folder, dict(options.route), **settings)
    else:
        feed = Feed(records, options.folder, options.topic, **settings)
    _run_stream(spark, feed, options.once)


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    get_partition_status(spark, options.folder).orderBy("partition_id").show(
        1000, truncate=False
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    requests, templates = map(spark.read.parquet, (options.requests, options.templates))
    templates = publishing.broadcast_templates_if_small(templates)
    start = None if options.live else options.start
    config = publishing.Backfill(
        options.topic, start, options.step, options.max_messages, options.clock
    )
    invalid_requests = publishing.get_invalid_requests(requests, templates)
    invalid_requests.write.parquet(options.set_aside, mode="append")
    publish_backfill_then_live(
        requests, templates, _create_topics(spark, options), config
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    trades = read_derived(spark, f"{options.folder}/{TRADES_FOLDER}")
    result = export_trades(trades, options.location, options.attributes)
    get_export_folder(spark, options.location).files().show(truncate=False)
    print(result)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = available_jobs()[options.name]
    job_kwargs = {}
    if "vocabulary" in _get_parameter_names(job):
        job_kwargs["vocabulary"] = _get_vocabulary(options)
    elif "vocabularies" in _get_parameter_names(job) and options.vocabulary:
        job_kwargs["vocabularies"] = dict(options.vocabulary)
    result = job(spark, options.data_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
        result = spark.read.schema(result.schema).parquet(options.output)
    else:
        result = materialize(result.limit(_DEFAULT_SHOW_ROWS + 1))
        result.show(_DEFAULT_SHOW_ROWS)
    if "vocabulary" in job_kwargs and result.isEmpty():
        warn_unexpected_roots(
            Dataset(spark, options.data_dir).documents(), job_kwargs["vocabulary"]
        )


def _topic_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="the Kafka cluster that has the topic"
    )
    source.add_argument(
        "--files", metavar="FOLDER", help="a folder of topic records instead"
    )
    parser.add_argument("--topic", default=TRADES_TOPIC)
    return parser


def _stream_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_topic_options()])
    parser.add_argument(
        "--once", action="store_true", help="stop when the backlog is done"
    )
    parser.add_argument("--flush-records", type=int, default=DEFAULT_FLUSH.max_records)
    parser.add_argument(
        "--flush-seconds", type=float, default=DEFAULT_FLUSH.max_seconds
    )
    parser.add_argument("--flush-bytes", type=int, default=DEFAULT_FLUSH.max_bytes)
    parser.add_argument(
        "--route",
        type=_route,
        action="append",
        default=[],
        metavar="TOPIC=TABLE",
        help="land a topic in a subfolder of that name, instead of --topic (may be repeated)",
    )
    parser.add_argument(
        "--schematize", action="store_true", help="add a column per envelope key"
    )
    parser.add_argument(
        "--catch-up",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="if the progress was lost, land only what the tables lack",
    )
    return parser


def _vocabulary_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--vocabulary",
        type=_vocabulary_file,
        action="append",
        metavar="FILE",
        help="JSON file of root, namespace and schemes (vocabulary_feed takes several)",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tradeloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: Callable | None,
        summary: str,
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest = add_command(
        "ingest", _ingest, "land a topic in a raw table", _stream_options()
    )
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--progress", required=True)

    feed = add_command(
        "feed",
        _feed,
        "keep raw, message and trade tables current",
        _stream_options(),
        _vocabulary_options(),
    )
    feed.add_argument("folder", help="where the tables and their progress are kept")
    feed.add_argument("--strict", action="store_true", help="fail on a bad document")

    status = add_command(
        "status", _status, "show how complete and fresh a feed's partitions are"
    )
    status.add_argument("folder", help="the feed's folder")

    backfill = add_command(
        "backfill", _backfill, "publish history, then go on live", _topic_options()
    )
    backfill.add_argument("--requests", required=True)
    backfill.add_argument("--templates", required=True)
    backfill.add_argument(
        "--set-aside", required=True, help="a table for the unusable requests"
    )
    backfill.add_argument("--start", type=float, default=publishing.Backfill.start)
    backfill.add_argument("--step", type=float, default=publishing.Backfill.step)
    backfill.add_argument(
        "--max-messages", type=int, help="stop there, without going live"
    )
    backfill.add_argument(
        "--clock", type=float, help="epoch seconds to take for now; nothing waits"
    )
    backfill.add_argument("--live", action="store_true", help="send no history")

    export = add_command("export", _export, "publish a feed's trade table as XML files")
    export.add_argument("folder", help="the feed's folder")
    export.add_argument("location")
    export.add_argument(
        "--attributes", action="store_true", help="write columns as attributes"
    )

    job = add_command(
        "run", _job, "run a ready-made job on a dataset", _vocabulary_options()
    )
    job.add_argument("name", choices=available_jobs(), metavar="name")
    job.add_argument("data_dir", help="a dataset folder, or that of a feed")
    job.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )

    add_command("list", None, "list the ready-made jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The master and cluster settings come from ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, job in sorted(available_jobs().items()):
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    else:
        options.run(SparkSession.getActiveSession() or build_session(), options)
