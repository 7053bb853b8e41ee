"""Command-line interface."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

import floodmark
from floodmark.jobs import names, training
from floodmark.jobs.experiment import Inputs, run_experiment
from floodmark.plans.catalogue import discover_queries
from floodmark.session import build_session
from floodmark.sources import schemas
from floodmark.sources.literals import create_literal_df
from floodmark.sources.topic import kafka_topic
from floodmark.storage.catalog import create_database
from floodmark.storage.scratch import clean_up_scratch
from floodmark.storage.table import Table
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming.log_files import log_file_stream
from floodmark.streaming.verdicts import Lookups, PreviewSink, prediction_stream


def list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def run_query(arguments: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a directory of input tables."""
    query = discover_queries()[arguments.query]
    options = dict(arguments.set)
    if arguments.warehouse:
        options["warehouse_dir"] = arguments.warehouse
    if unknown_options := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{arguments.query} takes no {', '.join(sorted(unknown_options))}"
        )
    return query(_get_or_create_session(), arguments.data, **options)


def experiment(arguments: argparse.Namespace) -> DataFrame:
    """Ingest raw files, train and save a random forest, and score queries, resuming a prior run."""
    inputs = Inputs(arguments.logs, arguments.names, arguments.labelled)
    return run_experiment(
        Warehouse(_get_or_create_session(), arguments.warehouse), inputs
    )


def load_logs(arguments: argparse.Namespace) -> DataFrame:
    """Incrementally load new log files from an inbox into the delivered_queries table."""
    warehouse = Warehouse(_get_or_create_session(), arguments.warehouse)
    return log_file_stream(arguments.inbox, warehouse, interval=arguments.every).run()


def watch(arguments: argparse.Namespace) -> DataFrame:
    """Classify a Kafka topic every minute with the saved model into the live_verdicts table."""
    spark = _get_or_create_session()
    warehouse = Warehouse(spark, arguments.warehouse)
    attacked_zones = create_literal_df(
        spark, [(zone,) for zone in arguments.attacked], schemas.ZONES
    )
    if arguments.scores:
        lookups = Lookups(attacked_zones, scores=warehouse.table(arguments.scores))
    else:
        lookups = Lookups(
            attacked_zones, pair_model=warehouse.table(names.BIGRAM_MODEL)
        )
    topic = kafka_topic(spark, arguments.servers, arguments.topic)
    stream = prediction_stream(
        topic, warehouse, lookups, warehouse.model(arguments.model)
    )
    preview_sink = PreviewSink(stream.sinks[-1], arguments.rows)
    return replace(stream, sinks=[*stream.sinks, preview_sink]).run()


def show(arguments: argparse.Namespace) -> DataFrame:
    """Show or export a stored table."""
    return (
        Warehouse(_get_or_create_session(), arguments.warehouse)
        .stored(arguments.table)
        .read()
    )


def publish(arguments: argparse.Namespace) -> None:
    """Register stored tables in a session catalog database so they can be queried with SQL."""
    warehouse = Warehouse(_get_or_create_session(), arguments.warehouse)
    database = arguments.database
    create_database(warehouse.spark, database, warehouse.database(database))
    for name in arguments.tables:
        warehouse.stored(name).register(database, name)


def list_tables(arguments: argparse.Namespace) -> None:
    """List a warehouse's tables, or the directories they no longer reference."""
    warehouse = Warehouse(_get_or_create_session(), arguments.warehouse)
    for name in warehouse.table_names():
        table = warehouse.stored(name)
        if arguments.unused:
            for path in table.unused_folders():
                print(path)
        elif isinstance(table, Table):
            print(f"{name:40}version {table.version().number}")
        else:
            print(f"{name:40}{len(table.folder.partitions('', depth=1))} partitions")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, writing its result to `--output` if given or printing the first rows."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(floodmark.__name__).setLevel(logging.INFO)
    result = arguments.action(arguments)
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)
    clean_up_scratch(result.sparkSession)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="floodmark", description=floodmark.__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = action.__doc__
        command = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        command.set_defaults(action=action)
        return command

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of tables and models"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument("--output", help="new folder for the result, as Parquet")
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    add_command("list", list_queries)

    command = add_command("run", run_query, output_parser)
    command.add_argument(
        "--warehouse", help="folder in which to keep tables and models"
    )
    command.add_argument(
        "query", choices=discover_queries(), metavar="query", help="see `list`"
    )
    command.add_argument("--data", required=True, help="folder of input tables")
    command.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further parameter of the query, as JSON or plain text",
    )

    command = add_command("experiment", experiment, warehouse_parser, output_parser)
    command.add_argument(
        "--logs", required=True, nargs="+", help="query-log files or folders"
    )
    command.add_argument(
        "--names", required=True, nargs="+", help="lists of ordinary names"
    )
    command.add_argument(
        "--labelled", required=True, nargs="+", help="labelled queries as CSV"
    )

    command = add_command("load-logs", load_logs, warehouse_parser, output_parser)
    command.add_argument(
        "--inbox", required=True, help="folder that log files are delivered to"
    )
    command.add_argument(
        "--every", help="keep watching at this interval, such as '10 minutes'"
    )

    command = add_command("watch", watch, warehouse_parser, output_parser)
    command.add_argument("--servers", required=True, help="Kafka bootstrap servers")
    command.add_argument("--topic", required=True)
    command.add_argument(
        "--model", default=training.FOREST, help="name of the saved classifier"
    )
    command.add_argument(
        "--scores", help="stored score table; by default names are scored live"
    )
    command.add_argument(
        "--attacked", nargs="*", default=[], help="zones to label as attacked"
    )

    add_command("show", show, warehouse_parser, output_parser).add_argument("table")

    command = add_command("publish", publish, warehouse_parser)
    command.add_argument("tables", nargs="+")
    command.add_argument("--database", required=True)

    command = add_command("tables", list_tables, warehouse_parser)
    command.add_argument(
        "--unused", action="store_true", help="list superseded folders instead"
    )
    return parser
