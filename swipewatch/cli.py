"""Command-line interface for running the jobs with ``python -m swipewatch`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import sys
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from swipewatch.jobs import datasets, training
from swipewatch.jobs.predictions import PredictionTable, process_requests
from swipewatch.jobs.reports import refresh_dashboard_from_files
from swipewatch.jobs.tracking import Registry
from swipewatch.models.bundle import BundleNotFound, load_bundle
from swipewatch.models.catalog import publish_bundle
from swipewatch.operators import validation
from swipewatch.operators.profiling import profile_dataset
from swipewatch.operators.synthetic import generate_transactions
from swipewatch.session import (
    get_or_create_session,
    scratch_scope,
    repartition_if_small,
)
from swipewatch.settings import DEFAULT_SEED, TrainingSettings
from swipewatch.sources.channels import open_channel
from swipewatch.sources.datasets import read_dataset, read_deliveries
from swipewatch.sources.tables import SCHEMAS, stream_parquet
from swipewatch.streaming.running import BATCH_INTERVAL
from swipewatch.streaming.scoring import score_stream
from swipewatch.streaming.service import MonitoredService

Options = argparse.Namespace

_CHANNEL_HELP = "a folder, or kafka://host:port/topic"
_ARGUMENTS = {
    "data": {"help": "CSV or Parquet file or folder of transactions"},
    "deliveries": {"help": "folder of delivered CSV files"},
    "requests": {"help": "Parquet folder of captured requests"},
    "log": {
        "help": "Parquet folder of the service's log, or the output of the command answer"
    },
    "tables": {"help": "folder of the input tables"},
    "output": {"help": "folder for the results"},
    "model": {"help": "folder of saved bundles"},
    "baseline": {"help": "folder of the saved drift baseline"},
    "registry": {"help": "folder of the model registry"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "source": {"type": open_channel, "help": _CHANNEL_HELP},
    "destination": {"type": open_channel, "help": _CHANNEL_HELP},
    "predictions": {"type": open_channel, "help": _CHANNEL_HELP},
    "dead_letters": {"type": open_channel, "help": _CHANNEL_HELP},
    "--registry": {"help": "track the runs and register the winner in this folder"},
    "--settings": {"type": Path, "help": "TOML file that overrides training settings"},
    "--limit": {"type": int, "help": "use only the first rows; 0 means all"},
    "--model-version": {"help": "use this version instead of the latest"},
    "--unlabelled": {"action": "store_true", "help": "do not require the column Class"},
    "--strict": {"action": "store_true", "help": "apply the request service's rules"},
    "--refuse-invalid": {
        "action": "store_true",
        "help": "refuse the dataset if any row is not clean",
    },
    "--interval": {"default": BATCH_INTERVAL, "help": "time between micro-batches"},
    "--console": {"action": "store_true", "help": "also print the predictions"},
    "--until-idle": {
        "action": "store_true",
        "help": "stop when all that has arrived is done",
    },
    "--rows": {"type": int, "default": 2000},
    "--frauds": {"type": int, "default": 80},
    "--seed": {"type": int, "default": DEFAULT_SEED},
}


def _settings(options: Options) -> TrainingSettings:
    return TrainingSettings().updated(
        tomllib.loads(options.settings.read_text()) if options.settings else {}
    )


def _counts(df: DataFrame, column: str) -> dict:
    return dict(df.groupBy(column).count().collect())


def synthesize(spark: SparkSession, options: Options) -> dict:
    """Write a synthetic labelled dataset as CSV."""
    datasets.export_dataset(
        generate_transactions(spark, options.rows, options.frauds, options.seed),
        options.output,
    )
    return {"n_rows": options.rows, "fraud_rows": options.frauds}


def validate(spark: SparkSession, options: Options) -> dict:
    """Validate a dataset, failing on the first rule violation."""
    dataset = read_dataset(spark, options.data)
    validation.require_valid(dataset, labelled=not options.unlabelled)
    if options.unlabelled:
        return {"n_rows": dataset.count()}
    return (
        profile_dataset(validation.filter_clean_rows(validation.cast_features(dataset)))
        .first()
        .asDict()
    )


def ingest(spark: SparkSession, options: Options) -> dict:
    """Load new CSV deliveries into a typed table, and quarantine the invalid ones."""
    result = datasets.ingest_deliveries(
        read_deliveries(spark, options.deliveries), options.output
    )
    return {
        "stored_rows": result.accepted.count(),
        "quarantined_files": result.quarantined.count(),
    }


def train(spark: SparkSession, options: Options) -> dict:
    """Train and compare candidate models, and save the best one."""
    registry = Registry(spark, options.registry) if options.registry else None
    return training.train(
        spark, options.data, options.output, _settings(options), options.limit, registry
    ).report


def retrain(spark: SparkSession, options: Options) -> dict:
    """Train, register the best model, and promote it if it qualifies."""
    registry = Registry(spark, options.registry)
    return training.retrain(
        spark,
        options.data,
        options.output,
        registry,
        _settings(options),
        options.refuse_invalid,
    )


def retrain_deliveries(spark: SparkSession, options: Options) -> dict:
    """Retrain on a directory of CSV deliveries, rejecting the whole batch if any file is invalid."""
    deliveries = read_deliveries(spark, options.deliveries)
    registry = Registry(spark, options.registry)
    attempt = training.retrain_from_deliveries(
        deliveries, options.output, registry, _settings(options)
    )
    if attempt.outcome != "trained":
        raise validation.InvalidDataset(json.dumps(attempt.report, indent=2))
    return attempt.report


def model_info(spark: SparkSession, options: Options) -> dict:
    """Show a saved model bundle's metadata and lineage."""
    return load_bundle(spark, options.model, options.model_version).info()


def release(spark: SparkSession, options: Options) -> dict:
    """Publish a saved bundle to the model tables used by the queries."""
    bundle = load_bundle(spark, options.model, options.model_version)
    publish_bundle(spark, bundle, options.tables)
    return bundle.info()


def publish(spark: SparkSession, options: Options) -> dict:
    """Publish a dataset's rows as JSON messages without labels."""
    return {
        "published": datasets.publish_transactions(
            spark, options.data, options.destination, options.limit
        )
    }


def score(spark: SparkSession, options: Options) -> None:
    """Score a message stream, routing invalid messages to the dead-letter queue."""
    score_stream(
        spark,
        options.source,
        options.predictions,
        options.dead_letters,
        options.model,
        options.checkpoint,
        model_version=options.model_version,
        strict=options.strict,
        console=options.console,
        until_idle=options.until_idle,
    )


def redrive(spark: SparkSession, options: Options) -> dict:
    """Score dead-letter messages that pass request validation."""
    table = PredictionTable(spark, options.output)
    bundle = load_bundle(spark, options.model, options.model_version)
    table.redrive(
        options.dead_letters.read(spark), bundle, f"{options.output}/unrecoverable"
    )
    return _counts(table.read(), "origin")


def answer(spark: SparkSession, options: Options) -> dict:
    """Process captured requests as a batch and log the responses."""
    try:
        bundle = load_bundle(spark, options.model, options.model_version)
    except BundleNotFound:
        bundle = None
    return _counts(
        process_requests(
            repartition_if_small(spark.read.parquet(options.requests)),
            bundle,
            options.output,
        ),
        "status",
    )


def monitor(spark: SparkSession, options: Options) -> None:
    """Process a request stream and update counters and drift gauges, even before a model or baseline exists."""
    requests = stream_parquet(spark, options.requests, SCHEMAS["api_requests"])
    artifact_args = (options.model, options.baseline, options.model_version)
    service = MonitoredService.from_storage(spark, options.output, *artifact_args)
    service.follow(requests, until_idle=options.until_idle, interval=options.interval)


def dashboard(spark: SparkSession, options: Options) -> dict:
    """Incrementally refresh the dashboard table from the service log."""
    return {
        "intervals": refresh_dashboard_from_files(
            spark, options.log, options.output
        ).count()
    }


_COMMANDS: dict[Callable[[SparkSession, Options], dict | None], str] = {
    synthesize: "output --rows --frauds --seed",
    validate: "data --unlabelled",
    ingest: "deliveries output",
    train: "data output --limit --settings --registry",
    retrain: "data output registry --settings --refuse-invalid",
    retrain_deliveries: "deliveries output registry --settings",
    model_info: "model --model-version",
    release: "model tables --model-version",
    publish: "data destination --limit",
    score: "source predictions dead_letters model checkpoint --model-version --strict --console --until-idle",
    redrive: "dead_letters model output --model-version",
    answer: "requests model output --model-version",
    monitor: "requests model baseline output --model-version --until-idle --interval",
    dashboard: "log output",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its result as JSON. Return exit code 1 for invalid input or missing artifacts."""
    parser = argparse.ArgumentParser(
        prog="swipewatch", description="Card-fraud training, scoring and monitoring."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in arg_names.split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_or_create_session()
    try:
        with scratch_scope(spark):
            result = options.command(spark, options)
    except (validation.InvalidDataset, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result, indent=2))
    return 0
