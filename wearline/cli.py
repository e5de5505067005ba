"""Command-line interface: run ``python -m wearline <job> ...``, or pass the same arguments to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wearline.functions.feature_names import DEFAULT_WINDOW
from wearline.models.ridge import DEFAULT_L2
from wearline.plans import dashboard, deliveries, life_model, promotion
from wearline.sources.catalog import PassthroughCatalog, Catalog
from wearline.sources.logs import LogSource, stream_lines
from wearline.sources.tables import read_table
from wearline.streaming import feed
from wearline.streaming.base import stream_table
from wearline.streaming.logs import LogIngest
from wearline.streaming.ridge import RidgeRefresh

_FEED_JOBS = {
    "readings": feed.CurrentReadings,
    "health": feed.SensorHealth,
    "daily": feed.DailyFeedMonitor,
}
_SCORING_JOBS = {"predictions": feed.LifePredictions, "alerts": feed.DueAlerts}


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    return (
        Catalog.from_table(spark.read.parquet(args.catalog))
        if args.catalog
        else Catalog.standard()
    )


def _build_log_source(spark: SparkSession, args: argparse.Namespace) -> LogSource:
    catalog = (
        PassthroughCatalog(args.as_subset)
        if args.as_subset
        else _load_catalog(spark, args)
    )
    return LogSource(
        args.logs, catalog, args.subsets, args.rejects, args.fail_on_malformed
    )


def _run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the inventory, the verdict on each file and the bad lines of delivered logs."""
    deliveries.validate_deliveries(
        spark, args.logs, args.out, _load_catalog(spark, args)
    )


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard CSV of the train files."""
    dashboard.extract_dashboard(
        spark, _build_log_source(spark, args), args.out, args.single_file
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard CSV and the scorecard, overview and heatmap tables."""
    dashboard.publish_fleet_report(spark, _build_log_source(spark, args), args.out)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save a remaining-life model per subset."""
    life_model.train_from_logs(
        spark, _build_log_source(spark, args), args.out, args.l2, args.window
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a CSV of predictions for the train and test files."""
    life_model.score_logs(
        spark, args.models, _build_log_source(spark, args), args.out, args.window
    )


def _run_promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain on the corrected readings and release the better model of each subset."""
    tables = (read_table(spark, args.tables, name) for name in promotion.INPUT_TABLES)
    promotion.retrain_and_promote(*tables, args.out, args.min_gain).show(truncate=False)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current as files arrive. Running it again with the same output resumes it."""
    if args.table == "telemetry":
        job = LogIngest(spark, args.out, _load_catalog(spark, args))
        stream = stream_lines(spark, args.source, args.files_per_batch)
    elif args.table == "models":
        job = RidgeRefresh(spark, args.out)
        stream = stream_table(spark, args.source, "readings", args.files_per_batch)
    else:
        if args.table in _FEED_JOBS:
            job = _FEED_JOBS[args.table](spark, args.out)
        elif args.models:
            job = _SCORING_JOBS[args.table](spark, args.out, args.models)
        else:
            raise SystemExit(f"Streaming {args.table} needs --models")
        stream = stream_table(spark, args.source, "service_feed", args.files_per_batch)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(stream, **trigger).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    catalog = argparse.ArgumentParser(add_help=False)
    catalog.add_argument(
        "--catalog",
        help="Parquet table of subsets and their file names (default: FD001 to FD004)",
    )
    files = argparse.ArgumentParser(add_help=False, parents=[catalog])
    files.add_argument(
        "logs", nargs="+", help="log files, or folders with logs at any depth"
    )
    logs = argparse.ArgumentParser(add_help=False, parents=[files])
    subset_group = logs.add_mutually_exclusive_group()
    subset_group.add_argument(
        "--subsets",
        nargs="+",
        help="subsets that must be present (default: all that are)",
    )
    subset_group.add_argument(
        "--as-subset",
        help="read every file, whatever its name, as a log of this subset",
    )
    malformed_group = logs.add_mutually_exclusive_group(required=True)
    malformed_group.add_argument(
        "--rejects", help="folder in which to set unusable lines aside"
    )
    malformed_group.add_argument(
        "--fail-on-malformed",
        action="store_true",
        help="stop if there is an unusable line",
    )

    parser = argparse.ArgumentParser(
        prog="wearline", description="Predictive maintenance for engine fleets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.add_argument("--out", required=True, help="output folder")
        job_parser.set_defaults(run=handler)
        return job_parser

    add_job("check", _run_check, files)
    add_job("dashboard", _run_dashboard, logs).add_argument(
        "--single-file", action="store_true", help="one sorted part"
    )
    add_job("report", _run_report, logs)
    train = add_job("train", _run_train, logs)
    train.add_argument(
        "--l2",
        type=float,
        default=DEFAULT_L2,
        help="ridge penalty (default: %(default)s)",
    )
    train.add_argument(
        "--window",
        type=int,
        default=DEFAULT_WINDOW,
        help="rows per frame (default: %(default)s)",
    )
    score = add_job("score", _run_score, logs)
    score.add_argument("--models", required=True, help="output of the train job")
    score.add_argument(
        "--window", type=int, help="rows per frame (default: that of the models)"
    )
    promote = add_job("promote", _run_promote)
    promote.add_argument("tables", help="folder of the fleet's Parquet tables")
    promote.add_argument(
        "--min-gain", type=float, default=0.0, help="share by which the error must fall"
    )
    stream = add_job("stream", _run_stream, catalog)
    stream.add_argument(
        "table",
        choices=["telemetry", *_FEED_JOBS, *_SCORING_JOBS, "models"],
        help="what to keep",
    )
    stream.add_argument(
        "source",
        help="folder in which logs, feed files or (for models) readings arrive",
    )
    stream.add_argument("--models", help="saved models, for predictions and alerts")
    stream.add_argument(
        "--files-per-batch", type=int, default=1000, help="default: %(default)s"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes' (default: catch up once)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    args.run(
        SparkSession.builder.appName("wearline")
        .config("spark.ui.enabled", "false")
        .getOrCreate(),
        args,
    )
