"""Command-line interface. Spark settings come from ``spark-submit`` or ``spark-defaults.conf``."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardflow.errors import GateFailedError, WardflowError
from wardflow.jobs import monitoring as monitoring_jobs
from wardflow.jobs import serving
from wardflow.jobs.corpus import CorpusLayers
from wardflow.jobs.evaluation import calibrate, evaluate_challengers
from wardflow.jobs.release import benchmark_run, release_delivery, release_run
from wardflow.jobs.training import new_run_id, run_corpus, stage_run
from wardflow.operators.gates import DEFAULT_FLOOR
from wardflow.operators.models import BACKENDS, LinearModels
from wardflow.operators.reconciliation import both_logs
from wardflow.plans import (
    corpus,
    evaluation,
    features,
    inputs,
    latency,
    monitoring,
    release,
    scoring,
    streams,
    training,
)
from wardflow.sources.deliveries import read_delivery
from wardflow.sources.registry import ModelRegistry
from wardflow.sources.storage import Location
from wardflow.sources.tables import SCHEMAS, read_corpus, read_table
from wardflow.streaming import monitoring as live
from wardflow.streaming import totals
from wardflow.streaming.feeds import read_file_stream
from wardflow.streaming.job import StreamJob
from wardflow.streaming.reconciliation import LogReconciliation
from wardflow.streaming.scoring import CallScoring
from wardflow.streaming.silence import SilenceAlerts
from wardflow.streaming.silver import SilverUpsert

_PLAN_MODULES = (
    corpus,
    features,
    training,
    scoring,
    evaluation,
    release,
    latency,
    monitoring,
    streams,
)
_LOG_STREAMS = {
    "request-panels": (live.RequestPanels, "request_log"),
    "prediction-panels": (live.PredictionPanels, "prediction_log"),
    "alerts": (live.RequestAlerts, "request_log"),
    "outages": (live.DownNotifications, "heartbeats"),
    "histograms": (totals.LatencyHistograms, "request_log"),
    "mix": (totals.PredictedMix, "prediction_log"),
}
_FOLDER_ARG_HELP = {
    "data": "folder of the input tables",
    "registry": "root of the model registry",
    "out": "where the results go",
    "source": "folder in which Parquet files land",
    "predictions": "folder in which the prediction log lands, beside the request log in --source",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check or a gate fails."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in _discover_queries().items():
            print(f"{name:28}{query_fn.__doc__.splitlines()[0]}")
        return 0
    try:
        args.run(
            SparkSession.builder.appName(f"wardflow {args.command}").getOrCreate(), args
        )
    except WardflowError as error:
        print(f"wardflow: {error}", file=sys.stderr)
        return 1
    return 0


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query_fn
        for module in _PLAN_MODULES
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query, and show its first rows or write all of them as Parquet."""
    result_df = _discover_queries()[args.name](spark, args.data)
    if args.out:
        Location(spark, args.out).write(result_df)
    else:
        result_df.show(truncate=40)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Build the bronze, silver and gold layers from input CSV files."""
    layers = CorpusLayers(Location(spark, args.out))
    taxonomy = inputs.read_taxonomy(spark, args.data)
    layers.prepare(_read_corpus_files(spark, args), taxonomy, args.strict).show(
        truncate=False
    )


def _read_corpus_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.delivery:
        return read_delivery(
            Location(spark, args.delivery), multiline=not args.single_line
        )
    return read_table(spark, args.data, "corpus_files")


def _weekly(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files, then train, release and benchmark a model."""
    registry = ModelRegistry(Location(spark, args.registry))
    files_df = _read_corpus_files(spark, args)
    taxonomy = inputs.read_taxonomy(spark, args.data)
    release_delivery(files_df, taxonomy, registry, args.run_id, args.floor, args.strict)
    _report_release(registry, args.run_id)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and stage a model without releasing it."""
    if args.corpus:
        corpus_df = CorpusLayers(Location(spark, args.corpus)).bronze()
    else:
        corpus_df = read_corpus(spark, args.data)
    registry = ModelRegistry(Location(spark, args.registry))
    taxonomy = inputs.read_taxonomy(spark, args.data)
    stage_run(
        corpus_df,
        taxonomy,
        registry,
        args.run_id,
        args.strict,
        args.baseline,
        args.c_values,
    )
    registry.records(args.run_id).show(truncate=False)


def _calibrate(spark: SparkSession, args: Namespace) -> None:
    """Calibrate a run's probabilities, and show its test calibration error before and after."""
    registry = ModelRegistry(Location(spark, args.registry))
    staged = registry.staged(args.run_id)
    calibrate(staged, run_corpus(registry, args.run_id).gold())
    staged.calibration.report().select(
        "is_calibrated", "calibration_error"
    ).distinct().show()


def _challenge(spark: SparkSession, args: Namespace) -> None:
    """Show whether a staged run outperforms the published model on the run's held-out texts."""
    registry = ModelRegistry(Location(spark, args.registry))
    staged = registry.staged(args.run_id)
    champion = registry.served()
    if staged.model_id == champion.head.model_id:
        print(f"run {args.run_id} is the published model")
        return
    models = LinearModels.combine([champion, staged.model])
    gold_df = run_corpus(registry, args.run_id).gold()
    evaluate_challengers(
        models, champion.head.model_id, gold_df, staged.folder / "challenge"
    ).show()


def _release(spark: SparkSession, args: Namespace) -> None:
    """Evaluate a staged run, and promote it if it passes all gates."""
    registry = ModelRegistry(Location(spark, args.registry))
    release_run(registry, args.run_id, args.floor)
    _report_release(registry, args.run_id, args.measure)


def _report_release(
    registry: ModelRegistry, run_id: str, run_benchmark: bool = True
) -> None:
    staged = registry.staged(run_id)
    for check in staged.verdicts():
        print(
            f"{check.gate}: {check.verdict} (measured {check.measured}, limit {check.threshold})"
        )
    if not registry.was_released(staged):
        raise GateFailedError(f"run {run_id} was not promoted")
    print(f"run {run_id} was promoted as {staged.model.head.model_version}")
    if run_benchmark:
        benchmark_run(registry, run_id).show(truncate=False)


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Train and release a model in a single command."""
    _train(spark, args)
    _release(spark, args)


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show the published model and its backends."""
    registry = ModelRegistry(Location(spark, args.registry))
    model = registry.served()
    print(f"version {model.head.model_version}, classes {', '.join(model.classes)}")
    for backend, folder in registry.current_release()["backends"].items():
        print(
            f"{backend}: {(registry.root / folder).size_bytes() / 1024:.0f} KB in {folder}"
        )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Score the API calls table with the published model."""
    registry = ModelRegistry(Location(spark, args.registry))
    curves = registry.current().calibration.curves() if args.calibrated else None
    calls_df = read_table(spark, args.data, "api_calls")
    output_dir = Location(spark, args.out)
    responses_df = serving.serve(
        calls_df, registry.served(args.backend), output_dir, curves
    )
    responses_df.groupBy("status_code").count().show()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the metrics snapshot and the dashboard panels from the logs."""
    logs = [
        read_table(spark, args.data, name) for name in ("request_log", "prediction_log")
    ]
    snapshot_df = monitoring_jobs.publish_snapshot(
        *logs, Location(spark, args.out) / "snapshot"
    )
    panels_df = monitoring_jobs.publish_panels(
        *logs, Location(spark, args.out) / "panels"
    )
    print(
        f"published {snapshot_df.count()} series and {panels_df.count()} panel points"
    )


def _follow_logs(spark: SparkSession, args: Namespace) -> None:
    """Update panels, alerts or totals from a log stream."""
    job_class, table_name = _LOG_STREAMS[args.job]
    job = job_class(Location(spark, args.out))
    if args.grace is None or args.once or not isinstance(job, live.TickJob):
        _follow(job, table_name, args)
    else:
        query = job.start(
            _read_landing_stream(spark, args.source, table_name, args),
            args.state_partitions,
        )
        job.keep_time(query, args.grace)


def _follow_probes(spark: SparkSession, args: Namespace) -> None:
    """Alert on instances with missing heartbeats, using wall-clock time unless --once is given."""
    job = SilenceAlerts(
        Location(spark, args.out), follow_clock=not args.once, grace_s=args.grace
    )
    _follow(job, "heartbeats", args)


def _reconcile_logs(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the request and prediction logs, recording unmatched responses and predictions."""
    requests_df = _read_landing_stream(spark, args.source, "request_log", args)
    predictions_df = _read_landing_stream(
        spark, args.predictions, "prediction_log", args
    )
    job = LogReconciliation(Location(spark, args.out))
    _run_stream(job, both_logs(requests_df, predictions_df), args)


def _follow_calls(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of API calls with the published model."""
    model = ModelRegistry(Location(spark, args.registry)).served(args.backend)
    _follow(CallScoring(Location(spark, args.out), model), "api_calls", args)


def _follow_corpus(spark: SparkSession, args: Namespace) -> None:
    """Upsert a stream of labelled rows into the silver table."""
    job = SilverUpsert(
        Location(spark, args.out), inputs.read_taxonomy(spark, args.data)
    )
    _follow(job, "abstracts", args)


def _follow(job: StreamJob, table_name: str, args: Namespace) -> None:
    _run_stream(
        job, _read_landing_stream(job.root.spark, args.source, table_name, args), args
    )


def _read_landing_stream(
    spark: SparkSession, folder: str, table_name: str, args: Namespace
) -> DataFrame:
    return read_file_stream(
        Location(spark, folder), SCHEMAS[table_name], args.batch_bytes
    )


def _run_stream(job: StreamJob, stream_df: DataFrame, args: Namespace) -> None:
    if args.once:
        job.catch_up(stream_df, args.state_partitions)
        job.read().show(truncate=40)
    else:
        job.start(stream_df, args.state_partitions).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardflow", description="Clinical text triage on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name: str, handler: Callable, *folder_args: str) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for folder_arg in folder_args:
            sub.add_argument(
                f"--{folder_arg}", required=True, help=_FOLDER_ARG_HELP[folder_arg]
            )
        if "source" in folder_args:
            sub.add_argument("--once", action="store_true", help="stop when caught up")
            sub.add_argument(
                "--batch-bytes", type=int, help="most input per micro-batch"
            )
            sub.add_argument(
                "--state-partitions", type=int, help="fixed by the first start"
            )
        return sub

    query = add_command("query", _query, "data")
    query.add_argument("name", choices=_discover_queries(), metavar="NAME")
    query.add_argument("--out", help="a new folder for the result")

    prepare = add_command("prepare", _prepare, "data", "out")
    weekly = add_command("weekly", _weekly, "data", "registry")
    for sub in prepare, weekly:
        sub.add_argument(
            "--delivery", help="folder of CSV files to use instead of corpus_files"
        )
        sub.add_argument(
            "--single-line", action="store_true", help="no record spans lines"
        )
        sub.add_argument(
            "--strict", action="store_true", help="fail on bad files and labels"
        )

    train = add_command("train", _train, "data", "registry")
    promote = add_command("release", _release, "registry")
    retrain = add_command("retrain", _retrain, "data", "registry")
    promote.add_argument("--run-id", required=True, help="the run to release")
    for sub in train, retrain, weekly:
        sub.add_argument(
            "--run-id", default=new_run_id(), help="repeat an id to resume its run"
        )
    for sub in train, retrain:
        sub.add_argument(
            "--corpus", help="output of 'prepare' to use instead of abstracts"
        )
        sub.add_argument("--strict", action="store_true", help="fail on unknown labels")
        sub.add_argument("--baseline", action="store_true", help="also fit the forest")
        sub.add_argument(
            "--c-values",
            type=float,
            nargs="+",
            default=[1.0],
            help="the inverse penalty, or several to choose from by cross-validation",
        )
    for sub in promote, retrain, weekly:
        sub.add_argument(
            "--floor", type=float, default=DEFAULT_FLOOR, help="least val macro-F1"
        )
    for sub in promote, retrain:
        sub.add_argument(
            "--measure", action="store_true", help="store the backends' throughput"
        )
    for name, handler in ("calibrate", _calibrate), ("challenge", _challenge):
        add_command(name, handler, "registry").add_argument(
            "--run-id", required=True, help="a staged run"
        )
    add_command("status", _status, "registry")

    serve = add_command("serve", _serve, "data", "registry", "out")
    follow_calls = add_command(
        "follow-calls", _follow_calls, "source", "registry", "out"
    )
    for sub in serve, follow_calls:
        sub.add_argument("--backend", choices=BACKENDS, default="fp64")
    serve.add_argument(
        "--calibrated", action="store_true", help="apply the model's calibration"
    )

    add_command("monitor", _monitor, "data", "out")
    logs = add_command("follow-logs", _follow_logs, "source", "out")
    logs.add_argument("job", choices=_LOG_STREAMS)
    logs.add_argument(
        "--grace",
        type=int,
        help="close ticks by the clock, given the seconds a row takes to land",
    )
    probes = add_command("follow-probes", _follow_probes, "source", "out")
    probes.add_argument(
        "--grace", type=int, default=30, help="seconds a probe may take to land"
    )
    add_command("reconcile-logs", _reconcile_logs, "source", "predictions", "out")
    add_command("follow-corpus", _follow_corpus, "source", "data", "out")
    return parser
