"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortcast.census.tables import KEY, RECORD_TABLES, SIDE_TABLES, SourceTables
from cohortcast.errors import CohortcastError
from cohortcast.learning.regressors import (
    Boosting,
    Forest,
    Settings,
    Supplied,
    Tree,
    validate_setting_names,
)
from cohortcast.learning.search import Grid
from cohortcast.operators.sampling import SEED
from cohortcast.plans.any_table import fit_and_score_table
from cohortcast.plans.build import QUICK_BUILD, WIDE_BUILD, BuildSettings, build
from cohortcast.plans.corrections import apply_corrections
from cohortcast.plans.diagnose import diagnose
from cohortcast.plans.ingest import Delivery, inferred_types, ingest
from cohortcast.plans.late_records import merge_late_table, save_labeled_features
from cohortcast.plans.prepare import prepare
from cohortcast.plans.produce import produce
from cohortcast.plans.run import Run
from cohortcast.plans.tune import grid_from_settings, tune
from cohortcast.queries import (
    assembly,
    drift,
    models,
    preprocessing,
    quality,
    sampling,
    stages,
    streams,
)
from cohortcast.session import build_session, create_local_df
from cohortcast.sources.versioned import UpsertTable, VersionedTable
from cohortcast.streaming import features, monitors
from cohortcast.streaming.runner import read_source_stream

Arguments = argparse.Namespace

# Built-in queries: the public functions of the query modules, each taking a Spark session and a source folder.
QUERIES = {
    name: function
    for module in (
        assembly,
        quality,
        sampling,
        preprocessing,
        drift,
        models,
        stages,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each model family to its section in the settings file.
_SECTIONS = {
    Tree: "baseline",
    Forest: "forest",
    Boosting: "boosting",
    Supplied: "supplied",
}

_PATH_HELP = {
    "csv": "folder of the CSV delivery",
    "sources": "folder of the typed source tables",
    "datasets": "folder of the train, holdout and scoring tables",
    "models": "folder for the baseline, the final model and their comparison",
    "model": "a saved model, usually MODELS/final",
    "export": "folder of the predictions CSV",
    "reports": "folder for the diagnostic tables",
    "features": "folder of the versioned feature table",
    "table": "a Parquet table",
    "output": "folder for everything that the job saves",
}


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a CSV delivery into typed source tables."""
    return ingest(spark, Delivery(args.csv, **args.layout), args.sources)


def _infer_types(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the types that CSV sources would get without a schema."""
    return inferred_types(spark, args.csv)


def _prepare(spark: SparkSession, args: Arguments) -> DataFrame:
    """Assemble the predictors and save train, holdout and scoring tables."""
    return prepare(spark, args.sources, args.datasets, args.seed)


def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cross-validate three models, select one and save it."""
    return build(spark, args.datasets, args.models, _build_settings(args))


def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Search the grid of one regressor and save the refitted winner."""
    return tune(
        spark, args.datasets, grid_from_settings(args.settings), args.model, args.seed
    )


def _model_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Select a model for any table and predict its rows."""
    df = spark.read.parquet(args.table)
    return fit_and_score_table(
        df, args.key, args.label, args.output, _build_settings(args), args.codes
    )


def _correct(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a later delivery of a side table to the scoring table and the export."""
    tables = SourceTables(spark, args.sources).inspect([args.table])
    result = apply_corrections(
        spark, args.datasets, args.model, args.export, tables, args.table
    )
    return result.groupBy("changed").count()


def _superseded(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the old versions of a versioned table, which a retention job may remove."""
    paths = VersionedTable(spark, args.folder, max(args.keep, 1)).superseded()
    return create_local_df(spark, [(path,) for path in paths], "path string")


def _produce(spark: SparkSession, args: Arguments) -> DataFrame:
    """Measure a saved model on the holdout and export its predictions."""
    return produce(spark, args.model, args.datasets, args.export, args.single_file)


def _diagnose(spark: SparkSession, args: Arguments) -> DataFrame:
    """Save the error, drift and importance reports of a saved model."""
    return diagnose(
        spark,
        args.model,
        args.datasets,
        args.export,
        args.reports,
        args.seed,
        args.importance_sample,
    )


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run all four stages, continuing a stopped run in the same folder."""
    source = Delivery(args.csv, **args.layout) if args.csv else args.sources
    run = Run(spark, source, args.output, _build_settings(args))
    run.execute(resume=not args.fresh)
    return run.summary()


def _save_features(spark: SparkSession, args: Arguments) -> None:
    """Save the labeled feature table, leaving out side tables that are still awaited."""
    save_labeled_features(
        SourceTables(spark, args.sources),
        VersionedTable(spark, args.features),
        args.awaited,
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a side table that has arrived late into the saved feature table."""
    merge_late_table(
        VersionedTable(spark, args.features),
        SourceTables(spark, args.sources),
        args.table,
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Process the files that arrive in a source table's folder."""
    if args.job in ("score", "errors") and not args.model:
        raise CohortcastError(f"The {args.job} stream needs --model.")
    source = {"club-counts": "sport_memberships", "errors": "learn_persons"}.get(
        args.job, "scoring_persons"
    )
    tables = SourceTables(spark, args.sources)
    tables.inspect(filter(tables.is_present, tables))
    schema = tables[source].schema if tables.is_present(source) else None
    stream_df = read_source_stream(
        spark, args.sources, source, args.files_per_batch, schema
    )
    counts = UpsertTable(spark, args.output, KEY)
    report = VersionedTable(spark, args.output)
    interval = args.interval
    launchers = {
        "club-counts": lambda: features.start_club_counts(stream_df, counts, interval),
        "features": lambda: features.start_feature_assembly(
            stream_df, tables, args.output, interval
        ),
        "score": lambda: features.start_scoring(
            stream_df, tables, args.model, args.output, interval
        ),
        "errors": lambda: monitors.start_model_monitor(
            stream_df, tables, args.model, report, interval=interval
        ),
        "drift": lambda: monitors.start_drift_monitor(
            stream_df, tables, report, interval=interval
        ),
        "intake": lambda: monitors.start_intake_checks(
            stream_df, tables, report, interval
        ),
    }
    launchers[args.job]().awaitTermination()
    if args.job == "club-counts":
        counts.compact()


def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a ready-made query on the source tables."""
    result = QUERIES[args.name](spark, args.sources, **_query_options(args))
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def _query_options(args: Arguments) -> dict[str, Any]:
    """Build the query's kwargs: its default models and grids with settings overrides, and the model output path."""
    parameters = inspect.signature(QUERIES[args.name]).parameters
    options = {}
    sections = []
    for name, default in (
        (name, parameter.default) for name, parameter in parameters.items()
    ):
        if isinstance(default, BuildSettings):
            options[name] = default.overridden(args.settings)
            sections += args.settings
        elif isinstance(default, Grid):
            sections.append(_SECTIONS[type(default.base)])
            options[name] = default.overridden(args.settings.get(sections[-1], {}))
        elif isinstance(default, Settings):
            sections.append(_SECTIONS[type(default)])
            options[name] = default.changed(args.settings.get(sections[-1], {}))
    validate_setting_names(args.settings, sections or ["none"], args.name)
    if args.model and "model_path" not in parameters:
        raise CohortcastError(f"{args.name} saves no model.")
    return options | ({"model_path": args.model} if args.model else {})


def _build_settings(args: Arguments) -> BuildSettings:
    return replace(
        args.preset or BuildSettings(), trial=args.trial, seed=args.seed
    ).overridden(args.settings)


def _json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"can't read {path}: {error}") from error


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortcast", description="Predict a person-level target with Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_HELP[option]
            )
        return subparser

    run_cmd = add_command("run", _run, "output")
    ingest_cmd = add_command("ingest", _ingest, "csv", "sources")
    prepare_cmd = add_command("prepare", _prepare, "sources", "datasets")
    build_cmd = add_command("build", _build, "datasets", "models")
    tune_cmd = add_command("tune", _tune, "datasets", "model")
    model_table_cmd = add_command("model-table", _model_table, "table", "output")
    correct_cmd = add_command(
        "correct", _correct, "sources", "datasets", "model", "export"
    )
    superseded_cmd = add_command("superseded", _superseded)
    produce_cmd = add_command("produce", _produce, "model", "datasets", "export")
    diagnose_cmd = add_command(
        "diagnose", _diagnose, "model", "datasets", "export", "reports"
    )
    save_cmd = add_command("save-features", _save_features, "sources", "features")
    merge_cmd = add_command("merge", _merge, "sources", "features")
    stream_cmd = add_command("stream", _stream, "sources", "output")
    query_cmd = add_command("query", _query, "sources")
    add_command("infer-types", _infer_types, "csv")

    inputs = run_cmd.add_mutually_exclusive_group(required=True)
    for option in ("csv", "sources"):
        inputs.add_argument(f"--{option}", help=_PATH_HELP[option])
    run_cmd.add_argument(
        "--fresh", action="store_true", help="redo finished stages too"
    )
    for cmd in (run_cmd, ingest_cmd):
        cmd.add_argument(
            "--layout",
            type=_json_file,
            default={},
            help="JSON file that describes the delivery",
        )
    for cmd in (run_cmd, build_cmd, model_table_cmd, tune_cmd, query_cmd):
        cmd.add_argument(
            "--settings",
            type=_json_file,
            default={},
            help="JSON file with model settings and grids",
        )
    for cmd in (run_cmd, build_cmd, model_table_cmd):
        presets = cmd.add_mutually_exclusive_group()
        presets.add_argument(
            "--quick",
            dest="preset",
            action="store_const",
            const=QUICK_BUILD,
            help="small models",
        )
        presets.add_argument(
            "--wide",
            dest="preset",
            action="store_const",
            const=WIDE_BUILD,
            help="two wide grids",
        )
        cmd.add_argument(
            "--trial", action="store_true", help="train on 5,000 sampled rows"
        )
    for cmd in (
        run_cmd,
        prepare_cmd,
        build_cmd,
        model_table_cmd,
        tune_cmd,
        diagnose_cmd,
    ):
        cmd.add_argument("--seed", type=int, default=SEED)
    model_table_cmd.add_argument(
        "--key", required=True, help="the column that identifies a row"
    )
    model_table_cmd.add_argument(
        "--label", required=True, help="the numeric column to predict"
    )
    model_table_cmd.add_argument(
        "--codes", nargs="*", default=[], help="numeric columns that are categories"
    )
    correct_cmd.add_argument("table", choices=RECORD_TABLES)
    superseded_cmd.add_argument("folder")
    superseded_cmd.add_argument(
        "--keep",
        type=int,
        default=3,
        help="how many of the newest versions are still wanted",
    )
    produce_cmd.add_argument(
        "--single-file",
        action="store_true",
        help="write one part file; for small cohorts",
    )
    diagnose_cmd.add_argument(
        "--importance-sample",
        type=int,
        metavar="ROWS",
        help="rank predictors on a sample",
    )
    save_cmd.add_argument(
        "--awaited",
        nargs="*",
        default=[],
        choices=SIDE_TABLES,
        help="tables to treat as empty",
    )
    merge_cmd.add_argument("table", choices=SIDE_TABLES)
    stream_cmd.add_argument(
        "job", choices=["club-counts", "features", "score", "errors", "drift", "intake"]
    )
    stream_cmd.add_argument("--model", help=_PATH_HELP["model"])
    stream_cmd.add_argument(
        "--interval", help="keep running at this pace, such as '5 minutes'"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)
    query_cmd.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query_cmd.add_argument("--model", help="where a query that fits a model saves it")
    query_cmd.add_argument(
        "--output",
        help="new folder to save the whole result in, instead of showing its start",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortcast").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except CohortcastError as error:
        print(f"cohortcast: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(100, truncate=False)
    return 0
