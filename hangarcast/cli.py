"""Run the batch jobs from a scheduler or a shell. Each command prints its report as JSON."""

import argparse
import json
import os
import sys
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hangarcast.domain import DEFAULT_MODEL, DEFAULT_TARGET, Target
from hangarcast.jobs.backfill import backfill_matrix
from hangarcast.jobs.chain import run_pipeline
from hangarcast.jobs.matrix import build_matrix, build_matrix_from_folder
from hangarcast.jobs.model_exchange import import_pipeline
from hangarcast.jobs.refresh import refresh_matrix
from hangarcast.jobs.scoring import (
    RequestRejectedError,
    answer_requests,
    classify,
    create_single_request,
    get_single_response,
    score_fleet,
)
from hangarcast.jobs.sensor_files import (
    validate_deliveries,
    ingest_deliveries,
    merge_into_archive,
)
from hangarcast.jobs.training import train_tree
from hangarcast.models.fitting import DEFAULT_SETTINGS, TreeSettings
from hangarcast.models.pipelines import UnsupportedPipelineError
from hangarcast.models.saved import load_models
from hangarcast.models.store import ModelNotFoundError, ModelStore
from hangarcast.operators.deliveries import latest_lines
from hangarcast.session import create_local_session
from hangarcast.sources.external import MissingColumnsError, read_source, create_source
from hangarcast.sources.lake import Feeds, Lake
from hangarcast.sources.matrix_csv import read_matrix_csv
from hangarcast.sources.schemas import EVENT_FACTS_SCHEMA, USAGE_MEASURES_SCHEMA
from hangarcast.sources.sensor_folder import read_sensor_folder

Report = dict[str, Any]

# Tables configurable via --sources, mapped to their required schemas.
_EXTERNAL_TABLES = {
    "aircraft_utilization": USAGE_MEASURES_SCHEMA,
    "maintenance_events": EVENT_FACTS_SCHEMA,
}


class MissingInputError(ValueError):
    """Raised when the arguments do not specify a required input."""


class _Run:
    """CLI command handlers. Inputs not specified in the arguments are read from the lake."""

    def __init__(self, spark: SparkSession, arguments: argparse.Namespace):
        self.spark, self.args = spark, arguments

    def ingest(self) -> Report:
        """Turn landed sensor files into a table of typed readings."""
        return ingest_deliveries(self._deliveries(), self.args.output).report

    def check_files(self) -> Report:
        """Say of every landed sensor file whether it gives a flight, and quarantine the others."""
        return validate_deliveries(self._deliveries(), self.args.output).report

    def archive(self) -> Report:
        """Merge landed sensor files into an archive, which at first is a copy of the lake's."""
        initial_readings = self._lake().readings() if self.args.lake else None
        return merge_into_archive(
            self._deliveries(), self.args.output, initial_readings
        ).report

    def matrix(self) -> Report:
        """Build the labelled matrix and store it as Parquet and CSV."""
        sensor_dir = self.args.sensor_folder
        output = self.args.output
        target = self._target()
        if sensor_dir:
            result = build_matrix_from_folder(
                self._usage(), sensor_dir, self._events(), output, target
            )
        else:
            result = build_matrix(self._feeds(), output, target)
        return result.report

    def refresh(self) -> Report:
        """Merge what has arrived since the last run into a stored matrix."""
        return refresh_matrix(
            self._lake().feeds(), self.args.output, target=self._target()
        ).report

    def backfill(self) -> Report:
        """Write the matrix month by month, going on where the last run stopped."""
        return backfill_matrix(self._feeds(), self.args.output, self._target()).report

    def train(self) -> Report:
        """Train, validate and save a tree. The output folder is a model folder."""
        args = self.args
        if args.matrix_csv:
            text_matrix = read_matrix_csv(self.spark, args.matrix_csv)
        else:
            text_matrix = self._lake().text_matrix()
        return train_tree(
            text_matrix,
            args.output,
            args.model,
            self._tree(),
            balance_classes=args.balance_classes,
        ).report

    def import_model(self) -> Report:
        """Take the tree of a saved MLlib pipeline into a model folder."""
        args = self.args
        return import_pipeline(
            self.spark, args.pipeline, args.output, args.model
        ).report

    def classify(self) -> Report:
        """Tell whether one aircraft will need unscheduled maintenance within a week of one day."""
        args = self.args
        return classify(
            args.aircraft, args.date, *self._scoring_inputs(), args.model
        ).asDict()

    def answer(self) -> Report:
        """Answer all requests of the lake with saved models."""
        requests = self._lake().requests()
        return answer_requests(
            requests, *self._scoring_inputs(), self.args.output
        ).report

    def score_fleet(self) -> Report:
        """Score every aircraft-day, and upsert the scores into a table."""
        usage, readings, nodes = self._scoring_inputs()
        if not load_models(nodes, only=self.args.model).has(self.args.model):
            raise ModelNotFoundError(f"No model named {self.args.model!r} is saved")
        scores = score_fleet(usage, readings, nodes, self.args.output, self.args.model)
        return {"stored_scores": scores.count()}

    def run_all(self) -> Report:
        """Build the matrix, train a tree, and answer one request or all those of the lake."""
        args = self.args
        if (args.aircraft is None) != (args.date is None):
            raise MissingInputError("Give both --aircraft and --date, or neither")
        is_single_request = args.date is not None
        if is_single_request:
            requests = create_single_request(self.spark, args.aircraft, args.date)
        else:
            requests = self._lake().requests()
        result = run_pipeline(
            self._feeds(), requests, args.output, self._target(), self._tree()
        )
        return result.report | (
            {"answer": get_single_response(result.rows).asDict()}
            if is_single_request
            else {}
        )

    def _lake(self) -> Lake:
        if not self.args.lake:
            raise MissingInputError(
                "Some of this command's inputs are not given; add --lake"
            )
        return Lake(self.spark, self.args.lake)

    def _table(self, name: str) -> DataFrame:
        sources = json.loads(self.args.sources.read_text()) if self.args.sources else {}
        if unknown := sorted(sources.keys() - _EXTERNAL_TABLES.keys()):
            raise MissingInputError(
                f"--sources names {unknown}, not one of {[*_EXTERNAL_TABLES]}"
            )
        if name in sources:
            return read_source(
                self.spark, create_source(sources[name]), _EXTERNAL_TABLES[name]
            )
        return self._lake().table(name)

    def _usage(self) -> DataFrame:
        return self._table("aircraft_utilization")

    def _events(self) -> DataFrame:
        return self._table("maintenance_events")

    def _deliveries(self) -> DataFrame:
        sensor_dir = self.args.sensor_folder
        return (
            read_sensor_folder(self.spark, sensor_dir)
            if sensor_dir
            else self._lake().deliveries()
        )

    def _readings(self) -> DataFrame:
        if self.args.sensor_folder:
            return latest_lines(self._deliveries())
        return self._lake().readings()

    def _feeds(self) -> Feeds:
        return Feeds(self._usage(), self._readings(), self._events())

    def _scoring_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        if self.args.model_folder:
            nodes = ModelStore(self.spark, self.args.model_folder).weighted_nodes()
        else:
            nodes = self._lake().model_nodes()
        return self._usage(), self._readings(), nodes

    def _target(self) -> Target:
        return Target(
            self.args.subsystem, tuple(self.args.kinds), self.args.horizon_days
        )

    def _tree(self) -> TreeSettings:
        return TreeSettings(max_depth=self.args.max_depth)


_OPTIONS: dict[str, dict[str, Any]] = {
    "lake": {
        "help": "folder of input tables, used for every input that is not given otherwise"
    },
    "sources": {"type": Path, "help": "JSON file that says where usage and events are"},
    "sensor-folder": {"help": "folder of CSV files, one per flight"},
    "matrix-csv": {"help": "a matrix stored as a CSV folder"},
    "model-folder": {
        "help": "output folder of an earlier train, import-model or run-all"
    },
    "pipeline": {"required": True, "help": "folder of a saved MLlib pipeline"},
    "output": {"required": True, "help": "folder for the results"},
    "subsystem": {
        "default": DEFAULT_TARGET.subsystem,
        "help": "subsystem whose events count",
    },
    "kinds": {
        "nargs": "+",
        "default": DEFAULT_TARGET.kinds,
        "help": "kinds of event that count",
    },
    "horizon-days": {
        "type": int,
        "default": DEFAULT_TARGET.horizon_days,
        "help": "look-ahead",
    },
    "max-depth": {
        "type": int,
        "default": DEFAULT_SETTINGS.max_depth,
        "help": "depth of the tree",
    },
    "balance-classes": {"action": "store_true", "help": "weigh both classes equally"},
    "model": {"default": DEFAULT_MODEL, "help": "name of the model"},
    "aircraft": {"required": True, "help": "registration, as XX-XXX"},
    "date": {"required": True, "help": "day, as dd-MM-yy"},
}
_RAW_DATA = ("lake", "sources", "sensor-folder")
_TARGET = ("subsystem", "kinds", "horizon-days")
_COMMANDS = {
    _Run.ingest: ("lake", "sensor-folder", "output"),
    _Run.check_files: ("lake", "sensor-folder", "output"),
    _Run.archive: ("lake", "sensor-folder", "output"),
    _Run.matrix: (*_RAW_DATA, "output", *_TARGET),
    _Run.refresh: ("lake", "output", *_TARGET),
    _Run.backfill: (*_RAW_DATA, "output", *_TARGET),
    _Run.train: (
        "lake",
        "matrix-csv",
        "output",
        "model",
        "max-depth",
        "balance-classes",
    ),
    _Run.import_model: ("pipeline", "output", "model"),
    _Run.classify: ("aircraft", "date", *_RAW_DATA, "model-folder", "model"),
    _Run.answer: (*_RAW_DATA, "model-folder", "output"),
    _Run.score_fleet: (*_RAW_DATA, "model-folder", "model", "output"),
    _Run.run_all: (*_RAW_DATA, "output", *_TARGET, "max-depth", "aircraft", "date"),
}
_OPTIONAL = {(_Run.run_all, "aircraft"), (_Run.run_all, "date")}
_INPUT_ERRORS = (
    MissingColumnsError,
    MissingInputError,
    ModelNotFoundError,
    RequestRejectedError,
    UnsupportedPipelineError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on invalid input."""
    args = _build_parser().parse_args(argv)
    try:
        report = args.command(_Run(_get_spark_session(), args))
    except _INPUT_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    print(json.dumps(report, indent=2, default=str))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hangarcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options:
            overrides = {"required": False} if (command, option) in _OPTIONAL else {}
            subparser.add_argument(f"--{option}", **_OPTIONS[option] | overrides)
    return parser


def _get_spark_session() -> SparkSession:
    # This variable is set by spark-submit, which has already configured the master and settings.
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return SparkSession.builder.getOrCreate()
    return SparkSession.getActiveSession() or create_local_session(os.cpu_count() or 1)
