"""Test the CLI end to end, from raw files to a prediction. All input files are synthetic."""

import json
from datetime import timedelta

import pytest

from hangarcast.cli import main
from hangarcast.plans.matrix import FEATURE_MATRIX_SQL
from hangarcast.sources.schemas import MATRIX_SCHEMA
from tests.compare import assert_matches_sql, fetch_sql_rows
from tests.lakes import AIRCRAFT, DAY, file_name


@pytest.fixture
def run(spark, capsys):
    def run_command(command, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([command, *flags]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def raw_data(tmp_path):
    """Write 40 days of data for one aircraft, with high readings in the week before its only event."""
    days = [DAY + timedelta(days=offset) for offset in range(40)]
    (tmp_path / "flights").mkdir()
    for day in days:
        value = 70 if day >= days[-8] else 60
        (tmp_path / "flights" / file_name(day)).write_text(
            f"date;value\n{day} 10:00:00;{value}\n"
        )
    exports = {
        "aircraft_utilization": [
            "aircraftid,timeid,flighthours,flightcycles,delayedminutes",
            *(f"{AIRCRAFT},{day},2.5,1,0" for day in days),
        ],
        "maintenance_events": [
            "maintenanceid,aircraftregistration,starttime,subsystem,kind",
            f"1,{AIRCRAFT},{days[-1]} 08:00:00,3453,Safety",
        ],
    }
    for table, lines in exports.items():
        (tmp_path / table).write_text("\n".join(lines))
    sources = {
        table: {"path": str(tmp_path / table), "format": "csv"} for table in exports
    }
    (tmp_path / "sources.json").write_text(json.dumps(sources))
    return {"sources": tmp_path / "sources.json", "sensor_folder": tmp_path / "flights"}


def test_matrix_train_and_classify_chain_via_output_files(run, raw_data, tmp_path):
    matrix_dir = tmp_path / "matrix"
    models_dir = tmp_path / "models"
    matrix_report = run("matrix", **raw_data, output=matrix_dir)
    assert matrix_report["rows_per_label"] == {"Maintenance": 8, "NonMaintenance": 32}

    train_report = run(
        "train", matrix_csv=matrix_dir / "matrix_csv", output=models_dir, model="weekly"
    )
    assert (train_report["validation"]["accuracy"], train_report["depth"]) == (1.0, 1)

    options = {
        **raw_data,
        "model_folder": models_dir,
        "model": "weekly",
        "aircraft": AIRCRAFT,
    }
    assert run("classify", **options, date="15-02-24")["verdict"] == "Maintenance"
    assert run("classify", **options, date="15-01-24")["verdict"] == "NonMaintenance"


@pytest.mark.parametrize("command", ["matrix", "refresh", "backfill", "run-all"])
def test_all_matrix_commands_write_the_same_rows(
    spark, run, small_lake, output, command
):
    run(command, lake=small_lake.folder, output=output)
    stored_df = (
        spark.read.schema(MATRIX_SCHEMA).parquet(f"{output}/matrix").drop("month")
    )
    assert_matches_sql(stored_df, small_lake.folder, FEATURE_MATRIX_SQL)


def test_scoring_commands_cover_all_requests_and_matrix_rows(run, small_lake, output):
    status_counts = run("answer", lake=small_lake.folder, output=output)[
        "requests_per_status"
    ]
    assert sum(status_counts.values()) == small_lake.requests().distinct().count()
    score_report = run("score-fleet", lake=small_lake.folder, output=output)
    assert score_report == {
        "stored_scores": len(fetch_sql_rows(small_lake.folder, FEATURE_MATRIX_SQL))
    }


def test_landing_folder_is_checked_ingested_and_archived(run, raw_data, output):
    folders = {"sensor_folder": raw_data["sensor_folder"], "output": output}
    assert run("check-files", **folders)["files_per_status"]["ok"] == 40
    assert run("ingest", **folders)["lines"] == 40
    assert [run("archive", **folders)["inserted"] for _ in range(2)] == [40, 0]


def test_invalid_input_exits_with_error_message(
    spark, small_lake, output, tmp_path, capsys
):
    invalid_config = tmp_path / "sources.json"
    invalid_config.write_text('{"aircraft_usage": {}}')
    classify_args = ["classify", "--aircraft", AIRCRAFT, "--date", "31-02-24"]
    for arguments, message in (
        (classify_args, "add --lake"),
        (
            [
                *classify_args,
                "--lake",
                small_lake.folder,
                "--sources",
                str(invalid_config),
            ],
            "aircraft_usage",
        ),
        ([*classify_args, "--lake", small_lake.folder], "not a real date"),
        (
            [
                "score-fleet",
                "--lake",
                small_lake.folder,
                "--output",
                output,
                "--model",
                "x",
            ],
            "'x'",
        ),
        (
            ["import-model", "--pipeline", output, "--output", output],
            "No MLlib pipeline",
        ),
    ):
        assert main(arguments) == 1
        assert message in capsys.readouterr().err


def test_run_all_classifies_one_aircraft_without_a_lake(run, raw_data, output):
    options = {"aircraft": AIRCRAFT, "date": f"{DAY + timedelta(days=35):%d-%m-%y}"}
    assert (
        run("run-all", output=output, **options, **raw_data)["answer"]["verdict"]
        == "Maintenance"
    )
