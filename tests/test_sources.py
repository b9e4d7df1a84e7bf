"""Tests for external sources, updatable tables and the shared scratch directory."""

from dataclasses import asdict
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hangarcast.domain import Target
from hangarcast.jobs.extracts import extract_events, extract_usage
from hangarcast.sources.external import (
    FileSource,
    JdbcSource,
    MissingColumnsError,
    JdbcPartitioning,
    create_source,
)
from hangarcast.sources.matrix_csv import read_matrix_csv
from hangarcast.sources.partitioned import BatchLog, KeyedTable
from hangarcast.sources.storage import move, create_small_dataframe
from hangarcast.sources.workspace import (
    Scratch,
    get_checkpoint_folder,
    new_scratch_path,
)
from tests.compare import assert_rows
from tests.lakes import AIRCRAFT, DAY

SCHEMA = "key string, value int"


def test_extract_usage_from_csv_quarantines_invalid_rows(spark, tmp_path, output):
    csv_path = tmp_path / "usage.csv"
    csv_path.write_text(
        "other,DelayedMinutes,flightcycles,flighthours,timeid,aircraftid\n"
        "x,2.999,1,1.5,2024-01-10,XY-ABC\n"
        "x,2,many,1.5,2024-01-10,XY-ABC\n"
        "x,2,1,1.5,,XY-ABC\n"
    )
    result = extract_usage(spark, FileSource(str(csv_path), "csv"), output)
    assert result.report == {
        "rows_per_status": {"ok": 1, "null_key": 1, "bad_measure": 1}
    }
    assert_rows(
        spark.read.parquet(f"{output}/usage/status=ok"), [(AIRCRAFT, DAY, 1.5, 1, 2)]
    )


def test_error_lists_missing_columns(spark, small_lake, output):
    with pytest.raises(MissingColumnsError, match="lacks the columns .*flighthours"):
        extract_usage(spark, FileSource(small_lake.path("maintenance_events")), output)


def test_extract_events_supports_custom_target(spark, awkward_lake):
    source = FileSource(awkward_lake.path("maintenance_events"))
    actual_df = extract_events(spark, source, Target("7100", ("Safety",))).select(
        "maintenanceid"
    )
    expected_df = (
        awkward_lake.events().filter("subsystem = '7100' AND kind = 'Safety'").dropna()
    )
    assert not actual_df.isEmpty()
    assert_rows(actual_df, expected_df.select("maintenanceid").distinct().collect())


def test_jdbc_source_is_partitioned_and_hides_credentials():
    # The URL and password are dummy test values.
    credentials = {"password": "made-up-password"}
    partitioning = JdbcPartitioning("timeid", "2024-01-01", "2024-04-01", 12)
    source = JdbcSource(
        "jdbc:example://made-up-host/db", "usage", credentials, partitioning
    )
    options = source.reader_options()
    assert (options["partitionColumn"], options["numPartitions"]) == ("timeid", "12")
    assert (options["dbtable"], options["password"]) == ("usage", "made-up-password")
    assert "made-up" not in repr(source)
    assert create_source(asdict(source)) == source


@pytest.fixture
def rows(spark):
    return lambda **values: create_small_dataframe(spark, values.items(), SCHEMA)


@pytest.fixture
def table(spark, output, rows):
    table = KeyedTable(spark, output, SCHEMA, F.substring("key", 1, 1), "letter")
    table.upsert(rows(a1=1, a2=2, b1=3, c1=4), ["key"])
    return table


def test_upsert_leaves_other_partitions_untouched(table, rows):
    files_before = sorted(Path(table.path, "letter=b").iterdir())
    table.upsert(rows(a1=10, d1=5), ["key"])
    assert_rows(table.read(), rows(a1=10, a2=2, b1=3, c1=4, d1=5).collect())
    assert sorted(Path(table.path, "letter=b").iterdir()) == files_before
    assert not list(Path(table.path, "_merge").glob("scratch-*"))


def test_merge_can_empty_a_partition(spark, table, rows):
    table.merge(rows(a1=10), ["key"], outdated=rows(a1=0, b1=0))
    assert_rows(
        spark.read.parquet(table.path).drop("letter"), rows(a1=10, a2=2, c1=4).collect()
    )


@pytest.mark.parametrize("n_renames", [0, 1, 2])
def test_merge_failure_during_file_swap_loses_no_data(
    table, rows, monkeypatch, n_renames
):
    remaining_renames = iter(range(n_renames))

    def move_or_fail(*args):
        if next(remaining_renames, None) is None:
            raise OSError("stopped")
        move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("hangarcast.sources.partitioned.move", move_or_fail)
        table.upsert(rows(a1=10, d1=5), ["key"])
    table.upsert(rows(c1=40), ["key"])
    assert_rows(table.read(), rows(a1=10, a2=2, b1=3, c1=40, d1=5).collect())


def test_single_row_upsert_rewrites_only_one_clustered_file(
    spark, configure, output, rows
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = KeyedTable(
        spark, output, SCHEMA, F.lit("all"), "part", cluster=F.col("key")
    )
    values = {f"k{i}": i for i in range(20)}
    table.upsert(rows(**values), ["key"])
    files_before = set(Path(output, "part=all").glob("*.parquet"))
    table.upsert(rows(k3=-3), ["key"])
    assert (
        len(files_before) > 2
        and len(files_before - set(Path(output, "part=all").glob("*.parquet"))) == 1
    )
    table.compact("all")
    assert_rows(table.read(), (values | {"k3": -3}).items())


def test_batch_log_compacts_earlier_batches(spark, output, rows):
    log = BatchLog(spark, output, SCHEMA, F.lit("all"), "part", max_batches=2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        log.append(rows(a=batch_id), batch_id)
    assert_rows(
        log.read(), [("a", 0, 2), ("a", 1, 2), ("a", 2, 2), ("a", 3, 3), ("a", 4, 4)]
    )


def test_batch_log_overwrites_replayed_batch(spark, output, rows):
    log = BatchLog(spark, output, SCHEMA, F.substring("key", 1, 1), "letter")
    log.append(rows(a1=1), 0)
    log.append(rows(a2=2, b1=3), 1)
    assert log.append(rows(a2=2, b1=3), 1).partitions == ["a", "b"]
    assert_rows(log.read(), [("a1", 1, 0), ("a2", 2, 1), ("b1", 3, 1)])
    assert_rows(log.earlier(1, ["a", "b"]), [("a1", 1, 0)])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", get_checkpoint_folder(spark))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_removes_only_its_own_folder(spark, tmp_path, rows):
    (tmp_path / "neighbour").write_text("stays")
    with Scratch(spark, str(tmp_path)) as scratch:
        assert_rows(scratch.keep(rows(a1=1)), [("a1", 1)])
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_csv_row_ids_do_not_depend_on_input_splits(spark, configure, tmp_path):
    for name in ("one", "two"):
        lines = (f"{i % 50},1,0,60,{name}{i}" for i in range(400))
        (tmp_path / f"{name}.csv").write_text(
            "\n".join(["FH,FC,DM,SensorAVG,label", *lines])
        )
    unsplit_rows = read_matrix_csv(spark, str(tmp_path)).collect()
    configure("spark.sql.files.maxPartitionBytes", "1500")
    assert_rows(read_matrix_csv(spark, str(tmp_path)), unsplit_rows)
    assert len({row.row_id for row in unsplit_rows}) == 800
