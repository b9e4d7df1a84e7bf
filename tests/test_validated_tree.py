"""Check that request scoring and model export use the same tree that was validated."""

import pytest
from pyspark.sql import functions as F

from hangarcast.domain import FEATURES
from hangarcast.jobs.chain import run_pipeline_for_day
from hangarcast.models.pipelines import load_pipeline
from hangarcast.models.store import ModelNotFoundError
from hangarcast.models.tree import Node, Tree
from hangarcast.plans.training import chain_for_aircraft_day, validated_model_handover
from tests.lakes import AIRCRAFT, DAY, file_name, usage_row


def test_reloaded_pipeline_matches_validated_tree(spark, small_lake):
    predictions = validated_model_handover(spark, small_lake.folder)
    assert predictions.filter("prediction <> validated_prediction").isEmpty()
    leaf_stats = (
        predictions.filter("subset = 'train'")
        .groupBy("leaf", "risk")
        .agg(F.avg("label_index"))
    )
    leaf_ids, risks, positive_rates = zip(*leaf_stats.collect())
    assert len(set(leaf_ids)) == len(leaf_ids) > 1
    assert risks == pytest.approx(positive_rates)


def test_model_not_found_error_includes_folder_name(spark, output):
    with pytest.raises(ModelNotFoundError, match="output"):
        load_pipeline(spark, output)


@pytest.mark.parametrize("query", [validated_model_handover, chain_for_aircraft_day])
def test_returns_no_rows_without_training_data(spark, empty_lake, query):
    assert query(spark, empty_lake.folder).collect() == []


def test_feature_bounds_use_tightest_thresholds_on_decision_path():
    leaves = dict.fromkeys([2, 7, 12, 13], Node(None, None, 1, 1))
    splits = {
        node_no: Node("fc", threshold, 1, 1)
        for node_no, threshold in {1: 1.0, 3: 9.0, 6: 4.0}.items()
    }
    lower, upper = Tree(leaves | splits).limits_around({"fc": 4})
    assert (lower, upper) == ([None, 1.0, None, None], [None, 4.0, None, None])


def test_single_request_returns_status_feature_bounds_and_metrics(spark, small_lake):
    (row,) = chain_for_aircraft_day(spark, small_lake.folder).collect()
    assert row.status == "ok"
    assert row.n_rows == row.n_train + row.tp + row.fp + row.fn + row.tn
    for feature, lower, upper in zip(
        FEATURES, row.lower_bounds, row.upper_bounds, strict=True
    ):
        assert lower is None or lower < row[feature]
        assert upper is None or row[feature] <= upper


def test_pipeline_reads_csv_folder_and_reports_rejection_reason(
    make_lake, tmp_path, output
):
    lake = make_lake(aircraft_utilization=[usage_row()])
    folder = tmp_path / "flights"
    folder.mkdir()
    (folder / file_name()).write_text(f"date;value\n{DAY} 10:00:00;60")
    result = run_pipeline_for_day(
        lake.usage(), str(folder), lake.events(), AIRCRAFT, "1-1", output
    )
    assert result.report["rows_per_label"] == {"Maintenance": 0, "NonMaintenance": 1}
    assert "dd-MM-yy" in result.report["rejected_because"]
