"""Test that decision tree predictions match between the model store and saved MLlib pipelines."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import Normalizer, StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from hangarcast.domain import DAY_KEY, FEATURES
from hangarcast.jobs.model_exchange import export_pipeline, import_pipeline
from hangarcast.models.pipelines import UnsupportedPipelineError, load_pipeline_tree
from hangarcast.models.store import ModelStore
from hangarcast.plans.matrix import usage_sensor_join
from hangarcast.plans.training import model_reload_scores
from tests.compare import assert_rows


@pytest.fixture
def mostly_maintenance(spark):
    return spark.range(300).selectExpr(
        "double(id % 7) AS FH",
        "id % 3 AS FC",
        "id % 5 AS DM",
        "double(50 + id % 20) AS SensorAVG",
        "if(id % 20 > 4 OR id % 7 = 0, 'Maintenance', 'NonMaintenance') AS label",
    )


@pytest.mark.parametrize("lake_name", ["small_lake", "awkward_lake"])
def test_reloaded_tree_predictions_match_mllib(request, spark, output, lake_name):
    lake = request.getfixturevalue(lake_name)
    pipeline = PipelineModel.load(export_pipeline(lake.text_matrix(), output))
    expected_df = pipeline.transform(usage_sensor_join(spark, lake.folder))
    assert_rows(
        model_reload_scores(spark, lake.folder).select(*DAY_KEY, "prediction"),
        expected_df.selectExpr(*DAY_KEY, "int(prediction)").collect(),
    )


def test_export_is_skipped_without_usable_rows(spark, empty_lake, output):
    assert export_pipeline(empty_lake.text_matrix(), output) is None
    assert model_reload_scores(spark, empty_lake.folder).isEmpty()


@pytest.mark.parametrize("assembles", [False, True])
def test_import_respects_class_and_feature_order(
    spark, mostly_maintenance, output, assembles
):
    train_df = mostly_maintenance
    indexer = StringIndexer(inputCol="label", outputCol="indexed")
    stages = [indexer, DecisionTreeClassifier(labelCol="indexed")]
    if assembles:
        stages.insert(
            0, VectorAssembler(inputCols=["SensorAVG", "FH"], outputCol="features")
        )
    else:
        train_df = VectorAssembler(
            inputCols=train_df.columns[:4], outputCol="features"
        ).transform(train_df)
    Pipeline(stages=stages).fit(train_df).save(f"{output}/theirs")

    import_pipeline(spark, f"{output}/theirs", output, "adopted")
    predictions_df = (
        ModelStore(spark, output).load("adopted").predict_with(train_df, "adopted")
    )
    outcomes_df = predictions_df.select("label", "prediction").distinct()
    assert_rows(outcomes_df, [("Maintenance", 1), ("NonMaintenance", 0)])


def test_rejects_pipeline_that_transforms_features(spark, mostly_maintenance, output):
    train_df = mostly_maintenance.toDF(*FEATURES, "label").withColumn(
        "label", F.col("fc") % 2
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    stages = [
        assembler,
        Normalizer(inputCol="raw", outputCol="features"),
        DecisionTreeClassifier(),
    ]
    Pipeline(stages=stages).fit(train_df).save(output)
    with pytest.raises(UnsupportedPipelineError, match="Normalizer"):
        load_pipeline_tree(spark, output)
