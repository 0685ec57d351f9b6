import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flowlens.operators.forests import Forest, ModelMetadata
from flowlens.operators.scoring import assemble_features, score_flows
from flowlens.queries import models
from flowlens.queries.inputs import load_saved_forests
from flowlens.queries.models_sql import RESCORE_SAVED_RUNS
from flowlens.schema import FEATURES, NODE_COLUMNS
from flowlens.session import local_table
from flowlens.sources.mllib import import_forest
from flowlens.sources.tables import load
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("lead, winner", [(0.0, "b"), (1e-10, "b"), (1e-8, "c")])
def test_near_tie_resolves_to_lower_class_index(spark, lead, winner):
    root = (0, 0, -1, -1, -1, 0.0, 0.0, [0.2, 0.4, 0.4 + lead])
    metadata = ModelMetadata("m", "random", 1, 0, ["id"], ["a", "b", "c"])
    forest = Forest(metadata, local_table(spark, [root], NODE_COLUMNS))
    assert score_flows(spark.range(1), forest).first().predicted_label == winner


def test_imported_forest_matches_mllib_scores(spark, odd_dir, folder):
    features = list(reversed(FEATURES))
    assembler = VectorAssembler(inputCols=features, outputCol="vector")
    flows = assembler.transform(load(spark, odd_dir, "test_rows"))
    model = RandomForestClassifier(
        featuresCol="vector", labelCol="gt", numTrees=3, seed=1
    ).fit(flows)
    model.save((folder / "elsewhere").path)
    expected = model.transform(flows).select(
        "row_id",
        vector_to_array("rawPrediction").alias("raw_prediction"),
        vector_to_array("probability").alias("probability"),
    )
    labels = [str(class_id) for class_id in range(model.numClasses)]
    forest = import_forest(folder / "elsewhere", features, labels)
    assert (forest.card.model_name, forest.card.num_trees, forest.card.max_depth) == (
        "elsewhere",
        3,
        5,
    )
    assert_same_rows(
        score_flows(flows, forest).select(*expected.columns), expected, tolerance=1e-14
    )
    with pytest.raises(ValueError, match="32 features"):
        import_forest(folder / "elsewhere", features[1:], labels)


def test_rescores_single_model_by_name(spark, odd_dir):
    model_name = "branch-office-31-03-2024-0230"
    expected = run_sql(
        f"FROM ({RESCORE_SAVED_RUNS}) WHERE model_name = '{model_name}'", odd_dir
    )
    assert_same_rows(
        models.rescore_saved_runs(spark, odd_dir, model_name).toArrow(), expected
    )
    with pytest.raises(LookupError, match="absent"):
        load_saved_forests(spark, odd_dir).named("absent")


@pytest.mark.parametrize("value", [None, math.nan, "80", "dropped"])
def test_assemble_features_error_names_invalid_feature(spark, odd_dir, value):
    df = load(spark, odd_dir, "test_rows").drop("dst_port")
    if value != "dropped":
        df = df.withColumn(
            "dst_port", F.lit(value).cast("string" if value == "80" else "double")
        )
    with pytest.raises((ValueError, PySparkException), match="dst_port"):
        assemble_features(df, load(spark, odd_dir, "saved_models")).collect()
