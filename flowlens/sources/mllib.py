"""Import and export random forests in MLlib's saved model format."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.forests import Forest, ModelMetadata
from flowlens.operators.splits import RANDOM
from flowlens.operators.structure import cover
from flowlens.session import local_table
from flowlens.sources.storage import Location

# The fields needed from the data and metadata folders that `RandomForestClassificationModel.save` writes.
_DATA_SCHEMA = (
    "treeID int, nodeData struct<id: int, impurityStats: array<double>, gain: double, "
    "leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
_METADATA_SCHEMA = (
    "numFeatures int, numClasses int, numTrees int, "
    "paramMap struct<maxDepth: int>, defaultParamMap struct<maxDepth: int>"
)


def read_saved_nodes(model_dirs: Sequence[Location]) -> DataFrame:
    """Read the tree nodes of saved MLlib models, with each model's folder name in ``folder``."""
    threshold_expr = (
        "CASE WHEN leftChild < 0 THEN 0D WHEN split.numCategories < 0 THEN split.leftCategoriesOrThreshold[0]"
        " ELSE raise_error('splits on categories are not supported') END"
    )
    raw_df = (
        model_dirs[0]
        .spark.read.schema(_DATA_SCHEMA)
        .parquet(*((path / "data").literal for path in model_dirs))
    )
    return raw_df.select("_metadata.file_path", "treeID", "nodeData.*").selectExpr(
        "substring_index(substring_index(file_path, '/', -3), '/', 1) AS folder",
        "treeID AS tree_no",
        "id AS node_no",
        "leftChild AS left_no",
        "rightChild AS right_no",
        "split.featureIndex AS feature_no",
        f"{threshold_expr} AS threshold",
        "gain",
        "impurityStats AS class_counts",
    )


def import_forest(
    model_dir: Location,
    features: Sequence[str],
    labels: Sequence[str],
    split_mode: str = RANDOM,
) -> Forest:
    """Load an externally trained MLlib forest for scoring and explanation, named after its folder.

    MLlib saves no feature names, so ``features`` must be in the order of the model's feature vector.
    """
    metadata_df = model_dir.spark.read.json(
        (model_dir / "metadata").literal, _METADATA_SCHEMA
    )
    max_depth_col = F.coalesce("paramMap.maxDepth", "defaultParamMap.maxDepth")
    num_features, num_classes, num_trees, max_depth = metadata_df.select(
        *metadata_df.columns[:3], max_depth_col
    ).first()
    if (num_features, num_classes) != (len(features), len(labels)):
        raise ValueError(
            f"the model in {model_dir} has {num_features} features and {num_classes} classes"
        )
    model_name = model_dir.path.rpartition("/")[2]
    metadata = ModelMetadata(
        model_name, split_mode, num_trees, max_depth, list(features), list(labels)
    )
    return Forest(metadata, read_saved_nodes([model_dir]).drop("folder"))


def export_forest(forest: Forest, model_dir: Location) -> None:
    """Write a forest to a new folder that ``RandomForestClassificationModel.load`` can read.

    The model expects vectors in the order of the forest's features. MLlib requires each tree's node ids
    to be contiguous from 0, with children after their parent. Fitted and imported trees satisfy this.
    """
    spark, metadata = model_dir.spark, forest.card

    def build_metadata_json(model_type: str, **extra_fields) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": metadata.model_name,
                "paramMap": {
                    "impurity": "gini",
                    "maxDepth": metadata.max_depth,
                    **extra_fields.pop("params", {}),
                },
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    node_expr = """named_struct(
        'id', node_no,
        'prediction', double(array_position(class_counts, array_max(class_counts)) - 1),
        'impurity', aggregate(class_counts, 1D, (gini, n) -> gini - pow(n / cover, 2)),
        'impurityStats', class_counts, 'rawCount', bigint(cover), 'gain', gain,
        'leftChild', left_no, 'rightChild', right_no,
        'split', named_struct('featureIndex', feature_no,
            'leftCategoriesOrThreshold', if(left_no < 0, array(), array(threshold)), 'numCategories', -1))"""
    nodes_df = forest.nodes.withColumn("cover", cover())
    nodes_df.selectExpr("tree_no AS treeID", f"{node_expr} AS nodeData").write.parquet(
        (model_dir / "data").path
    )
    tree_rows = (
        (tree_id, build_metadata_json("DecisionTree"), 1.0)
        for tree_id in range(metadata.num_trees)
    )
    trees_metadata_df = local_table(
        spark, tree_rows, "treeID int, metadata string, weights double"
    ).coalesce(1)
    trees_metadata_df.write.parquet((model_dir / "treesMetadata").path)
    sizes = {
        "numFeatures": len(forest.features),
        "numClasses": len(metadata.class_labels),
        "numTrees": metadata.num_trees,
    }
    metadata_json = build_metadata_json(
        "RandomForest", params={"numTrees": metadata.num_trees}, **sizes
    )
    (model_dir / "metadata" / "part-00000").create(metadata_json)
