"""The model store: the tables ``stored_models``, ``linear_weights`` and ``forest_nodes`` in one folder.

Training jobs write this layout and scoring jobs read it. A model's size depends on its buckets, classes
and trees rather than on data volume, and it is checked before the model is sent to the executors.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, get, lit, transform

from tonesieve.models.fitting import Classifier, FittedForest, FittedRegression
from tonesieve.models.stored import (
    LEAF,
    TreeNode,
    StoredForest,
    StoredModel,
    StoredRegression,
)
from tonesieve.schema import TARGET
from tonesieve.sources.storage import rename, scratch_folder, unique_name
from tonesieve.sources.tables import (
    SCHEMAS,
    collect_bounded,
    read_table,
    create_small_dataframe,
    table_path,
)
from tonesieve.specs import FOREST, REGRESSION, ModelSpec

MAX_MODELS = 1_000

# Limits on the total regression weights and forest nodes that one job loads. Both are well above what the
# largest feature widths need.
MAX_WEIGHTS = 2_000_000
MAX_NODES = 100_000

# Log odds assigned to the observed class when a binary toxicity regression is trained on a single class.
SINGLE_CLASS_MARGIN = 40.0


def list_models(
    spark: SparkSession,
    folder: str,
    family: str,
    wanted: Sequence[ModelSpec] | None = None,
) -> list[Row]:
    """Return a family's ``stored_models`` rows: those in ``wanted``, in that order, or all of them by default."""
    catalogue = collect_bounded(
        read_table(spark, folder, "stored_models"), MAX_MODELS, "stored models"
    )
    entries = {entry.model: entry for entry in catalogue if entry.family == family}
    names = sorted(entries) if wanted is None else [spec.name for spec in wanted]
    if missing := [name for name in names if name not in entries]:
        raise LookupError(
            f"{folder} has no '{family}' model named {', '.join(missing)}."
        )
    return [entries[name] for name in names]


def load_regressions(
    spark: SparkSession, folder: str, wanted: Sequence[ModelSpec] | None = None
) -> list[StoredRegression]:
    """Load the regressions in ``wanted``, or all of them by default. Missing weights are treated as 0."""
    entries = list_models(spark, folder, REGRESSION, wanted)
    weights_by_model = {entry.model: [] for entry in entries}
    weights_df = read_table(spark, folder, "linear_weights").filter(
        F.col("model").isin(list(weights_by_model))
    )
    for model, *weight_row in collect_bounded(weights_df, MAX_WEIGHTS, "weights"):
        weights_by_model[model].append(weight_row)
    return [
        _build_stored_regression(entry, weights_by_model[entry.model])
        for entry in entries
    ]


def load_forests(
    spark: SparkSession, folder: str, wanted: Sequence[ModelSpec] | None = None
) -> list[StoredForest]:
    """Load the forests in ``wanted``, or all of them by default."""
    entries = list_models(spark, folder, FOREST, wanted)
    nodes_by_model = {entry.model: [] for entry in entries}
    nodes_df = read_table(spark, folder, "forest_nodes").filter(
        F.col("model").isin(list(nodes_by_model))
    )
    for model, *node in collect_bounded(
        nodes_df.select("model", *TreeNode._fields), MAX_NODES, "forest nodes"
    ):
        nodes_by_model[model].append(TreeNode(*node))
    return [
        StoredForest(*_get_model_metadata(entry), nodes_by_model[entry.model])
        for entry in entries
    ]


def load_models(spark: SparkSession, folder: str) -> list[StoredModel]:
    """Load all regressions and all forests."""
    return [*load_regressions(spark, folder), *load_forests(spark, folder)]


def publish_models(
    spark: SparkSession,
    current: str,
    candidates: str,
    promoted: Sequence[str],
    folder: str,
) -> None:
    """Write a new store containing the promoted candidates and all other current models unchanged.

    ``stored_models`` is written last and is required for loading, so a partially written store is never used.
    """
    is_promoted = F.col("model").isin(list(promoted))
    for table_name in ("forest_nodes", "linear_weights", "stored_models"):
        current_df = read_table(spark, current, table_name)
        candidates_df = read_table(spark, candidates, table_name)
        staging_path = f"{folder}/{unique_name('_draft')}"
        current_df.filter(~is_promoted).union(
            candidates_df.filter(is_promoted)
        ).coalesce(1).write.parquet(staging_path)
        rename(spark, staging_path, table_path(folder, table_name))


def save_models(
    spark: SparkSession, classifiers: Sequence[Classifier], folder: str
) -> None:
    """Write fitted models to a new store. ``stored_models`` is written last, so it lists only complete models."""
    entries, weights, nodes = [], [], []
    for classifier in classifiers:
        spec, classes, intercepts = classifier.spec, classifier.classes, []
        if not classes:
            raise ValueError(
                f"{spec.name} cannot be saved, because it had no rows to learn from."
            )
        if spec.family == REGRESSION:
            model = as_stored_regression(classifier)
            classes = model.classes
            intercepts = model.intercepts.tolist()
            nonzero_indices = zip(*model.weights.nonzero())
            weights += [
                (spec.name, row, model.buckets[col], model.weights[row, col])
                for row, col in nonzero_indices
            ]
        else:
            nodes += [
                (spec.name, *node)
                for node in _export_classifier_nodes(spark, classifier)
            ]
        width = classifier.setting.num_features
        entries.append(
            (spec.name, spec.family, spec.kind.name, width, list(classes), intercepts)
        )
    for table_name, rows in {
        "forest_nodes": nodes,
        "linear_weights": weights,
        "stored_models": entries,
    }.items():
        create_small_dataframe(spark, rows, SCHEMAS[table_name]).coalesce(
            1
        ).write.parquet(table_path(folder, table_name))


def as_stored_regression(classifier: Classifier) -> StoredRegression:
    """Convert a classifier to a ``StoredRegression``. A single-class model gets zero weights and predicts that class."""
    if isinstance(classifier, FittedRegression):
        return classifier.stored
    spec = classifier.spec
    width = classifier.setting.num_features
    classes = classifier.classes
    intercepts = [0.0] * len(classifier.classes)
    if spec.kind is TARGET:
        classes, intercepts = TARGET.classes, [
            0.0,
            SINGLE_CLASS_MARGIN if classes == ("1",) else -SINGLE_CLASS_MARGIN,
        ]
    buckets = np.arange(width)
    weights = np.zeros((len(classes), width))
    return StoredRegression(
        spec.name,
        spec.kind.name,
        width,
        classes,
        np.array(intercepts),
        buckets,
        weights,
    )


def export_trees(
    spark: SparkSession,
    forest: RandomForestClassificationModel | RandomForestRegressionModel,
    class_shares: Column,
) -> list[TreeNode]:
    """Extract a forest's nodes by saving it and reading the files back, since MLlib exposes them only there.

    ``class_shares`` is the expression that derives a node's class proportions from its ``impurityStats``.
    """
    with scratch_folder(spark, "trees") as temp_folder:
        forest.save(f"{temp_folder}/forest")
        forest_df = spark.read.parquet(f"{temp_folder}/forest/data").select(
            "treeID", "nodeData.*"
        )
        threshold = coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0))
        split_cols = ("split.featureIndex", threshold, "leftChild", "rightChild")
        nodes_df = forest_df.select("treeID", "id", *split_cols, class_shares)
        return [
            TreeNode(*node)
            for node in collect_bounded(nodes_df, MAX_NODES, "forest nodes")
        ]


def _export_classifier_nodes(
    spark: SparkSession, classifier: Classifier
) -> list[TreeNode]:
    if not isinstance(classifier, FittedForest):
        return [TreeNode(0, 0, LEAF, 0.0, LEAF, LEAF, class_shares=[1.0])]
    total = aggregate("impurityStats", lit(0.0), lambda acc, count: acc + count)
    return export_trees(
        spark, classifier.model, transform("impurityStats", lambda count: count / total)
    )


def _build_stored_regression(
    entry: Row, weight_rows: Sequence[Sequence]
) -> StoredRegression:
    class_indices, bucket_ids, values = np.reshape(weight_rows, (-1, 3)).T
    buckets, column_indices = np.unique(bucket_ids.astype(int), return_inverse=True)
    weights = np.zeros((len(entry.classes), len(buckets)))
    weights[class_indices.astype(int), column_indices] = values
    return StoredRegression(
        *_get_model_metadata(entry), np.array(entry.intercepts), buckets, weights
    )


def _get_model_metadata(entry: Row) -> tuple[str, str, int, tuple[str, ...]]:
    return entry.model, entry.label_kind, entry.num_features, tuple(entry.classes)
