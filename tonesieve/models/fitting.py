"""Fit a single classifier with MLlib."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_max, col, lit, struct

from tonesieve.functions.draws import DEFAULT_SEED
from tonesieve.models.examples import cached, solver_input
from tonesieve.models.stored import PREDICTION_TYPE, StoredRegression
from tonesieve.operators.classes import sort_classes_by_frequency
from tonesieve.operators.features import vector_column_name
from tonesieve.schema import TARGET
from tonesieve.specs import (
    MAX_DEPTH,
    MAX_ITERATIONS,
    REGRESSION,
    NUM_TREES,
    ModelSpec,
    Setting,
)

# Solver options that stop only when the objective no longer improves in double precision.
CONVERGENCE_PARAMS = {"maxIter": 1000, "tol": 1e-10}


@dataclass(frozen=True)
class Classifier:
    """Base class for fitted models, also used as a constant predictor when there are fewer than two classes."""

    spec: ModelSpec
    setting: Setting
    class_sizes: Mapping[str, int]
    classes: tuple[str, ...]

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return sum(self.class_sizes.values())

    def predict(self, examples: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a struct column with the most likely class as ``prediction`` and its ``probability``."""
        prediction, probability = (
            (self.classes[0], 1.0) if self.classes else (None, None)
        )
        return examples.withColumn(
            output_col, struct(lit(prediction), lit(probability)).cast(PREDICTION_TYPE)
        )


@dataclass(frozen=True)
class FittedRegression(Classifier):
    """A fitted logistic regression. It uses the same prediction code as production scoring."""

    stored: StoredRegression
    objective_history: Sequence[float]

    def predict(self, examples: DataFrame, output_col: str = "predicted") -> DataFrame:
        return examples.withColumn(output_col, self.stored.predict())


@dataclass(frozen=True)
class FittedForest(Classifier):
    """A fitted random forest."""

    model: RandomForestClassificationModel

    def predict(self, examples: DataFrame, output_col: str = "predicted") -> DataFrame:
        prediction_col = self.model.getPredictionCol()
        probability_col = self.model.getProbabilityCol()
        predicted = struct(
            lit(list(self.classes))[col(prediction_col).cast("int")].alias(
                "prediction"
            ),
            array_max(vector_to_array(probability_col)).alias("probability"),
        )
        return (
            self.model.transform(examples)
            .withColumn(output_col, predicted)
            .drop(prediction_col, probability_col)
        )


def fit(
    spec: ModelSpec,
    hyperparams: Setting,
    examples: DataFrame,
    class_counts: Mapping[str, int],
    seed: int = DEFAULT_SEED,
    common: Sequence[Row] | None = None,
    **solver_options,
) -> Classifier:
    """Fit one model on all the examples.

    ``class_counts`` holds the number of examples per label. ``solver_options`` override MLlib estimator parameters.
    Forests trained on subsets of one table can share the ``find_skewed_hashes`` result for its vectors via ``common``.
    """
    classes = sort_classes_by_frequency(class_counts)
    if len(classes) < 2:
        return Classifier(spec, hyperparams, class_counts, classes)
    if spec.kind is TARGET:
        # Toxic is always class 1, so that a positive weight always means "more toxic".
        classes = TARGET.classes
    train_df = solver_input(
        examples,
        spec,
        classes,
        hyperparams.num_features,
        sum(class_counts.values()),
        common,
    )
    if spec.family == REGRESSION:
        regression = (
            _build_regression_estimator(spec, hyperparams)
            .setParams(**solver_options)
            .fit(train_df)
        )
        stored_model = _extract_weights(regression, spec, classes)
        return FittedRegression(
            spec,
            hyperparams,
            class_counts,
            classes,
            stored_model,
            regression.summary.objectiveHistory,
        )
    with cached(train_df):
        forest = _build_forest_estimator(seed).setParams(**solver_options).fit(train_df)
    # Copying drops the training summary, which references the session and cannot always be sent to executors.
    forest = forest.copy().setFeaturesCol(vector_column_name(hyperparams.num_features))
    return FittedForest(spec, hyperparams, class_counts, classes, forest)


def fit_to_convergence(
    spec: ModelSpec,
    hyperparams: Setting,
    examples: DataFrame,
    class_counts: Mapping[str, int],
) -> Classifier:
    """Fit a regression to convergence, raising ``RuntimeError`` if the solver reaches its iteration limit."""
    classifier = fit(spec, hyperparams, examples, class_counts, **CONVERGENCE_PARAMS)
    if (
        isinstance(classifier, FittedRegression)
        and len(classifier.objective_history) > CONVERGENCE_PARAMS["maxIter"]
    ):
        raise RuntimeError(
            f"{spec.name} has not converged after {CONVERGENCE_PARAMS['maxIter']:,} iterations."
        )
    return classifier


def _build_regression_estimator(
    spec: ModelSpec, hyperparams: Setting
) -> LogisticRegression:
    family = "binomial" if spec.kind is TARGET else "multinomial"
    return LogisticRegression(
        maxIter=MAX_ITERATIONS, regParam=hyperparams.reg_param, family=family
    )


def _build_forest_estimator(seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=NUM_TREES,
        maxDepth=MAX_DEPTH,
        impurity="gini",
        seed=seed,
        predictionCol="class_number",
        probabilityCol="class_chances",
        rawPredictionCol="",
    )


def _extract_weights(
    model: LogisticRegressionModel, spec: ModelSpec, classes: Sequence[str]
) -> StoredRegression:
    intercepts = model.interceptVector.toArray()
    weights = model.coefficientMatrix.toArray()
    if spec.kind is TARGET:
        # A binomial model has a single margin: class 1 relative to class 0.
        intercepts = np.append(0.0, intercepts)
        weights = np.vstack([np.zeros_like(weights), weights])
    buckets = np.arange(weights.shape[1])
    return StoredRegression(
        spec.name,
        spec.kind.name,
        len(buckets),
        tuple(classes),
        intercepts,
        buckets,
        weights,
    )
