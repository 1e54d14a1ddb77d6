"""Tests for saving and loading models and for resuming training runs from saved state."""

import math
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF

from tests import awkward, learnable
from tests.support import (
    assert_same_rows,
    timestamp_at,
    read_rows,
    run_sql,
    to_sorted_tuples,
)
from tonesieve.models import restartable, store
from tonesieve.models.examples import solver_input
from tonesieve.models.fitting import fit
from tonesieve.models.restartable import ResumableTrainingRun
from tonesieve.models.stored import TreeNode, StoredForest
from tonesieve.operators.classes import count_classes
from tonesieve.plans import scoring, scoring_sql, splitting, training
from tonesieve.plans.inputs import read_labelled_archive
from tonesieve.specs import (
    FORESTS,
    LR_TARGET,
    LR_TYPE,
    MODELS,
    REGRESSIONS,
    RF_TARGET,
    RF_TYPE,
    Setting,
)


@pytest.mark.parametrize("spec", [LR_TARGET, LR_TYPE], ids=lambda spec: spec.name)
def test_reloaded_regression_matches_mllib_predictions(spark, examples, tmp_path, spec):
    fitted = fit(spec, Setting(100, 0.01), examples, count_classes(examples, spec.kind))
    store.save_models(spark, [fitted], str(tmp_path))
    [loaded] = store.load_regressions(spark, str(tmp_path))
    train_df = solver_input(examples, spec, loaded.classes, 100, fitted.n_rows)
    mllib_model = LogisticRegression(maxIter=10, regParam=0.01).fit(train_df)
    probabilities = [
        mllib_model.predictProbability(row.features).toArray()
        for row in train_df.collect()
    ]
    expected = [
        (loaded.classes[row.argmax()], float(row.max())) for row in probabilities
    ]
    assert_same_rows(
        examples.select(loaded.predict().alias("best")).select("best.*"), expected
    )


@pytest.mark.parametrize("spec", [RF_TARGET, RF_TYPE], ids=lambda spec: spec.name)
def test_reloaded_forest_matches_mllib_predictions(spark, examples, tmp_path, spec):
    fitted = fit(spec, Setting(100), examples, count_classes(examples, spec.kind))
    store.save_models(spark, [fitted], str(tmp_path))
    [loaded] = store.load_forests(spark, str(tmp_path))
    actual_df = examples.select("id", loaded.predict().alias("predicted")).select(
        "id", "predicted.*"
    )
    assert_same_rows(actual_df, fitted.predict(examples).select("id", "predicted.*"))


def test_new_comments_are_scored_with_saved_models(
    spark, learnable_tables, make_tables, tmp_path
):
    predictions_df = training.train_save_and_score(
        spark, learnable_tables, str(tmp_path / "out")
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "predictions")),
        predictions_df.dropna(),
    )
    model_tables = {
        name: read_rows(f"{tmp_path}/out/models", name)
        for name in ("stored_models", "linear_weights")
    }
    serving_tables = make_tables(
        incoming_comments=awkward.incoming_comments(), **model_tables
    )
    toxicity_sql = f"SELECT id, probability, prediction AS target FROM ({scoring_sql.TOXICITY_SCORES})"
    assert_same_rows(
        predictions_df.select("id", "probability", "target"),
        run_sql(toxicity_sql, serving_tables),
    )
    topic_sql = f"SELECT id, prediction FROM ({scoring_sql.MULTINOMIAL_PREDICTIONS}) WHERE model = 'lr_topic'"
    assert_same_rows(
        predictions_df.select("id", "toxicity_topic"),
        to_sorted_tuples(run_sql(topic_sql, serving_tables)),
    )


def test_single_class_models_always_predict_that_class(spark, make_tables):
    comments = learnable.make_single_class_comments("0.9")
    tables = make_tables(
        raw_comments=comments, incoming_comments=awkward.incoming_comments()
    )
    labels_df = (
        training.train_save_and_score(spark, tables)
        .drop("id", "received_at")
        .distinct()
    )
    assert to_sorted_tuples(labels_df) == [(1.0, 1, "threat", "white")]


def test_missing_model_error_includes_model_name(spark, make_tables):
    with pytest.raises(LookupError, match="lr_target"):
        store.load_regressions(spark, make_tables(stored_models=[]), [LR_TARGET])


def test_forest_scores_are_empty_without_stored_forests(spark, make_tables):
    tables = make_tables(
        stored_models=[], incoming_comments=awkward.incoming_comments()
    )
    assert scoring.forest_score(spark, tables).isEmpty()


def test_load_raises_when_weight_count_exceeds_limit(spark, small_tables, monkeypatch):
    monkeypatch.setattr(store, "MAX_WEIGHTS", 100)
    with pytest.raises(ValueError, match="weights"):
        store.load_regressions(spark, small_tables)


def test_scoring_supports_high_dimensional_sparse_regression(
    spark, small_tables, make_tables
):
    bucket = HashingTF(numFeatures=2**30).indexOf("vlor")
    tables = make_tables(
        stored_models=[
            model_row
            | {"num_features": 2**30, "intercepts": [0.0] * len(model_row["classes"])}
            for model_row in read_rows(small_tables, "stored_models")
        ],
        linear_weights=[
            {"model": spec.name, "class_index": 1, "bucket": bucket, "weight": 1.5}
            for spec in REGRESSIONS
        ],
        incoming_comments=[
            {"id": 1, "comment_text": "Vlor zam vlor", "received_at": timestamp_at(0)}
        ],
    )
    assert to_sorted_tuples(scoring.linear_score(spark, tables).select("margin")) == [
        (3.0,)
    ]
    scores_df = scoring.multinomial_score(spark, tables).select("model", "probability")
    assert_same_rows(
        scores_df,
        [
            ("lr_type", 1 / (1 + 5 * math.exp(-3))),
            ("lr_topic", 1 / (1 + 13 * math.exp(-3))),
        ],
    )


def test_forest_rejects_cyclic_nodes(spark):
    nodes = [
        TreeNode(0, 0, 3, 0.5, 1, 0, [1.0]),
        TreeNode(0, 1, -1, 0.0, -1, -1, [1.0]),
    ]
    with pytest.raises(ValueError, match="do not form trees"):
        StoredForest("rf_target", "target", 10, ("0",), nodes).predict()


def test_resumed_run_fits_each_model_once(
    spark, learnable_tables, tmp_path, monkeypatch
):
    rows = sorted(
        training.resume_model_training(spark, learnable_tables, str(tmp_path)).collect()
    )
    expected_attempts = {spec.name: 1 for spec in REGRESSIONS} | {
        spec.name: 2 for spec in FORESTS
    }
    assert {row.model: row.attempt for row in rows} == expected_attempts
    n_balanced = splitting.balance_classes(spark, learnable_tables).count()
    assert {row.train_rows + row.test_rows for row in rows} == {n_balanced}
    assert all(row.accuracy >= row.majority_share - 0.02 for row in rows)
    assert store.load_forests(
        spark, ResumableTrainingRun(spark, str(tmp_path)).store_of("rf_type"), [RF_TYPE]
    )

    monkeypatch.delattr(restartable, "fit")
    assert (
        sorted(
            training.resume_model_training(
                spark, learnable_tables, str(tmp_path)
            ).collect()
        )
        == rows
    )


def test_partially_saved_model_is_refitted_on_same_rows(
    spark, learnable_tables, tmp_path, monkeypatch
):
    def fail_during_save(spark, classifiers, folder):
        Path(folder, "linear_weights.parquet").mkdir(parents=True)
        raise InterruptedError

    labelled_df = read_labelled_archive(spark, learnable_tables)
    run = ResumableTrainingRun(spark, str(tmp_path))
    run.attempt(labelled_df, [], max_models=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(restartable, "save_models", fail_during_save)
        run.attempt(labelled_df, [], max_models=1)
    assert run.pending() == list(MODELS[1:])

    run.attempt(labelled_df.filter("false"), [], max_models=1)
    first, second = sorted(run.results().collect())
    assert (first.model, first.attempt, second.model, second.attempt) == (
        "lr_target",
        1,
        "lr_type",
        3,
    )
    assert first.train_rows + first.test_rows == second.train_rows + second.test_rows
    assert store.load_regressions(spark, run.store_of("lr_type"), [LR_TYPE])


def test_promotes_only_candidates_with_higher_f1(
    spark, make_tables, small_tables, tmp_path
):
    data = {
        "raw_comments": learnable.make_training_comments(),
        "comment_files": awkward.make_comment_files(),
    }
    model_rows = [
        row
        for row in read_rows(small_tables, "stored_models")
        if row["model"] in ("lr_type", "rf_target")
    ]
    tables = make_tables(stored_models=model_rows, **data)
    first = sorted(
        training.retrain_and_promote(spark, tables, f"{tmp_path}/first").collect()
    )
    assert [row.model for row in first] == ["lr_type", "rf_target"]
    assert first[0].promoted and first[0].candidate_f1 > first[0].baseline_f1 + 0.1
    for row in first:
        assert row.promoted == (row.candidate_f1 > row.stored_f1)
        assert row.published_f1 == max(row.candidate_f1, row.stored_f1)

    # Retraining on the same data produces identical candidates, which are not promoted on an F1 tie.
    table_names = ("stored_models", "linear_weights", "forest_nodes")
    published = {name: read_rows(f"{tmp_path}/first", name) for name in table_names}
    second = sorted(
        training.retrain_and_promote(
            spark, make_tables(**data, **published), f"{tmp_path}/next"
        ).collect()
    )
    assert [(row.promoted, row.published_f1) for row in second] == [
        (False, row.published_f1) for row in first
    ]
    assert {
        name: read_rows(f"{tmp_path}/next", name) for name in table_names
    } == published
