"""A training run that can be interrupted at any point and resumed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from tonesieve.models.concurrency import run_concurrently, choose_fit_parallelism
from tonesieve.models.examples import train_rows
from tonesieve.models.fitting import fit
from tonesieve.models.store import save_models
from tonesieve.models.tuning import holdout_cells
from tonesieve.operators.classes import count_classes
from tonesieve.operators.features import with_vectors
from tonesieve.operators.metrics import summarise_metrics
from tonesieve.operators.sampling import downsample_non_toxic
from tonesieve.sources import storage
from tonesieve.specs import DEFAULT_FEATURE_WIDTH, MODELS, ModelSpec

_RESULT_SCHEMA = (
    "model string, attempt int, train_rows bigint, test_rows bigint, "
    "accuracy double, weighted_f1 double, majority_share double"
)


class ResumableTrainingRun:
    """Trains the six models with their default hyperparameters, resuming across attempts.

    All state is stored under ``folder``::

        attempts/<n>/examples    the balanced examples, written by the first attempt to complete that step
        attempts/<n>/<model>     a model store for each model fitted by attempt n
        examples.json            points to the attempt that holds the committed examples
        results/<model>.json     a completed model's attempt, row counts and test metrics

    The JSON files are commit markers, written only after the folder they refer to is complete. Partial
    output from an interrupted attempt has no marker, so it is never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def pending(self) -> list[ModelSpec]:
        """Return the models that no attempt has completed yet."""
        return [
            spec
            for spec in MODELS
            if not storage.exists(self._spark, self._result_path(spec.name))
        ]

    def attempt(
        self,
        labelled: DataFrame,
        stop_words: Sequence[str],
        max_models: int | None = None,
    ) -> None:
        """Fit, save and evaluate up to ``max_models`` pending models."""
        pending_specs = self.pending()[:max_models]
        if not pending_specs:
            return
        previous_attempts = storage.list_names(self._spark, f"{self._folder}/attempts")
        attempt = max(map(int, previous_attempts), default=0) + 1
        storage.make_folder(self._spark, self._attempt_folder(attempt))
        examples = self._examples(labelled, stop_words, attempt)
        parallelism = choose_fit_parallelism(self._spark, examples.count())
        run_concurrently(
            self._spark,
            lambda spec: self._finish(spec, examples, attempt),
            pending_specs,
            parallelism,
        )

    def results(self) -> DataFrame:
        """Return one row per completed model, with its attempt number, row counts and test metrics."""
        folder = f"{self._folder}/results"
        paths = [f"{folder}/{name}" for name in storage.list_names(self._spark, folder)]
        return self._spark.read.schema(_RESULT_SCHEMA).json(paths)

    def store_of(self, model: str) -> str:
        """Return the path of the model store that holds a completed model."""
        attempt = storage.read_json(self._spark, self._result_path(model))["attempt"]
        return f"{self._attempt_folder(attempt)}/{model}"

    def _examples(
        self, labelled: DataFrame, stop_words: Sequence[str], attempt: int
    ) -> DataFrame:
        marker_path = f"{self._folder}/examples.json"
        if not storage.exists(self._spark, marker_path):
            examples = with_vectors(
                downsample_non_toxic(labelled), stop_words, [DEFAULT_FEATURE_WIDTH]
            )
            examples.write.parquet(f"{self._attempt_folder(attempt)}/examples")
            storage.write_json_atomically(
                self._spark, marker_path, {"attempt": attempt}
            )
        committed_attempt = storage.read_json(self._spark, marker_path)["attempt"]
        return self._spark.read.parquet(
            f"{self._attempt_folder(committed_attempt)}/examples"
        )

    def _finish(self, spec: ModelSpec, examples: DataFrame, attempt: int) -> None:
        train_df = train_rows(spec, examples)
        classifier = fit(
            spec, spec.default_setting, train_df, count_classes(train_df, spec.kind)
        )
        if classifier.classes:
            save_models(
                self._spark,
                [classifier],
                f"{self._attempt_folder(attempt)}/{spec.name}",
            )
        metrics_df = summarise_metrics(
            holdout_cells(classifier, examples), ["model"]
        ).select(
            col("n_pairs").alias("test_rows"),
            "accuracy",
            "weighted_f1",
            "majority_share",
        )
        result = {
            "model": spec.name,
            "attempt": attempt,
            "train_rows": classifier.n_rows,
        }
        test_metrics = metrics_df.first() or Row(test_rows=0)
        storage.write_json_atomically(
            self._spark, self._result_path(spec.name), result | test_metrics.asDict()
        )

    def _attempt_folder(self, attempt: int) -> str:
        return f"{self._folder}/attempts/{attempt}"

    def _result_path(self, model: str) -> str:
        return f"{self._folder}/results/{model}.json"
