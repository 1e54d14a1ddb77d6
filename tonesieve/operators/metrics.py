"""Classification metrics for any number of models at once.

Metrics are derived from confusion matrix *cells*: the number of pairs for each ``label`` and ``prediction``
within a group of ``keys``, such as run and model. Cells are aggregated map-side first, and a group has at most
one per pair of classes, so the later steps stay small regardless of the size of the log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_entries,
    row_number,
    struct,
    substring_index,
    try_divide,
    try_element_at,
    when,
)

from tonesieve.functions.numbers import is_number, ratio_or_zero, sum_where
from tonesieve.specs import FOREST, MODELS, REGRESSION

RUN_MODEL_KEYS = ("run_id", "model")
HEADLINE_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")

# Hyperparameter settings whose mean F1 agrees to this many decimals are tied.
TIE_DECIMALS = 9


def filter_valid_pairs(prediction_log: DataFrame) -> DataFrame:
    """Return the logged rows whose ``label`` and ``prediction`` are neither null nor NaN."""
    return prediction_log.filter(is_number(col("label")) & is_number(col("prediction")))


def count_confusion_cells(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``n_pairs`` for every observed combination of group, label and prediction."""
    return pairs.groupBy(*keys, "label", "prediction").agg(count("*").alias("n_pairs"))


def build_confusion_matrix(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the full confusion matrix over the classes that occur as a label, including empty cells."""
    matrix_rows = cells.groupBy(*keys, "label").agg(
        map_from_entries(collect_list(struct("prediction", "n_pairs"))).alias("found")
    )
    classes = collect_list("label").over(Window.partitionBy(*keys))
    grid = matrix_rows.withColumn("classes", classes).withColumn(
        "prediction", explode("classes")
    )
    n_pairs = coalesce(try_element_at("found", "prediction"), lit(0))
    return grid.select(*keys, "label", "prediction", n_pairs.alias("n_pairs"))


def compute_class_metrics(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for every class that occurs as a label or as a prediction."""
    is_actual = col("label") == col("class_index")
    is_predicted = col("prediction") == col("class_index")
    class_cells = cells.withColumn(
        "class_index", explode(array_distinct(array("label", "prediction")))
    )
    class_counts = class_cells.groupBy(*keys, "class_index").agg(
        sum_where("n_pairs", is_actual).alias("n_actual"),
        sum_where("n_pairs", is_predicted).alias("n_predicted"),
        sum_where("n_pairs", is_actual & is_predicted).alias("n_right"),
    )
    return class_counts.select(
        "*",
        ratio_or_zero("n_right", "n_predicted").alias("class_precision"),
        ratio_or_zero("n_right", "n_actual").alias("class_recall"),
        ratio_or_zero(2 * col("n_right"), col("n_actual") + col("n_predicted")).alias(
            "class_f1"
        ),
    )


def summarise_metrics(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group with the headline metrics and a comparison with the majority-class baseline.

    Select only the columns you need; Catalyst prunes the rest from the plan.
    """
    n_actual = col("n_actual")
    n_pairs = F.sum("n_actual")
    n_correct = F.sum("n_right")
    majority = F.min(
        struct((-n_actual).alias("rank"), "class_index", "n_actual", "n_right")
    )

    def weighted_average(metric: str) -> Column:
        return (F.sum(n_actual * col(f"class_{metric}")) / n_pairs).alias(
            f"weighted_{metric}"
        )

    return (
        compute_class_metrics(cells, keys)
        .groupBy(*keys)
        .agg(
            n_pairs.alias("n_pairs"),
            (n_correct / n_pairs).alias("accuracy"),
            *(weighted_average(metric) for metric in ("precision", "recall", "f1")),
            avg(when(n_actual > 0, col("class_f1"))).alias("macro_f1"),
            majority["class_index"].alias("majority_label"),
            (F.max(n_actual) / n_pairs).alias("majority_share"),
            (n_correct - F.max(n_actual)).alias("extra_right"),
            try_divide(
                n_correct - majority["n_right"], n_pairs - majority["n_actual"]
            ).alias("minority_recall"),
            (count_if(col("n_predicted") > 0) == 1).alias("one_class_only"),
        )
    )


def select_best_settings(fold_log: DataFrame) -> DataFrame:
    """Compute each setting's mean weighted F1 across folds, and flag the best per run and model as ``chosen``.

    A setting with a missing fold never outranks a complete one. Ties go to the simpler model: fewer buckets,
    then stronger regularisation.
    """
    setting_keys = [*RUN_MODEL_KEYS, "num_features", "reg_param"]
    cells = count_confusion_cells(
        filter_valid_pairs(fold_log).fillna(0.0, ["reg_param"]), [*setting_keys, "fold"]
    )
    scores = (
        summarise_metrics(cells.repartition(*RUN_MODEL_KEYS), [*setting_keys, "fold"])
        .groupBy(*setting_keys)
        .agg(
            count("*").cast("int").alias("n_folds"), avg("weighted_f1").alias("mean_f1")
        )
    )
    rank_window = Window.partitionBy(*RUN_MODEL_KEYS).orderBy(
        desc("n_folds"),
        F.round("mean_f1", TIE_DECIMALS).desc(),
        "num_features",
        desc("reg_param"),
    )
    return scores.withColumn("chosen", row_number().over(rank_window) == 1)


def head_to_head(pairs: DataFrame) -> DataFrame:
    """Compare the model families' correctness on the comments that both were tested on, per run and label kind.

    A single aggregation by comment replaces a join of the two logs, so duplicate rows cannot fan out.
    """
    family = substring_index("model", "_", 1)
    label_kind = substring_index("model", "_", -1)
    is_correct = col("label") == col("prediction")
    outcomes = (
        pairs.filter(col("model").isin([spec.name for spec in MODELS]))
        .groupBy("run_id", label_kind.alias("label_kind"), "comment_id")
        .agg(
            *(
                bool_and(when(family == name, is_correct)).alias(name)
                for name in (REGRESSION, FOREST)
            )
        )
    )
    regression_correct = col(REGRESSION)
    forest_correct = col(FOREST)
    paired_outcomes = outcomes.dropna(subset=[REGRESSION, FOREST])
    return paired_outcomes.groupBy("run_id", "label_kind").agg(
        count("*").alias("n_shared"),
        count_if(regression_correct & forest_correct).alias("both_right"),
        count_if(regression_correct & ~forest_correct).alias("only_lr_right"),
        count_if(~regression_correct & forest_correct).alias("only_rf_right"),
        count_if(~regression_correct & ~forest_correct).alias("both_wrong"),
    )
