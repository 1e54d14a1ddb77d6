"""Class counts, frequency ranking and label encoding for labelled comments.

The three labels have 22 classes and 168 combinations between them, so aggregations by class stay small
regardless of the number of comments.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count_distinct,
    create_map,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_concat,
    pmod,
    row_number,
    size,
    try_divide,
    when,
)

from tonesieve.functions.numbers import sum_where
from tonesieve.operators.grouping import fill_missing_groups
from tonesieve.operators.labels import label_as_string, labels_by_kind
from tonesieve.operators.sampling import TEST, TRAIN, UNUSED
from tonesieve.schema import LABEL_COLUMNS, LABEL_KINDS, TOPIC, TYPE, LabelKind
from tonesieve.sources.tables import create_small_dataframe

ClassNames = Mapping[LabelKind, Sequence[str]]

INDEX_COLUMNS = tuple(f"{kind.name}_index" for kind in LABEL_KINDS)


def unpivot_labels(labelled: DataFrame, overall_label: str | None = None) -> DataFrame:
    """Unpivot the three label columns into three rows with a ``label_kind`` and a ``label``.

    ``overall_label`` adds a fourth row with that value in both columns, for aggregating over all rows.
    """
    labels = labels_by_kind()
    if overall_label:
        labels = map_concat(labels, create_map(lit(overall_label), lit(overall_label)))
    return labelled.select(explode(labels).alias("label_kind", "label"), "*").drop(
        *LABEL_COLUMNS
    )


def sort_classes_by_frequency(class_counts: Mapping[str, int]) -> tuple[str, ...]:
    """Return class names in index order: by descending count, then by name."""
    return tuple(sorted(class_counts, key=lambda name: (-class_counts[name], name)))


def count_classes(labelled: DataFrame, kind: LabelKind) -> Counter[str]:
    """Count the rows in each observed class of one label."""
    return Counter(dict(labelled.groupBy(label_as_string(kind)).count().collect()))


def count_all_classes(labelled: DataFrame) -> dict[LabelKind, Counter[str]]:
    """Count the rows in each observed class of all three labels, in one pass."""
    class_counts = {kind: Counter() for kind in LABEL_KINDS}
    for combination in labelled.groupBy(*LABEL_COLUMNS).count().collect():
        for kind in LABEL_KINDS:
            class_counts[kind][str(combination[kind.column])] += combination["count"]
    return class_counts


def fit_class_names(training: DataFrame) -> ClassNames:
    """Return each label's classes in the training rows, most frequent first."""
    return {
        kind: sort_classes_by_frequency(counts)
        for kind, counts in count_all_classes(training).items()
    }


def build_class_index_table(spark: SparkSession, classes: ClassNames) -> DataFrame:
    """Build a lookup table from ``label_kind`` and ``label`` to ``label_index``."""
    rows = [
        (kind.name, label, index)
        for kind in classes
        for index, label in enumerate(classes[kind])
    ]
    return create_small_dataframe(
        spark, rows, "label_kind string, label string, label_index int"
    )


def encode_label(label: Column, classes: Sequence[str]) -> Column:
    """Encode a label as its zero-based index in ``classes``. Unseen labels get ``len(classes)``."""
    position = array_position(lit(list(classes)).cast("array<string>"), label)
    return pmod(position - 1, lit(len(classes) + 1)).cast("double")


def with_label_indices(labelled: DataFrame, classes: ClassNames) -> DataFrame:
    """Add ``target_index``, ``type_index``, ``topic_index``, and a ``has_unseen`` flag for unseen classes."""
    indices = {
        f"{kind.name}_index": encode_label(label_as_string(kind), classes[kind])
        for kind in LABEL_KINDS
    }
    unseen_flags = [
        col(f"{kind.name}_index") == len(classes[kind]) for kind in LABEL_KINDS
    ]
    return labelled.withColumns(indices).withColumn(
        "has_unseen", greatest(*unseen_flags)
    )


def encode_split(split: DataFrame) -> tuple[DataFrame, ClassNames]:
    """Fit label indices on the training rows; return the encoded training and test rows and the classes."""
    classes = fit_class_names(split.filter(col("subset") == TRAIN))
    return with_label_indices(split.filter(col("subset") != UNUSED), classes), classes


def compute_class_distribution(labelled: DataFrame) -> DataFrame:
    """Compute each class's row count, its share of the rows and the index that models would assign it."""
    combinations = labelled.groupBy(*LABEL_COLUMNS).count()
    class_counts = (
        unpivot_labels(combinations)
        .groupBy("label_kind", "label")
        .agg(F.sum("count").alias("n_rows"))
    )
    kind_window = Window.partitionBy("label_kind")
    return class_counts.select(
        "*",
        (col("n_rows") / F.sum("n_rows").over(kind_window)).alias("share"),
        (row_number().over(kind_window.orderBy(desc("n_rows"), "label")) - 1).alias(
            "label_index"
        ),
    )


def compute_class_balance(split: DataFrame) -> DataFrame:
    """Compute each class's row count before and after balancing, and the number of folds it appears in."""
    combinations = split.groupBy(*LABEL_COLUMNS, "subset", "fold").count()

    def compute_share(count: Column) -> Column:
        return try_divide(count, F.sum(count).over(Window.partitionBy("label_kind")))

    class_counts = (
        unpivot_labels(combinations)
        .groupBy("label_kind", "label")
        .agg(
            F.sum("count").alias("n_before"),
            sum_where("count", col("subset") == TRAIN).alias("n_train"),
            sum_where("count", col("subset") == TEST).alias("n_test"),
            size(collect_set("fold")).alias("n_folds"),
        )
    )
    return class_counts.select(
        "label_kind",
        "label",
        "n_before",
        "n_train",
        "n_test",
        compute_share(col("n_before")).alias("share_before"),
        compute_share(col("n_train") + col("n_test")).alias("share_after"),
        "n_folds",
    )


def cross_tabulate(labelled: DataFrame) -> DataFrame:
    """Count total and toxic rows for all 84 combinations of type and topic, including empty ones."""
    counts = labelled.groupBy(TYPE.column, TOPIC.column).agg(
        F.count("*").alias("n_rows"), F.sum("target").alias("n_toxic")
    )
    grid_schema = f"{TYPE.column} string, {TOPIC.column} string"
    grid = create_small_dataframe(
        labelled.sparkSession, product(TYPE.classes, TOPIC.classes), grid_schema
    )
    crosstab = fill_missing_groups(counts, grid, zero=["n_rows", "n_toxic"])
    return crosstab.withColumn("toxic_share", try_divide("n_toxic", "n_rows"))


def summarise_by(labelled: DataFrame, group_col: str) -> DataFrame:
    """Count rows, distinct comments and toxic rows per group, with the most frequent toxic type and topic.

    The first shuffle is by ``group_col`` and id, which spreads a skewed group over all tasks. The second one
    moves a fixed set of counters per group and task.
    """

    def most_frequent_toxic_class(kind: LabelKind) -> Column:
        rank_structs = ", ".join(
            f"struct(-count_if(target = 1 AND {kind.column} = '{name}') AS rank, '{name}' AS name)"
            for name in kind.classes
        )
        return when(F.sum("target") > 0, expr(f"least({rank_structs}).name"))

    return labelled.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        count_distinct("id").alias("n_comments"),
        F.sum("target").alias("n_toxic"),
        (F.sum("target") / F.count("*")).alias("toxic_share"),
        most_frequent_toxic_class(TYPE).alias("main_type"),
        most_frequent_toxic_class(TOPIC).alias("main_topic"),
    )
