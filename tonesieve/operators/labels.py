"""Derivation of the three labels from annotator scores.

Under the standard rules a missing score counts as 0 and ties with every other 0, so an unscored comment
is labelled 'threat' and 'white', and a non-numeric target counts as toxic. The strict rules label the former
``NotApplicable`` and drop the latter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, create_map, inline, lit, struct, when

from tonesieve.functions.numbers import is_number, to_score
from tonesieve.functions.rules import count_tied, argmax_label, top_score, toxic_class
from tonesieve.operators.cleaning import filter_usable, with_numeric_scores
from tonesieve.schema import (
    LABEL_COLUMNS,
    LABEL_KINDS,
    LABELLED_COLUMNS,
    NOT_APPLICABLE,
    OTHER_IDENTITY_SCORES,
    TARGET,
    TOPIC,
    TYPE,
    LabelKind,
)

DROPPED_LABEL = "dropped"


def label_as_string(kind: LabelKind) -> Column:
    """Return the label column for ``kind``, cast to string."""
    return col(kind.column).cast("string")


def labels_by_kind() -> Column:
    """Build a map column from each label kind's name to the row's class, as a string."""
    return create_map(
        *(
            part
            for kind in LABEL_KINDS
            for part in (lit(kind.name), label_as_string(kind))
        )
    )


def label_comments(comments: DataFrame, *keep: str) -> DataFrame:
    """Label the usable comments under the standard rules, appending the ``keep`` columns.

    Type and topic scores in ``keep`` are returned as the numeric values that the label was derived from.
    """
    return _with_labels(filter_usable(comments)).select(*LABELLED_COLUMNS, *keep)


def label_comments_strictly(comments: DataFrame, *keep: str) -> DataFrame:
    """Label the usable comments that have a numeric target under the strict rules, appending the ``keep`` columns."""
    labelled = _with_labels(filter_usable(comments).filter(_has_numeric_target()))
    strict_labels = {kind.column: _strict_label(kind) for kind in (TYPE, TOPIC)}
    return labelled.withColumns(strict_labels).select(*LABELLED_COLUMNS, *keep)


def filter_invalid_targets(comments: DataFrame) -> DataFrame:
    """Return the usable comments with a non-numeric or NaN target, which only the strict rules drop."""
    return filter_usable(comments).filter(~_has_numeric_target())


def explain_label(comments: DataFrame, kind: LabelKind) -> DataFrame:
    """Add the type or topic label, its ``top_score``, and ``n_tied``, the number of candidates with that score."""
    parsed = with_numeric_scores(comments, kind.scores).withColumn(
        "top_score", top_score(kind.scores)
    )
    return parsed.withColumns(
        {
            kind.column: argmax_label("top_score", kind.scores),
            "n_tied": count_tied("top_score", kind.scores),
        }
    )


def with_outscored(explained: DataFrame) -> DataFrame:
    """Add ``outscored``: whether a non-topic identity score exceeds ``top_score``."""
    parsed = with_numeric_scores(explained, OTHER_IDENTITY_SCORES)
    return parsed.withColumn(
        "outscored", top_score(OTHER_IDENTITY_SCORES) > col("top_score")
    )


def explode_label_candidates(comments: DataFrame) -> DataFrame:
    """Return one row per comment and type or topic candidate, with ``label_kind``, ``candidate`` and ``score``."""
    candidates = [
        f"'{kind.name}', '{name}', {'0D' if name == NOT_APPLICABLE else name}"
        for kind in (TYPE, TOPIC)
        for name in kind.classes
    ]
    stack_expr = f"stack({len(candidates)}, {', '.join(candidates)}) AS (label_kind, candidate, score)"
    return with_numeric_scores(comments).selectExpr("id", stack_expr)


def compare_labelling_rules(comments: DataFrame) -> DataFrame:
    """Count the usable comments by ``label_kind``, standard ``label`` and ``strict_label``."""
    labelled = _with_labels(
        filter_usable(comments).withColumn("readable", _has_numeric_target())
    )
    strict_labels = [
        when(col("readable"), _strict_label(kind))
        .otherwise(DROPPED_LABEL)
        .alias(f"strict_{kind.name}")
        for kind in LABEL_KINDS
    ]
    combinations = labelled.groupBy(*LABEL_COLUMNS, *strict_labels).count()
    label_pairs = [
        struct(
            lit(kind.name).alias("label_kind"),
            label_as_string(kind).alias("label"),
            col(f"strict_{kind.name}").alias("strict_label"),
        )
        for kind in LABEL_KINDS
    ]
    return (
        combinations.select(inline(array(*label_pairs)), "count")
        .groupBy("label_kind", "label", "strict_label")
        .agg(F.sum("count").alias("n_rows"))
    )


def _has_numeric_target() -> Column:
    return is_number(to_score("target"))


def _strict_label(kind: LabelKind) -> Column:
    if kind is TARGET:
        return label_as_string(kind)
    return when(col(f"top_{kind.name}") > 0, col(kind.column)).otherwise(NOT_APPLICABLE)


def _with_labels(comments: DataFrame) -> DataFrame:
    """Add the standard labels and the maximum scores that determined them, ``top_type`` and ``top_topic``."""
    top_scores = {f"top_{kind.name}": top_score(kind.scores) for kind in (TYPE, TOPIC)}
    labels = {
        kind.column: argmax_label(f"top_{kind.name}", kind.scores)
        for kind in (TYPE, TOPIC)
    }
    labels["target"] = toxic_class(col("target"))
    return with_numeric_scores(comments).withColumns(top_scores).withColumns(labels)
