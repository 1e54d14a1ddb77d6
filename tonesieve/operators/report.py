"""Build and write the plain-text evaluation report: a confusion matrix and four metrics for each model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    format_string,
    length,
    lit,
    posexplode,
    rpad,
    struct,
    transform,
)

from tonesieve.operators.grouping import collect_sorted
from tonesieve.operators.metrics import build_confusion_matrix, summarise_metrics
from tonesieve.specs import MODELS

# Headings for each model's section, in output order.
MATRIX_HEADING = "Confusion Matrix for %s: "
METRIC_HEADINGS = {
    "accuracy": "Accuracy for %s: ",
    "weighted_precision": "Precision for %s: ",
    "weighted_recall": "Recall for %s: ",
    "weighted_f1": "F1Score for %s: ",
}

# Number of padding spaces after the widest count in a matrix column.
COLUMN_GAP = 2


def build_report_lines(
    cells_df: DataFrame, report_keys: Sequence[str] = ()
) -> DataFrame:
    """Build one report per ``report_keys`` group from the confusion matrix cells of each ``model``.

    Each output row is one line, numbered by ``line_no``, with either text in ``line`` or a number in ``value``.
    Models other than the six in ``MODELS`` are excluded.
    """
    keys = [*report_keys, "model"]
    model_names = [spec.name for spec in MODELS]
    filtered_df = cells_df.filter(col("model").isin(model_names))
    model_position = array_position(lit(model_names), col("model")).cast("int")
    title = element_at(lit([spec.title for spec in MODELS]), model_position)
    metric_lines = [
        line
        for metric, heading in METRIC_HEADINGS.items()
        for line in (
            _text_line(format_string(heading, title)),
            _number_line(col(metric)),
        )
    ]
    section = concat(
        array(_text_line(format_string(MATRIX_HEADING, title))),
        transform("matrix", _text_line),
        array(*metric_lines, _text_line(lit(""))),
    )
    sections_df = _format_confusion_matrix(filtered_df, keys).join(
        summarise_metrics(filtered_df, keys), keys
    )
    reports_df = sections_df.groupBy(*report_keys).agg(
        flatten(collect_sorted(section, model_position)).alias("lines")
    )
    lines_df = reports_df.select(
        *report_keys, posexplode("lines").alias("position", "content")
    )
    return lines_df.select(
        *report_keys, (col("position") + 1).alias("line_no"), "content.*"
    )


def write_reports(
    lines_df: DataFrame, output_dir: str, report_keys: Sequence[str] = ()
) -> None:
    """Write each report as a single text file, partitioned by ``report_keys``. Fail if ``output_dir`` exists."""
    partitioned_df = (
        lines_df.repartition(*report_keys) if report_keys else lines_df.repartition(1)
    )
    text = coalesce("line", col("value").cast("string"))
    sorted_df = partitioned_df.sortWithinPartitions(*report_keys, "line_no").select(
        *report_keys, text.alias("text")
    )
    sorted_df.write.partitionBy(*report_keys).text(output_dir)


def _format_confusion_matrix(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format each group's confusion matrix as ``matrix``, an array of text rows with aligned columns."""
    count_text = concat(col("n_pairs").cast("string"), lit(".0"))
    width = (
        F.max(length(count_text)).over(Window.partitionBy(*keys, "prediction"))
        + COLUMN_GAP
    )
    padded_df = build_confusion_matrix(cells_df, keys).withColumn(
        "entry", rpad(count_text, width, " ")
    )
    rows_df = padded_df.groupBy(*keys, "label").agg(
        array_join(collect_sorted(col("entry"), col("prediction")), "").alias("row")
    )
    return rows_df.groupBy(*keys).agg(
        collect_sorted(col("row"), col("label")).alias("matrix")
    )


def _text_line(text: Column) -> Column:
    return struct(text.alias("line"), lit(None).cast("double").alias("value"))


def _number_line(number: Column) -> Column:
    return struct(lit(None).cast("string").alias("line"), number.alias("value"))
