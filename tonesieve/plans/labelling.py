"""Jobs that clean the annotated archive, derive its labels and profile them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonesieve.operators import classes, cleaning, labels
from tonesieve.plans.inputs import read_labelled_archive, read_usable_archive
from tonesieve.schema import SCORE_COLUMNS, TOPIC, TYPE
from tonesieve.sources.storage import resolve_output_folder, write_json_atomically
from tonesieve.sources.tables import read_table, write_table


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop rows with null text, a null target or an invalid id, and fill the remaining nulls with '0.0'."""
    return cleaning.fill_nulls(read_usable_archive(spark, tables_dir))


def rejected_rows(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows dropped by cleaning for inspection, keeping all columns and adding a ``reason``."""
    rejected_df = cleaning.filter_rejected(
        read_table(spark, tables_dir, "raw_comments")
    )
    quarantined_df = write_table(
        rejected_df, resolve_output_folder(spark, output, "rejected-rows")
    )
    return quarantined_df.select("id", "target", "comment_text", "reason")


def cast_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the target and the 18 type and topic scores to numbers: 0 if missing, null if unparseable."""
    return cleaning.with_numeric_scores(read_usable_archive(spark, tables_dir)).select(
        "id", *SCORE_COLUMNS
    )


def score_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the score columns used for labelling: null, unparseable, out-of-range, zero and positive counts."""
    return cleaning.profile_scores(read_usable_archive(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate quantiles of the positive scores to assess the 0.5 cutoff and annotator agreement."""
    return cleaning.estimate_score_quantiles(
        cleaning.with_numeric_scores(read_usable_archive(spark, tables_dir))
    )


def preprocess_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive three labels for each usable comment: binary target, top-scoring type and top-scoring topic."""
    return read_labelled_archive(spark, tables_dir)


def preprocess_labels_strict(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Label so that unscored comments are ``NotApplicable`` and unreadable targets are set aside.

    The rows set aside are written to ``output``, and their number to ``_count.json`` among them.
    """
    output = resolve_output_folder(spark, output, "unreadable-targets")
    comments_df = read_table(spark, tables_dir, "raw_comments")
    quarantined_df = write_table(labels.filter_invalid_targets(comments_df), output)
    write_json_atomically(
        spark, f"{output}/_count.json", {"n_rows": quarantined_df.count()}
    )
    return labels.label_comments_strictly(comments_df)


def argmax_type_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each comment's top-scoring toxicity type, its score and the number of candidates tied for it."""
    label_details_df = labels.explain_label(
        read_usable_archive(spark, tables_dir), TYPE
    )
    return label_details_df.select("id", TYPE.column, "top_score", "n_tied")


def argmax_topic_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each comment's top-scoring topic and whether a non-topic identity column scored higher."""
    label_details_df = labels.with_outscored(
        labels.explain_label(read_usable_archive(spark, tables_dir), TOPIC)
    )
    return label_details_df.select(
        "id", TOPIC.column, "top_score", "n_tied", "outscored"
    )


def scores_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each comment's 20 type and topic candidates in long format, one candidate and score per row."""
    return labels.explode_label_candidates(read_usable_archive(spark, tables_dir))


def label_rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the comments that keep or change each class when the strict rules replace the standard ones."""
    return labels.compare_labelling_rules(read_table(spark, tables_dir, "raw_comments"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and rank the classes of all three labels."""
    return classes.compute_class_distribution(read_labelled_archive(spark, tables_dir))


def type_topic_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulate toxicity type by topic, with the toxic rate of each combination."""
    return classes.cross_tabulate(read_labelled_archive(spark, tables_dir))


def article_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise labels per article to check whether toxic examples are concentrated in a few articles."""
    labelled_df = labels.label_comments(
        read_table(spark, tables_dir, "raw_comments"), "article_id"
    )
    return classes.summarise_by(
        labelled_df.filter(col("article_id").isNotNull()), "article_id"
    )
